"""Keyed merges over the sync state table and folding of tracker outcomes into it.

All merges are joins on the key (never per-row lookups).  Incoming rows are one
per key, so each merge is a single shuffle join whose sides are unique per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncframe.operators.changes import ERROR, MAX_KEY_LENGTH, PENDING, SYNCED
from syncframe.schemas import STATE_COLUMNS


def _ts(value: str | dt.datetime) -> Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def state_upsert(state: DataFrame, incoming: DataFrame, key: str = "sync_key",
                 columns: list[str] | None = None, keep: tuple[str, ...] = ("created_at",)) -> DataFrame:
    """Insert-or-update ``incoming`` into ``state`` by ``key``; nothing is deleted.

    A key in both takes every incoming column, NULLs included, except the ``keep``
    columns, which keep the old value.  A match flag (not ``coalesce``) decides,
    so a NULL can overwrite a value.  Empty ``incoming`` returns ``state`` as it was.
    """
    cols = columns or STATE_COLUMNS
    old = state.select(*[F.col(c).alias(f"o_{c}") for c in cols], F.lit(True).alias("_old"))
    new = incoming.select(*[F.col(c).alias(f"n_{c}") for c in cols], F.lit(True).alias("_new"))
    j = old.join(new, old[f"o_{key}"] == new[f"n_{key}"], "full_outer")
    has_new = F.col("_new").isNotNull()
    has_old = F.col("_old").isNotNull()
    out = []
    for c in cols:
        if c in keep:
            out.append(F.when(has_old, F.col(f"o_{c}")).otherwise(F.col(f"n_{c}")).alias(c))
        else:
            out.append(F.when(has_new, F.col(f"n_{c}")).otherwise(F.col(f"o_{c}")).alias(c))
    return j.select(*out)


def merge_changes(state: DataFrame, changed: DataFrame, first_rows: DataFrame) -> DataFrame:
    """The state with ``changed`` rows (keys it holds) replaced and ``first_rows``
    (keys it does not hold) added: the same table as :func:`state_upsert` of their
    union, when the split is known, as it is for a plan's updates and creates.

    Only a left join from the state to the run's changes is needed (no full outer
    join): when the changes are small, AQE broadcasts them and the state is
    rewritten without being shuffled.
    """
    cols = STATE_COLUMNS
    replaced = state_update(state.select(*cols), changed.select(*cols), columns=[c for c in cols if c not in
                                                                                   ("sync_key", "created_at")])
    return replaced.unionByName(first_rows.select(*cols))


def replace_rows(state: DataFrame, rows: DataFrame, key: str = "sync_key") -> DataFrame:
    """The state with ``rows`` in place of those with the same key, and new keys added.

    The anti-join needs only the keys of ``rows``: when a run changes little, AQE
    broadcasts them and the state is not shuffled.
    """
    return state.join(rows.select(key), key, "left_anti").select(*state.columns).unionByName(rows.select(*state.columns))


def state_update(state: DataFrame, incoming: DataFrame, key: str = "sync_key",
                 columns: list[str] | None = None) -> DataFrame:
    """Overwrite the ``columns`` of existing rows by key; unknown incoming keys are ignored."""
    cols = columns or [c for c in incoming.columns if c != key]
    new = incoming.select(F.col(key), *[F.col(c).alias(f"n_{c}") for c in cols], F.lit(True).alias("_new"))
    j = state.join(new, key, "left")
    hit = F.col("_new").isNotNull()
    return j.select(*[
        F.when(hit, F.col(f"n_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
        for c in state.columns
    ])


def state_insert(state: DataFrame, incoming: DataFrame, key: str = "sync_key") -> tuple[DataFrame, DataFrame]:
    """Insert rows whose key is new; report existing keys as conflicts.

    Returns ``(new_state, report)`` where the report has ``(key, outcome)`` with
    outcome ``inserted`` or ``conflict``.  Conflicting rows change nothing.
    """
    known = state.select(F.col(key).alias("_k"), F.lit(True).alias("_hit")).distinct()
    flagged = incoming.join(known, incoming[key] == known["_k"], "left")
    report = flagged.select(
        key, F.when(F.col("_hit").isNotNull(), F.lit("conflict")).otherwise(F.lit("inserted")).alias("outcome")
    )
    inserted = flagged.where(F.col("_hit").isNull()).select(*state.columns)
    return state.unionByName(inserted), report


def state_lookup(state: DataFrame, keys: DataFrame, key: str = "sync_key") -> DataFrame:
    """State rows whose key is among ``keys`` (exact match)."""
    return state.join(keys.select(key), key, "left_semi")


def needs_sync(state: DataFrame) -> DataFrame:
    """Rows not known to be in step: hashes differ (NULL-safe), last attempt failed, or no id."""
    cond = (
        ~F.col("current_hash").eqNullSafe(F.col("last_sync_hash"))
        | (F.col("sync_status") == ERROR)
        | F.col("target_id").isNull()
    )
    return state.where(cond).select("sync_key", "target_id", "current_hash", "last_sync_hash", "sync_status")


def delivery_backlog(state: DataFrame, decoded: DataFrame, kinds: tuple[str, ...] = ("create", "patch")) -> DataFrame:
    """The retry queue: state rows not in step with the tracker, with their history.

    ``attempts`` counts the logged create/patch replies of the key,
    ``last_attempt_at`` is the newest of them and ``last_message`` its failure
    message (NULL when it succeeded or there was none).  One aggregate per key
    with partial aggregation, then a join on the key.
    """
    history = decoded.where(F.col("kind").isin(*kinds)).groupBy("sync_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.max("received_at").alias("last_attempt_at"),
        F.max_by("message", F.struct("received_at", "request_id")).alias("last_message"),
    )
    return needs_sync(state).join(history, "sync_key", "left").select(
        "sync_key", "target_id", "sync_status",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        "last_attempt_at", "last_message",
    )


def state_constraints(candidate: DataFrame) -> DataFrame:
    """Violations ``(sync_key, rule)`` of the state table's constraints, each once.

    ``key_too_long``: over 20 characters; ``null_key``; ``null_status``;
    ``duplicate_target_id``: every key whose non-NULL id two or more rows hold (many
    NULLs are allowed); ``duplicate_key``: a key held twice.

    The candidate is read twice: once to count ids and keys together, once to test all
    rules of a row and to look up the (normally few) values that were counted twice.
    """
    def held(rule: str, value: str) -> Column:
        return F.struct(F.lit(rule).alias("rule"), F.col(value).cast("string").alias("value"))

    def broken(rule: str, when: Column) -> Column:
        return F.when(when, F.struct(F.lit(rule).alias("rule"), F.lit(None).cast("string").alias("value")))

    once = [held("duplicate_target_id", "target_id"), held("duplicate_key", "sync_key")]
    twice = candidate.select(F.explode(F.array(*once)).alias("f")).where(F.col("f.value").isNotNull()).groupBy(
        "f.rule", "f.value").count().where(F.col("count") > 1).select(
        F.col("rule").alias("_rule"), F.col("value").alias("_value"))
    facts = candidate.select("sync_key", F.explode(F.array_compact(F.array(
        broken("key_too_long", F.length("sync_key") > MAX_KEY_LENGTH),
        broken("null_key", F.col("sync_key").isNull()),
        broken("null_status", F.col("sync_status").isNull()),
        *once,
    ))).alias("f")).select("sync_key", "f.rule", "f.value")
    found = facts.join(twice, (F.col("rule") == F.col("_rule")) & (F.col("value") == F.col("_value")), "left")
    row_rule = ~F.col("rule").startswith("duplicate_")
    return found.where(row_rule | F.col("_rule").isNotNull()).select("sync_key", "rule").distinct()


class ConstraintViolation(RuntimeError):
    """Raised when a candidate state breaks the table's constraints; nothing is committed."""


def check_constraints(candidate: DataFrame) -> None:
    """Raise :class:`ConstraintViolation` if the candidate state has any violation.

    Only a summary is collected: one row per broken rule with its count and one
    example key, so the driver receives at most a handful of rows.
    """
    summary = state_constraints(candidate).groupBy("rule").agg(
        F.count(F.lit(1)).alias("n"), F.min("sync_key").alias("example")
    ).collect()
    if summary:
        raise ConstraintViolation("state constraints violated: " + ", ".join(
            f"{r.rule} x{r.n} (e.g. {r.example})" for r in sorted(summary, key=lambda r: r.rule)))


def latest_outcomes(decoded: DataFrame, kinds: tuple[str, ...] = ("create", "patch")) -> DataFrame:
    """Per key, the decoded reply of the given kinds with the greatest ``received_at``
    (ties: greatest ``request_id``).  A max over a struct: partial aggregation, no sort."""
    pick = F.max_by(
        F.struct("ok", "target_id", "created_at", "updated_at", "error_identifier", "message", "request_id", "kind"),
        F.struct("received_at", "request_id"),
    )
    return (
        decoded.where(F.col("kind").isin(*kinds))
        .groupBy("sync_key")
        .agg(pick.alias("o"))
        .select("sync_key", "o.*")
    )


def _fold(state: DataFrame, outcomes: DataFrame):
    o = outcomes.select(
        "sync_key",
        F.col("ok").alias("_ok"),
        F.col("target_id").alias("_tid"),
        F.col("updated_at").alias("_upd"),
    )
    j = state.join(o, "sync_key", "left")
    # _ok is NULL for rows without an outcome.
    ok = F.coalesce(F.col("_ok"), F.lit(False))
    failed = F.coalesce(~F.col("_ok"), F.lit(False))
    return j, ok, failed


def apply_outcomes(state: DataFrame, outcomes: DataFrame, run_ts: str | dt.datetime) -> DataFrame:
    """Every state row with its key's outcome folded in.

    Success: tracker id, ``last_sync_hash = current_hash``, ``synced``, synced now,
    ``updated_at`` = the tracker's time.  Failure: ``error``, touched now.  No outcome:
    unchanged.  ``created_at`` always stays.
    """
    j, ok, failed = _fold(state, outcomes)
    now = _ts(run_ts)
    return j.select(
        "sync_key",
        F.when(ok, F.col("_tid")).otherwise(F.col("target_id")).alias("target_id"),
        "current_hash",
        F.when(ok, F.col("current_hash")).otherwise(F.col("last_sync_hash")).alias("last_sync_hash"),
        F.when(ok, F.lit(SYNCED)).when(failed, F.lit(ERROR)).otherwise(F.col("sync_status")).alias("sync_status"),
        F.when(ok, now).otherwise(F.col("last_sync_at")).alias("last_sync_at"),
        F.when(ok, F.col("_upd")).when(failed, now).otherwise(F.col("updated_at")).alias("updated_at"),
        "created_at",
    )


def mark_success(state: DataFrame, outcomes: DataFrame, run_ts: str | dt.datetime) -> DataFrame:
    """State rows whose outcome succeeded, as :func:`apply_outcomes` sets them."""
    ok_keys = outcomes.where(F.col("ok")).select("sync_key")
    return apply_outcomes(state.join(ok_keys, "sync_key", "left_semi"), outcomes, run_ts)


def mark_failed(state: DataFrame, outcomes: DataFrame, run_ts: str | dt.datetime) -> DataFrame:
    """State rows whose outcome failed, as :func:`apply_outcomes` sets them."""
    bad_keys = outcomes.where(~F.col("ok")).select("sync_key")
    return apply_outcomes(state.join(bad_keys, "sync_key", "left_semi"), outcomes, run_ts)


def retry_exhausted(user_state: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Rows whose sync failed at least ``max_attempts`` times and is in ``error``."""
    return user_state.where(
        (F.col("sync_attempts") >= max_attempts) & (F.col("sync_status") == ERROR)
    ).select("sync_key", "sync_attempts", "last_error")


def candidate_first_rows(keys: DataFrame, target_id: Column | None = None) -> DataFrame:
    """Minimal first state rows (``pending``) for constraint checks of new keys."""
    return keys.select(
        "sync_key",
        (target_id if target_id is not None else F.lit(None).cast("bigint")).alias("target_id"),
        F.lit(PENDING).alias("sync_status"),
    )


def restore_state(versions: DataFrame, decoded: DataFrame, kinds: tuple[str, ...] = ("create", "patch")) -> DataFrame:
    """A lost state restored from its newest committed version and the replies since.

    Keys without a reply since then keep their row.  For the others it is unknown what the
    tracker now holds, so their hashes are NULL and the next run sends them again, to the
    project that the newest successful reply names.  Keys that only replies know are added
    once a reply names their project.  Keys that have left the source are restored too.
    """
    newest = versions.agg(F.max("committed_at")).first()[0]
    backed_up = F.lit(newest and str(newest)).cast("timestamp_ntz")
    backup = versions.where(F.col("committed_at") == backed_up).dropDuplicates(["sync_key"])
    since = decoded.where(F.col("kind").isin(*kinds) & (F.lit(newest is None) | (F.col("received_at") > backed_up)))

    order, ok = F.struct("received_at", "request_id"), F.col("ok")
    replies = since.groupBy("sync_key").agg(
        F.max("received_at").alias("r_at"),
        F.max_by("ok", order).alias("r_ok"),
        F.max(F.when(ok, F.col("received_at"))).alias("r_ok_at"),
        F.max_by(F.struct("target_id", "created_at"), F.when(ok & F.col("target_id").isNotNull(), order)).alias("r_made"),
    )
    held = backup.select("sync_key", *[F.col(c).alias(f"b_{c}") for c in STATE_COLUMNS[1:]], F.lit(True).alias("_held"))
    j = held.join(replies, "sync_key", "full_outer")
    known, replied = F.col("_held").isNotNull(), F.col("r_at").isNotNull()
    values = {
        "sync_key": F.col("sync_key"),
        "target_id": F.coalesce("r_made.target_id", "b_target_id"),
        "current_hash": F.when(~replied, F.col("b_current_hash")),
        "last_sync_hash": F.when(~replied, F.col("b_last_sync_hash")),
        "sync_status": F.when(~replied, F.col("b_sync_status")).when(F.col("r_ok"), F.lit(PENDING)).otherwise(F.lit(ERROR)),
        "last_sync_at": F.coalesce("r_ok_at", "b_last_sync_at"),
        "updated_at": F.when(replied, F.col("r_at")).otherwise(F.col("b_updated_at")),
        "created_at": F.when(known, F.col("b_created_at")).otherwise(F.col("r_made.created_at")),
    }
    return j.where(known | F.col("r_made").isNotNull()).select(*[values[c].alias(c) for c in STATE_COLUMNS])
