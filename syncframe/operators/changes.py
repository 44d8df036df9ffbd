"""Change detection: key and fingerprint records, reduce them to one per key and
classify each against the sync state.

The decisive join is ``records ⟕ state`` on ``sync_key``.  Both sides are unique
per key, so the join cannot fan out and has no hot key.  It may come before the records
are complete (:func:`with_state`), when their rows are still small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncframe.functions import hashing, text

# Plan actions.
CREATE = "create"
UPDATE = "update"
UNCHANGED = "unchanged"
SKIP_CLOSED = "skip_closed"
REJECT = "reject"

# Sync statuses kept in the state table.
PENDING = "pending"
SYNCED = "synced"
ERROR = "error"

# Longest key the state table accepts.
MAX_KEY_LENGTH = 20

# Reasons reported for quarantined records.
REASON_KEY_TOO_LONG = "sync key longer than 20 characters"
REASON_NO_OPENING = "open job without opening date"

RECORD_FIELDS = [
    "job_number", "site_code", "opened_on", "finished_on", "job_status", "billing_status", "note", "site", "admin",
]


def sync_key(job_id: Column, site_code: Column) -> Column:
    """``{job_id}-{site_code}``; a record without a site ends in ``-``."""
    return F.concat(job_id.cast("string"), F.lit("-"), text.blank_if_null(site_code))


def fingerprint_records(records: DataFrame) -> DataFrame:
    """Nested records with ``sync_key`` and ``fingerprint`` added (``job_id`` back as bigint)."""
    return records.select(
        sync_key(F.col("job_id"), F.col("site_code")).alias("sync_key"),
        F.col("job_id").cast("bigint").alias("job_id"),
        hashing.record_fingerprint().alias("fingerprint"),
        *RECORD_FIELDS,
        *[c for c in records.columns if c not in ("job_id", *RECORD_FIELDS)],
    )


def fingerprint_sites(records: DataFrame) -> DataFrame:
    """Nested records that are all there is of their key, with a fingerprint for each of their sites.

    ``records`` come from :func:`~syncframe.operators.extract.flat_keys`.  ``found`` lists the
    different records of the key by their ``fingerprint``, ``site`` and ``admin``, with their ``copies``.
    """
    same = [f for f in RECORD_FIELDS if f not in ("site", "admin")]

    def times(s: Column, n: Column) -> Column:
        return F.struct(s["site"].alias("site"), s["admin"].alias("admin"), (s["copies"] * n).alias("copies"))

    def fingerprinted(s: Column) -> Column:
        record = F.struct(*same, s["site"].alias("site"), s["admin"].alias("admin"))
        return F.struct(hashing.record_fingerprint(record).alias("fingerprint"), s["site"].alias("site"),
                        s["admin"].alias("admin"), s["copies"].alias("copies"))

    no_site = F.struct("site", "admin", F.lit(1).cast("bigint").alias("copies"))
    coded = F.transform(F.coalesce("named", F.array(no_site)), lambda s: times(s, F.col("coded_copies")))
    others = F.array(times(no_site, F.col("link_copies") - F.col("coded_copies")))
    sites = F.filter(F.concat(coded, others), lambda s: s["copies"] > 0)
    used = ("sync_key", "job_id", "site", "admin", "named", "coded_copies", "link_copies")
    return records.select(
        sync_key(F.col("job_id"), F.col("site_code")).alias("sync_key"),
        F.col("job_id").cast("bigint").alias("job_id"),
        *[c for c in records.columns if c not in used],
        F.transform(sites, fingerprinted).alias("found"),
    )


def record_fingerprints(keyed: DataFrame) -> DataFrame:
    """Distinct ``(sync_key, job_id, fingerprint)`` of fingerprinted records."""
    return keyed.select("sync_key", "job_id", "fingerprint").distinct()


def dedupe_keys(keyed: DataFrame, per: tuple[str, ...] = (), fields: list[str] = RECORD_FIELDS) -> DataFrame:
    """One record per ``sync_key`` (and value of the columns ``per``): the copy with the greatest fingerprint.

    Two aggregates: first per ``(sync_key, fingerprint)`` (collapses identical copies
    and counts them), then per key (keeps the greatest fingerprint, sums copies, counts
    versions).  Both have map-side partial aggregation, so a key copied millions of times
    never reaches one task whole.  A column ``link_copies`` says how many copies a row
    stands for: a key then has few rows, and they are shuffled once for both aggregates.
    ``fields`` names the fields of the record that are kept.

    Rows from :func:`fingerprint_sites` hold their key's records already: nothing is
    shuffled for them, and their other columns are kept at the end.
    """
    if "found" in keyed.columns:
        kept = F.array_max("found")
        added = [c for c in keyed.columns if c not in ("sync_key", "job_id", "found", *RECORD_FIELDS)]
        return keyed.withColumn("kept", kept).select(
            "sync_key", "job_id", "kept.fingerprint",
            *[f"kept.{f}" if f in ("site", "admin") else f for f in fields],
            F.aggregate("found", F.lit(0).cast("bigint"), lambda n, r: n + r["copies"]).alias("copies"),
            F.size(F.array_distinct("found.fingerprint")).cast("bigint").alias("versions"),
            *added,
        )
    copies = F.count(F.lit(1))
    if "link_copies" in keyed.columns:
        copies = F.sum("link_copies")
        keyed = keyed.select("sync_key", *per, "fingerprint", "job_id", *fields, "link_copies").repartition("sync_key")
    per_version = keyed.groupBy("sync_key", *per, "fingerprint").agg(
        copies.alias("n"),
        F.max(F.struct("job_id", *fields)).alias("rec"),
    )
    per_key = per_version.groupBy("sync_key", *per).agg(
        F.max(F.struct("fingerprint", "rec")).alias("kept"),
        F.sum("n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
    )
    return per_key.select(
        "sync_key",
        *per,
        F.col("kept.rec.job_id").alias("job_id"),
        F.col("kept.fingerprint").alias("fingerprint"),
        *[F.col(f"kept.rec.{f}").alias(f) for f in fields],
        "copies",
        "versions",
    )


def with_state(keyed: DataFrame, state: DataFrame) -> DataFrame:
    """``keyed`` with what the plan needs of each key's state row (NULL without one)."""
    behind = (
        ~F.col("current_hash").eqNullSafe(F.col("last_sync_hash"))
        | F.coalesce(F.col("sync_status") == ERROR, F.lit(False))
        | F.col("target_id").isNull()
    )
    s = state.select("sync_key", "target_id", "current_hash", "sync_status", behind.alias("_behind"))
    return keyed.join(s, "sync_key", "left")


def plan_sync(records: DataFrame, state: DataFrame | None = None, retry: bool = False) -> DataFrame:
    """Classify each deduplicated record against the state row of the identical key.

    First rule that applies: key over 20 characters → reject; known and fingerprint
    equal to ``current_hash`` → unchanged; unknown and closed → skip_closed; open
    without opening date → reject; unknown → create; known otherwise → update.
    With ``retry``, a known key whose fingerprint is unchanged is still planned
    ``update`` when its state is not in step with the tracker (last attempt
    failed, no project id, or the hashes differ); by default such a row waits
    until its source changes.  State rows without a record are not returned.
    The record's fields are kept
    for the later steps (payloads, quarantine), and so is ``copies``: the plan's
    copies add up to the number of extract rows.  Without ``state``, the records
    come with their state rows (:func:`with_state`).
    """
    j = records if state is None else with_state(records, state)
    known = F.col("_behind").isNotNull()
    same = known & F.coalesce(F.col("fingerprint") == F.col("current_hash"), F.lit(False))
    if retry:
        same = same & ~F.col("_behind")
    action = (
        F.when(F.length("sync_key") > MAX_KEY_LENGTH, F.lit(REJECT))
        .when(same, F.lit(UNCHANGED))
        .when(~known & (F.col("job_status") == text.CLOSED), F.lit(SKIP_CLOSED))
        .when((F.col("job_status") == text.OPEN) & F.col("opened_on").isNull(), F.lit(REJECT))
        .when(~known, F.lit(CREATE))
        .otherwise(F.lit(UPDATE))
    )
    return j.select(
        "sync_key", "job_id", action.alias("action"), "fingerprint", "job_status", "billing_status",
        "target_id", "sync_status", "current_hash",
        *[f for f in RECORD_FIELDS if f in records.columns and f not in ("job_status", "billing_status")],
        "copies",
        *[c for c in ("found_id", "hits") if c in records.columns],
    )


# The fields of a record that decide its action.
DECIDING_FIELDS = ["opened_on", "job_status", "billing_status"]

PLAN_COLUMNS = ["sync_key", "job_id", "action", "fingerprint", "job_status", "billing_status", "target_id", "sync_status"]


def new_open_records(records: DataFrame, state: DataFrame) -> DataFrame:
    """Records whose key the state never saw and whose job is not closed."""
    return (
        records.join(state.select("sync_key"), "sync_key", "left_anti")
        .where(F.col("job_status") != text.CLOSED)
        .select("sync_key", "job_id", "fingerprint", "job_status")
    )


def _ts(value: str | dt.datetime) -> Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def detect_change(plan: DataFrame, state: DataFrame, run_ts: str | dt.datetime) -> DataFrame:
    """State rows of keys planned ``update``: new hash, ``pending`` unless ``error``, touched now."""
    upd = plan.where(F.col("action") == UPDATE).select("sync_key", F.col("fingerprint").alias("_new_hash"))
    j = state.join(upd, "sync_key", "inner")
    return j.select(
        "sync_key",
        "target_id",
        F.col("_new_hash").alias("current_hash"),
        "last_sync_hash",
        F.when(F.col("sync_status") == ERROR, F.lit(ERROR)).otherwise(F.lit(PENDING)).alias("sync_status"),
        "last_sync_at",
        _ts(run_ts).alias("updated_at"),
        "created_at",
    )


def state_init(plan: DataFrame, run_ts: str | dt.datetime) -> DataFrame:
    """First state row of every key planned ``create``."""
    return plan.where(F.col("action") == CREATE).select(
        "sync_key",
        F.lit(None).cast("bigint").alias("target_id"),
        F.col("fingerprint").alias("current_hash"),
        F.lit(None).cast("string").alias("last_sync_hash"),
        F.lit(PENDING).alias("sync_status"),
        F.lit(None).cast("timestamp_ntz").alias("last_sync_at"),
        _ts(run_ts).alias("updated_at"),
        _ts(run_ts).alias("created_at"),
    )


def quarantine_rows(plan: DataFrame) -> DataFrame:
    """Rejected records with the reason; their state stays untouched."""
    reason = F.when(F.length("sync_key") > MAX_KEY_LENGTH, F.lit(REASON_KEY_TOO_LONG)).otherwise(
        F.lit(REASON_NO_OPENING)
    )
    return plan.where(F.col("action") == REJECT).select("sync_key", "job_id", "job_number", reason.alias("reason"))


def split_operations(plan: DataFrame) -> DataFrame:
    """Creates (phase 1) and updates (phase 2); other actions send nothing."""
    ops = plan.where(F.col("action").isin(CREATE, UPDATE))
    return ops.select(
        "sync_key", "action", F.when(F.col("action") == CREATE, 1).otherwise(2).cast("int").alias("phase")
    )


def status_summary(plan: DataFrame) -> DataFrame:
    """Planned records counted by job status, billing status and action."""
    return plan.groupBy("job_status", "billing_status", "action").agg(
        F.count(F.lit(1)).cast("bigint").alias("records")
    )


def filter_active_since(records: DataFrame, min_date: str | dt.date) -> DataFrame:
    """Records of jobs not closed and opened on or after ``min_date`` (NULL dates excluded)."""
    return records.where(
        (F.col("job_status") != text.CLOSED) & (F.col("opened_on") >= F.lit(str(min_date)).cast("date"))
    ).select("sync_key", "job_id", "opened_on", "job_status")
