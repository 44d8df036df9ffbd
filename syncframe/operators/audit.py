"""Audits of the state against the source: keys whose jobs vanished or changed
their sites (key-level anti/equi-joins over deduplicated keys), and the history of the
state over its versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncframe.operators import skew
from syncframe.operators.changes import ERROR
from syncframe.schemas import STATE_COLUMNS

REASON_SITE_CHANGED = "site_changed"
REASON_JOB_ABSENT = "job_absent"


def _job_text(key_col: str = "sync_key"):
    """The job part of a sync key: its text before the first ``-``."""
    return F.substring_index(F.col(key_col), "-", 1)


def orphan_state(state: DataFrame, deduped: DataFrame, scoped_jobs: DataFrame) -> DataFrame:
    """State rows whose key no longer comes out of the extract.

    ``site_changed`` when the key's job is still in scope (its sites changed),
    else ``job_absent``.  The rows are kept for ever; their projects are orphaned.
    """
    orphans = state.join(deduped.select("sync_key"), "sync_key", "left_anti")
    live = scoped_jobs.select(F.col("job_id").cast("string").alias("job_text"), F.lit(True).alias("_live")).distinct()
    j = orphans.withColumn("job_text", _job_text()).join(live, "job_text", "left")
    reason = F.when(F.col("_live").isNotNull(), F.lit(REASON_SITE_CHANGED)).otherwise(F.lit(REASON_JOB_ABSENT))
    return j.select("sync_key", "target_id", "sync_status", reason.alias("reason"))


def rekey_sides(orphans: DataFrame, deduped: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two sides of :func:`rekeyed_jobs`, one row per key.

    Old side: keys orphaned by a site change, with their project.  New side:
    keys coming from the extract without a state row (each would become a
    second project of its job).  Both carry the job part of the key.
    """
    old = orphans.where(F.col("reason") == REASON_SITE_CHANGED).select(
        F.col("sync_key").alias("old_key"), F.col("target_id").alias("old_target_id"),
        _job_text().alias("old_job_text"))
    new = deduped.join(state.select("sync_key"), "sync_key", "left_anti").select(
        F.col("sync_key").alias("new_key"), "job_id", _job_text().alias("job_text"))
    return old, new


def rekeyed_jobs(old: DataFrame, new: DataFrame, hot_jobs: dict | None = None) -> DataFrame:
    """Pairs (old key, new key) of one job, from the sides of :func:`rekey_sides`.

    A job with k old and m new keys yields k*m pairs.  The jobs in
    ``hot_jobs`` (those whose product exceeds one task's worth, found by
    :func:`skew.hot_products`) are salted: their new keys are spread over
    salts and their old keys copied to every salt, so the pairs of
    one job are produced by many tasks.
    """
    pairs = skew.salted_left_join(new, old, F.col("job_text"), "old_job_text", hot_jobs or {}, how="inner")
    return pairs.select("job_id", "old_key", "new_key", "old_target_id")


def state_history(versions: DataFrame) -> DataFrame:
    """What each committed version changed in a key's state row, and why the key was sent.

    A row is compared with the key's row in the version before; the first one counts as
    changed from NULLs.  ``sent``: the version records a delivery or a failed one.
    ``reason`` of a delivery: ``new``, ``source_changed`` or ``retry``.  A key has one
    row per version, so the window over its rows stays small.
    """
    fields = STATE_COLUMNS[1:]
    before = F.lag(F.struct(*fields)).over(Window.partitionBy("sync_key").orderBy("committed_at"))
    rows = versions.dropDuplicates(["sync_key", "committed_at"]).withColumn("before", before)
    names = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in fields]))

    def differs(name: str) -> Column:
        return F.array_contains("changed", name)

    sent = (differs("last_sync_at") & F.col("last_sync_at").isNotNull()) | (
        F.coalesce(F.col("sync_status") == ERROR, F.lit(False)) & differs("updated_at"))
    reason = F.when(F.col("before").isNull(), F.lit("new")).when(differs("current_hash"), F.lit("source_changed")).otherwise(
        F.lit("retry"))
    return rows.withColumn("changed", names).where(F.size("changed") > 0).withColumn("sent", sent).select(
        "sync_key", "committed_at", "changed", "sent", F.when(F.col("sent"), reason).alias("reason"), "target_id",
        "sync_status")
