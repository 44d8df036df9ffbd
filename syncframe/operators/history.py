"""The past of the job exports: which version of a job held on which dates, and what
daily runs of the sync would have sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncframe.functions import text
from syncframe.operators.changes import CREATE, MAX_KEY_LENGTH, UPDATE
from syncframe.operators.extract import JOB_COLUMNS

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def job_versions(jobs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The versions of every job, each with the dates on which it was the newest export.

    A version is the last export of a date whose ``columns`` (default: all but the export
    time) differ from those before it.  It holds from ``valid_from`` up to and including
    ``valid_to``, NULL for the current one.  Exports are first reduced to one a day with
    map-side partial aggregation, so the window over a job has at most one row per date.
    """
    cols = [c for c in (columns or JOB_COLUMNS) if c not in ("job_id", "exported_at")]
    daily = jobs.where(F.col("job_id").isNotNull() & F.col("exported_at").isNotNull()).groupBy(
        "job_id", F.to_date("exported_at").alias(VALID_FROM)
    ).agg(F.max(F.struct("exported_at", *cols)).alias("newest"))
    rows = daily.select("job_id", VALID_FROM, "newest.exported_at", F.struct(*[f"newest.{c}" for c in cols]).alias("v"))
    by_date = Window.partitionBy("job_id").orderBy(VALID_FROM)
    first = F.lag(VALID_FROM).over(by_date).isNull()
    changed = rows.withColumn("_new", first | ~F.col("v").eqNullSafe(F.lag("v").over(by_date))).where("_new")
    return changed.select(
        "job_id", "exported_at", "v.*", VALID_FROM,
        F.date_sub(F.lead(VALID_FROM).over(by_date), 1).alias(VALID_TO),
    )


def replay_sync(records: DataFrame) -> DataFrame:
    """What a daily sync that starts without a state sends, if every request succeeds.

    ``records``: one fingerprinted record per ``sync_key`` and ``valid_from``, the first
    date on which a run sees it.  A key's first record of a job that isn't closed creates
    its project; each later record is an update if it differs from the one sent last.
    Records that cannot be sent (key too long, open job without opening date) count as
    absent.  Runs between two records of a key change nothing, so no run is carried out:
    two windows over the records of a key give all of them.
    """
    sendable = records.where(
        (F.length("sync_key") <= MAX_KEY_LENGTH)
        & ~((F.col("job_status") == text.OPEN) & F.col("opened_on").isNull())
    ).select("sync_key", VALID_FROM, "fingerprint", "job_status")
    by_date = Window.partitionBy("sync_key").orderBy(VALID_FROM)
    known = F.max(F.col("job_status") != text.CLOSED).over(by_date)  # up to and including this record
    last_sent = F.lag("fingerprint").over(by_date)
    kept = sendable.withColumn("_known", known).where("_known").withColumn("_last", last_sent)
    return kept.where(~F.col("fingerprint").eqNullSafe(F.col("_last"))).select(
        F.col(VALID_FROM).alias("run_date"),
        "sync_key",
        F.when(F.col("_last").isNull(), F.lit(CREATE)).otherwise(F.lit(UPDATE)).alias("action"),
        "fingerprint",
    )
