"""Streaming jobs over arriving job exports.

Both jobs read the exports as a file stream with a declared schema and reduce
them with a stateful streaming aggregation: per ``job_id`` the newest export
seen so far (``max`` over a struct led by ``exported_at``).  Spark keeps that
aggregate in its checkpointed state store, and in update mode each micro-batch
emits only the jobs the batch touched, with their newest version.  A late row
older than the kept version, or an exact repeat, leaves the aggregate as it was.

Each batch's emitted rows are first written as a table (so the batch is
computed once even if an executor is lost), then committed to versioned tables
under a version number fixed for the batch: a batch replayed after a failure
finds its version published and changes nothing.  The result therefore
does not depend on how rows are split into batches, nor on a stop and restart.
A batch writes only the rows that it changes; they are merged when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe import schemas
from syncframe.operators import extract
from syncframe.operators.delivery import SendFn
from syncframe.plans.common import STANDARD, RunParams
from syncframe.plans.sync_job import SyncJob
from syncframe.sources.versioned import VersionedTable
from syncframe.sources.workspace import completed_attempt, is_file, list_dir, read_written, write_attempt


def job_export_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Job exports under ``path`` as a stream, read with the declared schema.

    ``path`` is a folder that receives export files; a single file is streamed as
    its folder filtered to that file name.
    """
    reader = spark.readStream.schema(schemas.JOBS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def newest_exports(exports: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Streaming aggregate: per job the newest export seen so far (update mode)."""
    return extract.current_jobs(exports, columns)


def _batch_table(spark: SparkSession, root: str, batch_id: int, df: DataFrame) -> DataFrame:
    """The batch's rows written once under ``root`` (reused when the batch is replayed)."""
    folder = f"{root}/batch-{batch_id:010d}"
    done = completed_attempt(spark, folder)
    return read_written(spark, done) if done else write_attempt(df, folder)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool, processing_time: str | None):
    writer = (stream.writeStream.outputMode("update").foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def maintain_current_jobs(
    spark: SparkSession,
    exports_path: str,
    snapshot_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "5 minutes",
    max_files_per_trigger: int | None = None,
) -> VersionedTable:
    """Keep the current job snapshot at ``snapshot_root`` up to date with the stream.

    With ``available_now`` the job processes everything that has arrived and
    stops; otherwise it keeps running on the given trigger interval.
    """
    table = VersionedTable(spark, snapshot_root, schemas.JOBS, key="job_id")
    changed_root = f"{checkpoint.rstrip('/')}-changes"

    def handle(newest: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if table.is_committed(version):
            return
        table.commit_changes(_batch_table(spark, changed_root, batch_id, newest), version=version)

    stream = newest_exports(job_export_stream(spark, exports_path, max_files_per_trigger))
    _run(stream, handle, checkpoint, available_now, processing_time)
    return table


def incremental_sync(
    spark: SparkSession,
    exports_path: str,
    source_root: str,
    work: str,
    params: RunParams = STANDARD,
    state_seed: str | None = None,
    available_now: bool = True,
    processing_time: str = "15 minutes",
    max_files_per_trigger: int | None = None,
    send: SendFn | None = None,
) -> DataFrame:
    """Repeat the sync as job exports arrive, each time over the jobs that changed.

    Every micro-batch is a :class:`~syncframe.plans.sync_job.SyncJob` over the newest
    version of the jobs it touches: it delivers the requests and folds their outcomes
    into the state, so the next change of a new project is an update of that project.
    Requests go to the tracker through ``send``, or else to a project table under
    ``work`` that starts as the tracker snapshot.  A batch that is played again after a
    stop continues its run.  Returns the requests of all batches, with ``batch_id``.
    """
    root = source_root.rstrip("/")
    runs = f"{work}/runs"
    projects = None if send else VersionedTable(spark, f"{work}/projects", schemas.TARGETS,
                                                seed_path=f"{root}/targets.parquet", key="target_id")

    def handle(newest: DataFrame, batch_id: int) -> None:
        SyncJob(spark, root, f"{work}/state", f"{runs}/{batch_id:010d}", params, state_seed=state_seed, send=send,
                projects=projects, jobs=newest.withColumn("description", F.lit(None).cast("string"))).run()

    job_cols = [c for c in extract.JOB_COLUMNS if c != "description"]
    stream = newest_exports(job_export_stream(spark, exports_path, max_files_per_trigger), job_cols)
    _run(stream, handle, f"{work}/checkpoint", available_now, processing_time)
    written = [completed_attempt(spark, f"{runs}/{batch}/requests") for batch in list_dir(spark, runs)]
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"/runs/(\d{10})/requests/", 1).cast("long")
    if not any(written):
        return spark.createDataFrame([], schemas.REQUESTS).withColumn("batch_id", F.lit(None).cast("long"))
    return spark.read.schema(schemas.REQUESTS).parquet(*filter(None, written)).select("*", batch.alias("batch_id"))
