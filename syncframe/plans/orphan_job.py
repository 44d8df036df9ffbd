"""Settle the tracker projects of vanished keys, as a resumable job.

Run it before a sync run on the same state: a key that has taken over a project is then
known and in step, so the sync run creates nothing for it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe import schemas
from syncframe.operators import delivery, orphans, state, targets
from syncframe.plans.common import STANDARD, RunParams, Sources, plan_of
from syncframe.plans.outbox import Outbox
from syncframe.plans.sync_job import MissingFieldsError
from syncframe.sources.tables import read_table
from syncframe.sources.versioned import VersionedTable
from syncframe.sources.workspace import completed_attempt, read_written, write_attempt


def _once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``: read back if an earlier attempt wrote it, else built and written."""
    done = completed_attempt(spark, path)
    return read_written(spark, done) if done else write_attempt(build(), path)


def settlement(spark: SparkSession, source_root: str, prior: DataFrame, run_root: str,
               params: RunParams = STANDARD) -> tuple[DataFrame, DataFrame]:
    """The plan against the state ``prior`` and the settlement's requests, both written under ``run_root``."""
    held = read_table(spark, source_root, "targets")
    plan = _once(spark, f"{run_root}/plan", lambda: plan_of(
        Sources.load(spark, source_root), prior, params.company, projects=held))

    def build() -> DataFrame:
        names = targets.custom_field_map(read_table(spark, source_root, "field_schemas"))
        keys = targets.resolve_fields(names, params.schema_id, targets.PROJECT_FIELDS)
        if missing := targets.missing_fields(keys):
            raise MissingFieldsError(f"schema {params.schema_id} lacks custom fields: {', '.join(missing)}")

        def store(df: DataFrame) -> DataFrame:
            return write_attempt(df, f"{run_root}/pairing")

        routes = store(targets.create_or_adopt(plan))
        mapped = targets.routed_targets(plan, params.as_of).where(F.col("route") == targets.ROUTE_CREATE)
        projects = store(orphans.orphaned_projects(prior, plan, routes, held))
        pairs = orphans.hand_over(projects, store(orphans.keys_without_project(routes, mapped)), store)
        return orphans.settlement_requests(projects, pairs, mapped, keys)

    return plan, _once(spark, f"{run_root}/requests", build)


def settle_orphans(
    spark: SparkSession,
    source_root: str,
    state_root: str,
    run_root: str,
    send: delivery.SendFn,
    params: RunParams = STANDARD,
    state_seed: str | None = None,
    archive: bool = False,
    parallelism: int = 8,
) -> DataFrame:
    """Send the settlement's requests and return the new state, committed as one complete version.

    Projects without a new key are archived only if ``archive`` says so.  A restart with the
    same ``run_root`` sends only what has no reply yet.
    """
    run_root = run_root.rstrip("/")
    table = VersionedTable(spark, state_root, schemas.STATE, seed_path=state_seed, key="sync_key")
    base = _once(spark, f"{run_root}/base", lambda: spark.createDataFrame(
        [(table.latest_version(),)], "version long")).first().version
    prior = table.read(base)
    plan, requests = settlement(spark, source_root, prior, run_root, params)
    wanted = requests if archive else requests.where(F.col("action") == orphans.ACTION_MOVE)
    replies = Outbox(spark, f"{run_root}/replies", send, parallelism).deliver(wanted.select(*schemas.REQUESTS.fieldNames()))
    if not table.is_committed(base + 1):
        outcomes = state.latest_outcomes(delivery.decode_responses(replies))
        staged = table.stage(orphans.settled_state(prior, plan, requests, outcomes, params.run_ts), base + 1)
        state.check_constraints(table.read_staged(staged))
        table.publish(staged, run_root)
    return table.read(base + 1)
