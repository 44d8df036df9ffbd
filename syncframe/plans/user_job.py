"""One complete sync run for users, resumable like :class:`~syncframe.plans.sync_job.SyncJob`.

Plan, write the requests, send the creates and then the updates, fold the replies into
the user state and commit it as one complete version.  A user whose account the tracker
holds already is updated instead of created, so a repeated task makes no second account.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe import schemas
from syncframe.operators import delivery, state, targets, users
from syncframe.plans.common import STANDARD, RunParams
from syncframe.plans.outbox import Outbox
from syncframe.sources.tables import read_table
from syncframe.sources.versioned import VersionedTable
from syncframe.sources.workspace import completed_attempt, read_written, write_attempt


def sending(outbox: Outbox) -> Callable[[DataFrame], DataFrame]:
    """Deliver user requests through ``outbox``, creates before updates."""
    def deliver(requests: DataFrame) -> DataFrame:
        made = outbox.deliver(requests.where(F.col("phase") == delivery.PHASE_CREATE))
        return made.unionByName(outbox.deliver(requests.where(F.col("phase") == delivery.PHASE_UPDATE)))
    return deliver


def run_user_sync(
    spark: SparkSession,
    source_root: str,
    state_root: str,
    run_root: str,
    password: str,
    deliver: Callable[[DataFrame], DataFrame],
    schema_id: int = 7,
    params: RunParams = STANDARD,
) -> DataFrame:
    """Sync the users of ``source_root`` and return the new user state.

    ``deliver`` takes the request table and returns the replies: :func:`sending` for a
    live tracker, or a log of replies.  ``password`` is the caller's value for new
    accounts.  The state lies in ``state_root`` and starts as the table ``user_state``.
    """
    run_root, root = run_root.rstrip("/"), source_root.rstrip("/")
    people = read_table(spark, root, "users")
    table = VersionedTable(spark, state_root, schemas.USER_STATE, seed_path=f"{root}/user_state.parquet")
    done = completed_attempt(spark, f"{run_root}/user_base")
    base = (read_written(spark, done) if done else write_attempt(
        spark.createDataFrame([(table.latest_version(),)], "version long"), f"{run_root}/user_base")).first().version
    prior = table.read(base)

    written = completed_attempt(spark, f"{run_root}/user_requests")
    if written:
        requests = read_written(spark, written)
    else:
        names = targets.custom_field_map(read_table(spark, root, "field_schemas"))
        keys = targets.resolve_fields(names, schema_id, [users.PHONE_FIELD])
        requests = write_attempt(users.user_requests(people, prior, password, keys.get(users.PHONE_FIELD)),
                                 f"{run_root}/user_requests")
    outcomes = state.latest_outcomes(delivery.decode_responses(deliver(requests)))
    folded = users.fold_user_outcomes(people, prior, requests, outcomes, params.run_ts)
    return table.read(table.commit(folded, base + 1, by=run_root))


def lock_leavers(spark: SparkSession, source_root: str, user_state: DataFrame, run_root: str,
                 deliver: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Lock the accounts that no active user holds; return the replies.

    Call it with the state that :func:`run_user_sync` returns, as the requests of that run
    set every user active.  The requests are written under ``run_root`` before any is sent.
    """
    folder = f"{run_root.rstrip('/')}/lock_requests"
    written = completed_attempt(spark, folder)
    requests = read_written(spark, written) if written else write_attempt(
        users.lock_leavers(read_table(spark, source_root, "users"), user_state), folder)
    return deliver(requests.select(*schemas.REQUESTS.fieldNames()))
