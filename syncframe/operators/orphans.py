"""What becomes of tracker projects whose keys have left the source.

A job whose sites change gets new keys.  Each of its orphaned projects is handed to one
of these, so that no second project is created; projects left over are archived.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncframe.operators.changes import SYNCED
from syncframe.operators.delivery import KIND_PATCH, PHASE_CREATE, PHASE_UPDATE, request_id
from syncframe.operators.targets import PROJECTS_PATH, ROUTE_CREATE, update_body

ACTION_MOVE = "move"
ACTION_ARCHIVE = "archive"

# Writes a table and returns it read back.
Store = Callable[[DataFrame], DataFrame]


def _job(key: str):
    return F.substring_index(F.col(key), "-", 1)


def orphaned_projects(state: DataFrame, plan: DataFrame, routes: DataFrame, projects: DataFrame) -> DataFrame:
    """``(target_id, old_key, job, address)`` of the projects that only vanished keys hold."""
    held = state.where(F.col("target_id").isNotNull()).select("sync_key", "target_id")
    live = plan.select("sync_key")
    gone = held.join(live, "sync_key", "left_anti").groupBy("target_id").agg(F.min("sync_key").alias("old_key"))
    in_use = held.join(live, "sync_key", "left_semi").select("target_id").unionByName(
        routes.where(F.col("target_id").isNotNull()).select("target_id"))
    return projects.select("target_id", "address").join(gone, "target_id").join(in_use, "target_id", "left_anti").select(
        "target_id", "old_key", _job("old_key").alias("job"), "address")


def keys_without_project(routes: DataFrame, mapped: DataFrame) -> DataFrame:
    """``(new_key, job, address)`` of the keys for which a project would be created."""
    return routes.where(F.col("route") == ROUTE_CREATE).select(F.col("sync_key").alias("new_key")).join(
        mapped.select(F.col("identifier").alias("new_key"), "address"), "new_key").select(
        "new_key", _job("new_key").alias("job"), "address")


def _numbered(df: DataFrame, group: list[str], order: str, store: Store) -> DataFrame:
    """``df`` with the row's number ``_n`` inside its group, by ``order``.

    A group of any size is counted in pieces: rows are sorted over all partitions, numbered
    inside each, and moved on by what the group has in earlier ones.  The sorted rows are
    stored first, because both steps must see the same partitions.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = store(df.repartitionByRange(parts, *group, order).withColumn("_part", F.spark_partition_id()))
    sizes = placed.groupBy(*group, "_part").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(*group, "_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    here = F.row_number().over(Window.partitionBy(*group, "_part").orderBy(order))
    return placed.withColumn("_here", here).join(before, [*group, "_part"]).withColumn(
        "_n", F.col("_here") + F.col("_before")).drop("_part", "_here", "_before")


def _pair(projects: DataFrame, keys: DataFrame, group: list[str], store: Store) -> DataFrame:
    """The first project of a group with its first key, the second with the second, and so on."""
    left = _numbered(projects.select("target_id", *group), group, "target_id", store)
    right = _numbered(keys.select("new_key", *group), group, "new_key", store)
    return left.join(right, [*group, "_n"]).select("target_id", "new_key")


def hand_over(projects: DataFrame, keys: DataFrame, store: Store) -> DataFrame:
    """``(target_id, new_key)``: each project with at most one key of its job and vice versa.

    Projects first go to keys with the same address, then to any key that is left, both in
    ascending order of project and key.  A job ends up with projects or keys to spare, never both.
    """
    same_place = store(_pair(projects, keys, ["job", "address"], store))
    rest = _pair(projects.join(same_place, "target_id", "left_anti"), keys.join(same_place, "new_key", "left_anti"),
                 ["job"], store)
    return same_place.unionByName(rest)


def settlement_requests(projects: DataFrame, pairs: DataFrame, mapped: DataFrame, keys: dict[str, str]) -> DataFrame:
    """One patch per orphaned project: ``move`` it to its new key or ``archive`` it.

    A move brings the whole project up to date, so the new key needs no update after it.
    """
    bodies = mapped.select(F.col("identifier").alias("new_key"), update_body(keys, F.col("identifier")).alias("_moved"))
    j = projects.join(pairs, "target_id", "left").join(bodies, "new_key", "left")
    moved = F.col("new_key").isNotNull()
    path = F.concat(F.lit(PROJECTS_PATH + "/"), F.col("target_id").cast("string"))
    body = F.when(moved, F.col("_moved")).otherwise(F.to_json(F.struct(F.lit(False).alias("active"))))
    return j.select(
        request_id(KIND_PATCH, path, body).alias("request_id"),
        F.coalesce("new_key", "old_key").alias("sync_key"),
        F.lit(KIND_PATCH).alias("kind"),
        F.when(moved, PHASE_CREATE).otherwise(PHASE_UPDATE).cast("int").alias("phase"),
        F.lit("PATCH").alias("method"),
        path.alias("path"),
        body.alias("body"),
        "target_id", "old_key",
        F.when(moved, F.lit(ACTION_MOVE)).otherwise(F.lit(ACTION_ARCHIVE)).alias("action"),
        "new_key",
    )


def settled_state(state: DataFrame, plan: DataFrame, requests: DataFrame, outcomes: DataFrame, run_ts: str) -> DataFrame:
    """The state once projects have moved: each under its new key only, in step with the source.

    ``outcomes`` holds the latest outcome of each new key.  Projects whose move failed, and
    archived ones, keep their rows.
    """
    arrived = outcomes.where("ok").select(F.col("sync_key").alias("new_key"), "updated_at")
    moved = requests.where(F.col("action") == ACTION_MOVE).select("target_id", "old_key", "new_key").join(arrived, "new_key")
    since = state.select(F.col("sync_key").alias("old_key"), "created_at")
    now = F.lit(str(run_ts)).cast("timestamp_ntz")
    rows = moved.join(since, "old_key").join(plan.select(F.col("sync_key").alias("new_key"), "fingerprint"), "new_key").select(
        F.col("new_key").alias("sync_key"), "target_id", F.col("fingerprint").alias("current_hash"),
        F.col("fingerprint").alias("last_sync_hash"), F.lit(SYNCED).alias("sync_status"), now.alias("last_sync_at"),
        "updated_at", "created_at")
    left = state.join(moved.select("target_id"), "target_id", "left_anti").join(
        rows.select("sync_key"), "sync_key", "left_anti")
    return left.select(*state.columns).unionByName(rows.select(*state.columns))
