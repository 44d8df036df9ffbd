"""One complete sync run as a resumable job.

Order of work (every step writes its table under the run folder before the next
step reads it, so a retried action never recomputes or re-sends):

1. read the source exports and the newest committed state (a missing state table
   counts as empty), extract, fingerprint, deduplicate and plan; write ``plan``;
2. write ``rejects`` (records that cannot be synced) and ``operations``;
3. resolve the tracker's custom-field keys (a missing field fails the run before
   anything is sent), route creates to adopt/update via the tracker snapshot and
   write ``requests``;
4. check the constraints of the state as it will be, adopted projects included;
5. deliver creates and adoptions (phase 1), then updates (phase 2), then template
   tasks (3) and their links (4), keeping every reply;
6. fold the latest create/patch outcome of every key into the state rows that the
   run touches, check the state constraints and commit one new version;
7. add the run's statistics to those of earlier runs.

A restarted run with the same run folder reuses every finished step and does the
interrupted one again.  Each attempt writes to a folder of its own.  An interrupted
delivery goes on with the requests that have no reply yet (see
:class:`~syncframe.plans.outbox.Outbox`).  What is sent again creates nothing twice,
because delivery looks up each project and task before it creates it; such projects
count as created and get their template tasks.  A run that was stopped before a newer
one committed its state cannot be resumed: it would bring back old values.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe import schemas
from syncframe.operators import changes, delivery, edits, metrics, state, targets, templates
from syncframe.operators.target_table import apply_to_target_table, project_id
from syncframe.plans.common import STANDARD, RunParams, Sources, plan_of
from syncframe.plans.outbox import Outbox
from syncframe.sources.tables import read_optional_table, read_table
from syncframe.sources.versioned import VersionedTable
from syncframe.sources.workspace import completed_attempt, path_exists, read_written, write_attempt


class MissingFieldsError(RuntimeError):
    """The tracker schema lacks a custom field the payloads need; nothing was sent."""


class OutdatedRun(RuntimeError):
    """A newer run has committed its state since this one was stopped; nothing was sent."""


@dataclass
class SyncResult:
    plan: DataFrame
    rejects: DataFrame
    routes: DataFrame
    requests: DataFrame
    replies: DataFrame | None
    state: DataFrame
    stats: DataFrame | None
    state_version: int


# Columns of the project requests a run returns (action is the route).
REQUEST_OUTPUT = ["sync_key", "action", "method", "path", "target_id", "body"]


class SyncJob:
    """A sync run over ``source_root`` keeping its state in ``state_root``.

    ``state_seed`` is the state table read before the first commit (for example
    the table an earlier system left).  The requests go to one of two places:
    ``send``, the caller's function that talks to the tracker, in ``parallelism``
    partitions with up to ``in_flight`` requests each; or ``projects``, a versioned
    table that holds the tracker's projects.  With neither, the run stops after
    writing the requests (a dry run) and leaves the state as it was.  ``jobs``
    replaces the job exports of ``source_root``, for runs over some of the jobs; such a
    run commits only the rows that it changes, any other a complete version.  ``log``
    holds the requests and the replies of earlier runs: with it, the edits that this run
    overwrites in the tracker are written as ``overwritten_edits`` before anything is sent.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_root: str,
        state_root: str,
        run_root: str,
        params: RunParams = STANDARD,
        state_seed: str | None = None,
        send: delivery.SendFn | None = None,
        parallelism: int = 8,
        use_target_snapshot: bool = True,
        in_flight: int = 1,
        projects: VersionedTable | None = None,
        jobs: DataFrame | None = None,
        log: tuple[DataFrame, DataFrame] | None = None,
    ):
        if send is not None and projects is not None:
            raise ValueError("give either send or projects, not both")
        self.spark = spark
        self.source_root = source_root.rstrip("/")
        self.run_root = run_root.rstrip("/")
        self.p = params
        self.send = send
        self.parallelism = parallelism
        self.in_flight = in_flight
        self.use_target_snapshot = use_target_snapshot
        self.projects = projects
        self.jobs = jobs
        self.log = log
        self.state_table = VersionedTable(spark, state_root, schemas.STATE, seed_path=state_seed, key="sync_key")
        self.stats_table = VersionedTable(spark, f"{state_root.rstrip('/')}/run_stats", schemas.RUN_STATS,
                                          key="state_version")

    # -- helpers --------------------------------------------------------------

    def _table(self, name: str, build, partition_by: list[str] | None = None) -> DataFrame:
        """The run's table ``name``: read back if already written, else built and written."""
        path = completed_attempt(self.spark, f"{self.run_root}/{name}")
        if path:
            return read_written(self.spark, path)
        return write_attempt(build(), f"{self.run_root}/{name}", partition_by)

    def _base(self):
        """The run's id and the versions of the state and project tables it starts from, fixed when it first starts."""
        return self._table("base", lambda: self.spark.createDataFrame(
            [(self.state_table.latest_version(), self.projects.latest_version() if self.projects else 0, uuid.uuid4().hex)],
            "state long, projects long, run_id string")).first()

    # -- steps ----------------------------------------------------------------

    def plan(self, prior: DataFrame, projects: DataFrame | None) -> DataFrame:
        """The plan; with a table of the tracker's ``projects``, also the one that each key identifies."""
        def build() -> DataFrame:
            src = Sources.load(self.spark, self.source_root)
            if self.jobs is not None:
                src.jobs = self._table("jobs", lambda: self.jobs)
            return plan_of(src, prior, self.p.company, retry=self.p.retry, projects=projects)

        return self._table("plan", build)

    def field_keys(self) -> dict[str, str]:
        schemas_df = read_optional_table(self.spark, self.source_root, "field_schemas")
        keys = targets.resolve_fields(targets.custom_field_map(schemas_df), self.p.schema_id, targets.PROJECT_FIELDS)
        missing = targets.missing_fields(keys)
        if missing:
            raise MissingFieldsError(f"schema {self.p.schema_id} lacks custom fields: {', '.join(missing)}")
        return keys

    def _snapshot(self) -> DataFrame | None:
        """The tracker's projects as exported to the source folder, if they are there and wanted."""
        if self.use_target_snapshot and path_exists(self.spark, f"{self.source_root}/targets.parquet"):
            return read_table(self.spark, self.source_root, "targets")
        return None

    def _lookup(self, plan: DataFrame, projects: DataFrame | None) -> DataFrame | None:
        """The existing projects of the planned keys; None if the plan names them."""
        if "found_id" in plan.columns:
            return None
        if projects is not None:
            return targets.target_lookup(plan, projects)
        if self.send is None:
            return targets.needs_lookup(plan).select(
                "sync_key", F.lit(None).cast("bigint").alias("found_id"), F.lit(0).cast("bigint").alias("hits")
            )
        return self._lookup_remote(targets.needs_lookup(plan))

    def _lookup_remote(self, keys: DataFrame) -> DataFrame:
        """Ask the tracker for existing projects of ``keys`` (one GET per key)."""
        reqs = self._table("lookup_requests", lambda: keys.select(
            delivery.request_id(delivery.KIND_LOOKUP, F.col("sync_key")).alias("request_id"),
            "sync_key", F.lit(delivery.KIND_LOOKUP).alias("kind"), F.lit(0).alias("phase"), F.lit("GET").alias("method"),
            targets.lookup_path(F.col("sync_key")).alias("path"), F.lit(None).cast("string").alias("body"),
        ))
        return delivery.found_projects(self._outbox("lookups").deliver(reqs))

    def _outbox(self, name: str) -> Outbox:
        return Outbox(self.spark, f"{self.run_root}/{name}", self.send, self.parallelism, self.in_flight)

    def requests(self, mapped: DataFrame, keys: dict[str, str]) -> DataFrame:
        return self._table("requests", lambda: delivery.create_requests(
            targets.payloads(mapped, keys, create=True)
        ).unionByName(delivery.patch_requests(targets.payloads(mapped, keys, create=False))))

    def deliver(self, reqs: DataFrame) -> DataFrame:
        """Send the phases in order, each request that has no reply yet."""
        def phase(n: int, batch: DataFrame) -> DataFrame:
            return self._outbox(f"replies_phase{n}").deliver(batch)

        replies = phase(1, reqs.where(F.col("phase") == delivery.PHASE_CREATE)).unionByName(
            phase(2, reqs.where(F.col("phase") == delivery.PHASE_UPDATE)))
        if not self.p.templates:
            return replies
        tasks = self._table("task_requests", lambda: templates.template_task_requests(
            delivery.decode_responses(replies)))
        made = phase(3, tasks)
        links = self._table("link_requests", lambda: templates.template_link_requests(
            delivery.decode_responses(made), tasks))
        return replies.unionByName(made).unionByName(phase(4, links))

    def apply(self, mapped: DataFrame, routes: DataFrame, before: DataFrame, version: int, by: str) -> DataFrame:
        """Apply the requests to the project table and return their outcomes.

        The requests for template tasks and links are written for whoever keeps the tasks.
        """
        partial = self.jobs is not None
        after, outcomes = apply_to_target_table(before, routes, mapped, self.p.run_ts, changes_only=partial)
        outcomes = self._table("outcomes", lambda: outcomes)
        (self.projects.commit_changes if partial else self.projects.commit)(after, version=version, by=by)
        if self.p.templates:
            tasks = self._table("task_requests", lambda: templates.template_task_requests(outcomes))
            made = tasks.select("*", F.lit(True).alias("ok"), project_id(F.col("request_id")).alias("target_id"))
            self._table("link_requests", lambda: templates.template_link_requests(made))
        return outcomes

    def run(self) -> SyncResult:
        base = self._base()
        version = base.state + 1
        if self.state_table.latest_version() > base.state and self.state_table.committed_by(version) != base.run_id:
            raise OutdatedRun(f"state version {version} belongs to a newer run; start again in a new run folder")
        prior = self.state_table.read(base.state)
        projects = self.projects.read(base.projects) if self.projects else None
        known = self._snapshot() if projects is None else projects
        plan = self.plan(prior, known)
        rejects = self._table("rejects", lambda: changes.quarantine_rows(plan))
        self._table("operations", lambda: changes.split_operations(plan), ["action"])
        keys = self.field_keys()
        lookup = self._lookup(plan, known)
        routes = self._table("routes", lambda: targets.create_or_adopt(plan, lookup))
        mapped = targets.routed_targets(plan, self.p.as_of, lookup)
        reqs = self.requests(mapped, keys)
        if self.log is not None and known is not None:
            sent, replies = self.log
            delivered = edits.last_delivered(sent, delivery.decode_responses(replies))
            self._table("overwritten_edits", lambda: edits.overwritten_edits(routes, mapped, known, delivered, keys))
        if self.send is None and self.projects is None:
            return SyncResult(plan, rejects, routes, reqs, None, prior, None, base.state)

        # The rows that this run changes or adds; the rest of the state stays as it is.
        touched = self._table("touched", lambda: changes.detect_change(plan, prior, self.p.run_ts).unionByName(
            changes.state_init(plan, self.p.run_ts)))
        if not self.state_table.is_committed(version):
            self._check_adoptions(prior, touched, routes)
        replies = None
        if self.projects is None:
            replies = self.deliver(reqs)
            decoded = delivery.decode_responses(replies)
        else:
            decoded = self.apply(mapped, routes, projects, base.projects + 1, base.run_id)
        outcomes = state.latest_outcomes(decoded)
        # The run's version number is fixed: a restart that finds it published does
        # not publish the same fold twice.
        if not self.state_table.is_committed(version):
            folded = state.apply_outcomes(touched, outcomes, self.p.run_ts)
            staged = (self.state_table.stage(state.replace_rows(prior, folded), version) if self.jobs is None
                      else self.state_table.stage_changes(folded, version))
            state.check_constraints(self.state_table.read_staged(staged))
            self.state_table.publish(staged, base.run_id)

        stats = self._table("run_stats", lambda: metrics.run_stats(
            plan, metrics.operation_outcomes(routes, outcomes)))
        row = stats.select(F.lit(version).cast("long").alias("state_version"),
                           F.lit(self.p.run_ts).cast("timestamp_ntz").alias("run_ts"), "*")
        self.stats_table.commit_changes(row, version=version)
        return SyncResult(plan, rejects, routes, reqs, replies, self.state_table.read(version), stats, version)

    @staticmethod
    def _check_adoptions(prior: DataFrame, touched: DataFrame, routes: DataFrame) -> None:
        """Check the state as it will be, before anything is sent: an adopted project may have an owner already."""
        columns = ["sync_key", "target_id", "sync_status"]
        adopted = routes.where(F.col("route") == targets.ROUTE_ADOPT).select("sync_key", "target_id")
        state.check_constraints(state.replace_rows(
            prior.select(*columns), state.state_update(touched.select(*columns), adopted)))


def request_view(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Project requests with their route as ``action`` (create, adopt or update)
    and the routed project id (NULL for creates).

    ``routes`` is joined to requests that do not name their route."""
    sent = requests.where(F.col("kind").isin(delivery.KIND_CREATE, delivery.KIND_PATCH))
    if "route" not in sent.columns:
        sent = sent.join(routes.select("sync_key", "route", "target_id"), "sync_key", "inner")
    return sent.withColumnRenamed("route", "action").select(*REQUEST_OUTPUT)
