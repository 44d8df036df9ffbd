"""Ready-to-run jobs: each takes a session and the folder holding the input
tables, runs one step of the sync over the whole tables with the standard run
parameters (:data:`~syncframe.plans.common.STANDARD`) and returns its result.

Steps whose output later steps rely on (the current snapshot, the plan, the
rejects, the request tables, the new state, run statistics) also write it as a
table in the working folder and return that table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe import schemas
from syncframe.operators import audit, changes, delivery, extract, history, skew, state, targets, users
from syncframe.plans.common import STANDARD, RunParams, Sources, deduped_of, extract_of, keyed_records_of, load_state, plan_of
from syncframe.sources.tables import read_table
from syncframe.sources.workspace import new_run_dir, work_root, write_table


def _written(spark: SparkSession, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    return write_table(df, f"{new_run_dir(spark, name)}/{name}", partition_by)


# ---------------------------------------------------------------- extract

def current_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Newest export of every job, written as the current snapshot table."""
    snap = extract.current_jobs(read_table(spark, root, "jobs"))
    return _written(spark, "current_jobs", snap)


def filter_scope(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """Current jobs in sync scope (real year, state up to 5, the run's company)."""
    cur = extract.current_jobs(read_table(spark, root, "jobs"), ["doc_state", "job_year", "company_id"])
    return extract.filter_scope(cur, p.company).select("job_id", "doc_state", "job_year", "company_id")


def extract_projects(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """The flat source extract: one row per scoped job and linked site."""
    return extract_of(Sources.load(spark, root), p.company)


def nest_record(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """Every extract row as a typed nested record."""
    return extract.nest_record(extract_of(Sources.load(spark, root), p.company, with_description=False))


def agg_emails(spark: SparkSession, root: str) -> DataFrame:
    """Ordinary e-mail list of every administrator."""
    return extract.admin_email_lists(read_table(spark, root, "admins"), read_table(spark, root, "emails")).select(
        "admin_id", "emails"
    )


def agg_certified_emails(spark: SparkSession, root: str) -> DataFrame:
    """Certified e-mail list of every administrator."""
    return extract.admin_email_lists(read_table(spark, root, "admins"), read_table(spark, root, "emails")).select(
        "admin_id", "certified_emails"
    )


def agg_invoice_total(spark: SparkSession, root: str) -> DataFrame:
    """Invoice total and billing status of every current job."""
    cur = extract.current_jobs(read_table(spark, root, "jobs"), ["invoiced"])
    return extract.job_billing(cur, read_table(spark, root, "invoices")).drop("invoiced")


def email_list_truncation(spark: SparkSession, root: str) -> DataFrame:
    """Administrators whose e-mail lists lose addresses at the 1000-character cut."""
    return extract.email_list_truncation(read_table(spark, root, "admins"), read_table(spark, root, "emails"))


def reference_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Counts of dangling references between the source tables."""
    s = Sources.load(spark, root)
    return extract.reference_integrity(s.jobs, s.job_sites, s.sites, s.admins, s.emails, s.invoices)


# ---------------------------------------------------------------- change detection

def record_fingerprint(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """Distinct (sync key, fingerprint) of the extracted records."""
    return changes.record_fingerprints(keyed_records_of(Sources.load(spark, root), p.company))


def dedupe_keys(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """One record per sync key, with copy and version counts."""
    d = deduped_of(Sources.load(spark, root), p.company)
    return d.select("sync_key", "job_id", "fingerprint", "job_status", "copies", "versions")


def _plan(spark: SparkSession, root: str, p: RunParams) -> DataFrame:
    return plan_of(Sources.load(spark, root), load_state(spark, root), p.company)


def _plan_table(spark: SparkSession, root: str, p: RunParams, st: DataFrame | None = None) -> DataFrame:
    """The plan written as a table, for jobs that use it in several steps."""
    st = load_state(spark, root) if st is None else st
    return _written(spark, "plan", plan_of(Sources.load(spark, root), st, p.company))


def matched_plan(spark: SparkSession, root: str, p: RunParams = STANDARD, st: DataFrame | None = None) -> DataFrame:
    """The plan with the tracker project that each key identifies, written as a table."""
    st = load_state(spark, root) if st is None else st
    return _written(spark, "plan", plan_of(Sources.load(spark, root), st, p.company,
                                           projects=read_table(spark, root, "targets")))


def plan_sync(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """The sync plan: each key classified create / update / unchanged / skip_closed / reject.

    The full plan (with each key's record) is written as a table for later steps.
    """
    return _plan_table(spark, root, p).select(*changes.PLAN_COLUMNS)


def status_summary(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """Planned keys counted by job status, billing status and action."""
    return changes.status_summary(_plan(spark, root, p))


def new_open_records(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """Unseen keys of jobs that are not closed: candidates for new projects."""
    return changes.new_open_records(deduped_of(Sources.load(spark, root), p.company), load_state(spark, root))


def detect_change(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """State rows of changed known keys, with the new hash."""
    st = load_state(spark, root)
    return changes.detect_change(plan_of(Sources.load(spark, root), st, p.company), st, p.run_ts)


def state_init(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """First state rows of keys that get a new project."""
    return changes.state_init(_plan(spark, root, p), p.run_ts)


def _merged_state(spark: SparkSession, root: str, p: RunParams, st: DataFrame) -> DataFrame:
    plan = _plan_table(spark, root, p, st)
    return state.merge_changes(st, changes.detect_change(plan, st, p.run_ts), changes.state_init(plan, p.run_ts))


def state_union(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """Working state before delivery: loaded rows, changed ones updated, plus new keys."""
    return _merged_state(spark, root, p, load_state(spark, root))


def quarantine_rows(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """Rejected records with their reason, written as the rejects table."""
    return _written(spark, "rejects", changes.quarantine_rows(_plan(spark, root, p)))


def split_operations(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """Creates (phase 1) and updates (phase 2), written partitioned by action."""
    return _written(spark, "operations", changes.split_operations(_plan(spark, root, p)), ["action"])


def filter_active_since(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """Records of jobs not closed and opened on or after the run's ``min_date``."""
    return changes.filter_active_since(deduped_of(Sources.load(spark, root), p.company), p.min_date)


def needs_sync(spark: SparkSession, root: str) -> DataFrame:
    """State rows not known to be in step with the tracker."""
    return state.needs_sync(load_state(spark, root))


def state_lookup(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """State rows of the keys present in the current extract."""
    return state.state_lookup(load_state(spark, root), deduped_of(Sources.load(spark, root), p.company))


def orphan_state(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """State rows whose key no longer comes out of the extract, with the reason."""
    src = Sources.load(spark, root)
    scoped = extract.filter_scope(extract.current_jobs(src.jobs, ["doc_state", "job_year", "company_id"]), p.company)
    return audit.orphan_state(load_state(spark, root), deduped_of(src, p.company), scoped)


def state_history(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a key's state row over the committed versions, with the reason it was sent."""
    return audit.state_history(read_table(spark, root, "state_versions"))


def rekeyed_jobs(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """Jobs whose sync key changed, pairing the orphaned key with the new one."""
    src = Sources.load(spark, root)
    st = load_state(spark, root)
    deduped = deduped_of(src, p.company)
    scoped = extract.filter_scope(extract.current_jobs(src.jobs, ["doc_state", "job_year", "company_id"]), p.company)
    old, new = audit.rekey_sides(audit.orphan_state(st, deduped, scoped), deduped, st)
    # Written once, so the pair count and the join read key-level tables
    # instead of running the extract twice.
    run = new_run_dir(spark, "rekeyed_jobs")
    old, new = write_table(old, f"{run}/old"), write_table(new, f"{run}/new")
    return audit.rekeyed_jobs(old, new, skew.hot_products(new, "job_text", old, "old_job_text"))


def job_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every job with the dates on which it was the newest export."""
    return history.job_versions(read_table(spark, root, "jobs"))


def replay_sync(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """Every request that one sync run per export date would have sent, from an empty state on."""
    src = Sources.load(spark, root)
    # What never reaches a record makes no version.
    columns = [c for c in extract.JOB_COLUMNS if c != "description"]
    records = keyed_records_of(src, p.company, history.job_versions(src.jobs, columns))
    return history.replay_sync(changes.dedupe_keys(records, (history.VALID_FROM,)))


# ---------------------------------------------------------------- tracker mapping

def map_to_target(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """The tracker project each deduplicated record should become."""
    return targets.map_to_target(deduped_of(Sources.load(spark, root), p.company), p.as_of)


def custom_field_map(spark: SparkSession, root: str) -> DataFrame:
    """Custom-field key of each named field, per tracker schema document."""
    return targets.custom_field_map(read_table(spark, root, "field_schemas"))


def _field_keys(spark: SparkSession, root: str, schema_id: int, names: list[str]) -> dict[str, str]:
    return targets.resolve_fields(custom_field_map(spark, root), schema_id, names)


def _bodies(spark: SparkSession, root: str, p: RunParams, create: bool, mapped: DataFrame | None = None) -> DataFrame:
    keys = _field_keys(spark, root, p.schema_id, targets.PROJECT_FIELDS)
    mapped = targets.planned_targets(_plan(spark, root, p), p.as_of) if mapped is None else mapped
    return targets.payloads(mapped, keys, create)


def create_payload(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """Create body of every planned create or update."""
    return _bodies(spark, root, p, create=True)


def update_payload(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """Patch body of every planned create or update."""
    return _bodies(spark, root, p, create=False)


def valid_operations(spark: SparkSession, root: str, p: RunParams = RunParams(schema_id=4)) -> DataFrame:
    """Planned operations checked for the custom fields their payload needs."""
    keys = _field_keys(spark, root, p.schema_id, targets.PROJECT_FIELDS)
    return targets.valid_operations(_plan(spark, root, p), keys)


def target_lookup(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """Existing tracker project (by identifier) of every key that needs an id."""
    return targets.target_lookup(_plan(spark, root, p), read_table(spark, root, "targets"))


def create_or_adopt(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """Route of every planned create or update: create, adopt or update."""
    return targets.create_or_adopt(matched_plan(spark, root, p))


def lookup_requests(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """Tracker lookup paths of the planned creates."""
    return targets.lookup_requests(_plan(spark, root, p))


def target_drift(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """Fields where tracker projects differ from what the source maps to."""
    mapped = targets.map_to_target(deduped_of(Sources.load(spark, root), p.company), p.as_of)
    return targets.target_drift(mapped, load_state(spark, root), read_table(spark, root, "targets"))


def target_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """State and tracker snapshot reconciled by project id."""
    return targets.target_reconcile(load_state(spark, root), read_table(spark, root, "targets"))


def settle_orphans(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """Patches that hand projects of vanished keys to new keys of the same job, or archive them.

    :func:`syncframe.plans.orphan_job.settle_orphans` sends them.
    """
    from syncframe.plans.orphan_job import settlement

    _, requests = settlement(spark, root, load_state(spark, root), new_run_dir(spark, "orphans"), p)
    return requests.select("target_id", "old_key", "action", "new_key", "path", "body")


# ---------------------------------------------------------------- requests

_REQUEST_COLUMNS = ["request_id", "sync_key", "phase", "method", "path", "body"]


def target_create(spark: SparkSession, root: str, p: RunParams = STANDARD, plan: DataFrame | None = None) -> DataFrame:
    """Create requests of keys routed ``create``, written before any sending.

    ``plan``: what :func:`matched_plan` returned, if it is there already.
    """
    plan = matched_plan(spark, root, p) if plan is None else plan
    reqs = delivery.create_requests(_bodies(spark, root, p, True, targets.routed_targets(plan, p.as_of)))
    return _written(spark, "create_requests", reqs).select(*_REQUEST_COLUMNS)


def target_patch(spark: SparkSession, root: str, p: RunParams = STANDARD, plan: DataFrame | None = None) -> DataFrame:
    """Patch requests of keys routed ``adopt`` or ``update``, written before any sending.

    ``plan`` as in :func:`target_create`.
    """
    plan = matched_plan(spark, root, p) if plan is None else plan
    reqs = delivery.patch_requests(_bodies(spark, root, p, False, targets.routed_targets(plan, p.as_of)))
    return _written(spark, "patch_requests", reqs).select(*_REQUEST_COLUMNS)


# ---------------------------------------------------------------- replies and outcomes

def decode_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every logged tracker reply decoded into an outcome."""
    return delivery.decode_responses(read_table(spark, root, "responses"))


def _outcomes(spark: SparkSession, root: str) -> DataFrame:
    return state.latest_outcomes(decode_responses(spark, root))


def delivery_backlog(spark: SparkSession, root: str) -> DataFrame:
    """State rows not in step with the tracker, with their delivery history."""
    return state.delivery_backlog(load_state(spark, root), decode_responses(spark, root))


def mark_success(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """State rows whose latest reply succeeded, marked synced."""
    return state.mark_success(load_state(spark, root), _outcomes(spark, root), p.run_ts)


def mark_failed(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """State rows whose latest reply failed, marked error."""
    return state.mark_failed(load_state(spark, root), _outcomes(spark, root), p.run_ts)


def undelivered_requests(spark: SparkSession, root: str) -> DataFrame:
    """Logged requests that never succeeded, with their attempts and newest failure."""
    return delivery.undelivered_requests(read_table(spark, root, "requests"), decode_responses(spark, root))


def append_run_stats(spark: SparkSession, stats: DataFrame, p: RunParams) -> DataFrame:
    """Append one statistics row (tagged with a fresh run id) and return it read back."""
    run_id = new_run_dir(spark, "run").rsplit("/", 1)[-1]
    path = f"{work_root(spark)}/syncframe/run_stats"
    tagged = stats.select(F.lit(run_id).alias("run_id"), F.lit(p.run_ts).cast("timestamp_ntz").alias("run_ts"), "*")
    tagged.write.mode("append").parquet(path)
    back = spark.read.schema(tagged.schema).parquet(path).where(F.col("run_id") == run_id)
    return back.select(*stats.columns)


# ---------------------------------------------------------------- users

def user_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every source user."""
    return users.user_fingerprints(read_table(spark, root, "users"))


def plan_user_sync(spark: SparkSession, root: str) -> DataFrame:
    """Create / update / unchanged for every source user."""
    return users.plan_user_sync(read_table(spark, root, "users"), read_table(spark, root, "user_state"))


def state_insert(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """First user state rows inserted; existing keys reported as conflicts."""
    _, report = users.user_state_insert(read_table(spark, root, "users"), read_table(spark, root, "user_state"),
                                        p.run_ts)
    return report


def state_update(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """User state with fresh fingerprints of known users."""
    return users.user_state_update(read_table(spark, root, "users"), read_table(spark, root, "user_state"), p.run_ts)


def retry_exhausted(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """Users whose sync failed too often to be retried automatically."""
    return state.retry_exhausted(read_table(spark, root, "user_state"), p.max_attempts)


def user_payload(spark: SparkSession, root: str, password: str, schema_id: int = 7) -> DataFrame:
    """Tracker creation body of every user; ``password`` is the caller's value."""
    keys = _field_keys(spark, root, schema_id, [users.PHONE_FIELD])
    return users.user_payload(read_table(spark, root, "users"), password, keys.get(users.PHONE_FIELD))


def user_requests(spark: SparkSession, root: str, password: str, schema_id: int = 7) -> DataFrame:
    """Create and patch requests of users to create or update, written before any sending."""
    keys = _field_keys(spark, root, schema_id, [users.PHONE_FIELD])
    return _written(spark, "user_requests", users.user_requests(
        read_table(spark, root, "users"), read_table(spark, root, "user_state"), password, keys.get(users.PHONE_FIELD)
    )).select(*_REQUEST_COLUMNS)


def user_sync(spark: SparkSession, root: str, password: str, schema_id: int = 7, p: RunParams = STANDARD) -> DataFrame:
    """User state with the logged replies to the run's requests folded in, committed as a new version."""
    from syncframe.plans.user_job import run_user_sync

    run = new_run_dir(spark, "users")
    return run_user_sync(spark, root, f"{run}/state", f"{run}/run", password,
                         lambda requests: read_table(spark, root, "user_responses"), schema_id, p)


def lock_leavers(spark: SparkSession, root: str) -> DataFrame:
    """Requests that lock the accounts of users who are inactive or gone, written before any sending.

    :func:`syncframe.plans.user_job.lock_leavers` sends them.
    """
    requests = users.lock_leavers(read_table(spark, root, "users"), read_table(spark, root, "user_state"))
    return _written(spark, "lock_requests", requests).select("target_id", "sync_key", "reason", "path", "body")


# ---------------------------------------------------------------- candidate state checks

def state_constraints(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """Constraint violations of the candidate state, before sending or committing."""
    st = load_state(spark, root)
    plan = matched_plan(spark, root, p, st)
    adopted = targets.create_or_adopt(plan).where(F.col("route") == targets.ROUTE_ADOPT)
    new = changes.new_open_records(plan, st).join(
        adopted.select("sync_key", F.col("target_id").alias("_adopt")), "sync_key", "left")
    candidate = st.select("sync_key", "target_id", "sync_status").unionByName(
        state.candidate_first_rows(new, F.col("_adopt"))
    )
    return state.state_constraints(candidate).where(F.col("rule").isin("key_too_long", "duplicate_target_id", "null_status"))


# ---------------------------------------------------------------- whole run


# ---------------------------------------------------------------- streaming

def current_jobs_stream(spark: SparkSession, root: str) -> DataFrame:
    """The current job snapshot maintained by a stream over the job exports.

    Processes every export that has arrived (``availableNow``) with a checkpoint
    in a fresh working folder and returns the resulting snapshot.
    """
    from syncframe.streaming.snapshot import maintain_current_jobs

    work = new_run_dir(spark, "jobs_stream")
    table = maintain_current_jobs(spark, f"{root.rstrip('/')}/jobs.parquet", f"{work}/snapshot", f"{work}/checkpoint")
    return table.read()


def incremental_sync(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """Project requests produced by the incremental sync over the job export stream."""
    from syncframe.streaming.snapshot import incremental_sync as run

    work = new_run_dir(spark, "incremental")
    return run(spark, f"{root.rstrip('/')}/jobs.parquet", root, work, p,
               state_seed=f"{root.rstrip('/')}/sync_state.parquet")


# ---------------------------------------------------------------- configurable extract

def source_query_scan(spark: SparkSession, root: str, sql_text: str | None = None) -> DataFrame:
    """Run a SQL text over the six source tables; by default the standard extract."""
    from syncframe.sources.sql_scan import default_extract_sql, run_source_query

    return run_source_query(spark, root, sql_text or default_extract_sql())
