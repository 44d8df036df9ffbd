"""Whole jobs: delivery against a made-up tracker, reruns, restarts and streams."""

import hashlib
import json
import os
import shutil
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from syncframe.operators.delivery import deliver_requests
from syncframe.operators.state import ConstraintViolation
from syncframe.plans import queries
from syncframe.plans.common import STANDARD, RunParams
from syncframe.plans.sync_job import MissingFieldsError, SyncJob
from syncframe.sources.workspace import completed_attempt, read_written
from syncframe.streaming.snapshot import incremental_sync, maintain_current_jobs
from tests.conftest import rows


def fake_tracker(fail_paths=()):
    """A made-up tracker for the tests: writes succeed with ids derived from the
    request id, lookups find nothing; paths in ``fail_paths`` raise."""
    def send(method, path, body, request_id):
        if path in fail_paths:
            raise ConnectionError("refused")
        if method == "GET":
            return 200, "application/json", json.dumps({"_type": "Collection", "total": 0, "count": 0,
                                                        "_embedded": {"elements": []}})
        pid = int(path.rsplit("/", 1)[-1]) if method == "PATCH" else (
            10**12 + int(hashlib.sha256(request_id.encode()).hexdigest()[:12], 16))
        return 200, "application/json", json.dumps({"_type": "Project", "id": pid,
                                                    "updatedAt": "2027-01-01T00:00:00Z"})
    return send


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="syncframe-test-")


def test_second_run_sends_nothing(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    seed = os.path.join(root, "sync_state.parquet")
    first = SyncJob(spark, root, f"{scratch}/state", f"{scratch}/r1", STANDARD, state_seed=seed,
                    send=fake_tracker()).run()
    stats = first.stats.first()
    assert stats.processed == stats.created + stats.updated + stats.failed
    assert first.requests.count() > 0 and stats.failed == 0
    second = SyncJob(spark, root, f"{scratch}/state", f"{scratch}/r2", STANDARD, state_seed=seed).run()
    assert second.requests.count() == 0
    # the state never loses a key
    assert first.state.count() >= spark.read.parquet(seed).count()


def test_failures_stay_per_row_and_restart_reuses_work(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    seed = os.path.join(root, "sync_state.parquet")
    dry = SyncJob(spark, root, f"{scratch}/s0", f"{scratch}/dry", STANDARD, state_seed=seed).run()
    victim = dry.requests.where("method = 'PATCH'").first().path
    job = SyncJob(spark, root, f"{scratch}/state", f"{scratch}/run", STANDARD, state_seed=seed,
                  send=fake_tracker(fail_paths=(victim,)))
    result = job.run()
    stats = result.stats.first()
    assert stats.failed >= 1 and stats.created + stats.updated > 0
    failed = result.state.where("sync_status = 'error'").count()
    assert failed >= 1
    # a restart of the same run folder sends nothing new and commits nothing new
    again = SyncJob(spark, root, f"{scratch}/state", f"{scratch}/run", STANDARD, state_seed=seed,
                    send=fake_tracker(fail_paths=(victim,))).run()
    assert again.state_version == result.state_version
    assert sorted(rows(again.replies)) == sorted(rows(result.replies))


def test_missing_field_fails_before_sending(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    job = SyncJob(spark, root, f"{scratch}/state", f"{scratch}/run", STANDARD.__class__(schema_id=8),
                  state_seed=os.path.join(root, "sync_state.parquet"), send=fake_tracker())
    with pytest.raises(MissingFieldsError):
        job.run()
    assert not os.path.exists(f"{scratch}/run/replies_phase1")


def test_retry_plans_failed_keys_again(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    seed = os.path.join(root, "sync_state.parquet")

    def run(name, **options):
        return SyncJob(spark, root, f"{scratch}/state", f"{scratch}/{name}", RunParams(templates=False, **options),
                       state_seed=seed, send=fake_tracker(fail_paths=("/api/v3/projects",) if name == "r1" else ())).run()

    first = run("r1")
    failed = {r.sync_key for r in first.replies.where("transport_error IS NOT NULL").collect()}
    assert failed and first.replies.where("kind IN ('task', 'relation')").count() == 0
    assert run("r2").requests.count() == 0
    third = run("r3", retry=True)
    assert failed <= {r.sync_key for r in third.requests.collect()}
    assert third.stats.first().failed == 0
    assert third.replies.where("kind IN ('task', 'relation')").count() == 0


def _split_jobs(root: str, folder: str, parts: int) -> None:
    table = pq.read_table(os.path.join(root, "jobs.parquet"))
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_stream_snapshot_equals_batch_with_restart(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    exports = f"{scratch}/exports"
    _split_jobs(root, exports, 4)
    batch = sorted(rows(queries.current_jobs(spark, root)))
    # first pass sees only two files, the restart sees all four
    staged = f"{scratch}/staged"
    os.makedirs(staged)
    for name in sorted(os.listdir(exports))[:2]:
        shutil.copy(os.path.join(exports, name), staged)
    maintain_current_jobs(spark, staged, f"{scratch}/snap", f"{scratch}/ckpt", max_files_per_trigger=1)
    for name in sorted(os.listdir(exports))[2:]:
        shutil.copy(os.path.join(exports, name), staged)
    table = maintain_current_jobs(spark, staged, f"{scratch}/snap", f"{scratch}/ckpt", max_files_per_trigger=1)
    assert table.latest_version() == 4
    assert sorted(rows(table.read())) == batch


def remembering_tracker(folder, stop_at=None):
    """A made-up tracker for the tests that keeps every project and task as a file.

    When it holds ``stop_at`` projects, the sending task dies before it sees the reply."""
    def send(method, path, body, request_id):
        import glob
        import uuid
        from urllib.parse import unquote

        def prefix(kind, text):
            return f"{folder}/{kind}-{hashlib.sha256(text.encode()).hexdigest()[:24]}"

        where, _, filters = path.partition("?filters=")
        kind = "task" if where.endswith("/work_packages") else "project"
        if method == "GET":
            (wanted,) = json.loads(unquote(filters))[0].values()
            names = glob.glob(prefix(kind, where + wanted["values"][0]) + "*")
            found = [json.loads(open(name).read()) for name in names]
            return 200, "application/json", json.dumps(
                {"_type": "Collection", "total": len(found), "count": len(found), "_embedded": {"elements": found}})
        if method == "PATCH" or where.endswith("/relations"):
            return 200, "application/json", json.dumps({"_type": "Project", "id": int(path.split("/")[4])})
        made = json.loads(body)
        made = {"id": uuid.uuid4().int >> 66, "path": where, **made}
        with open(prefix(kind, where + made.get("subject", made.get("identifier"))) + uuid.uuid4().hex, "w") as out:
            out.write(json.dumps(made))
        if stop_at and kind == "project" and len(glob.glob(f"{folder}/project-*")) >= stop_at:
            raise SystemExit("stopped")
        return 201, "application/json", json.dumps(made)
    return send


def test_stopped_runs_create_nothing_twice(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    kept = f"{scratch}/tracker"
    os.makedirs(kept)
    # what a stopped write leaves behind: a folder without its schema
    os.makedirs(f"{scratch}/run/plan/attempt-000000000000")

    def run(stop_at=None):
        return SyncJob(spark, root, f"{scratch}/state", f"{scratch}/run", STANDARD,
                       state_seed=os.path.join(root, "sync_state.parquet"),
                       send=remembering_tracker(kept, stop_at)).run()

    for stop_at in (10, 60):
        with pytest.raises(Exception, match="SystemExit|crashed|exited|stopped"):
            run(stop_at)
    result = run()
    # a task that Spark runs again sends its requests again
    for name in ("requests", "task_requests"):
        again = read_written(spark, completed_attempt(spark, f"{scratch}/run/{name}"))
        deliver_requests(again, remembering_tracker(kept), 4).write.format("noop").mode("overwrite").save()

    held = [json.loads(open(os.path.join(kept, name)).read()) for name in os.listdir(kept)]
    projects = [e for e in held if "identifier" in e]
    creates = {r.sync_key for r in result.requests.where("kind = 'create'").collect()}
    assert sorted(e["identifier"] for e in projects) == sorted(creates)
    tasks = Counter(e["path"] for e in held if "subject" in e)
    assert tasks == {f"/api/v3/projects/{e['id']}/work_packages": 4 for e in projects}
    ids = {r.sync_key: r.target_id for r in result.state.collect()}
    assert all(ids[e["identifier"]] == e["id"] for e in projects)
    assert result.stats.first().failed == 0
