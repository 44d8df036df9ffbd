"""Deliveries that are stopped, repeated or resumed, against a made-up tracker that
keeps what it is sent as files."""

import glob
import json
import os
import tempfile
import uuid
from urllib.parse import unquote

import pytest
from syncframe.operators import delivery
from syncframe.plans import queries
from syncframe.plans.common import STANDARD
from syncframe.plans.sync_job import OutdatedRun, SyncJob
from syncframe.plans.user_job import sending
from tests.conftest import rows

REQUESTS = "request_id string, sync_key string, kind string, phase int, method string, path string, body string"


def tracker(folder, stop_at=None):
    """Keeps every write; a search finds whatever has the searched text in any member.

    After ``stop_at`` writes the sending task dies before it sees the reply."""
    def send(method, path, body, request_id):
        where, _, filters = path.partition("?filters=")
        if method == "GET":
            (wanted,) = json.loads(unquote(filters))[0].values()
            held = [json.loads(open(name).read()) for name in glob.glob(f"{folder}/*")]
            found = [e for e in held if e["path"] == where and any(wanted["values"][0] in str(v) for v in e.values())]
            return 200, "application/json", json.dumps({"_type": "Collection", "_embedded": {"elements": found}})
        made = {"id": uuid.uuid4().int >> 66, "path": where, "request": request_id, "method": method, **json.loads(body)}
        with open(f"{folder}/{uuid.uuid4().hex}", "w") as out:
            out.write(json.dumps(made))
        if stop_at and len(os.listdir(folder)) >= stop_at:
            raise SystemExit("stopped")
        return 201, "application/json", json.dumps(made)
    return send


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="syncframe-test-")


def kept(folder):
    return [json.loads(open(name).read()) for name in glob.glob(f"{folder}/*")]


def creates(spark, keys):
    return spark.createDataFrame([(f"create-{k}", k, "create", 1, "POST", "/api/v3/projects",
                                   json.dumps({"identifier": k, "name": "made up"})) for k in keys], REQUESTS)


def test_a_project_named_like_the_key_is_left_alone(spark, folder):
    other = {"id": 7, "path": "/api/v3/projects", "identifier": "manual", "name": "1-A"}
    twins = [{"id": i, "path": "/api/v3/projects", "identifier": "2-A", "name": "x"} for i in (12, 11)]
    for e in [other, *twins]:
        with open(f"{folder}/{uuid.uuid4().hex}", "w") as out:
            out.write(json.dumps({"method": "", "request": "", **e}))
    delivery.deliver_requests(creates(spark, ["1-A", "2-A"]), tracker(folder), 2).collect()
    new = {e["request"]: (e["method"], e["path"]) for e in kept(folder) if e["request"]}
    assert new == {"create-1-A": ("POST", "/api/v3/projects"), "create-2-A": ("PATCH", "/api/v3/projects/11")}

    lookups = spark.createDataFrame([(k, 200, json.dumps({"_embedded": {"elements": found}})) for k, found in [
        ("1-A", [other]), ("2-A", [other, *twins]), ("3-A", [])]] + [("4-A", 500, None), ("5-A", 200, "<html>")],
        "sync_key string, http_status int, body string")
    assert rows(delivery.found_projects(lookups)) == [("2-A", 11, 2)]


def test_an_old_run_cannot_be_resumed_after_a_newer_one(spark, data_dir, folder):
    root = os.path.join(data_dir, "sf0.001")
    os.makedirs(f"{folder}/tracker")

    def run(name, stop_at=None):
        return SyncJob(spark, root, f"{folder}/state", f"{folder}/{name}", STANDARD,
                       state_seed=os.path.join(root, "sync_state.parquet"), send=tracker(f"{folder}/tracker", stop_at)).run()

    with pytest.raises(Exception, match="SystemExit|crashed|exited|stopped"):
        run("old", stop_at=20)
    newer = run("new")
    sent = len(os.listdir(f"{folder}/tracker"))
    with pytest.raises(OutdatedRun):
        run("old")
    assert len(os.listdir(f"{folder}/tracker")) == sent
    assert run("new").state_version == newer.state_version and len(os.listdir(f"{folder}/tracker")) == sent
