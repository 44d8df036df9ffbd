"""User jobs against plain-Python versions over the whole user tables."""

import datetime as dt
import hashlib
import json
import os

import pyarrow.parquet as pq
import pytest

from syncframe.operators.delivery import decode_responses
from syncframe.operators.users import PHONE_FIELD, lock_leavers
from syncframe.plans import queries
from syncframe.plans.expected_sql import PLAN_CTES
from syncframe.schemas import USER_STATE_COLUMNS
from syncframe.sources.tables import read_table
from tests.compare import duck_rows, spark_rows


def _table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def _fingerprint(u):
    doc = {"active": u["is_active"], "email": u["email"], "firstname": u["first_name"],
           "lastname": u["last_name"], "phone": u["phone"]}
    return hashlib.sha256(json.dumps(doc, sort_keys=True).encode("utf-8")).hexdigest()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_user_fingerprint_and_plan(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    users = _table(root, "users")
    state = {s["sync_key"]: s for s in _table(root, "user_state")}
    got = {r.user_id: r.fingerprint for r in queries.user_fingerprint(spark, root).collect()}
    assert got == {u["user_id"]: _fingerprint(u) for u in users}
    plan = {r.user_id: (r.action, r.target_id, r.sync_status) for r in queries.plan_user_sync(spark, root).collect()}
    want = {}
    for u in users:
        s = state.get(u["user_id"])
        if s is None:
            want[u["user_id"]] = ("create", None, None)
        else:
            action = "unchanged" if s["current_hash"] == _fingerprint(u) else "update"
            want[u["user_id"]] = (action, s["target_id"], s["sync_status"])
    assert plan == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_user_state_update_and_insert(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    users = {u["user_id"]: u for u in _table(root, "users")}
    state = _table(root, "user_state")
    got = {r.sync_key: r.asDict() for r in queries.state_update(spark, root).collect()}
    assert len(got) == len(state)
    for s in state:
        row = got[s["sync_key"]]
        u = users.get(s["sync_key"])
        if u is None:
            assert row == s
        else:
            assert row["current_hash"] == _fingerprint(u)
            assert str(row["updated_at"]) == "2027-01-01 00:00:00"
            assert {k: v for k, v in row.items() if k not in ("current_hash", "updated_at")} == {
                k: v for k, v in s.items() if k not in ("current_hash", "updated_at")}
    report = {r.sync_key: r.outcome for r in queries.state_insert(spark, root).collect()}
    keys = {s["sync_key"] for s in state}
    assert report == {k: ("conflict" if k in keys else "inserted") for k in users}


def test_user_payload(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    fields = {r.field_name: r.field_key for r in queries.custom_field_map(spark, root).where("schema_id = 7").collect()}
    # A made-up password for the test.
    got = {r.user_id: json.loads(r.body) for r in queries.user_payload(spark, root, "not-a-real-secret").collect()}
    for u in _table(root, "users"):
        want = {"login": u["email"], "password": "not-a-real-secret", "firstName": u["first_name"],
                "lastName": u["last_name"], "email": u["email"], "admin": False, "status": "active"}
        if u["phone"] not in (None, "") and PHONE_FIELD in fields:
            want[fields[PHONE_FIELD]] = u["phone"]
        assert got[u["user_id"]] == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_user_requests_and_sync(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    # A made-up password for the test.
    secret = "not-a-real-secret"
    bodies = {r.user_id: json.loads(r.body) for r in queries.user_payload(spark, root, secret).collect()}
    plan = {r.user_id: r for r in queries.plan_user_sync(spark, root).where("action <> 'unchanged'").collect()}
    requests = queries.user_requests(spark, root, secret).collect()
    assert len({r.request_id for r in requests}) == len(requests) == len(plan)
    for r in requests:
        tid, body = plan[r.sync_key].target_id, bodies[r.sync_key]
        if tid is None:
            assert (r.phase, r.method, r.path, json.loads(r.body)) == (1, "POST", "/api/v3/users", body)
        else:
            del body["password"]
            assert (r.phase, r.method, r.path, json.loads(r.body)) == (2, "PATCH", f"/api/v3/users/{tid}", body)

    latest = {}
    for r in decode_responses(read_table(spark, root, "user_responses")).where("kind IN ('create', 'patch')").collect():
        if r.sync_key not in latest or (r.received_at, r.request_id) > (latest[r.sync_key].received_at,
                                                                        latest[r.sync_key].request_id):
            latest[r.sync_key] = r
    now = dt.datetime(2027, 1, 1)
    want = {s["sync_key"]: s for s in _table(root, "user_state")}
    for u in _table(root, "users"):
        key, reply = u["user_id"], latest.get(u["user_id"])
        if key not in plan:
            continue
        row = want.setdefault(key, {**dict.fromkeys(USER_STATE_COLUMNS), "sync_key": key, "sync_attempts": 0,
                                    "created_at": now})
        row |= {"email": u["email"], "current_hash": _fingerprint(u)}
        if reply and reply.ok:
            row |= {"target_id": reply.target_id, "updated_at": reply.updated_at, "last_sync_hash": _fingerprint(u),
                    "sync_status": "synced", "sync_attempts": 0, "last_error": None, "last_sync_at": now}
        else:
            row |= {"sync_status": "error", "sync_attempts": (row["sync_attempts"] or 0) + 1, "updated_at": now,
                    "last_error": ((reply and reply.message) or "no response")[:500]}
    assert {r.sync_key: r.asDict() for r in queries.user_sync(spark, root, secret).collect()} == want


def test_nest_record_matches_sql_records(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = spark_rows(queries.nest_record(spark, root).selectExpr(
        "job_id", "job_number", "site_code", "opened_on", "finished_on", "job_status", "billing_status", "note",
        "site.*", "admin.name", "admin.phone", "admin.mobile", "admin.emails", "admin.certified_emails"))
    want = duck_rows(root, PLAN_CTES + """
        SELECT CAST(job_id AS VARCHAR), job_number, site_code, opened_on, finished_on, job_status, billing_status,
          note, site_name, street, location, postcode, town, province, admin_name, office_phone, mobile, emails, ''
        FROM rec""")
    assert got == want
