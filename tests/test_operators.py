"""Operators on small hand-built tables, including odd rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from syncframe import schemas
from syncframe.functions import text as text_fn
from syncframe.operators import changes, delivery, extract, state, targets
from tests.conftest import rows

TS = dt.datetime(2024, 1, 1)
RUN = "2027-01-01 00:00:00"
SITE = ("n", "s", "l", "p", "t", "pr")
ADMIN = ("a", "ph", "m", "e", "")


def records(spark, recs):
    """Deduplicated-record frame from (key, job_id, fingerprint, status, opened_on) tuples."""
    data = [(k, j, fp, "1", "", o, None, st, "Acconto", "", SITE, ADMIN, 1) for k, j, fp, st, o in recs]
    schema = ("sync_key string, job_id bigint, fingerprint string, job_number string, site_code string, "
              "opened_on date, finished_on date, job_status string, billing_status string, note string, "
              "site struct<name:string,street:string,location:string,postcode:string,town:string,province:string>, "
              "admin struct<name:string,phone:string,mobile:string,emails:string,certified_emails:string>, copies bigint")
    return spark.createDataFrame(data, schema)


def state_rows(spark, data):
    return spark.createDataFrame(data, schemas.STATE)


def test_plan_decision_table(spark):
    d = dt.date(2024, 1, 1)
    recs = records(spark, [
        ("1-A", 1, "h1", "Aperta", d),          # unknown, open -> create
        ("2-A", 2, "h2", "Chiusa", d),          # unknown, closed -> skip_closed
        ("3-A", 3, "h3", "Aperta", None),       # unknown, open without date -> reject
        ("4-A", 4, "h4", "Sospesa", d),         # unknown, suspended -> create
        ("5-A", 5, "h5", "Aperta", d),          # known, same hash -> unchanged
        ("6-A", 6, "new", "Chiusa", d),         # known, changed, closed -> update
        ("7-A", 7, "new", "Aperta", None),      # known, changed, open without date -> reject
        ("8-A", 8, "h8", "Aperta", d),          # known, NULL current hash -> update
        ("9-A", 9, "h9", "Aperta", None),       # known, same hash, no date -> unchanged
        ("123456789-ABCDEFGHIJK", 10, "x", "Aperta", d),  # over 20 characters -> reject
        ("11-A ", 11, "h11", "Aperta", d),      # trailing space: a different key -> create
    ])
    st = state_rows(spark, [
        ("5-A", 1, "h5", "h5", "synced", TS, TS, TS),
        ("6-A", 2, "old", "old", "error", TS, TS, TS),
        ("7-A", 3, "old", "old", "synced", TS, TS, TS),
        ("8-A", None, None, None, "pending", None, TS, TS),
        ("9-A", 4, "h9", "h9", "synced", TS, TS, TS),
        ("11-A", 5, "h11", "h11", "synced", TS, TS, TS),
        ("99-Z", 6, "z", "z", "synced", TS, TS, TS),
    ])
    plan = changes.plan_sync(recs, st)
    got = dict((r.sync_key, r.action) for r in plan.collect())
    assert got == {
        "1-A": "create", "2-A": "skip_closed", "3-A": "reject", "4-A": "create", "5-A": "unchanged",
        "6-A": "update", "7-A": "reject", "8-A": "update", "9-A": "unchanged",
        "123456789-ABCDEFGHIJK": "reject", "11-A ": "create",
    }
    changed = {r.sync_key: r for r in changes.detect_change(plan, st, RUN).collect()}
    assert set(changed) == {"6-A", "8-A"}
    assert changed["6-A"].sync_status == "error" and changed["6-A"].current_hash == "new"
    assert changed["8-A"].sync_status == "pending" and changed["8-A"].updated_at == dt.datetime(2027, 1, 1)
    reasons = {r.sync_key: r.reason for r in changes.quarantine_rows(plan).collect()}
    assert reasons == {"3-A": changes.REASON_NO_OPENING, "7-A": changes.REASON_NO_OPENING,
                       "123456789-ABCDEFGHIJK": changes.REASON_KEY_TOO_LONG}
    union = state.state_upsert(st, changes.detect_change(plan, st, RUN).unionByName(changes.state_init(plan, RUN)))
    assert union.count() == st.count() + 3  # creates: 1-A, 4-A, '11-A '


def test_dedupe_keeps_greatest_fingerprint(spark):
    keyed = records(spark, [("1-A", 1, "a", "Aperta", None), ("1-A", 1, "c", "Chiusa", None),
                            ("1-A", 1, "c", "Chiusa", None), ("1-a", 1, "b", "Aperta", None)])
    got = {r.sync_key: (r.fingerprint, r.job_status, r.copies, r.versions)
           for r in changes.dedupe_keys(keyed).collect()}
    assert got == {"1-A": ("c", "Chiusa", 3, 2), "1-a": ("b", "Aperta", 1, 1)}


def test_upsert_laws(spark):
    old = state_rows(spark, [("k1", 1, "a", "a", "synced", TS, TS, TS), ("k2", 2, "b", "b", "synced", TS, TS, TS)])
    later = dt.datetime(2025, 1, 1)
    inc = state_rows(spark, [("k1", None, "n", None, "pending", None, later, later),
                             ("k3", None, "c", None, "pending", None, later, later)])
    new = {r.sync_key: r for r in state.state_upsert(old, inc).collect()}
    assert new["k1"].target_id is None and new["k1"].created_at == TS and new["k1"].updated_at == later
    assert new["k2"] == old.where("sync_key = 'k2'").first()
    assert new["k3"].created_at == later
    again = state.state_upsert(state.state_upsert(old, inc), inc)
    assert sorted(rows(again)) == sorted(rows(state.state_upsert(old, inc)))
    empty = spark.createDataFrame([], schemas.STATE)
    assert sorted(rows(state.state_upsert(old, empty))) == sorted(rows(old))


def test_state_constraints(spark):
    cand = spark.createDataFrame([
        ("123456789012345678901", 1, "pending"), ("a", 7, "synced"), ("b", 7, "synced"),
        ("c", None, "synced"), ("d", None, "synced"), ("e", 9, None),
    ], "sync_key string, target_id bigint, sync_status string")
    got = sorted(rows(state.state_constraints(cand)))
    assert got == sorted([("123456789012345678901", "key_too_long"), ("a", "duplicate_target_id"),
                          ("b", "duplicate_target_id"), ("e", "null_status")])


def test_constraint_check_reports_one_line_per_rule(spark):
    # 300 rows sharing one target id and a repeated key: the message names each
    # broken rule once with its count and the smallest offending key.
    cand = spark.createDataFrame([(f"k{i:03d}", 5, "synced") for i in range(300)] + [("k000", None, "synced")],
                                 "sync_key string, target_id bigint, sync_status string")
    state.check_constraints(cand.where(F.col("target_id").isNull()))
    with pytest.raises(state.ConstraintViolation) as err:
        state.check_constraints(cand)
    assert str(err.value) == ("state constraints violated: duplicate_key x1 (e.g. k000), "
                              "duplicate_target_id x300 (e.g. k000)")


def test_custom_field_map(spark):
    doc = json.dumps({"_type": "Schema", "customField9": {"name": "Note"}, "customField10": {"name": "Note"},
                      "customField3": {"name": 5}, "customfield4": {"name": "X"}, "customField5": "plain",
                      "customField6": {"name": "Ünïcode "}})
    docs = spark.createDataFrame([(1, TS, "a", doc), (2, TS, "a", '{"customField1": {"na'), (3, TS, "a", None),
                                  (4, TS, "a", "[1, 2]"), (5, TS, "a", "{}")], schemas.FIELD_SCHEMAS)
    got = sorted(rows(targets.custom_field_map(docs)))
    assert got == [(1, "Note", "customField10"), (1, "Ünïcode ", "customField6")]


def test_decode_responses(spark):
    t = dt.datetime(2026, 1, 1)
    data = [
        ("r1", "k1", "create", 201, "application/hal+json",
         '{"_type": "Project", "id": 55, "createdAt": "2024-06-01T08:00:00Z", "updatedAt": "2024-06-01T08:00:00Z"}',
         None, t),
        ("r1", "k1", "create", 201, "application/hal+json",
         '{"_type": "Project", "id": 55, "createdAt": "2024-06-01T08:00:00Z", "updatedAt": "2024-06-01T08:00:00Z"}',
         None, t),
        ("r2", "k2", "lookup", 200, "j", '{"_type": "Collection", "total": 0, "count": 0, "_embedded": {"elements": []}}',
         None, t),
        ("r3", "k3", "lookup", 200, "j",
         '{"_type": "Collection", "total": 1, "count": 1, "_embedded": {"elements": [{"id": 77}]}}', None, t),
        ("r4", "k4", "patch", 422, "j", '{"_type": "Error", "errorIdentifier": "invalid", "message": "taken"}', None, t),
        ("r5", "k5", "patch", 200, "j", '{"_type": "Error", "errorIdentifier": "x", "message": "m"}', None, t),
        ("r6", "k6", "patch", 503, "text/html", "<html>down</html>", None, t),
        ("r7", "k7", "patch", 200, "j", '{"_type": "Project", "id": 1', None, t),
        ("r8", "k8", "create", None, None, None, "timeout", t),
    ]
    dec = {r.request_id: r for r in delivery.decode_responses(spark.createDataFrame(data, schemas.RESPONSES)).collect()}
    assert len(dec) == 8
    assert dec["r1"].ok and dec["r1"].target_id == 55 and dec["r1"].updated_at == dt.datetime(2024, 6, 1, 8)
    assert dec["r2"].ok and dec["r2"].target_id is None
    assert dec["r3"].ok and dec["r3"].target_id == 77
    assert not dec["r4"].ok and dec["r4"].error_identifier == "invalid" and dec["r4"].message == "taken"
    assert not dec["r5"].ok and dec["r5"].message == "m"
    assert not dec["r6"].ok and dec["r6"].message == "HTTP 503" and dec["r6"].error_identifier is None
    assert not dec["r7"].ok and dec["r7"].message == "HTTP 200"
    assert not dec["r8"].ok and dec["r8"].message == "timeout"


def test_email_lists_match_brute_force(spark):
    # Made-up addresses; administrator 1 has far more than the 501 that can reach the cut.
    addrs = [(3, 1, 0, f"user{i:04d}&co@example.org") for i in range(700)]
    addrs += [(3, 1, 1, " z@x"), (3, 1, 1, "<a>@x"), (3, 1, 1, "<a>@x"), (3, 1, 1, None), (3, 2, 0, "b@x"),
              (1, 2, 0, "other@x"), (3, 2, None, "n@x"), (None, 2, 0, "k@x")]
    emails = spark.createDataFrame(addrs, schemas.EMAILS)
    admins = spark.createDataFrame([(1, "a", None, None, None), (2, "b", None, None, None), (3, "c", None, None, None)],
                                   schemas.ADMINS)
    got = {r.admin_id: (r.emails, r.certified_emails) for r in extract.admin_email_lists(admins, emails).collect()}

    def brute(owner, cert):
        xs = sorted(a for k, o, c, a in addrs if k == 3 and o == owner and c == cert and a is not None)
        esc = [x.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;") for x in xs]
        return "; ".join(esc)[:1000]

    assert got[1] == (brute(1, 0), brute(1, 1))
    assert got[2] == ("b@x", "")
    assert got[3] == ("", "")
    trunc = {(r.admin_id, r.list): r for r in extract.email_list_truncation(admins, emails).collect()}
    full = "; ".join(x.replace("&", "&amp;") for x in sorted(a for k, o, c, a in addrs[:700]))
    r = trunc[(1, "ordinary")]
    assert r.full_length == len(full) and r.addresses == 700
    whole = sum(1 for i in range(700) if len("; ".join(full.split("; ")[:i + 1])) <= 1000)
    assert r.lost == 700 - whole
    assert set(trunc) == {(1, "ordinary")}


def test_payload_bodies(spark):
    recs = records(spark, [("101-A7", 101, "f", "Aperta", dt.date(2024, 3, 5))]).withColumn("action", F.lit("create"))
    keys = {n: f"customField{i + 1}" for i, n in enumerate(targets.PROJECT_FIELDS)}
    mapped = targets.planned_targets(recs, "2026-07-01 00:00:00")
    body = json.loads(targets.payloads(mapped, keys, create=True).first().body)
    assert body["identifier"] == "101-A7" and body["public"] is True
    assert body["description"] == "Progetto per commessa 1"
    assert body["status"] == {"href": "/api/v3/project_statuses/on_track", "title": "On track"}
    assert body["customField2"] == "n\ns, p, pr" and body["customField7"] == "a\nph\nm\ne"
    assert body["customField5"] == {"format": "markdown", "raw": "", "html": ""}
    patch = json.loads(targets.payloads(mapped, keys, create=False).first().body)
    assert set(patch) == {"status", "active", *keys.values()}
    missing = dict(keys)
    missing.pop("Administrator")
    assert targets.payloads(mapped, missing, create=True).count() == 0


def test_retry_plans_rows_not_in_step(spark):
    d = dt.date(2024, 1, 1)
    recs = records(spark, [("1-A", 1, "h1", "Aperta", d), ("2-A", 2, "h2", "Aperta", d), ("3-A", 3, "h3", "Aperta", d),
                           ("4-A", 4, "h4", "Aperta", d)])
    st = state_rows(spark, [
        ("1-A", 1, "h1", "h1", "synced", TS, TS, TS),      # in step
        ("2-A", 2, "h2", "h2", "error", TS, TS, TS),       # last attempt failed
        ("3-A", None, "h3", "h3", "pending", TS, TS, TS),  # no project id
        ("4-A", 4, "h4", "old", "pending", TS, TS, TS),    # hashes differ
    ])
    default = {r.sync_key: r.action for r in changes.plan_sync(recs, st).collect()}
    assert set(default.values()) == {"unchanged"}
    retried = {r.sync_key: r.action for r in changes.plan_sync(recs, st, retry=True).collect()}
    assert retried == {"1-A": "unchanged", "2-A": "update", "3-A": "update", "4-A": "update"}


def test_admin_name_fallback_is_opt_in(spark):
    df = spark.createDataFrame([(None, "Ext"), ("Studio  ", "Ext")], "n string, e string")
    off = [r.x for r in df.select(text_fn.admin_name(F.col("n"), F.col("e")).alias("x")).collect()]
    on = [r.x for r in df.select(text_fn.admin_name(F.col("n"), F.col("e"), True).alias("x")).collect()]
    assert off == ["", "Studio"] and on == ["Ext", "Studio"]


def test_email_list_collation(spark):
    # Made-up addresses.
    emails = spark.createDataFrame([(3, 1, 0, "b@x"), (3, 1, 0, "A@x"), (3, 1, 0, "a@x"), (3, 1, 0, "C@x")],
                                   schemas.EMAILS)
    admins = spark.createDataFrame([(1, "a", None, None, None)], schemas.ADMINS)
    binary = extract.admin_email_lists(admins, emails).first().emails
    folded = extract.admin_email_lists(admins, emails, collation="UTF8_LCASE").first().emails
    assert binary == "A@x; C@x; a@x; b@x"
    assert folded == "A@x; a@x; b@x; C@x"


def test_delivery_with_requests_in_flight(spark):
    # Made-up requests and tracker: every third request raises, the rest echo their id.
    reqs = spark.createDataFrame(
        [(f"r{i}", f"k{i % 7}", "patch", 2, "PATCH", f"/api/v3/projects/{i}", "{}") for i in range(60)],
        schemas.REQUESTS)

    def send(method, path, body, request_id):
        n = int(request_id[1:])
        if n % 3 == 0:
            raise ConnectionError("reset")
        return 200, "application/json", json.dumps({"_type": "Project", "id": n})

    replies = delivery.deliver_requests(reqs, send, parallelism=3, in_flight=4).collect()
    assert sorted(r.request_id for r in replies) == sorted(f"r{i}" for i in range(60))
    failed = {r.request_id for r in replies if r.transport_error}
    assert failed == {f"r{i}" for i in range(0, 60, 3)}
    assert all(json.loads(r.body)["id"] == int(r.request_id[1:]) for r in replies if not r.transport_error)
