"""Plan shape: everything stays in the JVM, no cartesian products, filters and
column pruning reach the scans, and results do not depend on input layout."""

import datetime as dt
import os

from syncframe import schemas
from syncframe.operators import changes, delivery, targets
from syncframe.plans import queries
from syncframe.plans.common import STANDARD, Sources, deduped_of, keyed_records_of, plan_of
from syncframe.sources.tables import read_table
from tests.conftest import rows


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plan_runs_in_the_jvm(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    for name in ["extract_projects", "record_fingerprint", "create_payload", "decode_responses", "target_drift",
                 "user_fingerprint", "custom_field_map", "lookup_requests"]:
        text = plan_text(getattr(queries, name)(spark, root))
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert python_node not in text, (name, python_node)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name


def test_filters_and_pruning_reach_the_scans(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    plan = plan_of(Sources.load(spark, root), read_table(spark, root, "sync_state"), STANDARD.company)
    text = plan_text(plan)
    assert "EqualTo(owner_kind,3)" in text
    job_scans = [line for line in text.splitlines() if "jobs.parquet" in line]
    assert job_scans and all("description" not in line for line in job_scans)
    state_scans = [line for line in text.splitlines() if "sync_state.parquet" in line]
    assert state_scans and all("last_sync_at" not in line for line in state_scans)


def test_plan_does_not_depend_on_input_layout(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    shuffled = tmp_path / "shuffled"
    for name in ["jobs", "job_sites", "sites", "admins", "emails", "invoices", "sync_state"]:
        df = read_table(spark, root, name)
        df.repartition(7).sortWithinPartitions(df.columns[-1]).write.parquet(str(shuffled / f"{name}.parquet"))
    a = sorted(rows(queries._plan(spark, root, STANDARD).select(
        "sync_key", "action", "fingerprint", "target_id")), key=repr)
    b = sorted(rows(queries._plan(spark, str(shuffled), STANDARD).select(
        "sync_key", "action", "fingerprint", "target_id")), key=repr)
    assert a == b


def shuffles(df) -> int:
    return plan_text(df).count("Exchange ")


def test_counted_records_are_shuffled_once(spark):
    site, admin = "named_struct('name', 's')", "named_struct('name', 'a')"
    one = spark.sql(f"""
        SELECT sync_key, 1L AS job_id, fingerprint, 'n' AS job_number, 'A' AS site_code, DATE'2026-01-01' AS opened_on,
               DATE'2026-01-01' AS finished_on, 'Aperta' AS job_status, 'b' AS billing_status, '' AS note,
               {site} AS site, {admin} AS admin, link_copies
        FROM VALUES ('1-A', 'x', 3L), ('1-A', 'y', 1L), ('1-A', 'x', 2L), ('1-B', 'z', 1L) AS t(sync_key, fingerprint, link_copies)""")
    kept = changes.dedupe_keys(one)
    assert shuffles(kept) == 1
    found = {(r.sync_key, r.fingerprint, r.copies, r.versions) for r in kept.collect()}
    assert found == {("1-A", "y", 6, 2), ("1-B", "z", 1, 1)}
    few = changes.dedupe_keys(one, fields=changes.DECIDING_FIELDS)
    assert {(r.sync_key, r.fingerprint, r.copies, r.versions) for r in few.collect()} == found


def test_requests_of_a_matched_plan_need_no_shuffle(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = queries.matched_plan(spark, root)
    routes = targets.create_or_adopt(plan)
    looked_up = targets.create_or_adopt(plan.drop("found_id", "hits"), targets.target_lookup(
        plan.drop("found_id", "hits"), read_table(spark, root, "targets")))
    assert sorted(routes.collect()) == sorted(looked_up.collect())
    keys = {name: f"customField{i}" for i, name in enumerate(targets.PROJECT_FIELDS)}
    mapped = targets.routed_targets(plan, STANDARD.as_of)
    requests = delivery.create_requests(targets.payloads(mapped, keys, create=True)).unionByName(
        delivery.patch_requests(targets.payloads(mapped, keys, create=False)))
    assert shuffles(requests) == 0
    assert requests.count() == routes.count() > 0


def test_planned_records_meet_their_site_last(spark, data_dir):
    # above the join with the sites, rows are whole records: too large to be shuffled or sorted again
    root = os.path.join(data_dir, "sf0.001")
    plan = plan_of(Sources.load(spark, root), read_table(spark, root, "sync_state"), STANDARD.company,
                   projects=read_table(spark, root, "targets"))
    moving = [line for line in plan._jdf.queryExecution().optimizedPlan().toString().splitlines()
              if any(node in line for node in ("Join ", "Aggregate ", "Repartition", "Window "))]
    assert "match_code" in moving[0]


def test_one_record_of_a_key_with_several_sites(spark):
    def table(name: str, *made):
        fields = schemas.ALL_TABLES[name]
        return spark.createDataFrame([tuple(row.get(f) for f in fields.fieldNames()) for row in made], fields)

    at = dt.datetime(2026, 1, 1)
    job = {"prefix": "P", "serial_no": 1, "opened_at": at, "doc_state": 1, "invoiced": 0, "job_year": 2026, "company_id": 1,
           "exported_at": at}
    codes = [(1, None), (1, None), (1, ""), (1, "A"), (1, "A"), (1, "A "), (2, None), (3, "B"), (3, "none"), (5, "")]
    src = Sources(
        table("jobs", *[{**job, "job_id": i, "note": f"note {i}"} for i in range(1, 6)]),
        table("job_sites", *[{"job_id": i, "site_code": c} for i, c in codes]),
        table("sites", *[{"site_code": c, "site_name": f"site {n}", "admin_id": n % 2} for n, c in enumerate(
            ["A", "A  ", "B", " ", "A   "])], {"site_code": "A    ", "site_name": "site 0", "admin_id": 0}),
        table("admins", *[{"admin_id": i, "admin_name": name} for i, name in [(0, "x"), (0, "y"), (0, "y"), (1, "z")]]),
        table("emails", {"owner_kind": 3, "owner_id": 1, "certified": 0, "address": "a@example.org"}),
        table("invoices", {"invoice_id": 1, "job_id": 1, "taxable_amount": None}),
    )
    one_by_one = changes.dedupe_keys(keyed_records_of(src, STANDARD.company))
    found = deduped_of(src, STANDARD.company)
    assert found.columns == one_by_one.columns
    assert sorted(rows(found), key=repr) == sorted(rows(one_by_one), key=repr)
    counts = {r.sync_key: (r.copies, r.versions) for r in found.collect()}
    assert counts["1-"] == (3, 2) and counts["1-A"] == (20, 5) and counts["4-"] == (1, 1) and len(counts) == 8
