"""Versions of jobs over time, and the backfill compared with a plain loop over days."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from syncframe.operators import history
from syncframe.plans import queries
from syncframe.plans.expected_sql import PLAN_CTES
from tests.conftest import rows


def _daily_runs(root: str) -> set[tuple]:
    """One run after the other: plan the exports known on a day, then keep what was sent as the state."""
    con = duckdb.connect()
    for name in ["job_sites", "sites", "admins", "emails", "invoices"]:
        con.execute(f"CREATE VIEW {name} AS FROM read_parquet('{root}/{name}.parquet')")
    con.execute(f"CREATE TABLE exports AS FROM read_parquet('{root}/jobs.parquet')")
    con.execute("CREATE TABLE sync_state (sync_key VARCHAR, target_id BIGINT, current_hash VARCHAR, sync_status VARCHAR)")
    sent = set()
    for (day,) in con.execute("SELECT DISTINCT CAST(exported_at AS DATE) AS d FROM exports ORDER BY d").fetchall():
        # Only jobs exported on that day can differ from the run before.
        con.execute(f"""CREATE OR REPLACE VIEW jobs AS SELECT * FROM exports WHERE exported_at < DATE '{day}' + 1
            AND job_id IN (SELECT job_id FROM exports WHERE CAST(exported_at AS DATE) = DATE '{day}')""")
        due = con.execute(PLAN_CTES + " SELECT sync_key, action, fingerprint FROM plan WHERE action IN ('create', 'update')").fetchall()
        for key, action, fingerprint in due:
            sent.add((day, key, action, fingerprint))
            con.execute("DELETE FROM sync_state WHERE sync_key = ?", [key])
            con.execute("INSERT INTO sync_state VALUES (?, NULL, ?, 'synced')", [key, fingerprint])
    return sent


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_equals_a_run_per_day(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = rows(queries.replay_sync(spark, root))
    assert {r[2] for r in got} == {"create", "update"}
    assert len(got) == len(set(got)) and set(got) == _daily_runs(root)


def test_job_versions_cover_the_time_without_gaps(spark):
    # Made-up exports: job 1 changes its note twice, once on a day with two exports, and is repeated unchanged.
    def at(day, hour=0):
        return dt.datetime(2026, 1, day, hour)

    jobs = spark.createDataFrame(
        [(1, at(1), "a"), (1, at(3, 8), "b"), (1, at(3, 9), "c"), (1, at(3, 9), "c"), (1, at(5), "c"), (1, at(9), None),
         (2, at(4), None), (None, at(4), "x")], "job_id long, exported_at timestamp_ntz, note string")
    day = lambda d: dt.date(2026, 1, d)
    assert sorted(rows(history.job_versions(jobs, ["note"])), key=repr) == sorted([
        (1, at(1), "a", day(1), day(2)), (1, at(3, 9), "c", day(3), day(8)), (1, at(9), None, day(9), None),
        (2, at(4), None, day(4), None)], key=repr)
    assert history.job_versions(jobs.limit(0), ["note"]).count() == 0


def test_replay_of_closed_returning_and_unsendable_records(spark):
    # Made-up records of one key each: (key, day, fingerprint, status, opening date)
    day = lambda d: dt.date(2026, 1, d)
    long = "1" * 21
    found = [("a", 1, "f1", "Chiusa", 1), ("a", 2, "f2", "Aperta", 1), ("a", 3, "f1", "Chiusa", 1), ("a", 4, "f1", "Chiusa", 1),
             ("b", 1, "f1", "Aperta", None), ("b", 2, "f2", "Sospesa", None), ("b", 3, "f3", "Aperta", None), ("b", 4, "f2", "Sospesa", None),
             (long, 1, "f1", "Aperta", 1)]
    records = spark.createDataFrame([(k, day(d), f, s, day(o) if o else None) for k, d, f, s, o in found],
                                    "sync_key string, valid_from date, fingerprint string, job_status string, opened_on date")
    assert sorted(rows(history.replay_sync(records))) == [
        (day(2), "a", "create", "f2"), (day(2), "b", "create", "f2"), (day(3), "a", "update", "f1")]
    assert history.replay_sync(records.where(F.lit(False))).count() == 0
