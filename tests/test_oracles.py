"""Jobs compared with their DuckDB SQL on the shared test tables and on the odd
copy (nulls, repeated rows, repeated keys)."""

import os

import pytest

from syncframe.plans import queries, steps
from syncframe.plans.expected_sql import ORACLES
from tests.compare import diff, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    job = getattr(queries, name, None) or getattr(steps, name)
    got = spark_rows(job(spark, root))
    want = duck_rows(root, ORACLES[name])
    assert got == want, diff(got, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sql_extract_equals_dataframe_extract(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = spark_rows(queries.source_query_scan(spark, root))
    want = spark_rows(queries.extract_projects(spark, root))
    assert got == want, diff(got, want)
