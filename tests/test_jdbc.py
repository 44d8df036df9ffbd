"""JDBC reader options (no database is started in the tests)."""

import pytest

from syncframe.sources.jdbc import jdbc_options


def test_partitioned_query_is_wrapped():
    opts = jdbc_options("jdbc:x://h/db", query="SELECT 1 AS id", partition_column="id", lower_bound=1,
                        upper_bound=100, num_partitions=4)
    assert opts["dbtable"] == "(SELECT 1 AS id) src" and "query" not in opts
    assert (opts["partitionColumn"], opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == (
        "id", "1", "100", "4")


def test_plain_table_and_query():
    assert jdbc_options("u", table="t")["dbtable"] == "t"
    assert jdbc_options("u", query="q")["query"] == "q"
    with pytest.raises(ValueError):
        jdbc_options("u")
    with pytest.raises(ValueError):
        jdbc_options("u", table="t", partition_column="id")
