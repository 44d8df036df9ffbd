"""Run a caller-supplied SQL text over the source tables.

The extract can be replaced by a SQL text, as a deployment may need a different
source query.  The tables are read with their declared schemas and registered as
temporary views of a child session, so the view names never clash with the
caller's; Spark plans the text like any DataFrame job (filters and column
pruning reach the scans).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from syncframe.schemas import SOURCE_TABLES
from syncframe.sources.tables import read_table


def default_extract_sql() -> str:
    """The standard extract as Spark SQL (``extract.sql`` beside this module)."""
    with open(os.path.join(os.path.dirname(__file__), "extract.sql"), encoding="utf-8") as fh:
        return fh.read()


def run_source_query(spark: SparkSession, root: str, sql_text: str, tables: list[str] | None = None) -> DataFrame:
    """Register the source tables under ``root`` as views of a child session and
    run ``sql_text`` there."""
    session = spark.newSession()
    for name in tables or list(SOURCE_TABLES):
        read_table(session, root, name).createOrReplaceTempView(name)
    return session.sql(sql_text)
