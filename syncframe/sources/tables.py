"""Read source exports and state tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from syncframe import schemas
from syncframe.sources.workspace import path_exists


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(schemas.ALL_TABLES[name]).parquet(table_path(root, name))


def read_optional_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but a missing table reads as an empty typed frame.

    A first run has no state table yet; it must behave as if the state were empty.
    """
    path = table_path(root, name)
    if path_exists(spark, path):
        return spark.read.schema(schemas.ALL_TABLES[name]).parquet(path)
    return spark.createDataFrame([], schemas.ALL_TABLES[name])
