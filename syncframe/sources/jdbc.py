"""Reading source tables straight from the business database over JDBC.

Each table (or a SQL text, as the configurable extract allows) is read in
parallel: with a numeric ``partition_column`` and its bounds, Spark issues
``num_partitions`` range queries at once instead of one long fetch.  Types are
forced to the declared schema, so the extract sees the same columns whether it
reads Parquet landings or the database.  The JDBC driver of the database must
be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def jdbc_options(url: str, table: str | None = None, query: str | None = None, partition_column: str | None = None,
                 lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int | None = None,
                 fetch_size: int = 10_000, extra: dict[str, str] | None = None) -> dict[str, str]:
    """Reader options for one table or query.

    A query with a partition column is wrapped as a derived table, because Spark
    accepts ``partitionColumn`` only together with ``dbtable``.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table and query")
    opts = {"url": url, "fetchsize": str(fetch_size)}
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        opts["dbtable"] = table if table is not None else f"({query}) src"
        opts.update({"partitionColumn": partition_column, "lowerBound": str(lower_bound),
                     "upperBound": str(upper_bound), "numPartitions": str(num_partitions)})
    elif table is not None:
        opts["dbtable"] = table
    else:
        opts["query"] = query
    opts.update(extra or {})
    return opts


def read_jdbc(spark: SparkSession, schema: T.StructType, columns: dict[str, str] | None = None, **options) -> DataFrame:
    """Read over JDBC and return the declared ``schema``.

    ``columns`` maps each declared column to the database's column name (the
    source system's own naming); unmapped columns are read under their own name.
    """
    df = spark.read.format("jdbc").options(**jdbc_options(**options)).load()
    names = columns or {}
    return df.select(*[F.col(names.get(f.name, f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])
