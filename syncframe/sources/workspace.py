"""Where jobs write their intermediate and result tables.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``.
Only when that setting is absent and Spark runs in local mode (tests, a laptop)
is a private temporary folder created instead.
"""

from __future__ import annotations

import json
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# Tables hold many digests, which only an entropy coder makes smaller.
COMPRESSION = "zstd"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def work_root(spark: SparkSession) -> str:
    """The shared working folder: ``spark.checkpoint.dir`` of the session."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        existing = spark.sparkContext.getCheckpointDir()
        if existing:
            return os.path.dirname(existing.rstrip("/"))
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="syncframe-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the working folder."""
    return f"{work_root(spark)}/syncframe/{name}-{uuid.uuid4().hex[:12]}"


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Write a small file under a name of its own, then rename it: it appears whole or not at all."""
    folder, name = path.rsplit("/", 1)
    part, fs = _hadoop_path(spark, f"{folder}/_part-{uuid.uuid4().hex[:12]}")
    out = fs.create(part, False)
    try:
        out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(part, _hadoop_path(spark, path)[0]):
        raise OSError(f"cannot write {path}: {name} exists already")


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``."""
    p, fs = _hadoop_path(spark, path)
    return int(fs.getContentSummary(p).getLength())


def read_text(spark: SparkSession, path: str) -> str:
    p, fs = _hadoop_path(spark, path)
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading back cuts the lineage: later steps and retried tasks read the
    written rows instead of recomputing (and possibly re-sending) them.  The
    schema is kept beside the data (``_schema.json``), so an empty table reads
    back with its columns.
    """
    writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    write_text(df.sparkSession, f"{path}/_schema.json", df.schema.json())
    return read_written(df.sparkSession, path, df.columns)


def completed_attempts(spark: SparkSession, root: str) -> list[str]:
    """The folders under ``root`` that :func:`write_attempt` finished."""
    return [f"{root}/{name}" for name in sorted(list_dir(spark, root))
            if name.startswith("attempt-") and path_exists(spark, f"{root}/{name}/_schema.json")]


def completed_attempt(spark: SparkSession, root: str) -> str | None:
    """The first folder under ``root`` that :func:`write_attempt` finished, if any."""
    return next(iter(completed_attempts(spark, root)), None)


def write_attempt(df: DataFrame, root: str, partition_by: list[str] | None = None) -> DataFrame:
    """:func:`write_table` into a fresh folder under ``root``.

    What a stopped or failed write left behind stays beside it, unread.
    """
    return write_table(df, f"{root}/attempt-{uuid.uuid4().hex[:12]}", partition_by)


def read_written(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """A table written by :func:`write_table`, with its recorded schema."""
    schema = T.StructType.fromJson(json.loads(read_text(spark, f"{path}/_schema.json")))
    df = spark.read.schema(schema).parquet(path)
    return df.select(*(columns or [f.name for f in schema.fields]))
