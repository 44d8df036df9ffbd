"""Near-duplicate vectors by cosine, found with p-stable hashing.

Unit vectors with a cosine of at least c lie within a known distance of each other.
Each table hashes a vector by several random projections, shifted and cut into steps
of one width; vectors that agree in all of them share a bucket.  Every link that is
reported was checked with an exact cosine.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncframe.llm import textblocks
from syncframe.llm.cells import compare, forest, meet
from syncframe.llm.components import components
from syncframe.sources.workspace import new_run_dir, write_table

#: Width of a step of a projection, in units of a vector's length.
WIDTH = 2.0
#: Vectors of one bucket that are compared at a time.
BLOCK = 512


def same_step(distance: float) -> float:
    """The chance that a projection puts two vectors at this distance into the same step."""
    t = WIDTH / distance
    return math.erf(t / math.sqrt(2)) - math.sqrt(2 / math.pi) / t * (1 - math.exp(-t * t / 2))


def parameters(count: int, cosine: float, miss: float, strangers: float = 30.0) -> tuple[int, int]:
    """Projections per table, and tables.

    A bucket holds about ``strangers`` unrelated vectors whatever the size of the
    collection, and a pair at the threshold shares no bucket with a chance of ``miss``.
    """
    projections = max(1, round(math.log(max(count / strangers, 1)) / -math.log(same_step(math.sqrt(2)))))
    hit = same_step(math.sqrt(2 - 2 * cosine)) ** projections
    return projections, max(1, math.ceil(math.log(miss) / math.log(1 - hit))) if hit < 1 else 1


def units(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def buckets(classes: DataFrame, projections: int, tables: int, seed: int = 7) -> DataFrame:
    """A row for each vector and table, with its ``bucket``."""

    def run(batches):
        for batch in batches:
            for block in textblocks.blocks([batch], "embedding", 1 << 20):
                lengths = block.column("embedding").value_lengths().to_numpy()
                for length in np.unique(lengths).tolist():
                    same = block.filter(pa.array(lengths == length))
                    rng = np.random.default_rng([seed, length])
                    direction, shift = rng.standard_normal((length, tables * projections)), rng.random(tables * projections)
                    steps = np.floor(units(same.column("embedding")) @ direction / WIDTH + shift).astype(np.int64).astype(np.uint64)
                    steps = steps.reshape(len(same), tables, projections)
                    bucket = np.broadcast_to(np.arange(tables, dtype=np.uint64) + np.uint64(length << 20), steps.shape[:2]).copy()
                    for i in range(projections):
                        bucket = textblocks.mix(bucket ^ steps[:, :, i]) + np.uint64(i)
                    rows = same.take(pa.array(np.repeat(np.arange(len(same)), tables)))
                    yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(bucket.reshape(-1).view(np.int64))], [*rows.schema.names, "bucket"])

    return classes.mapInArrow(run, T.StructType([*classes.schema.fields, T.StructField("bucket", T.LongType())]))


def link(vectors: DataFrame, cosine: float = 0.9, miss: float = 0.002) -> DataFrame:
    """Per row of ``vectors`` (``vec_id``, ``embedding``): ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors with a cosine of at least ``cosine``;
    ``component_id`` is the smallest id that links lead to, and its row is ``kept``.
    A vector that is NULL, empty or zero, or holds a NULL, NaN or infinite number links
    with nothing; so does one without an id.  Only vectors of one length are compared.

    Equal vectors are compared once and counted as often as they occur.  Buckets only
    decide which vectors are connected; links are then counted among all vectors of a
    component, so one that no bucket showed still counts.
    """
    run = new_run_dir(vectors.sparkSession, "vectors")
    usable = F.expr(
        "vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x != 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    vectors = vectors.select("vec_id", "embedding").withColumn("shared", F.when(usable, F.col("embedding")))
    classes = write_table(
        vectors.where("shared is not null").groupBy(F.col("shared").alias("embedding")).agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies")), f"{run}/classes"
    )
    postings = buckets(classes.select("class_id", "embedding"), *parameters(classes.count(), cosine, miss))

    def linked(cell: pa.Table) -> np.ndarray:
        unit = units(cell.column("embedding"))
        return unit @ unit.T >= cosine

    def connect(cell: pa.Table):
        ids = cell.column("class_id").to_numpy()
        edges = np.array(forest(linked(cell)), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(ids[edges[:, 0]]), pa.array(ids[edges[:, 1]])], ["a", "b"])

    def count(cell: pa.Table):
        side, copies = cell.column("side").to_numpy(), cell.column("copies").to_numpy()
        links = linked(cell)
        np.fill_diagonal(links, False)
        if side[0] != 2:
            links &= side[:, None] != side
        yield pa.RecordBatch.from_arrays([cell.column("class_id").combine_chunks(), pa.array(links @ copies)], ["class_id", "links"])

    found = write_table(components(compare(meet(postings, "bucket", "class_id", BLOCK), connect, "a long, b long")), f"{run}/components")
    grouped = classes.join(found.withColumnRenamed("id", "class_id"), "class_id")
    links = compare(meet(grouped, "component_id", "class_id", BLOCK), count, "class_id long, links long").groupBy("class_id").agg(F.sum("links").alias("links"))
    result = (
        classes.join(found.withColumnRenamed("id", "class_id"), "class_id", "left")
        .join(links, "class_id", "left")
        .select(
            F.col("embedding").alias("shared"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "class_id").alias("component_id"),
        )
    )
    return vectors.join(result, "shared", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
