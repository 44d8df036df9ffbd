"""Hard negatives for training embeddings: rows of another label that an anchor scores
almost as high as its best rows of the same label.

Scores are exact integer inner products.  To compute few of them, every row stores its
angles to a few reference directions.  By the triangle inequality the angle between two
vectors lies between the difference and the sum of their angles to any reference, so an
anchor and a group of alike rows have bounds on their cosine and, with the norms, on their
score.  Only groups whose bounds overlap a window of wanted scores are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncframe.llm import textblocks
from syncframe.sources.workspace import new_run_dir, write_table

#: Reference directions.
REFERENCES = 16
#: Anchors, roughly, that are compared with all rows at a time; they and their windows are sent to every task.
ANCHORS = 4096
#: Rows of a group that shares its bounds.
GROUP = 32
#: Bytes of vectors that a task compares at a time.
BLOCK_BYTES = 1 << 19
#: Sums up to here are exact in double precision.
EXACT = float(1 << 53)
#: The range of scores.
LEAST, MOST = -(1 << 63), (1 << 63) - 1


class Rows(NamedTuple):
    """Vectors of one length, as rows."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    def take(self, which: np.ndarray) -> Rows:
        return Rows(*(values[which] for values in self))


def angles(vectors: np.ndarray, norms: np.ndarray, references: np.ndarray) -> np.ndarray:
    """The angle of every vector to every reference (of length 1); a zero vector has any angle."""
    cosines = vectors @ references.T / np.where(norms > 0, norms, 1)[:, None]
    return np.arccos(np.clip(cosines, -1, 1))


def score_bounds(anchors: Rows, group: Rows) -> tuple[np.ndarray, np.ndarray]:
    """Bounds on the scores of each anchor with any row of the group, widened beyond rounding errors."""
    least, most = group.angles.min(axis=0), group.angles.max(axis=0)
    apart = np.maximum(np.maximum(anchors.angles - most, least - anchors.angles), 0).max(axis=1)
    both = np.minimum(anchors.angles + most, 2 * np.pi - anchors.angles - least).min(axis=1)
    highest, lowest = np.cos(apart), np.cos(np.clip(both, 0, np.pi))
    near, far = group.norms.min(), group.norms.max()
    slack = 1 + 1e-6 * anchors.norms * far
    return (
        np.floor(anchors.norms * np.minimum(lowest * near, lowest * far) - slack),
        np.ceil(anchors.norms * np.maximum(highest * near, highest * far) + slack),
    )


def _is_exact(anchors: Rows, rows: Rows) -> bool:
    """Whether all sums of products of the rows fit into double precision."""
    return anchors.norms.max(initial=0) * rows.norms.max(initial=0) < EXACT / 2


def scores(anchors: Rows, rows: Rows, exact: bool) -> np.ndarray:
    """Exact inner products: as Python integers where double precision would round."""
    if exact:
        return anchors.vectors @ rows.vectors.T
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(anchors.vectors) @ whole(rows.vectors).T, LEAST, MOST)


def best_in_windows(anchors: Rows, rows: Rows, low: np.ndarray, high: np.ndarray, tops: np.ndarray, same_label: bool) -> Iterator[tuple[np.ndarray, ...]]:
    """The rows that are among the best yet in a window of an anchor.

    ``low`` and ``high`` have a row for each anchor and a column for each window; ``tops``
    holds the best scores found so far in each, and is brought up to date.  Yields anchor,
    window, row and score, as arrays.  Where scores are beyond double precision, all rows
    inside the windows are.
    """
    rows = rows.take(np.lexsort((rows.angles.min(axis=1), rows.angles.argmin(axis=1), rows.labels)))
    exact = _is_exact(anchors, rows)
    if exact:
        low = np.maximum(low, tops.min(axis=2))
    found = np.full((len(anchors.ids), len(rows.ids)), -np.inf, float if exact else object)
    for start in range(0, len(rows.ids), GROUP):
        part = slice(start, start + GROUP)
        group = rows.take(part)
        lowest, highest = score_bounds(anchors, group)
        overlaps = ((low <= highest[:, None]) & (high >= lowest[:, None])).any(axis=1)
        if (group.labels == group.labels[0]).all():
            overlaps &= (anchors.labels == group.labels[0]) == same_label
        which = np.flatnonzero(overlaps)
        if len(which):
            found[which, part] = scores(anchors.take(which), group, exact)
    wanted = ((anchors.labels[:, None] == rows.labels) == same_label) & (anchors.ids[:, None] != rows.ids) & (found > -np.inf)
    for window in range(low.shape[1]):
        inside = wanted & (found >= low[:, window, None]) & (found <= high[:, window, None])
        if exact:
            best = np.sort(np.hstack([tops[:, window], np.where(inside, found, -np.inf)]), axis=1)[:, -tops.shape[2] :]
            tops[:, window] = best
            inside &= found >= best[:, :1]
        anchor, row = np.nonzero(inside)
        yield anchors.ids[anchor], np.full(len(anchor), window), rows.ids[row], found[anchor, row].astype(np.int64)


def _rows(table: pa.Table | pa.RecordBatch) -> dict[int, Rows]:
    """The rows of a prepared table by the length of their vectors."""
    table = pa.Table.from_batches([table]) if isinstance(table, pa.RecordBatch) else table
    lengths = pc.list_value_length(table.column("vector")).to_numpy()
    found = {}
    for length in np.unique(lengths).tolist():
        same = table.filter(pa.array(lengths == length)).combine_chunks()

        def column(name: str) -> np.ndarray:
            values = pa.concat_arrays(same.column(name).chunks)
            return values.flatten().to_numpy().reshape(len(values), -1) if pa.types.is_list(values.type) else values.to_numpy()

        found[length] = Rows(*(column(name) for name in ("vec_id", "label", "vector", "norm", "angles")))
    return found


def prepare(vectors: DataFrame, scale: float) -> DataFrame:
    """One row for each usable ``vec_id``: ``label``, scaled ``vector``, ``norm`` and ``angles``.

    The references are the vectors whose ids have the smallest hashes, at most
    :data:`REFERENCES` for each length.
    """
    usable = "vec_id is not null and label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    once = vectors.where(usable).groupBy("vec_id").agg(F.max(F.struct("label", "embedding")).alias("r")).select("vec_id", F.col("r.label").cast("long").alias("label"), "r.embedding")
    whole = once.select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
    length = F.size("vector")
    first = F.row_number().over(Window.partitionBy(length).orderBy(F.xxhash64("vec_id"), "vec_id"))
    chosen = whole.where("exists(vector, x -> x != 0)").withColumn("place", first).where(F.col("place") <= REFERENCES).select("vector").collect()
    references: dict[int, np.ndarray] = {}
    for row in chosen:
        direction = np.array(row.vector) / np.linalg.norm(row.vector)
        references[len(direction)] = np.vstack([references.get(len(direction), np.empty((0, len(direction)))), direction])

    def make(block: pa.RecordBatch) -> tuple[None, list[pa.Array]]:
        norms, found = np.zeros(block.num_rows), [[]] * block.num_rows
        lengths = block.column("vector").value_lengths().to_numpy()
        for size in np.unique(lengths).tolist():
            which = np.flatnonzero(lengths == size)
            rows = block.column("vector").take(pa.array(which)).flatten().to_numpy().reshape(len(which), -1)
            norms[which] = np.linalg.norm(rows, axis=1)
            for i, of_row in zip(which.tolist(), angles(rows, norms[which], references.get(size, np.ones((1, size)) / np.sqrt(size)))):
                found[i] = of_row
        return None, [pa.array(norms), pa.array(found, pa.list_(pa.float32()))]

    return textblocks.derive(whole, make, "norm double, angles array<float>", text="vector", size=BLOCK_BYTES)


def _search(table: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows of ``table`` in every window (``low``, ``high``) of every anchor.

    Each task keeps its own best, Spark then the best of all.
    """
    held = anchors.toArrow()
    by_length, windows = _rows(held), {}
    bounds = {r["vec_id"]: (r["low"], r["high"]) for r in held.select(["vec_id", "low", "high"]).to_pylist()}
    width = max((len(low) for low, _ in bounds.values()), default=0)
    for length, rows in by_length.items():  # an anchor with fewer windows gets some that hold no score
        windows[length] = [np.array([bounds[i][side] + [nothing] * (width - len(bounds[i][side])) for i in rows.ids.tolist()], np.int64) for side, nothing in ((0, MOST), (1, LEAST))]
    sent = table.sparkSession.sparkContext.broadcast((by_length, windows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, limits = sent.value
        tops = {length: np.full((*low.shape, k), -np.inf) for length, (low, _) in limits.items()}
        for block in textblocks.blocks(batches, "vector", BLOCK_BYTES):
            for length, rows in _rows(block).items():
                if length in known:
                    for columns in best_in_windows(known[length], rows, *limits[length], tops[length], same_label):
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "window", "found_id", "score"])

    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "found_id")
    found = table.mapInArrow(run, "anchor_id long, window long, found_id long, score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: str = "vec_id % 100 = 0", positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: float = 256.0) -> DataFrame:
    """Hard negatives of every anchor and each of its positives, best first.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` says which rows are
    anchors.  Components are scaled and rounded down, so that scores are integers.  An
    anchor's positives are its ``positives`` best other rows of the same label; their
    negatives the ``negatives`` best rows of other labels that score between ``low`` and
    ``high`` percent of the positive.  Ties go to the smaller id.  Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id, a label or a vector, and those with a NULL, NaN or infinite
    component take no part.  An id that occurs several times counts once, with its greatest
    label and vector.  Only vectors of one length are compared.  Scores beyond 64 bits
    count as the largest such number.

    Anchors are compared with the whole table in blocks of :data:`ANCHORS`, each written
    before the next begins.
    """
    spark = vectors.sparkSession
    run = new_run_dir(spark, "negatives")
    table = write_table(prepare(vectors, scale), f"{run}/vectors")
    chosen = table.where(anchors)
    blocks = -(-chosen.count() // ANCHORS)
    results = []
    for i in range(blocks):
        block = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i)
        everything = block.withColumns({"low": F.array(F.lit(LEAST)), "high": F.array(F.lit(MOST))})
        near = write_table(_search(table, everything, True, positives).select("anchor_id", F.col("found_id").alias("positive_id"), F.col("rank").alias("place"), F.col("score").alias("positive_score")), f"{run}/positives-{i}")
        share = lambda percent: F.col("positive_score").cast("decimal(30,0)") * percent / 100
        wanted = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
            F.sort_array(F.collect_list(F.struct("place", F.ceil(share(low)).cast("long").alias("low"), F.floor(share(high)).cast("long").alias("high")))).alias("w")
        )
        windows = block.join(wanted, "vec_id").withColumns({"low": F.col("w.low"), "high": F.col("w.high")}).drop("w")
        far = _search(table, windows, False, negatives)
        pairs = far.join(near, (far["anchor_id"] == near["anchor_id"]) & (far["window"] + 1 == near["place"])).drop(far["anchor_id"])
        results.append(write_table(pairs.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), f"{run}/negatives-{i}"))
    if not results:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.unionByName, results)
