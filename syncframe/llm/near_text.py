"""Near-duplicate texts: MinHash signatures joined coordinate by coordinate.

A text is the set of its five-word shingles.  Its signature is posted under the value of
each of some coordinates.  Two similar texts agree in most of them, so they must meet
among the least frequent ones (the prefix); texts that share too few values with any
other are skipped.  Pairs that meet and agree in enough of the whole signature are
candidates.  Candidates are then confirmed on the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncframe.llm import textblocks
from syncframe.llm.cells import compare, forest, join_split, meet
from syncframe.llm.components import components
from syncframe.sources.workspace import new_run_dir, write_table

WIDTH = 5
#: Coordinates of a signature, and those under which texts are posted.
COORDINATES, POSTED = 128, 32
#: Standard deviations that a similar pair may fall short of the matches to be expected.
SLACK = 5.0
BLOCK = 400
_BYTES = 3 << 20


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted 48-bit hashes, and where each set begins.

    A-Z count as a-z.  A text of fewer than five words has one shingle, all of it; one
    without words has none.
    """
    hashes, first = textblocks.word_hashes(texts, lower=True)
    starts, count = textblocks.windows_inside(first, WIDTH)
    short = np.flatnonzero((count == 0) & (np.diff(first) > 0))
    sums = textblocks.running_hash(hashes)
    values = np.append(textblocks.span_hashes(sums, starts, starts + WIDTH), textblocks.span_hashes(sums, first[short], first[short + 1]))
    of_text = np.append(np.repeat(np.arange(len(count)), count), short).astype(np.uint64)
    keys = np.sort((of_text << np.uint64(48)) | (values >> np.uint64(16)))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return keys & np.uint64((1 << 48) - 1), np.searchsorted(keys >> np.uint64(48), np.arange(len(texts) + 1))


def signatures(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The least value of each set under each of the hash functions, in 32 bits; zeros for an empty set."""
    factors = np.random.default_rng(5).integers(1, 1 << 63, COORDINATES, np.uint64) | np.uint64(1)
    filled = np.flatnonzero(np.diff(bounds))
    found = np.zeros((len(bounds) - 1, COORDINATES), np.int32)
    if len(filled):
        mixed, starts = textblocks.mix(values + np.uint64(1)), bounds[filled]
        for i, factor in enumerate(factors):
            found[filled, i] = (np.minimum.reduceat(mixed * factor, starts) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return found


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the size of its set, a hash of the whole set (NULL if empty), and its signature."""

    def run(batches):
        for block in textblocks.blocks(batches, size=_BYTES):
            values, bounds = shingle_sets(block.column("text"))
            size = np.diff(bounds)
            sums = np.append(np.uint64(0), np.cumsum(textblocks.mix(values + np.uint64(7)), dtype=np.uint64))
            whole = textblocks.mix(np.diff(sums[bounds]) + size.astype(np.uint64)).view(np.int64)
            signature = signatures(values, bounds)
            rows = np.arange(0, signature.size + 1, COORDINATES, np.int32)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(size), pa.array(whole, mask=size == 0), pa.ListArray.from_arrays(pa.array(rows), pa.array(signature.reshape(-1)))],
                ["doc_id", "n_shingles", "set_hash", "signature"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_hash long, signature array<int>")


def _matches(similarity: float, coordinates: int) -> int:
    """Coordinates in which two texts of this similarity agree, all but surely."""
    return max(1, int(similarity * coordinates - SLACK * (similarity * (1 - similarity) * coordinates) ** 0.5))


def prefixes(classes: DataFrame, similarity: float) -> DataFrame:
    """``class_id`` and ``bucket``: the least frequent posted values of each text that can have a partner."""
    values = classes.select("class_id", F.posexplode(F.slice("signature", 1, POSTED)))
    postings = values.select("class_id", F.xxhash64("pos", "col").alias("bucket"))
    frequent = postings.groupBy("bucket").agg(F.count("*").alias("frequency")).where("frequency > 1")
    own = Window.partitionBy("class_id")
    ranked = join_split(postings, frequent, "bucket").withColumns(
        {"place": F.row_number().over(own.orderBy("frequency", "bucket")), "shared": F.count("*").over(own)}
    )
    # Values that no other text has would stand first in the prefix of POSTED - matches + 1 values.
    return ranked.where(F.col("place") <= F.col("shared") - _matches(similarity, POSTED) + 1).select("class_id", "bucket")


def _edges(ids: np.ndarray, linked: np.ndarray) -> pa.RecordBatch:
    found = np.array(forest(linked), np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ids[found[:, 0]]), pa.array(ids[found[:, 1]])], ["a", "b"])


def intersections(values: np.ndarray, sizes: np.ndarray, step: int = 4096) -> np.ndarray:
    """How many values every two sets share, as exact counts."""
    row = np.repeat(np.arange(len(sizes)), sizes)
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    number = np.cumsum(count > 1) - 1
    row, column = row[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sizes), len(sizes)), np.float32 if len(values) < 1 << 24 else np.float64)
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, step):
        part = slice(*np.searchsorted(column, (start, start + step)))
        holds = np.zeros((len(sizes), step), total.dtype)
        holds[row[part], column[part] - start] = 1
        total += holds @ holds.T
    return total


def link(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets share at least ``percent`` of their union;
    ``component_id`` is the smallest ``doc_id`` that links lead to, and that document is
    kept.  Documents without words, and rows without an id, link with nothing.

    Documents with equal sets are handled as one.  The rest costs time with the number of
    texts that are alike, never a row for each pair of them.
    """
    run = new_run_dir(docs.sparkSession, "near-text")
    described = write_table(describe(docs), f"{run}/documents")
    usable = described.where("set_hash is not null and doc_id is not null")
    least = usable.groupBy("set_hash").agg(F.min(F.struct("doc_id", "signature")).alias("least"))
    classes = write_table(least.select("set_hash", F.col("least.doc_id").alias("class_id"), F.col("least.signature").alias("signature")), f"{run}/classes")
    similarity, enough = percent / 100, _matches(percent / 100, COORDINATES)

    def candidates(cell: pa.Table):
        marks = cell.column("signature").combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
        agreed = np.stack([(marks == row).sum(axis=1) for row in marks])
        yield _edges(cell.column("class_id").to_numpy(), agreed >= enough)

    def confirmed(cell: pa.Table):
        sets = cell.column("shingles").combine_chunks()
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        both = intersections(sets.flatten().to_numpy(), sizes)
        yield _edges(cell.column("class_id").to_numpy(), 100 * both >= percent * (sizes[:, None] + sizes - both))

    dealt = meet(prefixes(classes, similarity), "bucket", "class_id", BLOCK).join(classes.select("class_id", "signature"), "class_id")
    groups = write_table(components(compare(dealt, candidates, "a long, b long")), f"{run}/candidates")

    def with_sets(block: pa.RecordBatch):
        values, bounds = shingle_sets(block.column("text"))
        return None, [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))]

    texts = docs.select(F.col("doc_id").alias("class_id"), "text").join(groups.withColumnRenamed("id", "class_id"), "class_id")
    sets = textblocks.derive(texts, with_sets, "shingles array<long>", drop=["text"])
    found = components(compare(meet(sets, "component_id", "class_id", BLOCK), confirmed, "a long, b long"))
    of_class = classes.select("set_hash", "class_id").join(found.withColumnRenamed("id", "class_id"), "class_id", "left")
    of_set = of_class.select("set_hash", F.coalesce("component_id", "class_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return described.join(of_set, "set_hash", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )
