"""Comparing all rows that share a key, in tasks of bounded size.

Rows of one key are dealt to blocks, and every two blocks meet in a cell of their own.
So any two rows of a key meet in at least one cell, no cell holds more than about two
blocks, and a key that holds a large part of all rows only makes more cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T



def join_split(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``key`` so that a frequent key of ``left`` can be split over several tasks.

    ``right`` has a row for each key, as aggregates do.  The key is wrapped: otherwise
    Spark would keep the partitions of the aggregate, and those it can't split.
    """
    wrapped = F.struct(key)
    right = right.withColumnRenamed(key, "right_key").withColumn("right_wrapped", F.struct(F.col("right_key").alias(key)))
    joined = left.withColumn("left_wrapped", wrapped).join(right, F.col("left_wrapped") == F.col("right_wrapped"), how)
    return joined.drop("left_wrapped", "right_wrapped", "right_key")


def meet(rows: DataFrame, key: str, row_id: str, block: int, wanted: str = "true") -> DataFrame:
    """``rows`` dealt to cells; those whose ``key`` has one ``row_id`` only are left out.

    ``wanted`` is an aggregate that a key's rows must meet as well.

    Adds ``cell`` and ``side``: in a cell with sides 0 and 1 only rows of different
    sides are yet to be compared, in one with side 2 all are.
    """
    found = rows.groupBy(key).agg(F.count("*").alias("rows_of_key"), (F.min(row_id) < F.max(row_id)).alias("several"), F.expr(wanted).alias("wanted"))
    shared = found.where("several and wanted").drop("several", "wanted")
    blocks = F.ceil(F.col("rows_of_key") / block)
    dealt = (
        join_split(rows, shared, key)
        .withColumn("mine", F.pmod(F.xxhash64(row_id, F.lit(1)), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    )
    return dealt.withColumns(
        {
            "cell": F.xxhash64(key, F.least("mine", "other"), F.greatest("mine", "other")),
            "side": F.when(F.col("mine") == F.col("other"), 2).otherwise((F.col("mine") > F.col("other")).cast("int")),
        }
    ).drop("mine", "other", "rows_of_key", key)


def compare(dealt: DataFrame, within: Callable[[pa.Table], Iterable[pa.RecordBatch]], schema: str) -> DataFrame:
    """Hand each cell of ``dealt`` to ``within``, whole, and return what it yields."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            yield from within(table)

    return dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, T.StructType.fromDDL(schema))


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The runs of equal ``key`` in sorted batches, each as one table."""
    waiting: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        starts = np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1)
        table = pa.Table.from_batches([batch])
        for start, stop in zip(starts, np.append(starts[1:], len(keys))):
            if waiting and keys[start] != last:
                yield pa.concat_tables(waiting).combine_chunks()
                waiting = []
            waiting.append(table.slice(start, stop - start))
            last = keys[start]
    if waiting:
        yield pa.concat_tables(waiting).combine_chunks()


def many_groups(batches: Iterable[pa.RecordBatch], key: str, weight: str, size: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Whole runs of equal ``key`` in sorted batches, as many at a time as hold about ``size`` of ``weight``.

    Yields their rows and where each run begins, and the number of rows at the end.
    """

    def cut(table: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
        keys = table.column(key).to_numpy()
        bounds = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
        before = np.append(0, np.cumsum(table.column(weight).to_numpy(), dtype=np.int64))[bounds]
        first = 0
        while first < len(bounds) - 1:
            last = max(first + 1, int(np.searchsorted(before, before[first] + size, "right")) - 1)
            yield table.slice(bounds[first], bounds[last] - bounds[first]), bounds[first : last + 1] - bounds[first]
            first = last

    waiting: list[pa.Table] = []  # the last run, which may go on in the next batch
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, table = batch.column(key).to_numpy(), pa.Table.from_batches([batch])
        goes_on = waiting and waiting[-1].column(key)[0].as_py() == keys[0]
        changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if goes_on and not len(changes):
            waiting.append(table)
            continue
        last = int(changes[-1]) if len(changes) else 0
        if waiting or last:
            yield from cut(pa.concat_tables([*waiting, table.slice(0, last)]).combine_chunks())
        waiting = [table.slice(last)]
    if waiting:
        yield from cut(pa.concat_tables(waiting).combine_chunks())


class Sets:
    """Disjoint sets of the numbers below ``size``."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def find(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def join(self, a: int, b: int) -> bool:
        """Put two sets together; whether they were apart."""
        a, b = self.find(a), self.find(b)
        self.parent[max(a, b)] = min(a, b)
        return a != b


def forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """As few links of a symmetric matrix as keep its connected rows connected."""
    edges, left = [], np.ones(len(linked), bool)
    for root in range(len(linked)):
        if not left[root]:
            continue
        left[root] = False
        reached = [root]
        while reached:
            i = reached.pop()
            new = np.flatnonzero(linked[i] & left)
            left[new] = False
            edges += [(i, j) for j in new.tolist()]
            reached += new.tolist()
    return edges
