"""Packing of token sequences into windows of a fixed length.

A document longer than a window is first cut into full windows.  What is left of
each document is placed best-fit decreasing: the longest piece first, each into the
open window with the least room that still takes it.  A segment tree over the
possible amounts of room finds that window in a few steps.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncframe.llm import textblocks, tokens
from syncframe.sources.workspace import new_run_dir, write_table

#: Pieces that one task packs.  Tasks share no windows, and each leaves a few open ones.
PIECES_PER_TASK = 200_000

PIECES = "piece_start long, piece_length long, piece_crc32 long, doc_tokens long"


class RoomTree:
    """Open windows by the room they have left, from 0 to ``capacity``."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._change(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the window with the least room of at least ``length``; its room and number."""
        node = length + self.leaves
        if not self.count[node]:
            # Climb until a subtree to the right holds a window, then go down to its leftmost one.
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.windows[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each piece of at most ``capacity`` tokens, its window and its offset there."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, opened = RoomTree(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = tree.take_tightest(length)
        if found is None:
            found, opened = (capacity, opened), opened + 1
        room, window[i] = found
        offset[i] = capacity - room
        if room > length:
            tree.add(room - length, int(window[i]))
    return window, offset


def cut(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """One row per piece of each document: full windows, then the rest.

    Every document ends with ``end_id``, so an empty or NULL text is one piece of
    one token.  Columns of ``docs`` other than the text stay; ``with_ids`` adds the
    tokens themselves as ``piece_ids``.
    """
    fields = PIECES + (", piece_ids array<int>" if with_ids else "")

    def make(block: pa.RecordBatch) -> tuple[np.ndarray, list[pa.Array]]:
        ids, bounds = tokens.with_end(*tokens.encode_block(block.column("text"), *tokens.tokenizer(tokenizer_path)), end_id)
        size = np.diff(bounds)
        count = -(-size // capacity)
        row = np.repeat(np.arange(len(size)), count)
        start = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * capacity
        length = np.minimum(capacity, size[row] - start)
        first = bounds[row] + start
        raw = memoryview(ids.astype("<u4").tobytes())
        crc = [zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip(first.tolist(), length.tolist())]
        made = [pa.array(start), pa.array(length), pa.array(crc, pa.int64()), pa.array(size[row])]
        if with_ids:  # pieces follow each other without gaps
            made.append(pa.ListArray.from_arrays(pa.array(np.append(first, len(ids)), pa.int32()), pa.array(ids.astype(np.int32))))
        return row, made

    return textblocks.derive(docs, make, fields, drop=["text"])


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Pieces of all documents with the window (``sequence_id``) and the ``offset`` each is given.

    Offsets in a window run from 0 without gaps.  The pieces are written before they
    are placed, so that no text is encoded twice.  Only those shorter than a window are
    moved between tasks; they are dealt evenly whatever their document or source, so no
    key can make one task large.
    """
    run = new_run_dir(docs.sparkSession, "packing")
    pieces = write_table(cut(docs, tokenizer_path, capacity, end_id, with_ids), f"{run}/pieces")
    full, short = pieces.where(F.col("piece_length") == capacity), pieces.where(F.col("piece_length") < capacity)
    tasks = max(1, math.ceil(short.count() / PIECES_PER_TASK))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if rows:
            table = pa.Table.from_batches(rows)
            window, offset = best_fit_decreasing(table.column("piece_length").to_numpy(), capacity)
            number = 2 * ((TaskContext.get().partitionId() << 32) + window) + 1
            yield from pa.Table.from_arrays([*table.columns, pa.array(number), pa.array(offset)], schema.names).to_batches()

    # Windows that hold one full piece have even numbers, shared ones odd numbers.
    dealt = short.repartition(tasks, F.xxhash64(*(c for c in pieces.columns if c != "piece_ids")))
    alone = full.withColumns({"sequence_id": 2 * F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    return alone.unionByName(dealt.mapInArrow(place, schema))
