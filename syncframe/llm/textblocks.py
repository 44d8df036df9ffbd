"""Columnar text handling inside tasks: whole Arrow blocks of texts are cut into words at once.

Nothing here loops over characters, words or texts in Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Texts of about this many bytes are handled at a time, which bounds a task's memory.
BLOCK_BYTES = 12 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = 0x9E3779B97F4A7C15
OF_BYTE = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text (or of a list of numbers), or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column)
        sizes = pc.multiply(pc.list_value_length(values), 4) if pa.types.is_list(values.type) else pc.binary_length(values)
        ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()  # the worker lives on for other tasks


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins; NULL is an empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, all other bytes as they are."""
    return data + (((data >= 65) & (data <= 90)).view(np.uint8) << 5)


def pieces(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, pa.BinaryArray]:
    """Number the pieces that begin at ``starts`` and together cover ``data``; also the distinct pieces."""
    offsets = np.append(starts, len(data)).astype(np.int32)
    found = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
    return found.indices.to_numpy(), found.dictionary


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word begins and ends, and the first word of each text.

    Words are the runs of bytes other than ASCII white space.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    first, last = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    joined = inner[inside[inner] & inside[inner + 1]]  # a word may not run on from one text into the next
    first[joined] = last[joined] = True
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last), np.searchsorted(starts, bounds)


def _powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    """The first _STEP powers of ``base``, and as many of its power _STEP: any other is the product of two of them."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(_STEP - 1, b, np.uint64))) for b in (base, pow(base, _STEP, 1 << 64)))


# Short tables, whatever the length of the texts: a worker keeps them for all its tasks.
_STEP = 1 << 16
_UP, _UP_STEPS = _powers(_BASE)
_DOWN, _DOWN_STEPS = _powers(pow(_BASE, -1, 1 << 64))


def running_hash(values: np.ndarray) -> np.ndarray:
    """Sums from which :func:`span_hashes` gets the hash of any span of the values."""
    sums = np.zeros(len(values) + 1, np.uint64)
    for i, start in enumerate(range(0, len(values), _STEP)):
        part = values[start : start + _STEP]
        np.multiply(part, _UP[: len(part)] * _UP_STEPS[i], out=sums[start + 1 : start + 1 + len(part)])
    return np.cumsum(sums, out=sums)


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span, the same wherever the span stands."""
    return mix((sums[ends] - sums[starts]) * _DOWN[starts % _STEP] * _DOWN_STEPS[starts // _STEP])


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, the same in every task, and the first word of each text."""
    data, bounds = utf8(texts)
    starts, ends, first = word_spans(data, bounds)
    return span_hashes(running_hash(OF_BYTE[lower_ascii(data) if lower else data]), starts, ends), first


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` values from each of ``starts``."""
    return span_hashes(running_hash(values), starts, starts + width)


def windows_inside(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the windows that lie within one text begin, and how many each text has."""
    count = np.maximum(np.diff(bounds) - width + 1, 0)
    total = int(count.sum())
    before = np.cumsum(count) - count
    return np.arange(total) + np.repeat(bounds[:-1] - before, count), count


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def derive(
    docs: DataFrame,
    make: Callable[[pa.RecordBatch], tuple[np.ndarray | None, Iterable[pa.Array]]],
    added: str,
    text: str = "text",
    drop: Iterable[str] = (),
    size: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with columns that ``make`` derives from blocks of rows.

    ``make`` returns the new columns, declared in ``added``, and the row of the block
    that each of their rows belongs to (None: one for each).  A column of ``docs``
    that has one of their names is replaced; those in ``drop`` are left out.
    """
    fields = T.StructType.fromDDL(added)
    gone = {name.lower() for name in [*fields.names, *drop]}
    kept = [f for f in docs.schema.fields if f.name.lower() not in gone]
    names = [f.name for f in kept] + fields.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text, size):
            rows, made = make(block)
            old = [block.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays([*(old if rows is None else (c.take(pa.array(rows)) for c in old)), *made], names)

    return docs.mapInArrow(run, T.StructType(kept + fields.fields))
