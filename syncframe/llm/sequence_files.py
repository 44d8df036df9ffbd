"""Token sequences of equal length in Arrow stream files.

The ids of all documents follow each other in ascending order of their document and
are cut into sequences of one length.  A file is an Arrow IPC stream whose batches
hold two fixed-size-list columns: ``ids``, and ``mask``, which is false where the last
sequence of a file is padded.  All batches of a file but the last have the same number
of rows, so a reader that maps the file into memory finds any sequence, and any token,
without copying or decoding what lies before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from syncframe.llm import textblocks, tokens
from syncframe.sources.workspace import write_table

#: Sequences in a record batch.
ROWS = 512


def _list_of(values: np.ndarray, kind: pa.DataType, length: int) -> pa.FixedSizeListArray:
    return pa.FixedSizeListArray.from_arrays(pa.array(values, kind), length)


class SequenceWriter:
    """Writes a stream of ids as sequences of ``length`` tokens."""

    def __init__(self, sink, length: int, id_type: pa.DataType):
        self.length, self.id_type = length, id_type
        self.schema = pa.schema({"ids": pa.list_(id_type, length), "mask": pa.list_(pa.bool_(), length)})
        self.stream = pa.ipc.new_stream(sink, self.schema)
        self.waiting, self.count = np.zeros(0, id_type.to_pandas_dtype()), 0

    def write(self, ids: np.ndarray) -> None:
        self.count += len(ids)
        self.waiting = np.append(self.waiting, ids.astype(self.waiting.dtype))
        step = self.length * ROWS
        whole = len(self.waiting) // step * step
        for start in range(0, whole, step):
            self._batch(self.waiting[start : start + step], step)
        self.waiting = self.waiting[whole:]

    def _batch(self, ids: np.ndarray, size: int) -> None:
        mask = np.arange(size) < len(ids)
        padded = np.append(ids, np.zeros(size - len(ids), ids.dtype))
        self.stream.write_batch(pa.record_batch([_list_of(padded, self.id_type, self.length), _list_of(mask, pa.bool_(), self.length)], schema=self.schema))

    def close(self) -> None:
        if len(self.waiting):
            self._batch(self.waiting, -(-len(self.waiting) // self.length) * self.length)
        self.stream.close()


class SequenceFile:
    """Random access to the sequences of a file."""

    def __init__(self, path: str):
        files, inner = fs.FileSystem.from_uri(path)
        source = pa.memory_map(inner) if isinstance(files, fs.LocalFileSystem) else files.open_input_file(inner)
        self.batches = list(pa.ipc.open_stream(source))
        self.length = self.batches[0].schema.field("ids").type.list_size

    def __len__(self) -> int:
        return sum(b.num_rows for b in self.batches)

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """The ids of sequence i, as a view of the file, and its mask."""
        row = self.batches[i // ROWS].slice(i % ROWS, 1)
        return row.column("ids").flatten().to_numpy(), row.column("mask").flatten()

    def tokens(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from place ``start`` of the file's stream of tokens."""
        size, found = ROWS * self.length, []
        while count > 0:
            ids = self.batches[start // size].column("ids").flatten()[start % size :][:count]
            found.append(ids.to_numpy())
            start, count = start + len(ids), count - len(ids)
        return found[0] if len(found) == 1 else np.concatenate(found or [np.zeros(0, np.uint16)])


def write(docs: DataFrame, folder: str, tokenizer_path: str, length: int = 2048, end_id: int = 0, wide_ids: bool = False) -> DataFrame:
    """Write the ids of all documents below ``folder``; a table that tells where each document is.

    Documents are in ascending order of ``doc_id`` (NULL first), within and across
    files; each ends with ``end_id``, and a NULL text is an empty one.  Ids take 16 bits
    unless ``wide_ids`` is set.  The table has ``doc_id``, ``file``, ``file_start`` (ids
    before the document in its file), ``n_tokens`` and ``start`` (ids before it in all
    files).  It names only files of tasks that succeeded: a task that is run again
    writes a new file.
    """
    id_type = pa.uint32() if wide_ids else pa.uint16()

    def save(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.tokenizer(tokenizer_path)
        writer = None
        for block in textblocks.blocks(batches):
            if writer is None:
                name = f"{folder}/{uuid.uuid4().hex}.arrow"
                files, inner = fs.FileSystem.from_uri(name)
                files.create_dir(inner.rpartition("/")[0], recursive=True)
                sink = files.open_output_stream(inner)
                writer = SequenceWriter(sink, length, id_type)
            ids, bounds = tokens.with_end(*tokens.encode_block(block.column("text"), *encode), end_id)
            if not wide_ids and ids.max() > 65_535:
                raise ValueError("the vocabulary needs wide_ids")
            before = writer.count
            writer.write(ids)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array([name] * block.num_rows), pa.array(before + bounds[:-1]), pa.array(np.diff(bounds))],
                ["doc_id", "file", "file_start", "n_tokens"],
            )
        if writer is not None:
            writer.close()
            sink.close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    placed = write_table(ordered.mapInArrow(save, "doc_id long, file string, file_start long, n_tokens long"), f"{folder}/index")
    # One row for each file; equal ids always share a file, so the first id orders the files.
    files = placed.groupBy("file").agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("file_tokens"))
    before = F.coalesce(F.sum("file_tokens").over(Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return placed.join(files.select("file", before.alias("before")), "file").withColumn("start", F.col("before") + F.col("file_start")).drop("before")


def read(placed: DataFrame, make: Callable[[np.ndarray], object], added: str) -> DataFrame:
    """Read documents back from their files: ``make`` gets the ids of one document and returns the ``added`` value.

    Rows of one file are read together, from any of its places.
    """
    schema = T.StructType(placed.schema.fields + T.StructType.fromDDL(added).fields)
    kind = T.StructType.fromDDL(added).fields[0].dataType

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, opened = None, None
        for batch in batches:
            found = []
            for file, start, count in zip(*(batch.column(c).to_pylist() for c in ("file", "file_start", "n_tokens"))):
                if file != name:
                    name, opened = file, SequenceFile(file)
                found.append(make(opened.tokens(start, count)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, to_arrow_type(kind))], schema.names)

    return placed.sortWithinPartitions("file", "file_start").mapInArrow(run, schema)
