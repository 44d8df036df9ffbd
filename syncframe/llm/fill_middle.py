"""Fill-in-the-middle training texts from a piece table.

The texts of a block lie in one buffer that never changes, the sentinels in another.  A
document is a list of pieces, each a stretch of one of the buffers.  Cutting a document
splits a piece, arranging it puts the pieces into another order, and the inverse order
restores it; no text is copied for any of this.  Digests are fed piece by piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from syncframe.llm import textblocks

#: Marks before the prefix, the suffix and the middle.
SENTINELS = (b"<P>", b"<S>", b"<M>")
PREFIX, SUFFIX, MIDDLE = SENTINELS
#: The parts of a document in the order in which each form holds them.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: The parts as they stand in the document.
READING = (PREFIX, MIDDLE, SUFFIX)
PLAIN = "plain"


class Piece(NamedTuple):
    """The bytes from ``start`` up to ``end`` of a buffer."""

    buffer: memoryview
    start: int
    end: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        """Two pieces that meet ``at`` a position of the buffer."""
        return Piece(self.buffer, self.start, at), Piece(self.buffer, at, self.end)

    @property
    def data(self) -> memoryview:
        return self.buffer[self.start : self.end]


MARKS = {mark: Piece(memoryview(mark), 0, len(mark)) for mark in SENTINELS}


def arrange(document: Piece, first: int, second: int, form: str) -> list[Piece]:
    """Cut a document at two positions and put the parts, each after its mark, into the order of ``form``."""
    prefix, rest = document.cut(first)
    middle, suffix = rest.cut(second)
    parts = dict(zip(READING, (prefix, middle, suffix)))
    return [piece for mark in ORDERS[form] for piece in (MARKS[mark], parts[mark])]


def restore(output: Piece, form: str) -> list[Piece]:
    """The pieces of an arranged text in the order in which they stood before, without the marks."""
    if form == PLAIN:
        return [output]
    parts, rest, data = {}, output, bytes(output.data)
    ends = [data.index(mark) for mark in ORDERS[form][1:]] + [len(data)]
    for mark, end in zip(ORDERS[form], ends):
        part, rest = rest.cut(output.start + end)
        parts[mark] = part.cut(part.start + len(mark))[1]
    return [parts[mark] for mark in READING]


def digest(pieces: Iterable[Piece]) -> str:
    """The SHA-256 of the pieces one after the other."""
    state = hashlib.sha256()
    for piece in pieces:
        state.update(piece.data)
    return state.hexdigest()


def _numbers(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers that depend on the document's id alone."""
    found = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(found[i : i + 4]) for i in range(0, 16, 4)]


def _characters(piece: Piece) -> int:
    """Code points of a piece: its bytes other than those that continue one."""
    data = np.frombuffer(piece.data, np.uint8)
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def transform(docs: DataFrame, seed: int = 7, arranged: int = 100, suffix_first: int = 50) -> DataFrame:
    """``docs`` with their texts arranged for learning to fill a gap.

    A text is cut between lines at two places that follow from ``seed`` and ``doc_id``.
    ``arranged`` of 100 documents are rearranged, ``suffix_first`` of 100 of those with the
    suffix at the front.  Adds ``n`` (lines), ``form`` (``plain``, ``psm`` or ``spm``),
    ``prefix_chars`` and ``middle_chars``, ``output`` (the new text) and its
    ``output_sha256``; other columns with these names are replaced.

    A NULL text is an empty one.  Empty texts and those that hold a mark already stay as
    they are (``plain``, without counts).  Documents without an id are all cut by the same
    numbers; repeated rows give equal results.
    """

    def make(block: pa.RecordBatch) -> tuple[None, list[pa.Array]]:
        data, bounds = textblocks.utf8(block.column("text"))
        whole = np.ascontiguousarray(data)
        buffer = memoryview(whole)
        line_ends = np.flatnonzero(whole == 0x0A) + 1
        first_line = np.searchsorted(line_ends, bounds, "right")
        found = []
        texts = bytearray()
        offsets = [0]
        for row, doc_id in enumerate(block.column("doc_id").to_pylist()):
            document = Piece(buffer, int(bounds[row]), int(bounds[row + 1]))
            ends = line_ends[first_line[row] : first_line[row + 1]]
            last_open = document.end > document.start and (not len(ends) or ends[-1] != document.end)
            n = len(ends) + int(last_open)
            h1, h2, h3, h4 = _numbers(doc_id, seed)
            text = bytes(document.data)
            if not text or any(mark in text for mark in SENTINELS) or h3 % 100 >= arranged:
                form, pieces, counts = PLAIN, [document], (None, None)
            else:
                form = "spm" if h4 % 100 < suffix_first else "psm"
                units = sorted((h1 % (n + 1), h2 % (n + 1)))
                first, second = (document.start if u == 0 else int(ends[u - 1]) if u <= len(ends) else document.end for u in units)
                pieces = arrange(document, first, second, form)
                counts = _characters(Piece(buffer, document.start, first)), _characters(Piece(buffer, first, second))
            for piece in pieces:
                texts += piece.data
            offsets.append(len(texts))
            found.append((n, form, *counts, digest(pieces)))
        n, form, prefix, middle, digests = zip(*found)
        output = pa.Array.from_buffers(pa.large_string(), len(found), [None, pa.py_buffer(np.array(offsets, np.int64)), pa.py_buffer(bytes(texts))])
        return None, [pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), output.cast(pa.string()), pa.array(digests)]

    added = "n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"
    return textblocks.derive(docs, make, added)


def restored(arranged: DataFrame) -> DataFrame:
    """``arranged`` with the ``restored`` text and its ``restored_sha256``, from ``output`` and ``form`` alone.

    A row without a form is taken as plain, one without an output as empty.
    """

    def make(block: pa.RecordBatch) -> tuple[None, list[pa.Array]]:
        data, bounds = textblocks.utf8(block.column("output"))
        buffer = memoryview(np.ascontiguousarray(data))
        texts, digests = [], []
        for row, form in enumerate(block.column("form").to_pylist()):
            pieces = restore(Piece(buffer, int(bounds[row]), int(bounds[row + 1])), form or PLAIN)
            texts.append(b"".join(piece.data for piece in pieces))
            digests.append(digest(pieces))
        return None, [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(digests, pa.string())]

    return textblocks.derive(arranged, make, "restored string, restored_sha256 string", text="output")
