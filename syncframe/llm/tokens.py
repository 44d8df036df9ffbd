"""Token ids of whole texts for byte-level BPE vocabularies.

A byte-level tokenizer splits a text into small pieces before it merges anything,
and some of those splits can be seen from two neighbouring characters alone: where
white space follows something else, and where an ASCII character that is no letter
follows a letter.  Texts are cut there, each distinct chunk of a block is encoded
once, and the ids are put together again.  The ids are those of the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from syncframe.llm import textblocks

_ASCII = np.arange(256)
_LETTER = ((_ASCII >= 65) & (_ASCII <= 90)) | ((_ASCII >= 97) & (_ASCII <= 122))
_SPACE = ((_ASCII >= 9) & (_ASCII <= 13)) | (_ASCII == 32)
_VISIBLE = (_ASCII > 32) & (_ASCII < 127)
_NO_LETTER = (_ASCII < 128) & ~_LETTER


def chunk_starts(data: np.ndarray, bounds: np.ndarray, special: re.Pattern | None = None) -> np.ndarray:
    """Where texts may be cut without changing their tokens; every text begins a chunk.

    Matches of ``special`` are never cut inside and always stand alone.
    """
    cut = np.zeros(len(data), bool)
    if len(data) > 1:
        before, here = data[:-1], data[1:]
        # The two-byte letters U+00C0 to U+00FF, but for the signs of multiplication and division.
        accented = np.zeros(len(before), bool)
        accented[1:] = (before[:-1] == 0xC3) & (before[1:] != 0x97) & (before[1:] != 0xB7)
        cut[1:] = (_SPACE[here] & (_VISIBLE[before] | accented)) | (_NO_LETTER[here] & (_LETTER[before] | accented))
    if special is not None:
        for found in special.finditer(data.tobytes()):
            cut[found.start() + 1 : found.end()] = False
            cut[found.start()] = True
            if found.end() < len(data):
                cut[found.end()] = True
    cut[bounds[bounds < len(data)]] = True
    return np.flatnonzero(cut)


class Remembered:
    """Results per distinct chunk, kept from block to block while there are fewer than ``limit`` of them.

    ``compute`` gives a list of numbers for each of the chunks it is handed.
    """

    #: Chunks handed to ``compute`` at a time, which bounds the memory it needs.
    AT_ONCE = 20_000

    def __init__(self, compute: Callable[[list[str]], Sequence[Sequence[int]]], limit: int = 1_500_000):
        self.compute, self.limit = compute, limit
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.binary())
        self.flat, self.size = np.zeros(0, np.uint32), np.zeros(0, np.int32)

    def __call__(self, distinct: pa.BinaryArray) -> np.ndarray:
        """The place of each chunk among those known; ``flat`` and ``size`` hold their results."""
        if len(self.known) > self.limit:
            self._forget()
        place = pc.index_in(distinct, value_set=self.known)
        new = pc.is_null(place)
        chunks = distinct.filter(new)
        if len(chunks):
            flat, sizes = [self.flat], [self.size]
            for start in range(0, len(chunks), self.AT_ONCE):
                found = self.compute(chunks.slice(start, self.AT_ONCE).cast(pa.string()).to_pylist())
                sizes.append(np.fromiter(map(len, found), np.int32, len(found)))
                flat.append(np.fromiter(chain.from_iterable(found), np.uint32, int(sizes[-1].sum())))
            self.flat, self.size = np.concatenate(flat), np.concatenate(sizes)
            place = pc.replace_with_mask(place, new, pa.array(np.arange(len(self.known), len(self.size)), pa.int32()))
            self.known = pa.concat_arrays([self.known, chunks])
        return place.to_numpy()


def encode_block(texts: pa.Array, encode: Remembered, special: re.Pattern | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and where those of each text begin; NULL counts as an empty text."""
    data, bounds = textblocks.utf8(texts)
    starts = chunk_starts(data, bounds, special)
    code, distinct = textblocks.pieces(data, starts)
    place = encode(distinct)
    ids, ends = gather(encode.flat, np.cumsum(encode.size) - encode.size, encode.size, place[code])
    return ids, np.append(0, ends)[np.searchsorted(starts, bounds)]


def gather(flat: np.ndarray, first: np.ndarray, size: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put the runs ``flat[first[c]:first[c] + size[c]]`` for all c of ``code`` in a row; also where each ends."""
    sizes = size[code]
    ends = np.cumsum(sizes, dtype=np.int64)
    place = np.repeat((first[code] - (ends - sizes)).astype(np.int32), sizes)
    place += np.arange(len(place), dtype=np.int32)
    return flat[place], ends


@lru_cache(maxsize=2)
def tokenizer(path: str) -> tuple[Remembered, re.Pattern | None]:
    """The encoder of a tokenizer file, and a pattern for its special strings, which it finds inside texts."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark keeps the other cores busy
    loaded = Tokenizer.from_file(path)
    names = sorted((t.content.encode() for t in loaded.get_added_tokens_decoder().values()), key=len, reverse=True)

    def encode(texts: list[str]) -> list[list[int]]:
        return [found.ids for found in loaded.encode_batch_fast(texts, add_special_tokens=False)]

    return Remembered(encode), re.compile(b"|".join(map(re.escape, names))) if names else None


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after those of each text."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
