"""A compressed full-text index over sequences of words.

The text is kept as its Burrows-Wheeler transform in a wavelet matrix, one bit vector per
bit of a symbol.  Backward search narrows, symbol by symbol from the right, the range of
suffixes that begin with a pattern.
"""

from __future__ import annotations

import numpy as np

#: Suffixes are sorted by this many symbols, so patterns must be shorter.
DEPTH = 64


class Bits:
    """A packed bit vector that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int32)[:-1]).astype(np.int32)
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        mask = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The suffixes of a text in the order of their first DEPTH symbols."""
    n = len(text)
    rank, width = text.astype(np.int64), 1
    while True:
        after = np.zeros(n, np.int64)
        after[: n - width] = rank[width:] + 1
        keys = rank * (int(after.max()) + 1) + after
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
        width *= 2
        if width >= DEPTH or rank[order[-1]] == n - 1:
            return order


class WordIndex:
    """An index of ``text``, an array of numbers."""

    def __init__(self, text: np.ndarray):
        self.symbols, codes = np.unique(text, return_inverse=True)
        self.order = suffix_order(codes)
        self.first = np.append(0, np.cumsum(np.bincount(codes))).astype(np.int64)
        row = codes[self.order - 1]
        self.levels = []
        for level in range(max(1, int(len(self.symbols) - 1).bit_length()) - 1, -1, -1):
            bits = (row >> level) & 1 == 1
            self.levels.append((level, Bits(bits)))
            row = np.concatenate([row[~bits], row[bits]])
        self.start = self._walk(np.arange(len(self.symbols)), np.zeros(len(self.symbols), np.int64))
        self.codes = codes

    def _walk(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for level, bits in self.levels:
            ones = bits.ones(place)
            place = np.where((symbol >> level) & 1 == 1, bits.zeros + ones, place - ones)
        return place

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of the patterns with one more symbol on the left."""
        both = self._walk(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
        moved = both.reshape(2, -1) + (self.first[symbol] - self.start[symbol])
        return moved[0], moved[1]

    def repeats(self, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of the windows of ``width`` symbols at ``starts`` stand in the text more than once, and their ranges.

        A window is given up as soon as what has been read of it stands there only once.
        """
        live = np.arange(len(starts))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.codes))
        for back in range(width - 1, -1, -1):
            low, high = self.extend(self.codes[starts[live] + back], low, high)
            several = high - low > 1
            live, low, high = live[several], low[several], high[several]
        return live, low, high
