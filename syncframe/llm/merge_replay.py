"""Byte-level BPE encoding by replaying merges over all distinct words at once, and decoding.

The words of a block are laid out as one row of symbols.  An index lists, for each
rank, the places of the symbol pairs that merge at that rank.  Ranks are taken in
ascending order; each merge touches only its two neighbours, whose new pairs enter
the index under their own ranks.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncframe.llm import textblocks, tokens

_NEVER = np.iinfo(np.int32).max


class Merges:
    """A rank file: one base64 token and its rank on each line.  Ranks are the token ids."""

    def __init__(self, path: str, pattern: str):
        with open(path, "rb") as lines:
            self.rank = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.spelling = {rank: token for token, rank in self.rank.items()}
        self.split = regex.compile(pattern).findall
        self.of_byte = np.array([self.rank[bytes([b])] for b in range(256)], np.int32)
        pairs = [self.rank.get(bytes([a, b]), _NEVER) for a in range(256) for b in range(256)]
        self.of_pair = np.array(pairs, np.int32).reshape(256, 256)

    def encode(self, chunks: list[str]) -> list[list[int]]:
        """The ids of each chunk; each match of the split pattern is a word of its own."""
        words, count = [], []
        for chunk in chunks:
            found = self.split(chunk)
            words += found
            count.append(len(found))
        ids, sizes = self.replay([w.encode() for w in words])
        ends = [0, *accumulate(sizes)]
        of_chunk = [ends[i] for i in accumulate(count, initial=0)]
        return [ids[a:b] for a, b in zip(of_chunk, of_chunk[1:])]

    def replay(self, words: list[bytes]) -> tuple[list[int], list[int]]:
        """The ids of all words in a row, and how many each has."""
        # A gap, marked -1, stands before each word and after the last one.
        row = np.frombuffer(b"\0" + b"\0".join(words) + b"\0", np.uint8)
        gaps = np.cumsum([0, *(len(w) + 1 for w in words)])
        symbols = self.of_byte[row]
        symbols[gaps] = -1
        first = self.of_pair[row[:-1], row[1:]]
        first[gaps[:-1]] = first[gaps[1:] - 1] = _NEVER
        places = np.flatnonzero(first != _NEVER)
        places = places[np.argsort(first[places], kind="stable")]
        ranks, starts = np.unique(first[places], return_index=True)
        index = {r: p.tolist() for r, p in zip(ranks.tolist(), np.split(places, starts[1:]))} if len(ranks) else {}
        heap = ranks.tolist()

        symbol, after, before = symbols.tolist(), list(range(1, len(row) + 1)), list(range(-1, len(row) - 1))
        rank_of, spelling = self.rank.get, self.spelling
        while heap:
            rank = heapq.heappop(heap)
            token = spelling[rank]
            waiting = sorted(index.pop(rank))
            for done, i in enumerate(waiting, 1):
                j = after[i]
                k = after[j] if symbol[i] >= 0 and symbol[j] >= 0 else i
                if k - i != len(token):  # one of the two was merged with another neighbour
                    continue
                symbol[i], symbol[j], after[i], before[k] = rank, -1, k, i
                left = before[i]
                for at, a, b in ((left, symbol[left], rank), (i, rank, symbol[k])):
                    if a >= 0 and b >= 0 and (made := rank_of(spelling[a] + spelling[b])) is not None:
                        if made in index:
                            index[made].append(at)
                        else:
                            index[made] = [at]
                            heapq.heappush(heap, made)
                if heap and heap[0] < rank and done < len(waiting):  # a lower rank goes first
                    index[rank] = waiting[done:]
                    heapq.heappush(heap, rank)
                    break
        symbols = np.array(symbol, np.int32)
        alive = np.append(0, np.cumsum(symbols >= 0))
        return symbols[symbols >= 0].tolist(), np.diff(alive[gaps]).tolist()


@lru_cache(maxsize=2)
def _encoder(path: str, pattern: str) -> tokens.Remembered:
    return tokens.Remembered(Merges(path, pattern).encode)


@lru_cache(maxsize=2)
def _spellings(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens in a row by rank, where each begins, and its length."""
    with open(path, "rb") as lines:
        spelling = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    size = np.zeros(max(spelling) + 1, np.int32)
    size[list(spelling)] = list(map(len, spelling.values()))
    return np.frombuffer(b"".join(spelling[r] for r in sorted(spelling)), np.uint8), np.cumsum(size) - size, size


def encode(docs: DataFrame, rank_path: str, pattern: str) -> DataFrame:
    """``docs`` with the token ids of each text as ``token_ids``; a NULL text is an empty one."""

    def make(block: pa.RecordBatch):
        ids, bounds = tokens.encode_block(block.column("text"), _encoder(rank_path, pattern))
        return None, [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))]

    return textblocks.derive(docs, make, "token_ids array<int>")


def decode(encoded: DataFrame, rank_path: str) -> DataFrame:
    """``encoded`` with the bytes that its ``token_ids`` stand for as ``decoded``; NULL ids stand for none."""

    def make(block: pa.RecordBatch):
        lists = block.column("token_ids").fill_null([])
        ids, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        flat, ends = tokens.gather(*_spellings(rank_path), ids)
        bounds = np.append(0, ends)[np.append(0, np.cumsum(sizes))]
        return None, [pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(flat)])]

    return textblocks.derive(encoded, make, "decoded binary", text="token_ids")


def digests(docs: DataFrame, rank_path: str, pattern: str) -> DataFrame:
    """Per document, SHA-256 of its ids in decimal, joined by commas, and of the bytes they decode to."""
    decoded = decode(encode(docs.select("doc_id", "text"), rank_path, pattern).drop("text"), rank_path)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
