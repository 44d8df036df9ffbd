"""Token counts of whole texts for a BPE piece vocabulary, without making any ids.

Each distinct chunk of text starts as a linked list of characters.  A heap gives the
adjacent pair that merges first, again and again; the number of tokens is the number of
characters less the number of merges.  Texts are cut into chunks wherever no piece of
the vocabulary holds the two neighbouring bytes, as no merge can cross such a place.
"""

from __future__ import annotations

import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from syncframe.llm import textblocks, tokens

#: Stands for a space in the vocabulary.
SPACE = "▁"


class PieceVocabulary:
    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        if model.normalize(" a  ① ") != f"{SPACE}{SPACE}a{SPACE}{SPACE}①{SPACE}":
            raise ValueError("only vocabularies that leave texts as they are, but for a leading space, are supported")
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        #: What merges first has the lowest value.
        self.order = {model.id_to_piece(i).replace(SPACE, " "): -model.get_score(i) for i in ids}
        self.joined = np.zeros((256, 256), bool)
        for piece in self.order:
            raw = np.frombuffer(piece.encode(), np.uint8)
            self.joined[raw[:-1], raw[1:]] = True
        self.joined[:, 0x80:0xC0] = True  # never cut inside a character

    def count(self, chunk: str) -> int:
        """Tokens of a chunk; a character outside the vocabulary counts once for each of its bytes."""
        order, n = self.order, len(chunk)
        if chunk in order and n == 1:
            return 1
        symbol, after, before = [*chunk, ""], list(range(1, n + 2)), list(range(-1, n))
        heap = [(order[p], i, 2) for i in range(n - 1) if (p := chunk[i : i + 2]) in order]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, i, size = heapq.heappop(heap)
            j = after[i]
            if not symbol[i] or j >= n or len(symbol[i]) + len(symbol[j]) != size:
                continue  # one of the two was merged with another neighbour
            merges += 1
            symbol[i] += symbol[j]
            symbol[j] = ""
            k = after[i] = after[j]
            before[k] = i
            left = before[i]
            if left >= 0 and (p := symbol[left] + symbol[i]) in order:
                heapq.heappush(heap, (order[p], left, len(p)))
            if k < n and (p := symbol[i] + symbol[k]) in order:
                heapq.heappush(heap, (order[p], i, len(p)))
        return n - merges + sum(len(s.encode()) - 1 for s in symbol if len(s) == 1 and s not in order)


@lru_cache(maxsize=2)
def _counter(path: str) -> tuple[PieceVocabulary, tokens.Remembered]:
    vocabulary = PieceVocabulary(path)
    return vocabulary, tokens.Remembered(lambda chunks: [(vocabulary.count(c),) for c in chunks])


def count_block(texts: pa.Array, path: str) -> np.ndarray:
    vocabulary, counts = _counter(path)
    texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
    texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " "))
    data, bounds = textblocks.utf8(texts)
    cut = np.ones(len(data), bool)
    cut[1:] = ~vocabulary.joined[data[:-1], data[1:]]
    cut[bounds[bounds < len(data)]] = True
    starts = np.flatnonzero(cut)
    code, distinct = textblocks.pieces(data, starts)
    place = counts(distinct)
    return np.diff(np.append(0, np.cumsum(counts.flat[place[code]], dtype=np.int64))[np.searchsorted(starts, bounds)])


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of each text; both are 0 for an empty or NULL text."""

    def make(block: pa.RecordBatch):
        texts = block.column("text")
        return None, [pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()), pa.array(count_block(texts, model_path))]

    return textblocks.derive(docs, make, "n_bytes long, n_tokens long")
