"""Language of whole texts by the nearest of several centroids per language.

A text is a vector of hashed three-byte sequences, weighted by TF-IDF and scaled to
length 1.  Training clusters the vectors of each language; a text gets the language of
the centroid with the highest cosine, and is rejected if even that one is too far away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncframe.llm import textblocks

DIMENSIONS = 4096
#: Predicted where a text has no letter.
UNDETERMINED = "und"
_ROWS = 256
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[b for b in range(128) if not chr(b).isalpha()]] = 32


@dataclass
class Model:
    """``centroids`` are rows of length 1, those of ``labels[i]`` at row i; ``floors`` are the least cosines accepted."""

    labels: list[str]
    weights: np.ndarray
    centroids: np.ndarray
    floors: np.ndarray


def counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Counts of hashed three-byte sequences, a row for each text, some texts at a time.

    Letters count in lower case, and any other ASCII character as a space.
    """
    for start in range(0, len(texts), _ROWS):
        part = texts.slice(start, _ROWS)
        data, bounds = textblocks.utf8(part)
        data = _PLAIN[textblocks.lower_ascii(data)]
        capital = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)  # À to Þ
        data[1:][capital] += 32
        starts, number = textblocks.windows_inside(bounds, 3)
        grams = np.zeros(max(len(data) - 2, 0), np.uint32)
        for i in range(3):
            grams = grams * np.uint32(0x01000193) + data[i : len(grams) + i]
        grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(20)
        cells = np.repeat(np.arange(len(part)) * DIMENSIONS, number) + grams[starts]
        yield np.bincount(cells, minlength=len(part) * DIMENSIONS).reshape(len(part), DIMENSIONS)


def vectors(counted: np.ndarray, weights: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counted, dtype=np.float32) * weights
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def cluster(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Centroids of length 1 by spherical k-means; each starts at the row farthest from those before it."""
    centres = [rows.mean(axis=0)]
    while len(centres) < min(k, len(rows)):
        centres.append(rows[np.argmin((rows @ np.stack(centres).T).max(axis=1))])
    centres = np.stack(centres)
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = np.stack([rows[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


def fit(docs: DataFrame, sample: int = 3000, centroids: int = 4, tolerance: float = 0.25) -> Model:
    """Train on documents with a ``lang``.

    ``sample`` bounds the documents that are fitted, in all languages together; which
    they are follows from a hash of their ids.  A text is later rejected if its cosine is
    below ``tolerance`` times the least one of 99 % of its language's training texts.
    Without such documents the model knows no language.
    """
    labelled = docs.where("lang is not null and text is not null")
    share = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not share:
        return Model([], np.zeros(0, np.float32), np.zeros((0, 0), np.float32), np.zeros(0, np.float32))
    each = sample / len(share)
    parts = F.create_map(*(F.lit(x) for lang, n in share.items() for x in (lang, min(1.0, each / n))))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000)) / 1e6
    rows = labelled.where(draw < parts[F.col("lang")]).select("lang", "text").toArrow()
    if not rows.num_rows:  # few documents, and none was drawn
        rows = labelled.select("lang", "text").limit(sample).toArrow()
    rows = rows.take(pc.sort_indices(rows, [("lang", "ascending"), ("text", "ascending")])).combine_chunks()
    counted = np.concatenate([c.astype(np.float32) for chunk in rows.column("text").chunks for c in counts(chunk)])
    weights = (np.log((1 + len(counted)) / (1 + (counted > 0).sum(axis=0))) + 0.1).astype(np.float32)
    scaled, langs = vectors(counted, weights), np.array(rows.column("lang").to_pylist(), object)
    labels, centres, floors = [], [], []
    for lang in sorted(set(langs)):
        own = scaled[langs == lang]
        found = cluster(own, centroids)
        labels += [lang] * len(found)
        centres.append(found)
        floors += [tolerance * float(np.quantile((own @ found.T).max(axis=1), 0.01))] * len(found)
    return Model(labels, weights, np.concatenate(centres), np.array(floors, np.float32))


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``rejected``.

    A text that is NULL or has no letter is ``und``, with a score of 0, and rejected.
    If the model knows no language, all texts are ``und``, but those with a letter are not
    rejected.  Only the text is read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed by the parameters of fit

    def make(block: pa.RecordBatch):
        fitted, texts = shared.value, pc.fill_null(block.column("text"), "")
        if not fitted.labels:
            letters = pc.match_substring_regex(texts, r"\pL")
            return None, [pa.array([UNDETERMINED] * len(texts)), pa.array(np.zeros(len(texts))), pc.invert(letters)]
        cosines = np.concatenate([vectors(c, fitted.weights) @ fitted.centroids.T for c in counts(texts)])
        best = cosines.argmax(axis=1)
        score = np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(np.float64)
        letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
        names = np.where(letters, np.array(fitted.labels, object)[best], UNDETERMINED)
        return None, [pa.array(names, pa.string()), pa.array(np.where(letters, score, 0.0)), pa.array(~letters | (score < fitted.floors[best]))]

    return textblocks.derive(docs, make, "lang_pred string, score double, rejected boolean")
