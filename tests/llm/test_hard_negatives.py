"""Hard negatives against a full comparison in plain Python."""

import math
import random

import numpy as np
import pytest

from syncframe.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string, angles int"


def plain_version(rows, positives=5, negatives=10):
    kept = {}
    for i, label, vector in rows:
        if None not in (i, label, vector) and vector and all(x is not None and math.isfinite(x) for x in vector):
            kept[i] = (label, [math.floor(float(np.float32(x)) * 256) for x in vector])
    found = set()
    for a, (label, vector) in kept.items():
        if a % 100:
            continue
        score = {i: sum(x * y for x, y in zip(vector, v)) for i, (_, v) in kept.items() if i != a and len(v) == len(vector)}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if kept[i][0] == label][:positives]:
            near = [i for i in order if kept[i][0] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found |= {(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(near[:negatives], 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    """Invented vectors around a few centres: many ties, repeated rows, and unusable ones."""
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    found = []
    for i in range(900):
        centre = centres[min(i % 7, 3)]  # one group holds more than half
        found.append((i, rng.choice([0, 1, 1, 2]), [round(x + rng.gauss(0, 0.3), 1) for x in centre]))
    found += [(1000 + i, i % 2, [float(i % 5), 1.0]) for i in range(120)]  # of another length
    found += [(2000, 1, None), (2100, None, [1.0] * 6), (2200, 1, [1.0, None] * 3), (2300, 1, [float("nan")] * 6), (2400, 1, [float("inf")] * 6), (2500, 1, []), (None, 1, [1.0] * 6), (2600, 1, [0.0] * 6)]
    return found + found[:50]


def mined(spark, rows, **options):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    return {tuple(r) for r in hard_negatives.mine(table, **options).collect()}


def test_equal_to_comparing_everything(spark, rows):
    want = plain_version(rows)
    assert len(want) > 200 and mined(spark, rows) == want
    assert mined(spark, rows, positives=2, negatives=3) == plain_version(rows, 2, 3)


def test_anchors_in_several_blocks(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 4)
    assert mined(spark, rows) == plain_version(rows)


def test_scores_beyond_double_precision(spark):
    big = [(i, i % 2, [2.0**20 + i, 2.0**21 - 3 * i, 1.0 + i]) for i in range(0, 40)]
    assert mined(spark, big) == plain_version(big)
    assert mined(spark, []) == set()


def test_bounds_hold_and_exclude_rows():
    rng = np.random.default_rng(1)
    references = np.linalg.qr(rng.standard_normal((8, 8)))[0]

    def some(centre, count):
        vectors = np.floor(256 * (centre + 0.05 * rng.standard_normal((count, 8))))
        norms = np.linalg.norm(vectors, axis=1)
        return hard_negatives.Rows(np.arange(count), np.zeros(count), vectors, norms, hard_negatives.angles(vectors, norms, references).astype(np.float32))

    anchors, alike, apart = some(references[0], 9), some(references[0], 20), some(references[1], 20)
    for group in (alike, apart):
        low, high = hard_negatives.score_bounds(anchors, group)
        exact = anchors.vectors @ group.vectors.T
        assert (low <= exact.min(axis=1)).all() and (high >= exact.max(axis=1)).all()
    assert hard_negatives.score_bounds(anchors, apart)[1].max() < hard_negatives.score_bounds(anchors, alike)[0].min()
