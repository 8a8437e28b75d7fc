"""Hard negatives against scoring all rows, on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from martforge.llm import hard_negatives as mining

ROWS = "vec_id long, label int, vector array<long>, rank int, code string"


def brute_force(ids, labels, vectors, anchors):
    found = []
    for i in np.flatnonzero(anchors):
        scores = vectors @ vectors[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if j != i and labels[j] == labels[i]][:5]:
            fits = [j for j in order if labels[j] != labels[i] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            found += [(ids[i], ids[p], rank, ids[j], scores[p], scores[j]) for rank, j in enumerate(fits[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("width, spread", [(64, 40), (70, 3), (2, 5)])
def test_equals_scoring_all_rows(spark, monkeypatch, width, spread):
    """Close vectors around few centres, with many equal scores, in several blocks."""
    monkeypatch.setattr(mining, "ANCHOR_BLOCK", 20)
    monkeypatch.setattr(mining, "ROW_BLOCK", 150)
    random = np.random.default_rng(width)
    centres = random.integers(-90, 90, (6, width))
    vectors = centres[random.integers(0, 6, 400)] + random.integers(-spread, spread + 1, (400, width))
    vectors[50:90] = vectors[50]
    ids, labels = random.permutation(1000)[:400], random.integers(0, 4, 400)
    rows = [(int(i), int(label), v.tolist(), 1, "c") for i, label, v in zip(ids, labels, vectors)]
    odd = [(5000, None, [1] * width, 1, "c"), (5010, 1, None, 1, "c"), (5020, 1, [None] * width, 1, "c"), (None, 1, [1] * width, 1, "c")]
    found = mining.hard_negatives(spark.createDataFrame(rows + odd, ROWS), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(ids, labels, vectors, ids % 10 == 0)


def test_score_bounds_hold_and_tell_rows_apart():
    random = np.random.default_rng(1)
    centre = random.standard_normal(64)
    close, far = np.rint(200 * (centre + 0.05 * random.standard_normal((300, 64)))), np.rint(200 * random.standard_normal((3000, 64)))
    rows, queries = np.concatenate([close, far, np.zeros((1, 64))]), close[:9]
    turned = rows @ mining.rotation(64)
    low, high = mining.score_bounds(queries, mining.words_of(turned >= 0), np.linalg.norm(turned, axis=1), np.abs(turned).sum(axis=1) / 8)
    scores = queries @ rows.T
    assert (low <= scores).all() and (scores <= high).all()
    assert (high[:, 300:] < np.sort(scores, axis=1)[:, -5:-4]).mean() > 0.9


def test_copies_of_an_anchor_can_be_its_positives(spark):
    rows = [(10, 1, [4, 0], 1, "c"), (10, 1, [4, 0], 1, "c"), (3, 2, [3, 1], 1, "c"), (4, 2, [3, 9], 1, "c"), (5, 2, [1], 1, "c")]
    found = mining.hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") == 10)
    assert sorted(map(tuple, found.collect())) == [(10, 10, 1, 3, 16, 12)] * 2 + [(10, 10, 2, 4, 16, 12)] * 2


def test_no_vectors_give_no_rows(spark):
    assert mining.hard_negatives(spark.createDataFrame([], ROWS), F.col("vec_id") == 10).count() == 0
