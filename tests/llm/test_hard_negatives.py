"""Hard negatives against scores of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import hard_negatives
from shoplens.llm.hard_negatives import codes, score_intervals


def plain(rows, anchor, positives=5, negatives=5):
    """The same result from every pair's score."""
    usable = {}
    for i, label, vector in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = (label, [math.floor(256 * x) for x in vector])
    found = []
    for a in filter(anchor, usable):
        scores = sorted((-sum(x * y for x, y in zip(usable[a][1], vector)), i, label)
                        for i, (label, vector) in usable.items() if i != a)
        for p, pid, label in [s for s in scores if s[2] == usable[a][0]][:positives]:
            fit = [s for s in scores if s[2] != usable[a][0] and -80 * p <= -100 * s[0] <= -100 * p]
            found += [(a, pid, rank, i, -p, -n) for rank, (n, i, _) in enumerate(fit[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("size", [1, 64, 100])
def test_intervals_hold_every_score(size):
    rng = np.random.default_rng(size)
    rows = np.vstack([rng.integers(-300, 300, (400, size)), np.zeros((1, size), int), np.eye(1, size, dtype=int) * 9])
    anchors = np.vstack([rows[:20], rng.integers(-9, 9, (5, size)), rows[-2:]])
    low, high = score_intervals(anchors, *codes(rows), np.linalg.norm(rows, axis=1))
    exact = anchors @ rows.T
    assert (low <= exact).all() and (exact <= high).all()
    if size == 64:  # and they are narrower than what lengths alone say
        assert (high - low).mean() < 0.75 * 2 * np.outer(*(np.linalg.norm(x, axis=1) for x in (anchors, rows))).mean()


@pytest.mark.parametrize("blocks", [(4096, 1024), (37, 4)])
def test_equals_scores_of_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "ROWS", blocks[0])
    monkeypatch.setattr(hard_negatives, "ANCHORS", blocks[1])
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((4, 24))
    rows = [(i, int(rng.integers(4)), (centres[i % 4] + 0.5 * rng.standard_normal(24)).round(3).tolist())
            for i in range(300)]
    rows += [(300 + i, i % 3, rows[0][2]) for i in range(40)]  # copies, for ties
    rows += [(400, None, rows[1][2]), (401, 1, None), (402, 1, [None] * 24), (403, 1, [math.nan] * 24),
             (404, 1, [math.inf] * 24), (405, 2, [0.0] * 24), (500, 3, [1e-4] * 24)]
    df = spark.createDataFrame([(v, "clash", i, label) for i, label, v in rows],
                               "vector array<double>, rank string, id long, label int").repartition(6)
    found = hard_negatives.hard_negatives(df, F.col("id") % 5 == 0)
    want = plain(rows, lambda i: i % 5 == 0)
    assert len(want) > 500
    assert sorted(map(tuple, found.collect())) == want


def test_nothing_and_repeated_ids(spark):
    schema = "id long, label int, vector array<float>"
    assert hard_negatives.hard_negatives(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    rows = [(1, 0, [1.0, 1.0])] * 3 + [(2, 0, [1.0]), (3, 1, [0.9, 0.0]), (3, 2, [5.0, 5.0])]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, schema), F.col("id") == 1).collect()
    assert [tuple(r) for r in found] == [(1, 2, 1, 3, 65536, 256 * 230)]
