"""Hard negatives against the scores of every pair."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgermatch.llm import negatives


def plain_negatives(rows, every, positives, count, low, high):
    """(anchor, positive, rank, negative, positive score, negative score) from all scores."""
    ids = np.array([r[0] for r in rows])
    labels = np.array([r[2] for r in rows])
    vectors = np.array([r[1] for r in rows], float)
    found = []
    for i in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[i]
        order = np.lexsort((ids, -scores))
        same = [j for j in order if labels[j] == labels[i] and j != i][:positives]
        for p in same:
            inside = [j for j in order if labels[j] != labels[i] and low * scores[p] <= 100 * scores[j] <= high * scores[p]]
            found += [(ids[i], ids[p], k + 1, ids[j], scores[p], scores[j]) for k, j in enumerate(inside[:count])]
    return sorted(found)


@pytest.mark.parametrize("rows_at_once, anchors_at_once, size", [(2000, 1000, 64 << 20), (37, 9, 1)])
def test_negatives_equal_all_pairs(spark, monkeypatch, rows_at_once, anchors_at_once, size):
    monkeypatch.setattr(negatives, "ROWS", rows_at_once)
    monkeypatch.setattr(negatives, "ANCHORS", anchors_at_once)
    monkeypatch.setattr(negatives, "BROADCAST_BYTES", size)
    draw = np.random.default_rng(6)
    centres = draw.integers(-20, 20, (12, 8))
    rows = [(k, (centres[draw.integers(12)] + draw.integers(-9, 9, 8)).astype(float).tolist(), int(draw.choice([1, 1, 1, 2, 3])))
            for k in range(400)]
    rows += [(400 + k, rows[k][1], rows[k][2]) for k in range(30)]  # equal vectors tie
    want = plain_negatives(rows, 10, 5, 10, 30, 90)
    odd = [(1000, None, 1), (1010, [1.0] * 8, None), (1020, [float("nan")] * 8, 1), (1030, [float("inf")] * 8, 2),
           (1040, [None] * 8, 1), (1050, [], 1), (1060, [1.0, 2.0], 1), (None, [1.0] * 8, 1), rows[0], rows[10]]
    table = spark.createDataFrame([(*r, "x") for r in [*rows, *odd]],
                                  "vec_id long, embedding array<double>, label int, kind string")
    found = negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == want


def test_tree_is_minimal():
    vectors = np.random.default_rng(1).standard_normal((60, 4))
    order, parent = negatives.spanning_tree(vectors)
    distance = np.linalg.norm(vectors[:, None] - vectors[None], axis=2)
    assert sorted(order) == list(range(60)) and (parent == -1).sum() == 1
    joined, total = {0}, 0.0
    while len(joined) < 60:  # always the shortest edge out of what is joined
        inside, outside = sorted(joined), sorted(set(range(60)) - joined)
        edges = distance[np.ix_(inside, outside)]
        total += edges.min()
        joined.add(outside[int(np.argmin(edges)) % len(outside)])
    assert np.isclose(sum(distance[k, parent[k]] for k in range(60) if parent[k] >= 0), total)


def test_tables_without_pairs(spark):
    schema = "vec_id long, embedding array<float>, label int"
    for rows in ([], [(5, [1.0], 1)], [(10, [1.0], 1)]):
        table = spark.createDataFrame(rows, schema)
        assert negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).count() == 0
