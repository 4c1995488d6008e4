"""Clustering and hard negatives against plain NumPy versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmlens.llm.centroids import lloyd_clusters
from filmlens.llm.hard_negatives import hard_negatives, vector_hard_negatives


def _lloyd(x: np.ndarray, centroids: np.ndarray, rounds: int) -> tuple[list[int], list[int], np.ndarray]:
    for turn in range(rounds + 1):
        far = ((x[:, None] - centroids) ** 2).sum(2)
        own = far.argmin(1)
        if turn < rounds:
            centroids = np.stack([x[own == k].sum(0) // (own == k).sum() if (own == k).any() else c for k, c in enumerate(centroids)])
    return own.tolist(), far.min(1).tolist(), centroids


@pytest.mark.parametrize("width", [1, 32, 70])
def test_clusters_equal_plain_lloyd(spark, width):
    rng = np.random.default_rng(width)
    x = rng.integers(-60, 60, (300, width))
    x[200:260] = x[7]  # copies
    starts = np.concatenate([x[:5], x[:1], np.full((1, width), 10_000)])  # a tie, and a centroid that stays without vectors
    rows = spark.createDataFrame([(k, r.tolist(), 1) for k, r in enumerate(x)] + [(3, x[3].tolist(), 1)], "vec_id long, weights array<long>, cluster int")
    found, centroids = lloyd_clusters(rows, starts.tolist(), 3)
    own, far, wanted = _lloyd(np.vstack([x, x[3:4]]), starts, 3)
    assert (centroids == wanted).all() and (centroids[-1] == 10_000).all()
    assert sorted(map(tuple, found.select("vec_id", "cluster", "distance").collect())) == sorted(zip([*range(300), 3], own, far))


def test_clusters_of_nothing(spark):
    none = spark.createDataFrame([], "vec_id long, weights array<long>")
    assert lloyd_clusters(none, [], 3)[0].count() == 0
    found, centroids = lloyd_clusters(none, [[1, 2]], 3)
    assert found.count() == 0 and centroids.tolist() == [[1, 2]]


def _mined(rows: list[tuple], positives: int, negatives: int) -> list[tuple]:
    out = []
    for a, label, x in rows:
        if a % 10:
            continue
        scored = sorted(((-sum(p * q for p, q in zip(x, y)), i, other) for i, other, y in rows if i != a))
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(i, -s) for s, i, other in scored if other != label and 30 * -score <= 100 * -s <= 90 * -score][:negatives]
            out += [(a, positive, k + 1, i, -score, s) for k, (i, s) in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("spread", [1, 40])
def test_hard_negatives_equal_brute_force(spark, spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(-50, 50, (6, 12))
    rows = [(k, k % 3, (centres[k % 6] * (1 + k % 4) + rng.integers(-spread, spread + 1, 12)).tolist()) for k in range(400)]
    rows += [(400 + k, 1, rows[10][2]) for k in range(40)] + [(440 + k, k % 2, [0] * 12) for k in range(11)]  # copies tie; zero vectors
    odd = [(990, None, [1] * 12, 0.0), (1000, 1, None, 0.0), (1010, 2, [None] * 12, 0.0)]
    table = spark.createDataFrame([(*r, 0.5) for r in rows] + odd, "vec_id long, label int, weights array<long>, norm double")
    found = hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == _mined(rows, 5, 10)


def test_hard_negatives_of_nothing(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert vector_hard_negatives(spark.createDataFrame([], schema)).count() == 0
    assert vector_hard_negatives(spark.createDataFrame([(0, [1.0], 1), (1, [float("nan")], 2), (2, [], 2)], schema)).count() == 0
