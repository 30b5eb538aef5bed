from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from roamlens.llm.centroids import VantagePointTree, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def brute_force(rows, k, rounds, scale, length):
    points = {i: [math.floor(scale * x) for x in v] for i, v, *_ in rows if v is not None and len(v) == length and all(x is not None and math.isfinite(x) for x in v)}
    centroids = [points[i] for i in sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]]

    def nearest():
        return {i: min((sum((a - b) ** 2 for a, b in zip(p, c, strict=True)), j) for j, c in enumerate(centroids)) for i, p in points.items()}

    for _ in range(rounds):
        near = nearest()
        for j in range(len(centroids)):
            members = [points[i] for i, (_, c) in near.items() if c == j]
            if members:
                centroids[j] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    near = nearest()
    total = sum(d for d, _ in near.values())
    return {i: (c, d, sum(e for e, j in near.values() if j == c), total, centroids[c]) for i, (d, c) in near.items()}


def made_up_rows(n=300, length=8):
    """Vectors on a coarse grid, so that equal distances are common, with odd ones among them; made up for the test."""
    values = np.random.default_rng(5).integers(-3, 4, (n, length)) / 4
    rows = [(7 * i, v.tolist(), "clash") for i, v in enumerate(values)]
    odd = [None, [], [1.0] * (length - 1), [1.0] * (length + 1), [None] + [1.0] * (length - 1), [math.nan] * length, [math.inf] * length, [-math.inf] * length]
    rows += [(10_000 + i, v, None) for i, v in enumerate(odd)]
    return rows + [(20_000 + i, rows[0][1], "a hot vector") for i in range(n // 2)]


@pytest.mark.parametrize("k", [1, 5, 16, 40])
def test_equals_brute_force(spark, k):
    rows = made_up_rows()
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4), k=k, rounds=3, scale=4, length=8)
    assert {r.vec_id: tuple(r)[1:] for r in found.collect()} == brute_force(rows, k, 3, 4, 8)


def test_tree_finds_the_lowest_of_equal_centroids():
    pick = np.random.default_rng(2)
    centroids, points = pick.integers(-2, 3, (200, 3)), pick.integers(-3, 4, (500, 3))
    distance = ((points[:, None] - centroids) ** 2).sum(axis=2)
    found, least = VantagePointTree.build(centroids).nearest(points)
    assert (found == distance.argmin(axis=1)).all()
    assert (least == distance.min(axis=1)).all()


def test_few_and_no_vectors(spark):
    rows = [(1, [0.5] * 4, None), (2, [0.5] * 4, None)]
    assert cluster_vectors(spark.createDataFrame(rows, SCHEMA), length=4).select("cluster", "inertia").distinct().collect() == [(0, 0)]
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
