from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from roamlens.llm import negatives
from roamlens.llm.negatives import Index, hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def brute_force(rows, every):
    usable = sorted((r for r in rows if None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[2])), key=lambda r: r[1], reverse=True)
    points = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v, _ in usable}
    out = []
    for a, (label, p) in points.items():
        if a % every:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(p, q)), i, other) for i, (other, q) in points.items() if i != a)
        for ps, positive in [(-s, i) for s, i, other in ranked if other == label][:5]:
            fits = [(i, -s) for s, i, other in ranked if other != label and 50 * ps <= -100 * s <= 95 * ps][:3]
            out += [(a, positive, rank, i, ps, ns) for rank, (i, ns) in enumerate(fits, 1)]
    return sorted(out)


def made_up_rows(n=400):
    """Vectors of few values with equal scores, a hot vector, lone labels and odd ones; made up for the test."""
    pick = np.random.default_rng(4)
    values = pick.integers(-2, 3, (n, 6)) / 8
    rows = [(i, int(pick.integers(4)), v.tolist(), "clash") for i, v in enumerate(values)]
    rows += [(n + i, 1 + i % 2, [0.5] * 6, None) for i in range(n // 2)]
    odd = [(None, 1, [1.0]), (5_000, None, [1.0]), (5_010, 1, None), (5_020, 1, []), (5_030, 9, [0.5] * 6), (5_040, 2, [math.nan] * 6), (5_050, 2, [None] * 6)]
    odd += [(5_060, 2, [math.inf] * 6), (5_070, 2, [0.5] * 4), (5_080, 2, [0.5] * 7), (5_090, 3, [0.0] * 6), (20, 0, [0.25] * 6), (20, 3, [0.25] * 6)]
    return [r for r in rows if r[0] != 20] + [(*r, None) for r in odd]


@pytest.mark.parametrize("blocks", [(16_384, 131_072), (20, 150)])
def test_equals_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(negatives, "ANCHORS", blocks[0])
    monkeypatch.setattr(negatives, "VECTORS", blocks[1])
    rows = made_up_rows()
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 10)


def test_threshold_join_finds_every_pair():
    pick = np.random.default_rng(6)
    x, q = (np.floor(256 * pick.normal(size=(n, 32)) / np.arange(1, 33)) for n in (500, 40))
    score = (q @ x.T).astype(int)
    for least in (np.quantile(score, 0.99, axis=1), np.zeros(40), np.full(40, -np.inf)):
        i, j, found = Index(x).above(q, least)
        assert set(zip(i, j, found, strict=True)) == {(a, b, score[a, b]) for a, b in zip(*np.nonzero(score >= least[:, None]), strict=True)}


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
