"""Density clusters against a search over all pairs of rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from roamlens.config import SCALED_FEATURES
from roamlens.operators import density
from roamlens.plans import jobs
from tests.conftest import data_root


def brute_force(ids, x, radius, least):
    """Core flag and cluster of each id, by following neighbours one at a time."""
    order = np.argsort(ids)
    ids, x = np.asarray(ids)[order], np.asarray(x, float)[order]
    apart = np.array([np.sqrt(((x - row) ** 2).sum(axis=1)) for row in x]).reshape(len(x), len(x))
    near = apart <= radius
    core = near.sum(axis=1) >= least
    cluster = {}
    for start in np.flatnonzero(core):
        todo = [start] if start not in cluster else []
        while todo:
            at = todo.pop()
            if at not in cluster:
                cluster[at] = int(ids[start])
                todo += list(np.flatnonzero(near[at] & core))
    found = {}
    for i in range(len(ids)):
        reach = np.flatnonzero(near[i] & core)
        nearest = i if core[i] else reach[apart[i, reach].argmin()] if len(reach) else None
        found[int(ids[i])] = (bool(core[i]), cluster.get(nearest))
    return found


def clusters(df, columns, radius, least):
    rows = density.density_clusters(df, columns, radius, least).collect()
    found = {r.user_id: (r.core, r.cluster) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("copy", ["sf0.001", "sf0.01"])
def test_customers_equal_a_search_over_all_pairs(spark, copy):
    source = str(data_root() / copy)
    scaled = jobs.standardize_features(spark, source).toPandas()
    found = {r.user_id: (r.core, r.cluster) for r in jobs.density_segments(spark, source).collect()}
    assert found == brute_force(scaled["user_id"], scaled[list(SCALED_FEATURES)], 2.0, 5)


def test_small_blocks_ties_and_many_equal_rows(spark, monkeypatch):
    monkeypatch.setattr(density, "BLOCK_POINTS", 25)
    pick = np.random.default_rng(3)
    x = np.concatenate([np.round(pick.normal(size=(150, 4)) * 2), np.zeros((100, 4)), pick.normal(size=(40, 4)) + 9, [[50.0, 0, 0, 0]]])
    ids = pick.permutation(len(x)) + 1
    df = spark.createDataFrame([(int(i), *map(float, row)) for i, row in zip(ids, x, strict=True)], "user_id long, a double, b double, c double, d double")
    for radius, least in ((1.0, 3), (2.0, 6), (0.5, 1)):
        assert clusters(df, ["a", "b", "c", "d"], radius, least) == brute_force(ids, x, radius, least)


def test_one_row_one_column_and_none(spark):
    df = spark.createDataFrame([(7, 1.0)], "user_id long, a double")
    assert clusters(df, ["a"], 1.0, 1) == {7: (True, 7)}
    assert clusters(df, ["a"], 1.0, 2) == {7: (False, None)}
    assert clusters(df.limit(0), ["a"], 1.0, 2) == {}


def test_points_of_a_dense_block_need_no_other_block():
    pick = np.random.default_rng(5)
    place = np.concatenate([pick.normal(size=(500, 3)) / 9, [[3.0, 0, 0]]])
    block = pd.DataFrame({"point": range(501), "weight": 1, "place": list(place)})
    found = density._within(block, 2.0, 5)
    assert found["core"].tolist() == [True] * 500 + [False]
    assert found["part"].tolist() == [0] * 500 + [500]
