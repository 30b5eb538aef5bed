"""Nested segments against direct merging and separate k-means fits, and fare estimates against plain Python."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roamlens.config import SCALED_FEATURES
from roamlens.operators.fares import impute_fares
from roamlens.operators.hierarchy import segment_tree, ward_merges
from roamlens.plans import jobs
from tests.conftest import data_root


def spread(x):
    return ((x - x.mean(0)) ** 2).sum()


def check_nested(path, x, most):
    """Every level has one segment more, and equal rows stay together."""
    assert path.shape == (len(x), most - 1)
    for k in range(2, most + 1):
        assert len(set(path[:, k - 2])) == k
        if k > 2:
            assert len(set(map(tuple, path[:, k - 3 : k - 1]))) == k
    equal = {}
    assert all(equal.setdefault(tuple(v), tuple(p)) == tuple(p) for v, p in zip(x, path, strict=True))


@pytest.mark.parametrize("copy", ["sf0.001", "sf0.1"])
def test_segment_tree_is_nested_and_nearly_as_good_as_separate_fits(spark, copy):
    source = str(data_root() / copy)
    scaled = jobs.standardize_features(spark, source).toPandas().set_index("user_id")[list(SCALED_FEATURES)]
    found = {r.user_id: r.path for r in jobs.segment_tree(spark, source).collect()}
    x, path = scaled.to_numpy(), np.array([found[u] for u in scaled.index])
    assert len(found) == len(x)
    check_nested(path, x, 14)
    curve = {r.k: r.inertia for r in jobs.elbow_curve(spark, source).collect()}
    for k in range(2, 15):
        assert sum(spread(x[path[:, k - 2] == c]) for c in range(k)) <= 1.25 * curve[k]


def test_merges_equal_a_direct_search():
    x = np.random.default_rng(1).normal(size=(30, 3))
    groups = {i: [i] for i in range(30)}
    for a, b, height in ward_merges(x, np.ones(30)):
        added = {(i, j): spread(x[groups[i] + groups[j]]) - spread(x[groups[i]]) - spread(x[groups[j]]) for i, j in itertools.combinations(sorted(groups), 2)}
        assert min(added, key=added.get) == (a, b)
        assert height == pytest.approx(added[a, b])
        groups[a] += groups.pop(b)


def test_segment_tree_of_few_different_rows(spark):
    points = [(i, *p) for i, p in enumerate([(0.0, 0.0)] * 5 + [(0.0, 1.0)] * 3 + [(7.0, 7.0)])]
    df = spark.createDataFrame(points, "user_id long, a double, b double")
    found = {r.user_id: r.path for r in segment_tree(df, ["a", "b"]).collect()}
    check_nested(np.array([found[i] for i in range(9)]), np.array(points)[:, 1:], 3)
    assert {tuple(r.path) for r in segment_tree(df.where("user_id < 5"), ["a", "b"]).collect()} == {()}
    assert segment_tree(df.limit(0), ["a", "b"]).count() == 0


def test_fares_are_nearer_than_medians(spark):
    source = str(data_root() / "sf0.1")
    flights = pq.read_table(f"{source}/flights.parquet").to_pandas().set_index("trip_id")
    found = jobs.impute_fares(spark, source).toPandas().set_index("trip_id").reindex(flights.index)
    fare = flights["base_fare_usd"]
    assert (found["estimated_fare_usd"] >= 0).all()
    assert (found["filled_fare_usd"] == fare.fillna(found["estimated_fare_usd"])).all()
    medians = flights.groupby(["seats", "return_flight_booked"])["base_fare_usd"].transform("median")
    assert (fare - found["estimated_fare_usd"]).abs().mean() < 0.7 * (fare - medians).abs().mean()


def test_a_flights_own_fare_has_no_influence(spark, odd):
    flights = spark.read.parquet(f"{odd}/flights.parquet")
    trips = [r.trip_id for r in flights.where("base_fare_usd is not null").limit(3).collect()]
    as_is = {r.trip_id: r.estimated_fare_usd for r in impute_fares(flights).collect()}
    assert len(as_is) == flights.count() and None not in as_is.values()
    for trip, fare in zip(trips, (None, 0.0, 99_999.0), strict=True):
        changed = flights.withColumn("base_fare_usd", F.when(F.col("trip_id") == trip, F.lit(fare)).otherwise(F.col("base_fare_usd")))
        assert {r.trip_id: r.estimated_fare_usd for r in impute_fares(changed).collect()}[trip] == pytest.approx(as_is[trip])


def test_estimates_with_few_fares_and_missing_values(spark, sf0001):
    shape = spark.read.parquet(f"{sf0001}/flights.parquet").schema
    row = lambda trip, fare: tuple({"trip_id": trip, "base_fare_usd": fare}.get(f.name) for f in shape)
    estimate = lambda *rows: {r.trip_id: r.estimated_fare_usd for r in impute_fares(spark.createDataFrame(rows, shape)).collect()}
    assert estimate(row("a", 100.0), row("b", None)) == {"a": None, "b": pytest.approx(100)}
    assert estimate(row("a", 100.0), row("b", 400.0)) == {"a": pytest.approx(400), "b": pytest.approx(100)}
    assert math.isclose(estimate(row("a", 99.0), row("b", 0.0), row("c", None))["c"], 9)
    assert estimate() == {}
