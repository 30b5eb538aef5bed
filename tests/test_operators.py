"""Edge cases of the expressions and operators, on small frames built here."""

from __future__ import annotations

import datetime as dt
import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from roamlens.functions.columns import age_group, age_years, great_circle_km, label_lookup, ratio
from roamlens.operators import clustering, correlation, profiling, reports, scaling
from roamlens.operators.user_metrics import min_max_scaled
from tests.conftest import mllib_inertia


def test_distance_same_point_is_zero_and_null_stays_null(spark):
    df = spark.createDataFrame([(10.0, 20.0, 10.0, 20.0), (10.0, None, 3.0, 4.0), (0.0, 0.0, 0.0, 90.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(great_circle_km("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(0.0, abs=1e-3) and not math.isnan(got[0])
    assert got[1] is None
    assert got[2] == pytest.approx(6371 * math.pi / 2)


def test_age_on_leap_day_and_bands(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29),)], "b date")
    on_28 = df.select(age_years("b", dt.date(2023, 2, 28))).first()[0]
    on_1 = df.select(age_years("b", dt.date(2023, 3, 1))).first()[0]
    assert (on_28, on_1) == (22, 23)
    ages = spark.createDataFrame([(a,) for a in (14, 15, 17, 18, 64, 65, None)], "a int")
    bands = [r[0] for r in ages.select(age_group("a")).collect()]
    assert bands == ["65+", "15-17", "15-17", "18-24", "55-64", "65+", "65+"]


def test_ratio_never_raises_on_zero(spark):
    df = spark.createDataFrame([(1, 0), (None, 2), (3, 4)], "a int, b int")
    assert [r[0] for r in df.select(ratio("a", "b")).collect()] == [0.0, 0.0, 0.75]


def test_min_max_constant_gives_zero(spark):
    df = spark.createDataFrame([(5.0, 5.0, 5.0), (None, 5.0, 5.0)], "x double, lo double, hi double")
    assert [r[0] for r in df.select(min_max_scaled("x", "lo", "hi")).collect()] == [0.0, 0.0]


def test_z_scores_use_population_std(spark):
    df = spark.createDataFrame([(i, float(i), 7.0) for i in (1, 2, 3, 4)], "user_id int, x double, c double")
    out = scaling.standardize(df, ["x", "c"]).orderBy("user_id").collect()
    assert out[0]["x_scaled"] == pytest.approx(-1.341641, abs=1e-6)
    assert all(r["c_scaled"] == 0.0 for r in out)
    values = np.array([r["x_scaled"] for r in out])
    assert values.mean() == pytest.approx(0.0, abs=1e-12) and values.var() == pytest.approx(1.0)


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(float(i),) for i in (1, 2, 3, 4)], "x double")
    assert profiling.exact_quantiles(df, ["x"], [0.25, 0.5, 0.75])["x"] == [1.75, 2.5, 3.25]


def test_exact_quantiles_match_numpy_on_many_values(spark):
    rng = np.random.default_rng(7)
    values = rng.lognormal(3, 1, 5003).round(2)
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(7)
    got = profiling.exact_quantiles(df, ["x"], [0.1, 0.25, 0.5, 0.75, 0.99])["x"]
    want = np.quantile(values, [0.1, 0.25, 0.5, 0.75, 0.99])
    assert got == pytest.approx(list(want), rel=1e-12)


def test_describe_columns_numeric_and_text(spark):
    df = spark.createDataFrame(
        [(1, "a", True), (2, "b", True), (3, "b", None), (4, None, False)], "n int, t string, f boolean"
    )
    rows = {r["column_name"]: r for r in profiling.describe_columns(df).collect()}
    assert rows["n"]["count"] == 4 and rows["n"]["mean"] == 2.5
    assert rows["n"]["std"] == pytest.approx(np.std([1, 2, 3, 4], ddof=1))
    assert (rows["n"]["p25"], rows["n"]["p50"], rows["n"]["p75"]) == (1.75, 2.5, 3.25)
    assert (rows["t"]["count"], rows["t"]["unique"], rows["t"]["top"], rows["t"]["freq"]) == (3, 2, "b", 2)
    assert (rows["f"]["unique"], rows["f"]["top"], rows["f"]["freq"]) == (2, "true", 2)
    assert rows["t"]["mean"] is None and rows["n"]["top"] is None


def test_constant_feature_has_null_correlation(spark):
    df = spark.createDataFrame([(float(i), 2.0 * i + 1, 3.0) for i in range(10)], "a double, b double, c double")
    m = {(r["feature_a"], r["feature_b"]): r["correlation"] for r in correlation.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(m) == 9
    assert m[("a", "b")] == pytest.approx(1.0) and m[("a", "a")] == 1.0
    assert m[("c", "c")] is None and m[("a", "c")] is None
    pairs = correlation.correlated_pairs(correlation.correlation_matrix(df, ["a", "b", "c"]), ["a", "b", "c"]).collect()
    assert [(p["feature_a"], p["feature_b"]) for p in pairs] == [("a", "b")]


def test_pairwise_correlation_skips_nulls(spark):
    rows = [(1.0, 2.0), (2.0, 4.0), (3.0, None), (4.0, 8.5), (None, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    m = {(r["feature_a"], r["feature_b"]): r["correlation"] for r in correlation.correlation_matrix(df, ["a", "b"]).collect()}
    kept = np.array([(1.0, 2.0), (2.0, 4.0), (4.0, 8.5)])
    assert m[("a", "b")] == pytest.approx(np.corrcoef(kept[:, 0], kept[:, 1])[0, 1])
    assert m[("b", "a")] == m[("a", "b")]


def test_label_lookup_missing_id_is_null(spark):
    df = spark.createDataFrame([(0,), (7,), (None,)], "cluster int")
    got = [r[0] for r in df.select(label_lookup("cluster", {0: "zero"})).collect()]
    assert got == ["zero", None, None]


def test_blobs_are_recovered(spark):
    rng = np.random.default_rng(3)
    centres = rng.uniform(-50, 50, size=(5, 17))
    rows = []
    for c, centre in enumerate(centres):
        for i in range(40):
            rows.append((c * 1000 + i, c, *map(float, centre + rng.normal(0, 0.5, 17))))
    cols = [f"f{i}" for i in range(17)]
    df = spark.createDataFrame(rows, ["user_id", "truth", *cols]).repartition(4)
    fit = clustering.fit_segments(df, cols, k=5, restarts=3)
    assigned = clustering.assign_segments(df, cols, fit.centroids).select("truth", "cluster").distinct().collect()
    assert len(assigned) == 5 and len({r["cluster"] for r in assigned}) == 5
    members = clustering.assign_segments(df, cols, fit.centroids).groupBy("cluster").agg(*[F.avg(c).alias(c) for c in cols]).collect()
    for r in members:
        assert np.allclose([r[c] for c in cols], fit.centroids[r["cluster"]], atol=1e-6)
    assert clustering.inertia(df, cols, fit.centroids) == pytest.approx(fit.inertia, rel=1e-9)
    curve = {r["k"]: r["inertia"] for r in clustering.elbow_curve(df, cols, ks=[1, 2, 5], restarts=2).collect()}
    scaled = scaling.standardize(df, cols, keep=["user_id"])
    k1 = clustering.elbow_curve(scaled, [f"{c}_scaled" for c in cols], ks=[1]).first()["inertia"]
    assert k1 == pytest.approx(17 * df.count())
    assert curve[5] < curve[2] < curve[1]


def test_top_values_tie_keeps_smaller_value(spark):
    df = spark.createDataFrame([("x", "b"), ("x", "a"), ("x", "c"), ("x", "c"), ("x", None)], "cluster_label string, city string")
    top = reports.top_values_per_segment(df, "city", 2).orderBy("rank").collect()
    assert [(r["rank"], r["city"], r["users"]) for r in top] == [(1, "c", 2), (2, "a", 1)]


def test_crosstab_fills_empty_cells_and_drops_nulls(spark):
    df = spark.createDataFrame(
        [("A", True), ("A", False), ("B", False), ("B", None), (None, True), ("C", None)], "cluster_label string, married boolean"
    )
    cells = {(r["cluster_label"], r["married"]): (r["users"], r["pct_in_segment"]) for r in reports.segment_crosstab(df, "married").collect()}
    assert cells == {("A", "true"): (1, 50.0), ("A", "false"): (1, 50.0), ("B", "true"): (0, 0.0), ("B", "false"): (1, 100.0), ("C", "true"): (0, 0.0), ("C", "false"): (0, 0.0)}


def test_totals_stay_with_their_own_segment(spark):
    df = spark.createDataFrame([(3, "three", 1.0), (0, "zero", 5.0), (3, "three", 2.0), (9, None, None)], "cluster int, cluster_label string, x double")
    got = {r["cluster"]: (r["cluster_label"], r["x"]) for r in reports.segment_totals(df, ["x"]).collect()}
    assert got == {3: ("three", 3.0), 0: ("zero", 5.0), 9: (None, 0.0)}


def test_hierarchy_shares_sum_to_100(spark):
    top = spark.createDataFrame([("A", "x", 3), ("A", "y", 1), ("B", "x", 4)], "cluster_label string, home_city string, users long")
    rows = reports.segment_hierarchy(top, "home_city").collect()
    leaves = [r for r in rows if r["level"] == "city"]
    segments = {r["cluster_label"]: r for r in rows if r["level"] == "segment"}
    assert sum(r["share_pct"] for r in leaves) == pytest.approx(100.0)
    assert segments["A"]["users"] == 4 and segments["A"]["home_city"] is None and segments["B"]["share_pct"] == 50.0


def test_one_hot_drops_first_level(spark):
    df = spark.createDataFrame([(1, "b", 1.0), (2, "a", 2.0), (3, None, 3.0)], "user_id int, g string, x double")
    out = scaling.one_hot(df, {"g": ["b", "a"]})
    assert out.columns == ["user_id", "g_b", "x"]
    assert [r["g_b"] for r in out.orderBy("user_id").collect()] == [True, False, False]


def test_fit_is_a_local_optimum_as_good_as_mllib(spark):
    rng = np.random.default_rng(11)
    centres = rng.uniform(-20, 20, size=(4, 5))
    rows = [(c * 100 + i, *map(float, centre + rng.normal(0, 1.0, 5))) for c, centre in enumerate(centres) for i in range(60)]
    cols = [f"f{i}" for i in range(5)]
    df = spark.createDataFrame(rows, ["user_id", *cols])
    fit = clustering.fit_segments(df, cols, k=4, restarts=4)
    x = np.array([r[1:] for r in rows])
    c = np.array(fit.centroids)
    label = ((x[:, None] - c[None]) ** 2).sum(2).argmin(1)
    assert len(set(label)) == 4
    for j in range(4):
        assert np.allclose(x[label == j].mean(0), c[j], atol=1e-6)
    assert fit.inertia == pytest.approx(((x - c[label]) ** 2).sum(), rel=1e-9)
    assert fit.inertia <= 1.02 * mllib_inertia(df, cols, 4, restarts=4)


def test_preview_takes_lowest_users(spark):
    from roamlens.operators.sessions import order_by_user, preview

    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "user_id int, v string")
    assert [r["user_id"] for r in preview(df, 2).collect()] == [1, 2]
    assert [r["v"] for r in order_by_user(df).collect()] == ["a", "b", "c"]


def test_column_info_counts_present_values_under_awkward_names(spark):
    df = spark.createDataFrame([(1, None, True), (2, "x", None), (2, "y", None)], "`Id` int, `it's.odd` string, flag boolean")
    rows = {r["column_name"]: (r["data_type"], r["non_null"], r["rows"]) for r in profiling.column_info(df).collect()}
    assert rows == {"id": ("int", 3, 3), "it's.odd": ("string", 2, 3), "flag": ("boolean", 1, 3)}


def test_trip_measures_count_a_heavily_copied_session_once(spark):
    from roamlens.operators import user_metrics

    session = ("s1", 7, "t1", True, 0.1, False, None)
    other = ("s2", 7, "t2", False, None, False, None)
    schema = "session_id string, user_id bigint, trip_id string, flight_discount boolean, flight_discount_amount double, hotel_discount boolean, hotel_discount_amount double"
    # One session copied 3000 times and spread over 16 partitions, beside one plain session.
    sessions = spark.createDataFrame([session] * 3000 + [other], schema).repartition(16)
    flights = spark.createDataFrame([("t1", 2, 100.0), ("t2", 0, 50.0)], "trip_id string, checked_bags int, base_fare_usd double")
    hotels = spark.createDataFrame([], "trip_id string, nights int, rooms int, hotel_per_room_usd double")
    row = user_metrics.trip_summary(sessions, flights, hotels).collect()[0]
    assert row["flight_sessions"] == 2 and row["mean_checked_bags"] == 1.0
    assert row["flight_fare_sum"] == pytest.approx(90.0 + 50.0)
    flights_geo = spark.createDataFrame(
        [("t1", "AAA", "BBB", 1.0, 2.0), ("t2", "AAA", "BBB", 1.0, 2.0)],
        "trip_id string, origin_airport string, destination_airport string, destination_airport_lat double, destination_airport_lon double",
    )
    users = spark.createDataFrame([(7, 0.0, 0.0)], "user_id bigint, home_airport_lat double, home_airport_lon double")
    assert user_metrics.flight_routes(sessions, flights_geo, users).count() == 1


def test_exact_quantiles_with_one_value_in_most_rows(spark):
    values = [0.0] * 4000 + [float(i) for i in range(1, 1001)] + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(8)
    got = profiling.exact_quantiles(df, ["x"], [0.25, 0.5, 0.75, 0.9])["x"]
    present = np.array([v for v in values if v is not None])
    assert got == pytest.approx(list(np.quantile(present, [0.25, 0.5, 0.75, 0.9])))


def test_key_checks_count_repeated_and_null_keys(spark):
    from roamlens.sources.tables import key_checks

    users = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,)], "user_id bigint")
    flights = spark.createDataFrame([("a",), ("b",)], "trip_id string")
    hotels = spark.createDataFrame([("a",), ("a",), ("b",), ("b",), (None,), (None,)], "trip_id string")
    got = {r["table_name"]: (r["repeated_keys"], r["null_keys"]) for r in key_checks({"users": users, "flights": flights, "hotels": hotels}).collect()}
    assert got == {"users": (1, 1), "flights": (0, 0), "hotels": (2, 2)}


def test_z_scores_of_columns_with_dotted_names(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 3.0)], "user_id int, `a.b` double")
    out = scaling.standardize(df, ["a.b"], keep=["user_id"]).orderBy("user_id").collect()
    assert [r["a.b_scaled"] for r in out] == [-1.0, 1.0]
