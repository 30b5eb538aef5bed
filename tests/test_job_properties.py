"""Jobs without one exact answer, checked by the properties their results must have."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from roamlens.config import SCALED_FEATURES
from roamlens.operators import clustering
from roamlens.plans import jobs
from tests.conftest import mllib_inertia


@pytest.fixture(scope="module")
def scaled(spark, sf001):
    return jobs.standardize_features(spark, sf001).toPandas()


def test_fit_is_a_local_optimum(spark, sf001, scaled):
    fit = jobs.fit_segments(spark, sf001).orderBy("cluster").toPandas()
    assert list(fit["cluster"]) == [0, 1, 2, 3, 4]
    x = scaled[list(SCALED_FEATURES)].to_numpy()
    centroids = np.array(fit["centroid"].tolist())
    d2 = ((x[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    nearest = d2.argmin(axis=1)
    assert (np.bincount(nearest, minlength=5) == fit["size"].to_numpy()).all()
    assert (fit["size"] > 0).all()
    for c in range(5):
        assert np.allclose(x[nearest == c].mean(axis=0), centroids[c], atol=1e-6)


def test_elbow_k1_is_exact_and_curve_falls(spark, sf001, scaled):
    curve = jobs.elbow_curve(spark, sf001).orderBy("k").toPandas()
    x = scaled[list(SCALED_FEATURES)].to_numpy()
    assert list(curve["k"]) == list(range(1, 15))
    assert curve["inertia"][0] == pytest.approx(len(x) * x.var(axis=0).sum(), rel=1e-9)
    assert (curve["inertia"].iloc[1:] < curve["inertia"][0]).all()
    assert curve["inertia"].iloc[-1] < curve["inertia"][1]


def test_approx_median_is_a_value_near_the_middle(spark, sf001):
    row = jobs.approx_age_median(spark, sf001).first()
    ages = np.sort(jobs.user_features(spark, sf001).toPandas()["age"].dropna().to_numpy())
    n = len(ages)
    assert row["users_with_age"] == n
    assert row["approx_median_age"] in set(ages)
    lo, hi = np.searchsorted(ages, row["approx_median_age"], "left"), np.searchsorted(ages, row["approx_median_age"], "right")
    assert lo - 0.01 * n <= n / 2 <= hi + 0.01 * n


def test_describe_matches_pandas(spark, sf001):
    feats = jobs.user_features(spark, sf001).toPandas()
    got = {r["column_name"]: r for r in jobs.describe_features(spark, sf001).collect()}
    assert len(got) == 38
    for col in ("total_usd_spent", "conversion_rate", "total_clicks", "age"):
        s = feats[col].dropna().astype(float)
        r = got[col]
        assert r["count"] == len(s)
        assert r["mean"] == pytest.approx(s.mean())
        assert r["std"] == pytest.approx(s.std(ddof=1))
        assert [r["p25"], r["p50"], r["p75"]] == pytest.approx(list(s.quantile([0.25, 0.5, 0.75])))
        assert (r["min"], r["max"]) == (s.min(), s.max())
    cities = feats["home_city"].dropna()
    counts = cities.value_counts()
    top = sorted(counts[counts == counts.max()].index)[0]
    assert (got["home_city"]["unique"], got["home_city"]["top"], got["home_city"]["freq"]) == (cities.nunique(), top, counts.max())


def test_column_info_matches_the_files(spark, sf001):
    info = {(r["table_name"], r["column_name"]): r for r in jobs.table_column_info(spark, sf001).collect()}
    for table in ("users", "sessions", "flights", "hotels"):
        data = pq.read_table(f"{sf001}/{table}.parquet")
        for name in data.column_names:
            r = info[(table, name)]
            assert r["non_null"] == data.num_rows - data.column(name).null_count
            assert r["rows"] == data.num_rows
    assert info[("users", "user_id")]["data_type"] == "bigint"
    assert info[("sessions", "session_start")]["data_type"] == "timestamp_ntz"


def test_segment_customers_has_57_columns_and_every_user(spark, sf001):
    segmented = jobs.segment_customers(spark, sf001)
    assert len(segmented.columns) == 57
    rows = segmented.select("user_id", "cluster", "cluster_label").collect()
    assert len(rows) == jobs.user_features(spark, sf001).count()
    assert {r["cluster"] for r in rows} == {0, 1, 2, 3, 4}
    assert all(r["cluster_label"] is not None for r in rows)


@pytest.mark.parametrize("copy", ["sf0001", "sf001", "odd"])
def test_merge_keys_are_unique_in_every_table_copy(spark, copy, request):
    rows = jobs.key_checks(spark, request.getfixturevalue(copy)).collect()
    assert len(rows) == 3 and all(r["repeated_keys"] == 0 and r["null_keys"] == 0 for r in rows)


def test_fits_are_within_two_percent_of_separate_ones(spark, sf001):
    curve = {r["k"]: r["inertia"] for r in jobs.elbow_curve(spark, sf001).collect()}
    vectors = jobs.standardize_features(spark, sf001)
    centroids = [r["centroid"] for r in jobs.fit_segments(spark, sf001).collect()]
    best = {k: mllib_inertia(vectors, SCALED_FEATURES, k, restarts=10) for k in (2, 5)}
    assert all(curve[k] <= 1.02 * best[k] for k in best), (curve, best)
    assert clustering.inertia(vectors, SCALED_FEATURES, centroids) <= 1.02 * best[5]
