"""Silhouettes against all pairs of users, and segment changes against NumPy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from roamlens.config import CLUSTER_FEATURES, PERK_LABELS, SCALED_FEATURES, fresh_output_dir
from roamlens.operators.clustering import silhouette_by_k
from roamlens.plans import jobs
from roamlens.plans.changes import SegmentModel, changes_since
from roamlens.plans.features import user_features
from roamlens.sources.tables import TravelTables, load_tables


def silhouette(x, centroids):
    """By definition, over all pairs."""
    label = ((x[:, None] - centroids) ** 2).sum(2).argmin(1)
    apart = ((x[:, None] - x) ** 2).sum(2)
    total = 0.0
    for i in range(len(x)):
        own = (label == label[i]) & (np.arange(len(x)) != i)
        if own.any():
            a, b = apart[i, own].mean(), min(apart[i, label == c].mean() for c in set(label) - {label[i]})
            total += (b - a) / max(a, b) if max(a, b) > 0 else 0
    return total / len(x)


def check(rows, x, most):
    assert [r.k for r in rows] == list(range(2, most + 1))
    for r in rows:
        centroids = np.array(r.centroids)
        assert r.silhouette == pytest.approx(silhouette(x, centroids), abs=1e-6)
        label = ((x[:, None] - centroids) ** 2).sum(2).argmin(1)
        assert np.allclose([x[label == c].mean(0) for c in range(r.k)], centroids, atol=1e-6)
    best = max(rows, key=lambda r: (r.silhouette, -r.k))
    assert [r.k for r in rows if r.best] == [best.k]


@pytest.mark.parametrize("copy", ["sf0001", "odd"])
def test_silhouettes(spark, copy, request):
    source = request.getfixturevalue(copy)
    x = jobs.standardize_features(spark, source).toPandas()[list(SCALED_FEATURES)].to_numpy()
    check(jobs.silhouette_by_k(spark, source).orderBy("k").collect(), x, min(14, len(np.unique(x, axis=0))))


def test_silhouettes_of_few_different_rows(spark):
    points = [(0.0, 0.0)] * 4 + [(0.0, 1.0)] * 3 + [(5.0, 5.0)] * 2 + [(9.0, 0.0)]
    df = spark.createDataFrame(points, "a double, b double")
    check(silhouette_by_k(df, ["a", "b"]).orderBy("k").collect(), np.array(points), 4)
    assert silhouette_by_k(df.limit(0), ["a", "b"]).count() == silhouette_by_k(df.limit(3), ["a", "b"]).count() == 0


@pytest.mark.parametrize("copy", ["sf001", "odd"])
def test_segment_changes(spark, copy, request):
    t = load_tables(spark, request.getfixturevalue(copy))
    known = t.sessions.where(F.col("session_end") < F.lit("2023-05-01").cast("timestamp_ntz"))
    earlier, later = (user_features(TravelTables(t.users, s, t.flights, t.hotels)).toPandas().set_index("user_id")[list(CLUSTER_FEATURES)].astype(float) for s in (known, t.sessions))
    mean, sd = earlier.mean(), earlier.std(ddof=0)
    x, y = (((d - mean) / sd.replace(0, np.inf)).fillna(0) for d in (earlier, later))
    found = changes_since(t).toPandas().set_index("user_id")
    assert set(found.index) == set(y.index) and len(found) == len(y)

    before = found["previous_cluster"].dropna().astype(int)
    assert set(before.index) == set(x.index) & set(y.index)
    x = x.assign(cluster=before).dropna()
    centroids = np.array([x[x["cluster"] == c].drop(columns="cluster").mean() for c in range(5)])
    nearest = ((y.to_numpy()[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (found["cluster"].reindex(y.index) == nearest).all()
    assert (found["changed"] == (found["previous_cluster"].notna() & (found["previous_cluster"] != found["cluster"]))).all()
    assert found["changed"].any()
    assert (found["cluster_label"] == found["cluster"].map(PERK_LABELS)).all()
    assert (found["previous_label"].dropna() == before.map(PERK_LABELS)).all()


def test_segment_changes_without_earlier_sessions(spark, sf0001):
    rows = changes_since(load_tables(spark, sf0001), until="2000-01-01").collect()
    assert rows and {tuple(r)[1:] for r in rows} == {(None, None, None, None, False)}


def test_saved_model_assigns_the_same_segments(spark, sf0001):
    features = user_features(load_tables(spark, sf0001), dt.date(2024, 9, 1))
    model, path = SegmentModel.fit(features), fresh_output_dir(spark, "segment-model")
    model.save(spark, path)
    assert SegmentModel.load(spark, path) == model
    assert {r.cluster for r in model.assign(features).collect()} == {0, 1, 2, 3, 4}
