"""From user features to labelled customer segments.

``total_nights`` is zero-filled, the seventeen clustering features are standardised once (one-row
statistics attached as scalar subqueries), k-means runs on the scaled vectors, and each segment gets
its loyalty perk. The scaled table is written once to the shared folder before the iterative
fit, so every k-means iteration reads a short lineage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from roamlens.config import (
    ACTIVITY_CUTOFF,
    AS_OF,
    CLUSTER_FEATURES,
    MIN_RECENT_SESSIONS,
    N_SEGMENTS,
    PERK_LABELS,
    RESTARTS,
    SCALED_FEATURES,
    SEED,
    materialize,
)
from roamlens.operators import clustering, reports
from roamlens.operators.scaling import fill_zero, standardize
from roamlens.plans.features import FEATURE_COLUMNS, user_features
from roamlens.sources.tables import TravelTables


def scaled_features(features: DataFrame, columns: Sequence[str] = CLUSTER_FEATURES) -> DataFrame:
    """The feature table with ``total_nights`` zero-filled and a ``<feature>_scaled`` column per feature."""
    filled = fill_zero(features, ["total_nights"])
    return standardize(filled, columns)


def standardized_vectors(tables: TravelTables, as_of: dt.date | str = AS_OF) -> DataFrame:
    """``user_id`` and the seventeen scaled clustering features, one row per active user."""
    return scaled_features(user_features(tables, as_of)).select("user_id", *SCALED_FEATURES)


def segment_users(
    scaled: DataFrame,
    centroids: Sequence[Sequence[float]],
    labels: Mapping[int, str] = PERK_LABELS,
    columns: Sequence[str] = SCALED_FEATURES,
) -> DataFrame:
    """Assign every row to its nearest centroid and attach the segment's perk."""
    return reports.label_segments(clustering.assign_segments(scaled, columns, centroids), labels)


def segment_customers(
    tables: TravelTables,
    as_of: dt.date | str = AS_OF,
    k: int = N_SEGMENTS,
    restarts: int = RESTARTS,
    seed: int = SEED,
    labels: Mapping[int, str] = PERK_LABELS,
    since: str = ACTIVITY_CUTOFF,
    more_than: int = MIN_RECENT_SESSIONS,
) -> tuple[DataFrame, clustering.SegmentFit]:
    """End to end: features, zero fill, scaling, k-means and perks; 57 columns per active user.

    Returns the segmented users and the kept fit. Cluster ids follow ascending centroid order, so
    check ``labels`` against :func:`roamlens.operators.reports.segment_means` of a new fit before
    relying on the perk names.
    """
    features = user_features(tables, as_of, since, more_than)
    scaled = scaled_features(features)
    scaled = materialize(scaled, "scaled_features")
    fit = clustering.fit_segments(scaled, SCALED_FEATURES, k=k, restarts=restarts, seed=seed)
    segmented = segment_users(scaled, fit.centroids, labels)
    return segmented.select(*FEATURE_COLUMNS, *SCALED_FEATURES, "cluster", "cluster_label"), fit


def reference_segments(tables: TravelTables, as_of: dt.date | str = AS_OF, labels: Mapping[int, str] = PERK_LABELS) -> DataFrame:
    """Segments from fixed, reproducible centroids: the scaled vectors of the five lowest user ids.

    This is the deterministic segmentation that the segment reports are checked on; a fitted
    segmentation comes from :func:`segment_customers`. The scaled table is written once before
    assignment: the nearest-centroid expression refers to every scaled column once per centroid,
    and without the cut each reference would inline the whole feature plan.
    """
    features = user_features(tables, as_of)
    scaled = scaled_features(features)
    scaled = materialize(scaled, "scaled_features")
    centroids = clustering.lowest_key_centroids(scaled, SCALED_FEATURES)
    return segment_users(scaled, centroids, labels)

