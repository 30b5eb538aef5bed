"""A segmentation that is kept, so that later snapshots of the customers fall into the same segments."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlens.config import CLUSTER_FEATURES, PERK_LABELS, SCALED_FEATURES, materialize
from roamlens.functions.columns import label_lookup, ratio, timestamp_ntz
from roamlens.operators import clustering
from roamlens.operators.scaling import moments
from roamlens.plans.features import user_features
from roamlens.sources.tables import TravelTables

#: Sessions that ended before this moment make up the earlier snapshot.
EARLIER_UNTIL = "2023-05-01 00:00:00"
SCHEMA = "means array<double>, deviations array<double>, centroids array<array<double>>"


@dataclass(frozen=True)
class SegmentModel:
    """How features are scaled, and the centroids of the segments they form."""

    means: list[float | None]
    deviations: list[float | None]
    centroids: list[list[float]]

    @classmethod
    def fit(cls, features: DataFrame) -> SegmentModel:
        """The scaling of ``features`` and the best k-means fit of the scaled rows."""
        stats = moments(features, CLUSTER_FEATURES).first()
        means, deviations = ([stats[f"{c}__{kind}"] for c in CLUSTER_FEATURES] for kind in ("mean", "sd"))
        scaled = cls(means, deviations, []).scale(features)
        return cls(means, deviations, clustering.fit_segments(scaled, SCALED_FEATURES).centroids)

    def scale(self, features: DataFrame) -> DataFrame:
        """``user_id`` and the scaled features; 0 where a feature did not vary."""
        columns = zip(CLUSTER_FEATURES, self.means, self.deviations, SCALED_FEATURES, strict=True)
        return features.select("user_id", *[ratio(F.col(c) - F.lit(mean), F.lit(sd)).alias(name) for c, mean, sd, name in columns])

    def assign(self, features: DataFrame) -> DataFrame:
        """``user_id`` and ``cluster``, the nearest segment; NULL if the model was fitted on no rows."""
        return clustering.assign_segments(self.scale(features), SCALED_FEATURES, self.centroids).select("user_id", "cluster")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a one-row table to a new folder."""
        spark.createDataFrame([(self.means, self.deviations, self.centroids)], SCHEMA).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentModel:
        return cls(*spark.read.schema(SCHEMA).parquet(path).first())


def segment_changes(model: SegmentModel, earlier: DataFrame, later: DataFrame, labels: Mapping[int, str] = PERK_LABELS) -> DataFrame:
    """Every user of ``later`` with their segment in both feature tables, and whether it changed."""
    before = model.assign(earlier).withColumnRenamed("cluster", "previous_cluster")
    moved = (F.col("previous_cluster") != F.col("cluster")).alias("changed")
    return model.assign(later).join(before, "user_id", "left").select(
        "user_id",
        "previous_cluster",
        "cluster",
        label_lookup("previous_cluster", labels).alias("previous_label"),
        label_lookup("cluster", labels).alias("cluster_label"),
        F.coalesce(moved, F.lit(False)).alias("changed"),
    )


def changes_since(tables: TravelTables, until: str = EARLIER_UNTIL) -> DataFrame:
    """Segment the customers as of ``until``, and show who is in another segment now.

    Both snapshots have their own cohort and feature bounds; the scaling and the centroids are the earlier ones.
    """
    known = tables.sessions.where(F.col("session_end") < timestamp_ntz(until))
    earlier = materialize(user_features(TravelTables(tables.users, known, tables.flights, tables.hotels)), "earlier-features")
    later = materialize(user_features(tables), "later-features")
    return segment_changes(SegmentModel.fit(earlier), earlier, later)
