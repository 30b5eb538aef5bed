"""Segment reports: small grouped aggregates over the segmented user table.

Every report groups by segment (and at most one more attribute), so Spark combines partial
results per task and the final rows number segments x values. Totals stay with their own
segment because each report groups by the segment id and its label together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamlens.config import PERK_LABELS
from roamlens.functions.columns import global_values, label_lookup


def label_segments(df: DataFrame, labels: Mapping[int, str] = PERK_LABELS, segment: str = "cluster") -> DataFrame:
    """Add ``cluster_label``, the perk of each segment id; an id missing from ``labels`` gets NULL.

    Perks are tied to ids by reading a fit's segment means, so pass the mapping that matches the
    fit at hand; the default is the mapping of the original study.
    """
    return df.withColumn("cluster_label", label_lookup(segment, labels))


def segment_members(df: DataFrame, cluster: int = 0, segment: str = "cluster") -> DataFrame:
    """The rows of one segment."""
    return df.where(F.col(segment) == F.lit(cluster))


def segment_points(df: DataFrame, x: str, y: str, key: str = "user_id") -> DataFrame:
    """One (x, y, segment) point per user, for a scatter of segments."""
    return df.select(key, x, y, "cluster", "cluster_label")


def segment_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Users and the mean of each column, one row per segment that has users."""
    return df.groupBy("cluster", "cluster_label").agg(
        F.count(F.lit(1)).alias("users"), *[F.avg(c).alias(c) for c in columns]
    )


def segment_profile_matrix(df: DataFrame, columns: Sequence[str], suffix: str = "_scaled") -> DataFrame:
    """Segment means in long form: one row per (feature, label) for every non-NULL label.

    Means are taken per label first (one aggregate), then the small result is unpivoted.
    """
    means = df.where(F.col("cluster_label").isNotNull()).groupBy("cluster_label").agg(*[F.avg(c).alias(c) for c in columns])
    cells = [
        F.struct(F.lit(c[: -len(suffix)] if suffix and c.endswith(suffix) else c).alias("feature"), F.col(c).alias("mean_scaled"))
        for c in columns
    ]
    return means.select("cluster_label", F.explode(F.array(*cells)).alias("c")).select("c.feature", "cluster_label", "c.mean_scaled")


def segment_sizes(df: DataFrame) -> DataFrame:
    """Users and percentage per non-NULL label; the shares sum to 100."""
    labelled = df.where(F.col("cluster_label").isNotNull())
    counts = labelled.groupBy("cluster_label").agg(F.count(F.lit(1)).alias("users"))
    total = global_values(labelled.agg(F.count(F.lit(1)).alias("_total")))["_total"]
    return counts.select("cluster_label", "users", (F.lit(100.0) * F.col("users") / total).alias("share_pct"))


def segment_crosstab(df: DataFrame, column: str, row: str = "cluster_label") -> DataFrame:
    """Counts and within-row percentages of ``row`` by the boolean ``column``; pairs with no users get 0.

    Rows are every non-NULL ``row`` key, also one whose users all have a NULL ``column``, with every
    value that any user has. NULLs form no cell and count nowhere.
    """
    value = F.col(column)
    seen = global_values(df.agg(F.bool_or(value).alias("true"), F.bool_or(~value).alias("false")))
    counts = df.where(F.col(row).isNotNull()).groupBy(row).agg(F.count_if(value).alias("true"), F.count_if(~value).alias("false"))
    cells = F.array(*[F.struct(F.lit(v).alias("value"), F.col(v).alias("users"), seen[v].alias("seen")) for v in ("true", "false")])
    total = F.col("true") + F.col("false")
    rows = counts.select(row, total.alias("total"), F.inline(cells)).where("seen")
    share = F.coalesce(F.try_divide(F.lit(100.0) * F.col("users"), F.col("total")), F.lit(0.0))
    return rows.select(row, F.col("value").alias(column), "users", share.alias("pct_in_segment"))


def segment_totals(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The *sum* of each metric per segment, rates included; 0 when all values are NULL."""
    return df.groupBy("cluster", "cluster_label").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns])


def top_values_per_segment(df: DataFrame, category: str, n: int = 5) -> DataFrame:
    """The ``n`` most frequent non-NULL values of ``category`` per non-NULL label.

    Ties go to the smaller value; ``rank`` runs 1, 2, ... without gaps. The ``row_number() <= n``
    filter becomes a per-task group limit ahead of the shuffle.
    """
    counts = (
        df.where(F.col("cluster_label").isNotNull() & F.col(category).isNotNull())
        .groupBy("cluster_label", category)
        .agg(F.count(F.lit(1)).alias("users"))
    )
    order = Window.partitionBy("cluster_label").orderBy(F.desc("users"), F.asc(category))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("cluster_label", F.col("rank").cast("int").alias("rank"), category, "users")
    )


def segment_hierarchy(top: DataFrame, category: str) -> DataFrame:
    """Leaf and segment-subtotal rows of the kept top values, as shares of all kept users.

    ``rollup`` gives the leaves, the per-segment subtotals and the grand total in one
    aggregate; the grand total becomes the denominator and is not returned.
    """
    rolled = top.rollup("cluster_label", category).agg(F.sum("users").alias("users"), F.grouping_id().alias("g"))
    grand = global_values(rolled.where(F.col("g") == 3).select(F.col("users").alias("n")))["n"]
    return (
        rolled.where(F.col("g") < 3)
        .select(
            F.when(F.col("g") == 0, F.lit("city")).otherwise(F.lit("segment")).alias("level"),
            "cluster_label",
            F.when(F.col("g") == 0, F.col(category)).alias(category),
            F.col("users").cast("bigint").alias("users"),
            (F.lit(100.0) * F.col("users") / grand).alias("share_pct"),
        )
    )
