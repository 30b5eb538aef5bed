"""k-means segmentation: seeded restarts, deterministic numbering, assignment, elbow, silhouette.

All restarts (and all k of an elbow sweep) run together in shared distributed Lloyd passes
(:mod:`roamlens.operators.kmeans`). Only centroids and costs reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roamlens.config import N_SEGMENTS, RESTARTS, SEED
from roamlens.operators import kmeans
from roamlens.operators.scaling import moments

CENTROID_SCHEMA = T.StructType(
    [
        T.StructField("cluster", T.IntegerType(), False),
        T.StructField("centroid", T.ArrayType(T.DoubleType(), False), False),
    ]
)


@dataclass(frozen=True)
class SegmentFit:
    """The kept restart: centroids numbered in ascending lexicographic order, and its inertia."""

    centroids: list[list[float]]
    inertia: float
    seed: int


def fit_segments(df: DataFrame, columns: Sequence[str], k: int = N_SEGMENTS, restarts: int = RESTARTS, seed: int = SEED) -> SegmentFit:
    """Euclidean k-means on ``columns``, keeping the restart with the least inertia.

    The fit continues until no centroid moves, so every centroid is the mean of its members. Clusters are
    renumbered by ascending centroid, which makes the numbering independent of the restart.
    """
    models = kmeans.best_fits(df, columns, [k], restarts, seed, finalists=3)
    if not models:  # there are no rows
        return SegmentFit([], 0.0, seed)
    return SegmentFit(sorted(models[0].centroids.tolist()), models[0].inertia, models[0].key[1])


def centroid_frame(spark: SparkSession, centroids: Sequence[Sequence[float]]) -> DataFrame:
    return spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centroids)], CENTROID_SCHEMA)


def nearest_centroid(columns: Sequence[str], centroids: Sequence[Sequence[float]]) -> Column:
    """Number of the centroid at least Euclidean distance; ties go to the lower number.

    The centroids are literals (k rows, collected), so assignment is a per-row expression with no
    join and no shuffle. Without centroids (there were no rows) the number is NULL.
    """
    if not centroids:
        return F.lit(None).cast("int")
    candidates = []
    for i, c in enumerate(centroids):
        d2 = None
        for name, value in zip(columns, c):
            term = (F.col(name) - F.lit(float(value))) ** 2
            d2 = term if d2 is None else d2 + term
        candidates.append(F.struct(d2.alias("d2"), F.lit(i).alias("cluster")))
    return F.array_min(F.array(*candidates)).getField("cluster").cast("int")


def assign_segments(df: DataFrame, columns: Sequence[str], centroids: Sequence[Sequence[float]] | DataFrame) -> DataFrame:
    """Add ``cluster``, the number of the nearest centroid."""
    if isinstance(centroids, DataFrame):
        rows = centroids.orderBy("cluster").select("centroid").collect()
        centroids = [r["centroid"] for r in rows]
    return df.withColumn("cluster", nearest_centroid(columns, centroids))


def lowest_key_centroids(df: DataFrame, columns: Sequence[str], n: int = N_SEGMENTS, key: str = "user_id") -> list[list[float]]:
    """The vectors of the ``n`` rows with the lowest ``key``, in ascending key order.

    A fixed, data-derived starting point that makes assignments and segment reports exactly
    reproducible; ``orderBy().limit()`` is a per-task top-n, so only ``n`` rows reach the driver.
    """
    rows = df.orderBy(key).limit(n).select(*columns).collect()
    return [[float(r[c]) for c in columns] for r in rows]


def segment_table(df: DataFrame, columns: Sequence[str], fit: SegmentFit) -> DataFrame:
    """The fitted centroids with the number of rows nearest to each (ties to the lower number)."""
    spark = df.sparkSession
    sizes = assign_segments(df.select(*columns), columns, fit.centroids).groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return (
        centroid_frame(spark, fit.centroids)
        .join(sizes, "cluster", "left")
        .select("cluster", "centroid", F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("size"))
    )


def inertia(df: DataFrame, columns: Sequence[str], centroids: Sequence[Sequence[float]]) -> float:
    """Sum of squared distances of every row to its nearest centroid."""
    best = None
    for c in centroids:
        d2 = None
        for name, value in zip(columns, c):
            term = (F.col(name) - F.lit(float(value))) ** 2
            d2 = term if d2 is None else d2 + term
        best = d2 if best is None else F.least(best, d2)
    return float(df.agg(F.sum(best)).first()[0] or 0.0)


def elbow_curve(df: DataFrame, columns: Sequence[str], ks: Iterable[int] = range(1, 15), restarts: int = RESTARTS, seed: int = SEED) -> DataFrame:
    """Within-cluster sum of squares of the best of ``restarts`` fits for every k.

    k = 1 needs no fit: its inertia is the row count times the sum of the population variances. All other k
    and restarts share their passes over the rows.
    """
    ks = list(ks)
    results: dict[int, float] = {}
    if 1 in ks:
        stats = moments(df, columns).first()
        n = df.count()
        results[1] = float(n * sum((stats[f"{c}__sd"] or 0.0) ** 2 for c in columns))
    rest = [k for k in ks if k > 1]
    results |= {m.key[0]: m.inertia for m in kmeans.best_fits(df, columns, rest, restarts, seed)}
    return df.sparkSession.createDataFrame([(k, results.get(k, 0.0)) for k in ks], "k int, inertia double")


def silhouette_by_k(df: DataFrame, columns: Sequence[str], ks: Iterable[int] = range(2, 15), restarts: int = RESTARTS, seed: int = SEED) -> DataFrame:
    """Per k, the best fit's ``centroids`` and its mean ``silhouette``; ``best`` marks the k with the greatest.

    Numbers of clusters above the number of different rows are left out.
    """
    ks = sorted(ks)
    different = df.select(*columns).distinct().limit(max(ks)).count()
    models = kmeans.best_fits(df, columns, [k for k in ks if k <= different], restarts, seed)
    scores = kmeans.silhouettes(df, columns, models)
    rows = [(m.key[0], m.centroids.tolist(), float(score), score == max(scores) and scores.index(score) == i) for i, (m, score) in enumerate(zip(models, scores, strict=True))]
    return df.sparkSession.createDataFrame(rows, "k int, centroids array<array<double>>, silhouette double, best boolean")
