"""Pearson correlation of feature pairs, and the strongly correlated pairs.

All pairs come from one global aggregate (partial moments per task), so the rows are read once
and the matrix, k x k values, is the only thing that meets in one task or on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


MATRIX_SCHEMA = T.StructType(
    [
        T.StructField("feature_a", T.StringType(), False),
        T.StructField("feature_b", T.StringType(), False),
        T.StructField("correlation", T.DoubleType(), True),
    ]
)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long-form matrix ``(feature_a, feature_b, correlation)`` for every ordered pair.

    Each pair uses the rows where both values are present. The coefficient is NULL, never NaN,
    when either column is constant over those rows or fewer than two rows remain; the diagonal
    is exactly 1 otherwise.

    Without NULLs every pair uses all rows, and MLlib's ``Correlation`` computes the whole matrix
    in one pass (partial Gram matrices per task, k x k values each). With NULLs, each pair gets its
    own masked moments in one wide aggregate.
    """
    cols = list(columns)
    counts = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count(c).alias(f"_c{i}") for i, c in enumerate(cols)]).first()
    if all(counts[f"_c{i}"] == counts["_n"] for i in range(len(cols))):
        return _dense_correlation(df, cols, counts["_n"])
    return _pairwise_correlation(df, cols)


def _dense_correlation(df: DataFrame, cols: list[str], n: int) -> DataFrame:
    spark = df.sparkSession
    sd = df.agg(*[F.stddev_pop(c).alias(f"_s{i}") for i, c in enumerate(cols)]).first()
    ok = [n >= 2 and (sd[f"_s{i}"] or 0.0) > 0 for i in range(len(cols))]
    matrix = None
    if n >= 2:
        vectors = VectorAssembler(inputCols=cols, outputCol="_v").transform(df.select(*cols)).select("_v")
        matrix = Correlation.corr(vectors, "_v", "pearson").first()[0].toArray()
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if not (ok[i] and ok[j]):
                value = None
            elif i == j:
                value = 1.0
            else:
                value = float(matrix[i][j])
                value = None if math.isnan(value) else max(-1.0, min(1.0, value))
            rows.append((a, b, value))
    return spark.createDataFrame(rows, MATRIX_SCHEMA)


def _pairwise_correlation(df: DataFrame, cols: list[str]) -> DataFrame:
    aggs = []
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            b = cols[j]
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            aggs += [
                F.count(xa).alias(f"n_{i}_{j}"),
                F.covar_pop(xa, xb).alias(f"cov_{i}_{j}"),
                F.stddev_pop(xa).alias(f"sa_{i}_{j}"),
                F.stddev_pop(xb).alias(f"sb_{i}_{j}"),
            ]
    stats = df.agg(*aggs)
    cells = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            n, cov, sa, sb = (F.col(f"{p}_{lo}_{hi}") for p in ("n", "cov", "sa", "sb"))
            valid = (n >= 2) & (sa > 0) & (sb > 0)
            r = F.lit(1.0) if i == j else F.try_divide(cov, sa * sb)
            cells.append(
                F.struct(
                    F.lit(a).alias("feature_a"),
                    F.lit(b).alias("feature_b"),
                    F.when(valid, r).cast("double").alias("correlation"),
                )
            )
    return stats.select(F.explode(F.array(*cells)).alias("c")).select("c.feature_a", "c.feature_b", "c.correlation")


def correlated_pairs(matrix: DataFrame, columns: Sequence[str], threshold: float = 0.8) -> DataFrame:
    """Each unordered pair once, earlier feature first, with ``|correlation| > threshold``.

    NULL correlations never qualify. Sorted by absolute correlation, largest first, then by the
    features' positions in ``columns``. This only reports; no feature is dropped.
    """
    order = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
    pa = order[F.col("feature_a")]
    pb = order[F.col("feature_b")]
    return (
        matrix.where((pa < pb) & (F.abs("correlation") > threshold))
        .select("feature_a", "feature_b", "correlation", F.abs("correlation").alias("abs_correlation"), pa.alias("_pa"), pb.alias("_pb"))
        .orderBy(F.desc("abs_correlation"), "_pa", "_pb")
        .drop("_pa", "_pb")
    )
