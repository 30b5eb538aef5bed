"""Profiles of a user table: central values, category shares, top values and column summaries.

Every profile is a grouped or global aggregate whose partial results are combined before any
shuffle; only bounded results (a handful of rows per column) ever meet in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def is_numeric(field: T.StructField) -> bool:
    return isinstance(field.dataType, NUMERIC_TYPES)


def as_text(c: Column, data_type: T.DataType) -> Column:
    """A value as text: booleans as 'true'/'false', dates as ISO dates, text unchanged."""
    if isinstance(data_type, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


def column_info(df: DataFrame) -> DataFrame:
    """Name (lower case), type and non-NULL count of every column, with the table's row count.

    One global aggregate counts every column at once (partial counts per task), and the single
    result row is exploded into one row per column.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)])
    cells = [
        F.struct(
            F.lit(f.name.lower()).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_c{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.explode(F.array(*cells)).alias("c"), "_rows").select("c.*", F.col("_rows").alias("rows"))


def mean_median(df: DataFrame, column: str) -> DataFrame:
    """One row: number of non-NULL values, their mean and their median.

    The median is Spark's exact ``median`` (the mean of the two middle values for an even count).
    Its buffer holds one counter per *distinct* value, so this suits small integer domains such
    as ages; use :func:`exact_quantiles` for continuous columns.
    """
    return df.agg(
        F.count(column).alias("users_with_age"),
        F.avg(column).alias("mean_age"),
        F.median(column).cast("double").alias("median_age"),
    )


def approx_median(df: DataFrame, column: str, accuracy: int = 10_000) -> DataFrame:
    """One row: exact non-NULL count and a median whose rank is within ``1/accuracy`` of the middle.

    ``percentile_approx`` keeps a fixed-size sketch per task, so it scales to any cohort and
    returns a value present in the data.
    """
    return df.agg(
        F.count(column).alias("users_with_age"),
        F.percentile_approx(column, 0.5, accuracy).alias("approx_median_age"),
    )


def category_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Users and percentage of non-NULL rows per value, for each column in ``columns``.

    The columns are unpivoted into (attribute, value) pairs, so one grouped count serves all of
    them; the per-attribute totals (one row per attribute) are broadcast back to the counts.
    """
    fields = {f.name: f for f in df.schema.fields}
    pairs = [F.struct(F.lit(c).alias("attribute"), as_text(F.col(c), fields[c].dataType).alias("value")) for c in columns]
    long = df.select(F.explode(F.array(*pairs)).alias("p")).select("p.attribute", "p.value").where(F.col("value").isNotNull())
    counts = long.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("users"))
    totals = F.broadcast(counts.groupBy("attribute").agg(F.sum("users").alias("_total")))
    return counts.join(totals, "attribute").select(
        "attribute", "value", "users", (F.lit(100.0) * F.col("users") / F.col("_total")).alias("share_pct")
    )


def top_values(df: DataFrame, columns: Sequence[str], n: int = 10) -> DataFrame:
    """The ``n`` most frequent non-NULL values of each column, ties to the smaller value.

    ``rank`` is 1 for the most frequent and has no gaps. Spark plans the ``row_number() <= n``
    filter as a per-task group limit before the shuffle, so each task forwards at most ``n``
    values per column.
    """
    fields = {f.name: f for f in df.schema.fields}
    pairs = [F.struct(F.lit(c).alias("attribute"), as_text(F.col(c), fields[c].dataType).alias("value")) for c in columns]
    long = df.select(F.explode(F.array(*pairs)).alias("p")).select("p.attribute", "p.value").where(F.col("value").isNotNull())
    counts = long.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("users"))
    order = Window.partitionBy("attribute").orderBy(F.desc("users"), F.asc("value"))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("attribute", F.col("rank").cast("int").alias("rank"), "value", "users")
    )


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], accuracy: int = 10_000
) -> dict[str, list[float | None]]:
    """Quantiles with linear interpolation between order statistics, computed without sorting.

    A quantile ``p`` of ``n`` non-NULL values lies between the order statistics at ranks
    ``floor((n-1)p)`` and ``ceil((n-1)p)``. ``percentile_approx`` gives a narrow bracket of values
    around both, and only the distinct values inside it are ranked (about ``4n / accuracy`` at most).
    If the sketch missed a rank, its bracket is widened step by step.
    """
    if not columns:
        return {}
    values = [F.col(f"`{name}`").cast("double") for name in columns]
    counts = df.agg(*[F.count(v) for v in values]).first()
    open_ranks = {(i, p): (n - 1) * p for i, n in enumerate(counts) if n for p in probabilities}
    found: dict[tuple[int, float], float] = {}
    margin = 2 / accuracy
    while open_ranks:
        found |= _values_at_ranks(df, values, counts, open_ranks, margin, accuracy)
        open_ranks = {key: rank for key, rank in open_ranks.items() if key not in found}
        margin *= 4
    return {name: [found.get((i, p)) for p in probabilities] for i, name in enumerate(columns)}


def _values_at_ranks(df, values, counts, ranks, margin, accuracy):
    """The interpolated value at each fractional rank, for those whose bracket holds it.

    ``ranks`` maps (column number, probability) to a rank. Values below each bracket are counted in
    one aggregate of the wide rows; a row is passed on only for the brackets that it falls into.
    Values are counted per distinct value before the running count, so a value that fills a third of
    a column is one row after each task.
    """
    keys = list(ranks)
    shares = []
    for i, p in keys:
        slack, last = margin * counts[i] + 1, max(counts[i] - 1, 1)
        shares.append(((math.floor(ranks[i, p]) - slack) / last, (math.ceil(ranks[i, p]) + slack) / last))
    ends = df.agg(
        *[F.percentile_approx(values[i], [max(low, 0.0), min(high, 1.0)], accuracy) for (i, _), (low, high) in zip(keys, shares, strict=True)]
    ).first()
    # An open end takes all values; NaN is the largest double in Spark's order.
    lows = [-math.inf if low <= 0 else end[0] for (low, _), end in zip(shares, ends, strict=True)]
    highs = [math.nan if high >= 1 else end[1] for (_, high), end in zip(shares, ends, strict=True)]
    below = df.agg(*[F.count_if(values[i] < low) for (i, _), low in zip(keys, lows, strict=True)]).first()

    inside = [
        F.when(values[i].between(low, high), F.struct(F.lit(j).alias("bracket"), values[i].alias("v")))
        for j, ((i, _), low, high) in enumerate(zip(keys, lows, highs, strict=True))
    ]
    ties = df.select(F.explode(F.array_compact(F.array(*inside))).alias("x")).groupBy("x.bracket", "x.v").agg(F.count(F.lit(1)).alias("ties"))
    running = Window.partitionBy("bracket").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    places = [(j, math.floor(ranks[key]) - below[j], math.ceil(ranks[key]) - below[j]) for j, key in enumerate(keys)]
    places = df.sparkSession.createDataFrame([place for place in places if place[1] >= 0], "bracket int, lower long, upper long")
    at = lambda place: F.min(F.when(F.col("upto") > F.col(place), F.col("v")))
    hits = ties.withColumn("upto", F.sum("ties").over(running)).join(F.broadcast(places), "bracket")
    out = {}
    for row in hits.groupBy("bracket").agg(at("lower").alias("a"), at("upper").alias("b")).collect():
        if row.a is not None and row.b is not None:
            rank = ranks[keys[row.bracket]]
            out[keys[row.bracket]] = row.a + (row.b - row.a) * (rank - math.floor(rank))
    return out


def describe_columns(df: DataFrame) -> DataFrame:
    """Summary statistics of every column, one row per column.

    Numeric columns get count, mean, sample standard deviation, min, interpolated quartiles and
    max; text, boolean and date columns get count, distinct values, the most frequent value (ties
    to the smallest) and its frequency.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    numeric = [f.name for f in fields if is_numeric(f)]
    other = [f for f in fields if not is_numeric(f)]
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(c).alias(f"count{i}"))
        if is_numeric(f):
            d = c.cast("double")
            aggs += [F.avg(d).alias(f"mean{i}"), F.stddev_samp(d).alias(f"std{i}"), F.min(d).alias(f"min{i}"), F.max(d).alias(f"max{i}")]
    moments = df.agg(*aggs).first()
    quartiles = exact_quantiles(df, numeric, [0.25, 0.5, 0.75])

    top = None
    if other:
        pairs = [F.struct(F.lit(f.name).alias("column_name"), as_text(F.col(f"`{f.name}`"), f.dataType).alias("value")) for f in other]
        counts = (
            df.select(F.explode(F.array(*pairs)).alias("p"))
            .select("p.column_name", "p.value")
            .where(F.col("value").isNotNull())
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("freq"))
        )
        # The most frequent value, ties to the smallest, is the least (-freq, value) pair: a plain
        # aggregate, combined per task, with no sort of the distinct values.
        summary = counts.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("unique"), F.min(F.struct((-F.col("freq")).alias("neg"), F.col("value"))).alias("best")
        )
        top = {
            row["column_name"]: row
            for row in summary.select("column_name", "unique", F.col("best.value").alias("top"), (-F.col("best.neg")).alias("freq")).collect()
        }

    rows = []
    for i, f in enumerate(fields):
        count = moments[f"count{i}"]
        if is_numeric(f):
            q = quartiles[f.name]
            std = moments[f"std{i}"]
            if std is not None and math.isnan(std):
                std = None
            rows.append((f.name, count, moments[f"mean{i}"], std, moments[f"min{i}"], q[0], q[1], q[2], moments[f"max{i}"], None, None, None))
        else:
            t = top.get(f.name) if top else None
            rows.append((f.name, count, None, None, None, None, None, None, None, t["unique"] if t else 0, t["top"] if t else None, t["freq"] if t else None))
    schema = T.StructType(
        [
            T.StructField("column_name", T.StringType()),
            T.StructField("count", T.LongType()),
            T.StructField("mean", T.DoubleType()),
            T.StructField("std", T.DoubleType()),
            T.StructField("min", T.DoubleType()),
            T.StructField("p25", T.DoubleType()),
            T.StructField("p50", T.DoubleType()),
            T.StructField("p75", T.DoubleType()),
            T.StructField("max", T.DoubleType()),
            T.StructField("unique", T.LongType()),
            T.StructField("top", T.StringType()),
            T.StructField("freq", T.LongType()),
        ]
    )
    return spark.createDataFrame(rows, schema)
