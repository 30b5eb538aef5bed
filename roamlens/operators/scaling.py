"""Feature preparation: indicator encoding and z-scores.

The statistics are a single global aggregate (exactly one row) whose values reach every task as
scalar subqueries, so scaling is one pass with no shuffle and no join of the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlens.functions.columns import global_values, ratio


def one_hot(df: DataFrame, levels: Mapping[str, Sequence[str]], drop_first: bool = True) -> DataFrame:
    """Replace each column named in ``levels`` by one indicator column per level, in sorted order.

    With ``drop_first`` the first (smallest) level gets no column, so the indicators are not
    collinear. NULL and values that are no level set every indicator false. Other columns stay.
    """
    columns = []
    for c in df.columns:
        if c in levels:
            keep = sorted(levels[c])[1 if drop_first else 0 :]
            columns += [F.coalesce(_named(c).cast("string") == F.lit(v), F.lit(False)).alias(f"{c}_{v}") for v in keep]
        else:
            columns.append(_named(c))
    return df.select(*columns)


def _named(c: str):
    """The column called ``c``, even when the name holds a dot."""
    return F.col(f"`{c}`")


def moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: mean and population standard deviation of each column."""
    aggs = []
    for c in columns:
        aggs += [F.avg(_named(c)).alias(f"{c}__mean"), F.stddev_pop(_named(c)).alias(f"{c}__sd")]
    return df.agg(*aggs)


def standardize(df: DataFrame, columns: Sequence[str], suffix: str = "_scaled", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``<col>_scaled = (x - mean) / sd`` with the population standard deviation; 0 when sd is 0.

    ``keep`` lists the columns to carry along (default: all of ``df``).
    """
    stats = global_values(moments(df, columns))
    carried = list(df.columns) if keep is None else list(keep)
    scaled = [ratio(_named(c) - stats[f"{c}__mean"], stats[f"{c}__sd"]).alias(f"{c}{suffix}") for c in columns]
    return df.select(*[_named(c) for c in carried], *scaled)


def fill_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NULL with 0 in the named columns."""
    return df.na.fill(0, list(columns))
