"""Column expressions used by the per-user metrics.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Inclusive age bands; any other age, including ages under 15 and unknown ages, is '65+'.
AGE_BANDS = (
    (15, 17, "15-17"),
    (18, 24, "18-24"),
    (25, 34, "25-34"),
    (35, 44, "35-44"),
    (45, 54, "45-54"),
    (55, 64, "55-64"),
)
OLDEST_BAND = "65+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double, 0 when the divisor is 0 or either side is NULL.

    ``try_divide`` never raises under ANSI mode, where a plain ``/`` by zero would.
    """
    return F.coalesce(F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double")), F.lit(0.0))


def timestamp_ntz(value: str | dt.datetime | dt.date) -> Column:
    """A time-zone-free timestamp literal, comparable with the session timestamps as stored."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("timestamp_ntz")


def clean_nights(nights: Column | str, replacement: int) -> Column:
    """Replace a negative stay length by ``replacement``; 0 and NULL pass through."""
    n = _col(nights)
    return F.when(n < 0, F.lit(replacement)).otherwise(n)


def net_price(price: Column | str, flag: Column | str, fraction: Column | str) -> Column:
    """``price * (1 - fraction)`` when the discount flag is true, else the full price.

    A true flag with a NULL fraction gives NULL, so the row drops out of sums and means; a NULL
    flag means full price.
    """
    p = _col(price)
    return F.when(_col(flag), p * (F.lit(1.0) - _col(fraction))).otherwise(p)


def great_circle_km(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str) -> Column:
    """Spherical-law-of-cosines distance in km between two points given in degrees.

    The cosine is limited to [-1, 1] so rounding never makes ``acos`` return NaN; the limit is a
    ``when`` chain so that a NULL coordinate still gives NULL.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    x = F.cos(p1) * F.cos(p2) * F.cos(dl) + F.sin(p1) * F.sin(p2)
    clamped = F.when(x > 1.0, F.lit(1.0)).when(x < -1.0, F.lit(-1.0)).otherwise(x)
    return F.lit(EARTH_RADIUS_KM) * F.acos(clamped)


def age_years(birthdate: Column | str, as_of: dt.date | str | Column) -> Column:
    """Completed years from ``birthdate`` to ``as_of``.

    A birthday counts as reached on its month and day, so a 29 February birth is reached on
    1 March in common years. NULL birthdates give NULL.
    """
    b = _col(birthdate)
    on = as_of if isinstance(as_of, Column) else F.lit(as_of if isinstance(as_of, str) else as_of.isoformat()).cast("date")
    not_reached = (F.month(on) < F.month(b)) | ((F.month(on) == F.month(b)) & (F.dayofmonth(on) < F.dayofmonth(b)))
    return (F.year(on) - F.year(b) - F.when(not_reached, 1).otherwise(0)).cast("int")


def age_group(age: Column | str) -> Column:
    """The age band of an age in years."""
    a = _col(age)
    expr = None
    for lo, hi, label in AGE_BANDS:
        cond = a.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OLDEST_BAND))


def label_lookup(key: Column | str, labels: Mapping[int, str]) -> Column:
    """Look ``key`` up in a small literal map; a missing key or NULL gives NULL."""
    pairs = []
    for k, v in sorted(labels.items()):
        pairs += [F.lit(int(k)), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(key).cast("int"))


def bool_text(c: Column | str) -> Column:
    """A boolean as the text 'true' or 'false' (NULL stays NULL)."""
    return F.when(_col(c), F.lit("true")).when(~_col(c), F.lit("false"))


def global_values(stats: DataFrame) -> dict[str, Column]:
    """Each column of a one-row aggregate as a scalar-subquery column, by name.

    The values attach to every row without a join. Spark merges scalar subqueries over the same
    aggregate into one job, runs it once, and inlines the values into the main projection, so the
    rows are neither shuffled nor paired with anything.
    """
    return {c: stats.select(F.col(f"`{c}`")).scalar() for c in stats.columns}
