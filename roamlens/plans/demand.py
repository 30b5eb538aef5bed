"""Weekly flight bookings per destination, forecast from the weeks before a cutoff.

A forecast is the expected bookings of all destinations together, following their recent growth, times the
destination's share of past bookings. Recent weeks weigh more in the share, and a few bookings of prior
weight, spread evenly, draw sparse destinations towards the overall level. How fast weeks lose weight, how strong
the prior is and how much of the growth continues is chosen by forecasting the four weeks before the cutoff from
the weeks before those.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlens.config import materialize

CUTOFF = dt.date(2023, 7, 3)
WEEKS = 4
#: Weeks of history that show the growth, and its largest size a week.
GROWTH_WEEKS, MOST_GROWTH = 13, 0.1
#: Weeks after which a booking counts half, bookings of prior weight, and the part of the growth that continues.
HALF_LIVES, PRIORS, GROWTH = (4, 13, 52), (0.0, 10.0, 100.0), (0.0, 0.5, 1.0)


def first_bookings(sessions: DataFrame, flights: DataFrame) -> DataFrame:
    """``destination_airport`` and ``booked_at`` of every flight that some session booked, at its earliest session."""
    booked = sessions.where(F.col("trip_id").isNotNull() & ~F.col("cancellation")).groupBy("trip_id").agg(F.min("session_start").alias("booked_at"))
    return flights.select("trip_id", "destination_airport").join(booked, "trip_id").select("destination_airport", "booked_at")


def weekly_bookings(bookings: DataFrame) -> DataFrame:
    """Bookings per ``destination_airport`` and ``week_start``, the Monday of their week."""
    week = F.trunc(F.col("booked_at").cast("date"), "week").alias("week_start")
    return bookings.groupBy("destination_airport", week).agg(F.count(F.lit(1)).alias("bookings"))


def _expected(weekly: DataFrame, cutoff: dt.date, settings: list[tuple[int, float, float]]) -> DataFrame:
    """A row per destination with a booking before ``cutoff``, week from it on, and setting: ``expected`` bookings."""
    start = F.lit(cutoff.isoformat()).cast("date")
    past = weekly.where(F.col("week_start") < start).withColumn("age", (F.date_diff(start, "week_start") / 7).cast("int"))
    totals = past.groupBy("age").agg(F.sum("bookings").alias("total"))  # a row for each week
    near = F.col("age") <= WEEKS
    slope = F.regr_slope(F.when(F.col("age") <= GROWTH_WEEKS, F.log("total")), -F.col("age"))
    trend = totals.agg(
        (F.sum(F.when(near, F.col("total"))) / WEEKS).alias("level"),
        F.greatest(F.lit(-MOST_GROWTH), F.least(F.lit(MOST_GROWTH), F.coalesce(slope, F.lit(0.0)))).alias("growth"),
    ).first()
    weight = lambda half_life: F.sum(F.col("bookings") * F.pow(F.lit(0.5), F.col("age") / half_life))
    lives = sorted({s[0] for s in settings})
    counted = past.groupBy("destination_airport").agg(*[weight(h).alias(f"weight_{h}") for h in lives])
    sums = counted.agg(F.count(F.lit(1)).alias("n"), *[F.sum(f"weight_{h}").alias(f"weight_{h}") for h in lives]).first()

    rows = []
    for number, (half_life, prior, continues) in enumerate(settings):
        share = (F.col(f"weight_{half_life}") + prior / max(sums.n, 1)) / ((sums[f"weight_{half_life}"] or 1.0) + prior)
        for ahead in range(WEEKS):
            total = (trend.level or 0.0) * math.exp(continues * trend.growth * ((WEEKS + 1) / 2 + ahead))
            week = F.lit((cutoff + dt.timedelta(weeks=ahead)).isoformat()).cast("date")
            rows.append(F.struct(F.lit(number).alias("setting"), week.alias("week_start"), (share * total).alias("expected")))
    return counted.select("destination_airport", F.inline(F.array(*rows)))


def _with_actual(expected: DataFrame, weekly: DataFrame) -> DataFrame:
    joined = expected.join(weekly, ["destination_airport", "week_start"], "left")
    return joined.withColumn("actual", F.coalesce("bookings", F.lit(0))).drop("bookings")


def forecast_demand(sessions: DataFrame, flights: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Forecast and actual bookings of every known destination in each of the four weeks from ``cutoff``, a Monday.

    A booking counts when it is first made, also if it is cancelled later. Destinations without a booking
    before the cutoff are left out, and later bookings don't change a forecast.
    """
    if cutoff.weekday():
        raise ValueError(f"{cutoff} is not a Monday")
    weekly = materialize(weekly_bookings(first_bookings(sessions, flights)), "weekly-bookings")
    settings = list(itertools.product(HALF_LIVES, PRIORS, GROWTH))
    tried = _with_actual(_expected(weekly, cutoff - dt.timedelta(weeks=WEEKS), settings), weekly)
    errors = tried.groupBy("setting").agg(F.avg(F.pow(F.col("expected") - F.col("actual"), 2)).alias("error"))
    best = errors.orderBy(F.round("error", 9), "setting").first()
    chosen = settings[best.setting if best else 0]
    return _with_actual(_expected(weekly, cutoff, [chosen]), weekly).select(
        "destination_airport", "week_start", F.col("actual").alias("actual_bookings"), F.col("expected").alias("forecast_bookings")
    )
