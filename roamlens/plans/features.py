"""The user feature table: one row per active user, 38 columns.

Plan shape: one aggregate per grain (sessions, trips, routes), joined one to one at user grain,
then two min-max scalings whose bounds come from a single global aggregate. That aggregate has no
grouping key, so it is exactly one row; its values reach every task as scalar subqueries, with no
join, and no whole-table window moves the users into one partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlens import config
from roamlens.config import ACTIVITY_CUTOFF, AS_OF, MIN_RECENT_SESSIONS
from roamlens.functions.columns import age_group, age_years, global_values
from roamlens.operators import user_metrics as m
from roamlens.sources.tables import TravelTables

FEATURE_COLUMNS = (
    "user_id",
    "birthdate",
    "gender",
    "married",
    "has_children",
    "home_country",
    "home_city",
    "age",
    "age_group",
    "latest_session",
    "total_trips",
    "total_cancellations",
    "total_sessions",
    "total_cancellation_rate",
    "average_checked_bags",
    "prefers_flights",
    "prefers_hotels",
    "prefers_both",
    "conversion_rate",
    "average_clicks",
    "total_clicks",
    "click_efficiency",
    "average_hotel_discount",
    "average_flight_discount",
    "flight_discount_proportion",
    "hotel_discount_proportion",
    "both_discount_proportion",
    "discount_responsiveness",
    "total_hotel_usd_spent",
    "total_flight_usd_spent",
    "total_usd_spent",
    "total_nights",
    "avg_nights",
    "scaled_hotel_ads",
    "ads_per_km",
    "scaled_ads_per_km",
    "hotel_hunter_index",
    "flight_hunter_index",
)


def unscaled_features(
    tables: TravelTables,
    as_of: dt.date | str = AS_OF,
    since: str = ACTIVITY_CUTOFF,
    more_than: int = MIN_RECENT_SESSIONS,
    unique: bool = False,
) -> DataFrame:
    """Every feature that needs no global statistic, plus ``ads_hotel``, ``routes`` and ``recent_sessions``.

    ``unique`` says that ``tables.sessions`` holds every session once.
    """
    metrics = m.cohort_metrics(tables.users, tables.sessions, tables.flights, tables.hotels, since, more_than, routes=True, unique=unique)
    age = age_years("birthdate", as_of)
    per_km = m.discount_per_km_columns()
    spend = m.hotel_spend_columns()
    return metrics.select(
        "user_id",
        "birthdate",
        "gender",
        "married",
        "has_children",
        "home_country",
        "home_city",
        age.alias("age"),
        age_group(age).alias("age_group"),
        "latest_session",
        "total_trips",
        "total_cancellations",
        "total_sessions",
        m.total_cancellation_rate(),
        m.average_checked_bags(),
        *m.booking_preference_columns(),
        m.conversion_rate(),
        "average_clicks",
        "total_clicks",
        m.click_efficiency(),
        *reversed(m.average_discount_columns()),
        *m.discount_proportion_columns(),
        m.discount_responsiveness(),
        *spend,
        m.flight_spend(),
        *m.nights_columns(),
        per_km[2],
        F.coalesce(F.col("routes"), F.lit(0)).alias("routes"),
        "recent_sessions",
    ).withColumn("total_usd_spent", F.col("total_hotel_usd_spent") + F.col("total_flight_usd_spent"))


def with_hotel_index(unscaled: DataFrame) -> DataFrame:
    """Add ``scaled_hotel_ads`` and ``hotel_hunter_index``; the bounds come from users with a priced stay, others get 0."""
    bounds = global_values(unscaled.agg(F.min("ads_hotel").alias("lo"), F.max("ads_hotel").alias("hi")))
    factors = [F.coalesce(F.col(c), F.lit(0.0)) for c in ("scaled_hotel_ads", "hotel_discount_proportion", "average_hotel_discount")]
    return unscaled.withColumn("scaled_hotel_ads", m.min_max_scaled("ads_hotel", bounds["lo"], bounds["hi"])).withColumn(
        "hotel_hunter_index", factors[0] * factors[1] * factors[2]
    )


def with_flight_index(unscaled: DataFrame) -> DataFrame:
    """Add ``scaled_ads_per_km`` and ``flight_hunter_index``; the bounds come from users with a route, others get 0."""
    has_route = F.col("routes") > 0
    per_km = F.when(has_route, F.col("ads_per_km"))
    bounds = global_values(unscaled.agg(F.min(per_km).alias("lo"), F.max(per_km).alias("hi")))
    scaled = F.when(has_route, m.min_max_scaled("ads_per_km", bounds["lo"], bounds["hi"])).otherwise(F.lit(0.0))
    return unscaled.withColumn("scaled_ads_per_km", scaled).withColumn(
        "flight_hunter_index", F.col("scaled_ads_per_km") * F.col("flight_discount_proportion") * F.col("average_flight_discount")
    )


def with_scaled_indices(unscaled: DataFrame) -> DataFrame:
    """Add the two min-max scaled spend measures and the two bargain-hunting indices.

    Scaling happens before NULLs become 0, so users without a stay or a route do not move the
    bounds; they get 0 afterwards.
    """
    return with_flight_index(with_hotel_index(unscaled))


def user_features(
    tables: TravelTables,
    as_of: dt.date | str = AS_OF,
    since: str = ACTIVITY_CUTOFF,
    more_than: int = MIN_RECENT_SESSIONS,
    materialize: bool = True,
) -> DataFrame:
    """One 38-column feature row per active user.

    Active users are present in ``users`` and have more than ``more_than`` sessions starting at or
    after ``since``; *all* their sessions, of any date, feed every metric. Notable definitions,
    kept on purpose:

    * a booking and a cancellation sharing a trip id count as two trips, with spend and nights
      counted twice; only cancellations are distinct;
    * a negative stay counts as 0 nights in ``avg_nights`` and as 1 in ``total_nights``;
    * every stay is priced at the user's total nights rather than its own, which inflates spend
      for repeat guests;
    * ``ads_per_km`` pairs every route with every session of the user (see
      :func:`roamlens.operators.user_metrics.discount_per_km_columns`);
    * distance runs from the home airport, not the flight's origin.
    """
    unscaled = unscaled_features(tables, as_of, since, more_than)
    if materialize:
        # The bounds and the rows both read the per-user table; writing it once to the shared
        # folder computes it once and cuts the lineage back to the session scans.
        unscaled = config.materialize(unscaled, "unscaled_features")
    return with_scaled_indices(unscaled).select(*FEATURE_COLUMNS)


def write_user_features(features: DataFrame, path: str) -> None:
    """Write the feature table as parquet, range-partitioned and sorted by ``user_id``.

    ``orderBy`` samples the keys to pick range boundaries, so the sort is spread over all tasks
    and the part files, read in name order, are in ``user_id`` order.
    """
    features.orderBy("user_id").write.mode("overwrite").parquet(path)
