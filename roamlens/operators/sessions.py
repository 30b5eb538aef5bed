"""Session-grain operators: de-duplication, the activity cutoff, the cohort and the trip joins.

Session rows can arrive more than once; rows sharing a ``session_id`` are identical, so a session
counts once per id. De-duplication shuffles on ``session_id``, which spreads evenly however the
sessions are spread over users, so a heavy account never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roamlens.config import ACTIVITY_CUTOFF, MIN_RECENT_SESSIONS
from roamlens.functions.columns import timestamp_ntz

SESSION_COLUMNS = (
    "session_id",
    "user_id",
    "trip_id",
    "session_start",
    "session_end",
    "flight_discount",
    "hotel_discount",
    "flight_discount_amount",
    "hotel_discount_amount",
    "flight_booked",
    "hotel_booked",
    "page_clicks",
    "cancellation",
)


def unique_sessions(sessions: DataFrame) -> DataFrame:
    """One row per ``session_id``; repeats are identical copies, so any copy will do.

    The text columns join ``session_id`` as grouping keys. Copies agree on them, so the groups
    are the same, but every remaining column then has a fixed-width aggregation buffer and Spark
    de-duplicates with a hash aggregate instead of sorting all session rows.
    """
    keys = ["session_id"] + [f.name for f in sessions.schema.fields if f.name != "session_id" and isinstance(f.dataType, T.StringType)]
    return sessions.dropDuplicates(keys)


def sessions_since(sessions: DataFrame, since: str = ACTIVITY_CUTOFF) -> DataFrame:
    """Sessions starting at or after ``since`` (a time-zone-free timestamp), repeats kept.

    The comparison is against a literal, so the filter reaches the parquet scan.
    """
    return sessions.where(F.col("session_start") >= timestamp_ntz(since))


def active_cohort(sessions: DataFrame, since: str = ACTIVITY_CUTOFF, more_than: int = MIN_RECENT_SESSIONS) -> DataFrame:
    """Users with more than ``more_than`` distinct sessions starting at or after ``since``.

    The date filter is pushed to the scan; the de-duplication and the per-user count are one
    shuffle each, and the count is combined map-side before its shuffle.
    """
    recent = unique_sessions(sessions_since(sessions, since).select("session_id", "user_id"))
    return (
        recent.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("recent_sessions"))
        .where(F.col("recent_sessions") > more_than)
    )


def cohort_sessions(sessions: DataFrame, cohort: DataFrame) -> DataFrame:
    """All sessions, of any date, of the users in ``cohort``, once per session id.

    A left-semi join keeps each session once whatever ``cohort`` holds per user. For very
    large cohorts the sessions shuffle on ``user_id``. Pass a written table as ``cohort``: AQE splits the
    partition of a user with very many sessions only if the cohort is not itself an aggregate by user.
    """
    return unique_sessions(sessions).join(cohort.select("user_id"), "user_id", "left_semi").select(*SESSION_COLUMNS)


def session_users(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions with the attributes of their user; sessions of unknown users are dropped."""
    user_cols = users.select("user_id", "birthdate", "gender", "home_city", "home_airport_lat", "home_airport_lon")
    return unique_sessions(sessions).select("session_id", "user_id", "session_start").join(user_cols, "user_id", "inner").select(
        "session_id", "user_id", "session_start", "birthdate", "gender", "home_city", "home_airport_lat", "home_airport_lon"
    )


def with_trip_rows(sessions: DataFrame, flights: DataFrame, hotels: DataFrame, flight_cols, hotel_cols) -> DataFrame:
    """Sessions left-joined to their trip's flight and hotel, whatever the booked flags say.

    Browsing sessions have a NULL ``trip_id``. Left joins would send every NULL key to one
    shuffle partition, so those rows bypass the joins and are added back with NULL trip columns.
    Both joins are on the same key, so the sessions shuffle once.
    """
    f = flights.select("trip_id", *flight_cols)
    h = hotels.select("trip_id", *hotel_cols)
    with_trip = sessions.where(F.col("trip_id").isNotNull())
    joined = with_trip.join(f, "trip_id", "left").join(h, "trip_id", "left")
    browsing = sessions.where(F.col("trip_id").isNull())
    for c in flight_cols:
        browsing = browsing.withColumn(c, F.lit(None).cast(flights.schema[c].dataType))
    for c in hotel_cols:
        browsing = browsing.withColumn(c, F.lit(None).cast(hotels.schema[c].dataType))
    return joined.unionByName(browsing)


def session_trips(sessions: DataFrame, flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Every session (once per id) with the flight and hotel booked under its trip."""
    return with_trip_rows(
        unique_sessions(sessions).select("session_id", "user_id", "trip_id"),
        flights,
        hotels,
        ["base_fare_usd", "checked_bags", "destination_airport"],
        ["nights", "rooms", "hotel_per_room_usd"],
    ).select("session_id", "user_id", "trip_id", "base_fare_usd", "checked_bags", "destination_airport", "nights", "rooms", "hotel_per_room_usd")


def flight_legs(sessions: DataFrame, flights: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions that have a flight row, with home and destination coordinates.

    A trip on a booking and a cancellation session gives two legs. Only sessions with a trip id
    enter the join, so browsing sessions never shuffle.
    """
    legs = (
        unique_sessions(sessions)
        .where(F.col("trip_id").isNotNull())
        .select("session_id", "user_id", "trip_id")
        .join(
            flights.select("trip_id", "origin_airport", "destination_airport", "destination_airport_lat", "destination_airport_lon"),
            "trip_id",
            "inner",
        )
    )
    home = users.select("user_id", "home_airport_lat", "home_airport_lon")
    return legs.join(home, "user_id", "inner").select(
        "session_id",
        "user_id",
        "trip_id",
        "origin_airport",
        "destination_airport",
        "home_airport_lat",
        "home_airport_lon",
        "destination_airport_lat",
        "destination_airport_lon",
    )


def order_by_user(df: DataFrame, *then: str) -> DataFrame:
    """Ascending ``user_id`` order (then the given columns), for a sink or a report.

    Range partitioning samples the keys, so the sort is spread over all tasks; adding columns
    after ``user_id`` lets a user with very many rows span several tasks.
    """
    return df.orderBy("user_id", *then)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``user_id`` order; a per-task top-n, so only ``n`` rows move."""
    return df.orderBy("user_id").limit(n)
