"""The flat session extract: one row per session of each active user, for downstream analysis.

Unlike the features, this output is at session grain, so sessions must meet their user's
attributes. The active users with their attributes form a user-grain table; Spark broadcasts it
when its measured size is under the broadcast threshold and otherwise shuffle-joins it, with AQE
splitting a heavy user's partition. Trip columns are added by joining only the sessions that
carry a trip id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlens.config import ACTIVITY_CUTOFF, MIN_RECENT_SESSIONS, materialize
from roamlens.operators.sessions import active_cohort, unique_sessions, with_trip_rows
from roamlens.sources.tables import TravelTables

EXTRACT_COLUMNS = (
    "user_id",
    "birthdate",
    "gender",
    "married",
    "has_children",
    "home_country",
    "home_city",
    "sign_up_date",
    "trip_id",
    "flight_discount",
    "hotel_discount",
    "fd_amount",
    "hd_amount",
    "flight_booked",
    "hotel_booked",
    "session_end",
    "cancellation",
    "page_clicks",
    "hotel_name",
    "rooms",
    "check_in_time",
    "check_out_time",
    "hotel_per_room_usd",
    "base_fare_usd",
    "home_airport_lat",
    "home_airport_lon",
    "destination_airport_lat",
    "destination_airport_lon",
    "checked_bags",
)


def session_extract(tables: TravelTables, since: str = ACTIVITY_CUTOFF, more_than: int = MIN_RECENT_SESSIONS) -> DataFrame:
    """29 columns per session of every active user; amounts, clicks, room price and fare zero-filled."""
    active = tables.users.join(active_cohort(tables.sessions, since, more_than).select("user_id"), "user_id", "left_semi").select(
        "user_id",
        "birthdate",
        "gender",
        "married",
        "has_children",
        "home_country",
        "home_city",
        "sign_up_date",
        "home_airport_lat",
        "home_airport_lon",
    )
    active = materialize(active, "active-users")  # AQE splits a heavy user only in a join with a written table
    sessions = unique_sessions(
        tables.sessions.select(
            "session_id",
            "user_id",
            "trip_id",
            "flight_discount",
            "hotel_discount",
            "flight_discount_amount",
            "hotel_discount_amount",
            "flight_booked",
            "hotel_booked",
            "session_end",
            "cancellation",
            "page_clicks",
        )
    ).join(active, "user_id", "inner")
    rows = with_trip_rows(
        sessions,
        tables.flights,
        tables.hotels,
        ["base_fare_usd", "destination_airport_lat", "destination_airport_lon", "checked_bags"],
        ["hotel_name", "rooms", "check_in_time", "check_out_time", "hotel_per_room_usd"],
    )
    zero = F.lit(0.0)
    return rows.select(
        *[
            F.coalesce(F.col("flight_discount_amount"), zero).alias("fd_amount")
            if c == "fd_amount"
            else F.coalesce(F.col("hotel_discount_amount"), zero).alias("hd_amount")
            if c == "hd_amount"
            else F.coalesce(F.col("page_clicks"), F.lit(0)).alias("page_clicks")
            if c == "page_clicks"
            else F.coalesce(F.col(c), zero).alias(c)
            if c in ("hotel_per_room_usd", "base_fare_usd")
            else F.col(c)
            for c in EXTRACT_COLUMNS
        ]
    )


def write_session_extract(extract: DataFrame, path: str) -> None:
    """Write the extract as parquet ordered by ``user_id``.

    The sort key adds ``session_end`` and ``trip_id`` after ``user_id``: range partitioning then
    can split a user with very many sessions over several tasks, while the files stay in
    ``user_id`` order.
    """
    extract.orderBy("user_id", "session_end", "trip_id").write.mode("overwrite").parquet(path)
