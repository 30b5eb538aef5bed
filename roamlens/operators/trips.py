"""Trips as rows of their own: when they were booked, when they start, and what that says about a user."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlens.config import AS_OF


def days_between(start: Column, end: Column) -> Column:
    """Days with fractions from one time-zone-free timestamp to another."""
    return ((end - start).cast("interval second").cast("decimal(20,6)") / 86400).cast("double")


def user_trips(sessions: DataFrame) -> DataFrame:
    """Each user's trips with their earliest session (``booked_at``), without those the user cancelled.

    Repeated session rows change neither value, so they need no de-duplication, and a trip's rows are
    combined before the shuffle.
    """
    trips = sessions.where(F.col("trip_id").isNotNull()).groupBy("user_id", "trip_id")
    return trips.agg(F.min("session_start").alias("booked_at"), F.bool_or("cancellation").alias("cancelled")).where(~F.col("cancelled")).drop("cancelled")


def trip_starts(trips: DataFrame, flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """``trips`` with ``starts_at``: the departure of the flight or, without one, the check-in at the hotel."""
    departures = flights.select("trip_id", "departure_time")
    arrivals = hotels.select("trip_id", "check_in_time")
    joined = trips.join(departures, "trip_id", "left").join(arrivals, "trip_id", "left")
    return joined.withColumn("starts_at", F.coalesce("departure_time", "check_in_time")).drop("departure_time", "check_in_time")


def trip_timing(cohort: DataFrame, sessions: DataFrame, flights: DataFrame, hotels: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """How recently and how often the users of ``cohort`` travel, and how far ahead they book.

    Trips that start after ``as_of`` or have no known start are left out. ``days_between_trips`` is NULL
    under two trips; without any trip only ``trips`` (0) has a value.
    """
    today = F.lit(as_of.isoformat()).cast("date")
    started = trip_starts(user_trips(sessions), flights, hotels).withColumn("day", F.col("starts_at").cast("date")).where(F.col("day") <= today)
    per_user = started.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.max("day").alias("last_trip"),
        F.min("day").alias("first_trip"),
        F.avg(days_between(F.col("booked_at"), F.col("starts_at"))).alias("lead_days"),
    )
    between = F.when(F.col("trips") > 1, F.date_diff("last_trip", "first_trip") / (F.col("trips") - 1))
    return cohort.select("user_id").join(per_user, "user_id", "left").select(
        "user_id",
        F.coalesce("trips", F.lit(0)).alias("trips"),
        "last_trip",
        F.date_diff(today, "last_trip").alias("days_since_last_trip"),
        between.alias("days_between_trips"),
        "lead_days",
    )
