"""At which visit of their search users book, come back or give up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamlens.operators.sessions import unique_sessions


def search_lengths(sessions: DataFrame) -> DataFrame:
    """``visits`` and ``booked`` of every search.

    A user's visits, in order of start and session id, form searches; a booking ends its search, and the
    last search may end without one. Visits are numbered within a user's week first, and only bookings and
    the last visit of each week are ordered over the user's whole history. So the visits of a very busy
    account are sorted in many tasks.
    """
    visits = unique_sessions(sessions.where(~F.col("cancellation")).select("session_id", "user_id", "trip_id", "session_start"))
    visits = visits.select("user_id", "session_start", "session_id", F.col("trip_id").isNotNull().alias("booked"), F.trunc(F.col("session_start").cast("date"), "week").alias("week"))
    in_week = Window.partitionBy("user_id", "week")
    numbered = visits.select(
        "user_id",
        "week",
        "booked",
        F.row_number().over(in_week.orderBy("session_start", "session_id")).alias("place"),
        F.count(F.lit(1)).over(in_week).alias("in_week"),
    ).where("booked or place = in_week")

    history = Window.partitionBy("user_id").orderBy("week", "place")
    before = history.rowsBetween(Window.unboundedPreceding, -1)
    earlier_weeks = F.coalesce(F.sum(F.when(F.col("place") == F.col("in_week"), F.col("in_week"))).over(before), F.lit(0))
    counted = numbered.withColumn("nth", earlier_weeks + F.col("place")).withColumn("is_last", F.lead("place").over(history).isNull())
    last_booking = F.coalesce(F.last(F.when(F.col("booked"), F.col("nth")), ignorenulls=True).over(before), F.lit(0))
    return counted.withColumn("visits", F.col("nth") - last_booking).where("booked or is_last").select("visits", "booked")


def booking_funnel(sessions: DataFrame) -> DataFrame:
    """Per step of a search: visits, those that book, those after which the user never comes back, and the booking share.

    Every search of at least n visits has one n-th visit, so the steps follow from the lengths alone. N
    visits have fewer than the square root of 2 N different lengths, which one task can add up.
    """
    lengths = search_lengths(sessions).groupBy("visits").agg(F.count_if("booked").alias("bookings"), F.count_if(~F.col("booked")).alias("abandoned"))
    longer = Window.orderBy(F.desc("visits"))
    running = lengths.select(
        F.col("visits").alias("longest"),
        "bookings",
        "abandoned",
        F.sum(F.col("bookings") + F.col("abandoned")).over(longer).alias("visits"),
        F.coalesce(F.lead("visits").over(longer), F.lit(0)).alias("shorter"),
    )
    steps = running.select("*", F.explode(F.sequence(F.col("shorter") + 1, F.col("longest"))).alias("step"))
    ends = lambda name: F.when(F.col("step") == F.col("longest"), F.col(name)).otherwise(0).alias(name)
    return steps.select("step", "visits", ends("bookings"), ends("abandoned")).withColumn("conversion_rate", F.col("bookings") / F.col("visits"))
