"""Missing flight fares, estimated from flights of about the same distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlens.config import materialize
from roamlens.functions.columns import great_circle_km

#: Distances belong to one band if they differ by less than about this share.
BAND_WIDTH = 0.1
#: Flights of any distance count as this many of the flight's own band.
PRIOR = 1.0


def with_distance(flights: DataFrame) -> DataFrame:
    """``flights`` with ``km`` from the origin to the destination.

    The table has coordinates for destinations only, so an airport's place is the mean over flights to it. ``km`` is
    NULL if no flight goes to the origin.
    """
    places = flights.groupBy("destination_airport").agg(F.avg("destination_airport_lat").alias("lat"), F.avg("destination_airport_lon").alias("lon"))
    end = places.select("destination_airport", F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"))
    start = places.select(F.col("destination_airport").alias("origin_airport"), F.col("lat").alias("from_lat"), F.col("lon").alias("from_lon"))
    joined = flights.join(end, "destination_airport", "left").join(start, "origin_airport", "left")
    return joined.withColumn("km", great_circle_km("from_lat", "from_lon", "to_lat", "to_lon")).select(*flights.columns, "km")


def impute_fares(flights: DataFrame) -> DataFrame:
    """Per flight, the fare that other flights suggest, and the flight's own fare or else that estimate.

    Fares are compared per seat and leg, by the geometric mean in a band of distances; all other flights together
    steady bands with few flights. A flight's own fare is taken out of every sum before it is used.
    The estimate is NULL only if no other flight has a fare.
    """
    legs = F.when(F.col("return_flight_booked"), 2).otherwise(1)
    share = F.greatest(F.coalesce("seats", F.lit(1)), F.lit(1)) * legs
    band = F.coalesce(F.floor(F.log1p("km") / BAND_WIDTH), F.lit(-1)).alias("band")
    fare = F.when(F.col("base_fare_usd") > 0, F.col("base_fare_usd")).when(F.col("base_fare_usd").isNotNull(), 0.0)
    level = F.log1p(fare / F.col("share")).alias("level")
    rows = with_distance(flights).withColumn("share", share).select("trip_id", "base_fare_usd", "share", band, level)
    rows = materialize(rows, "fare-levels")
    bands = rows.groupBy("band").agg(F.count("level").alias("n"), F.coalesce(F.sum("level"), F.lit(0.0)).alias("total"))
    every = bands.agg(F.sum("n").alias("n"), F.sum("total").alias("total")).first()

    own, counted = F.coalesce("level", F.lit(0.0)), F.col("level").isNotNull().cast("int")
    overall = F.try_divide(F.lit(every.total or 0.0) - own, F.lit(every.n or 0) - counted)
    others = (F.col("total") - own + PRIOR * overall) / (F.col("n") - counted + PRIOR)
    estimate = F.greatest(F.expm1(others) * F.col("share"), F.lit(0.0))
    found = rows.join(F.broadcast(bands), "band").withColumn("estimated_fare_usd", F.when(overall.isNotNull(), estimate))  # about a hundred bands
    return found.select("trip_id", "estimated_fare_usd", F.coalesce("base_fare_usd", "estimated_fare_usd").alias("filled_fare_usd"))
