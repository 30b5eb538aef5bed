"""Per-user metrics over all sessions of a user, and the derived rates and indices.

The work is split by grain so that each input is shuffled once:

* :func:`user_summary` - sessions are de-duplicated once; those with a trip id are joined to
  their flight and hotel on ``trip_id``, browsing sessions bypass the joins, and one
  ``groupBy('user_id')`` computes every session and trip measure, including the number of recent
  sessions that decides the cohort. Partial aggregation runs before the shuffle, so a user
  holding a large share of all sessions costs one row per map task, not one huge task.
  :func:`session_summary` and :func:`trip_summary` compute the two halves on their own.
* :func:`route_summary` - the distinct routes of each user and their distances.

:func:`cohort_metrics` joins these per-user tables at user grain. The derived columns are plain
Column expressions over that table. Cohort membership is applied at user grain, so sessions are
never joined to the cohort or to users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlens.config import ACTIVITY_CUTOFF, MIN_RECENT_SESSIONS
from roamlens.functions.columns import clean_nights, great_circle_km, net_price, ratio, timestamp_ntz
from roamlens.operators.sessions import unique_sessions


def _flight_discount_offer() -> Column:
    return F.col("flight_discount") & (F.col("flight_discount_amount") > 0)


def _hotel_discount_offer() -> Column:
    return F.col("hotel_discount") & (F.col("hotel_discount_amount") > 0)


def session_summary(sessions: DataFrame, since: str = ACTIVITY_CUTOFF) -> DataFrame:
    """Session-level measures per user over all of the user's sessions, any date.

    ``total_trips`` counts sessions with a trip id, so a booking and its cancellation count as two;
    ``total_cancellations`` counts distinct trip ids on cancellation sessions. The discount
    classes need a true flag and an amount above 0, and "only" needs the other flag false; a NULL
    flag or amount fails its test. Discount means ignore the flags.

    The row is narrowed before the de-duplicating shuffle: the start time becomes a recent flag
    and the end time a date.
    """
    return unique_sessions(_narrow_sessions(sessions, since)).groupBy("user_id").agg(*_session_measures())


def _narrow_sessions(sessions: DataFrame, since: str) -> DataFrame:
    """The session columns every measure needs; the start time becomes a recent flag and the end
    time a date before any shuffle."""
    return sessions.select(
        "session_id",
        "user_id",
        "trip_id",
        (F.col("session_start") >= timestamp_ntz(since)).alias("is_recent"),
        F.to_date("session_end").alias("end_date"),
        "flight_discount",
        "hotel_discount",
        "flight_discount_amount",
        "hotel_discount_amount",
        "flight_booked",
        "hotel_booked",
        "page_clicks",
        "cancellation",
    )


def _session_measures() -> list[Column]:
    only_flight = F.col("flight_booked") & ~F.col("hotel_booked")
    only_hotel = F.col("hotel_booked") & ~F.col("flight_booked")
    both = F.col("flight_booked") & F.col("hotel_booked")
    return [
        F.count_if("is_recent").alias("recent_sessions"),
        F.count(F.lit(1)).alias("total_sessions"),
        F.count("trip_id").alias("total_trips"),
        F.sum("page_clicks").alias("total_clicks"),
        F.avg("page_clicks").alias("average_clicks"),
        F.count_distinct(F.when(F.col("cancellation"), F.col("trip_id"))).alias("total_cancellations"),
        F.count(F.when(only_flight, F.col("trip_id"))).alias("total_only_flights"),
        F.count(F.when(only_hotel, F.col("trip_id"))).alias("total_only_hotels"),
        F.count(F.when(both, F.col("trip_id"))).alias("total_together"),
        F.avg("flight_discount_amount").alias("mean_flight_discount"),
        F.avg("hotel_discount_amount").alias("mean_hotel_discount"),
        F.sum("flight_discount_amount").alias("flight_discount_sum"),
        F.count_if(_flight_discount_offer() & ~F.col("hotel_discount")).alias("flight_offer_sessions"),
        F.count_if(_hotel_discount_offer() & ~F.col("flight_discount")).alias("hotel_offer_sessions"),
        F.count_if(_flight_discount_offer() & _hotel_discount_offer()).alias("both_offer_sessions"),
        F.max("end_date").alias("latest_session"),
    ]


def trip_rows(sessions: DataFrame, flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Sessions that carry a trip id, once per session, with their trip's flight and hotel columns.

    Only trip-bearing sessions are read (the NOT NULL test reaches the scan), so browsing sessions
    never shuffle and no NULL join key piles up in one partition. Repeated session rows are
    removed before the joins: the de-duplication is combined map-side, so however many copies a
    session has, each task passes on one, and the trip joins see one row per session.
    """
    s = unique_sessions(
        sessions.where(F.col("trip_id").isNotNull()).select(
            "session_id", "user_id", "trip_id", "flight_discount", "flight_discount_amount", "hotel_discount", "hotel_discount_amount"
        )
    )
    return s.join(_flight_columns(flights), "trip_id", "left").join(_hotel_columns(hotels), "trip_id", "left")


def trip_summary(sessions: DataFrame, flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Flight and hotel measures per user over sessions whose trip has a flight or hotel row.

    A trip on a booking and a cancellation session counts twice. Each stay's cost is the net room
    price times rooms times the user's *total* nights; the total is constant per user, so the
    per-stay part is summed here and multiplied by the total afterwards (:func:`hotel_spend_columns`).
    """
    return trip_rows(sessions, flights, hotels).groupBy("user_id").agg(*_flight_measures(), *_hotel_measures())


def _flight_columns(flights: DataFrame) -> DataFrame:
    return flights.select("trip_id", "checked_bags", "base_fare_usd", F.lit(True).alias("has_flight"))


def _hotel_columns(hotels: DataFrame) -> DataFrame:
    return hotels.select("trip_id", "nights", "rooms", "hotel_per_room_usd", F.lit(True).alias("has_hotel"))


def _flight_measures() -> list[Column]:
    return [
        F.count("has_flight").alias("flight_sessions"),
        F.avg("checked_bags").alias("mean_checked_bags"),
        F.sum(net_price("base_fare_usd", "flight_discount", "flight_discount_amount")).alias("flight_fare_sum"),
    ]


def _hotel_measures() -> list[Column]:
    unit_cost = net_price(F.col("hotel_per_room_usd") * F.col("rooms"), "hotel_discount", "hotel_discount_amount")
    return [
        F.count("has_hotel").alias("stays"),
        F.avg(clean_nights("nights", 0)).alias("mean_nights"),
        F.sum(clean_nights("nights", 1)).cast("bigint").alias("total_nights"),
        F.sum(unit_cost).alias("stay_unit_cost_sum"),
        F.avg(unit_cost).alias("stay_unit_cost_mean"),
    ]


def user_summary(
    sessions: DataFrame, flights: DataFrame | None, hotels: DataFrame | None, since: str = ACTIVITY_CUTOFF, unique: bool = False
) -> DataFrame:
    """Session measures per user, with flight and hotel measures where those tables are given.

    Sessions are de-duplicated once. Those with a trip id are joined to their flight and hotel;
    browsing sessions skip the joins (so no NULL key piles up in one join partition) and are added
    back with empty trip columns. One ``groupBy('user_id')`` then computes all measures. The trip-id
    tests sit on a grouping key of the de-duplication, so Spark applies them before it and every
    session row is shuffled once. Without flights and hotels there is no join at all. ``unique`` says
    that ``sessions`` holds every session once, so there is nothing to de-duplicate.
    """
    s = _narrow_sessions(sessions, since)
    if not unique:
        s = unique_sessions(s)
    measures = _session_measures()
    trips = []
    if flights is not None:
        trips.append(_flight_columns(flights))
        measures += _flight_measures()
    if hotels is not None:
        trips.append(_hotel_columns(hotels))
        measures += _hotel_measures()
    if not trips:
        return s.groupBy("user_id").agg(*measures)
    with_trip, browsing = s.where(F.col("trip_id").isNotNull()), s.where(F.col("trip_id").isNull())
    for table in trips:
        with_trip = with_trip.join(table, "trip_id", "left")
        browsing = browsing.withColumns({f.name: F.lit(None).cast(f.dataType) for f in table.schema.fields[1:]})
    return with_trip.unionByName(browsing).groupBy("user_id").agg(*measures)


ROUTE_KEY = (
    "user_id",
    "origin_airport",
    "destination_airport",
    "home_airport_lat",
    "home_airport_lon",
    "destination_airport_lat",
    "destination_airport_lon",
)


def flight_routes(sessions: DataFrame, flights: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct flight routes per user with the distance from the home airport to the destination.

    Repeated session rows cannot change a set of distinct routes, so the sessions are reduced to
    distinct (user, trip) pairs first; that reduction is combined map-side, so repeated copies
    never reach the flight join together. Home coordinates depend on the user alone, so legs are
    made distinct on the flight side and only the distinct routes are joined to users.
    """
    legs = (
        sessions.where(F.col("trip_id").isNotNull())
        .select("user_id", "trip_id")
        .distinct()
        .join(
            flights.select("trip_id", "origin_airport", "destination_airport", "destination_airport_lat", "destination_airport_lon"),
            "trip_id",
            "inner",
        )
        .drop("trip_id")
        .distinct()
    )
    home = users.select("user_id", "home_airport_lat", "home_airport_lon")
    return (
        legs.join(home, "user_id", "inner")
        .select(*ROUTE_KEY)
        .withColumn(
            "distance_km",
            great_circle_km("home_airport_lat", "home_airport_lon", "destination_airport_lat", "destination_airport_lon"),
        )
    )


def route_summary(routes: DataFrame) -> DataFrame:
    """Number of routes and the sum of their known distances, per user."""
    return routes.groupBy("user_id").agg(F.count(F.lit(1)).alias("routes"), F.sum("distance_km").alias("route_km_sum"))


def cohort_metrics(
    users: DataFrame,
    sessions: DataFrame,
    flights: DataFrame | None = None,
    hotels: DataFrame | None = None,
    since: str = ACTIVITY_CUTOFF,
    more_than: int = MIN_RECENT_SESSIONS,
    routes: bool = False,
    unique: bool = False,
) -> DataFrame:
    """Raw per-user aggregates for users present in ``users`` with more than ``more_than`` recent sessions.

    Give only the tables whose measures are needed: Spark cannot drop the join to a table whose columns
    are not read, because it does not know that a trip has one row there. ``routes`` adds the measures
    of flight routes. The joins here are one-to-one at user grain. ``unique`` is as in :func:`user_summary`.
    """
    summary = user_summary(sessions, flights, hotels, since, unique).where(F.col("recent_sessions") > more_than)
    demographics = users.select("user_id", "birthdate", "gender", "married", "has_children", "home_country", "home_city")
    out = demographics.join(summary, "user_id", "inner")
    return out.join(route_summary(flight_routes(sessions, flights, users)), "user_id", "left") if routes else out


# Derived columns over the output of cohort_metrics ------------------------------------------


def total_cancellation_rate() -> Column:
    """Distinct cancelled trips over trip sessions; 0 without trips."""
    return ratio("total_cancellations", "total_trips").alias("total_cancellation_rate")


def engagement_index() -> Column:
    """Mean clicks times trips over total clicks; 0 without clicks. Not kept in the feature row."""
    return ratio(F.col("average_clicks") * F.col("total_trips"), "total_clicks").alias("engagement_index")


def conversion_rate() -> Column:
    """Share of the user's sessions that carry a trip."""
    return ratio("total_trips", "total_sessions").alias("conversion_rate")


def booking_preference_columns() -> list[Column]:
    """Flight-only, hotel-only and combined trip sessions, each over all trip sessions; 0 without trips."""
    return [
        ratio("total_only_flights", "total_trips").alias("prefers_flights"),
        ratio("total_only_hotels", "total_trips").alias("prefers_hotels"),
        ratio("total_together", "total_trips").alias("prefers_both"),
    ]


def _discount_proportions() -> tuple[Column, Column, Column]:
    return (
        ratio("flight_offer_sessions", "total_sessions"),
        ratio("hotel_offer_sessions", "total_sessions"),
        ratio("both_offer_sessions", "total_sessions"),
    )


def discount_proportion_columns() -> list[Column]:
    """Share of all sessions offering a flight-only, a hotel-only or a combined discount."""
    fp, hp, bp = _discount_proportions()
    return [
        fp.alias("flight_discount_proportion"),
        hp.alias("hotel_discount_proportion"),
        bp.alias("both_discount_proportion"),
    ]


def discount_responsiveness() -> Column:
    """Discount shares weighted by the matching booking counts, over trip sessions; 0 without trips."""
    fp, hp, bp = _discount_proportions()
    weighted = fp * F.col("total_only_flights") + hp * F.col("total_only_hotels") + bp * F.col("total_together")
    return ratio(weighted, "total_trips").alias("discount_responsiveness")


def click_efficiency() -> Column:
    """Page clicks per trip session (higher means more clicks per trip); 0 without trips."""
    return ratio("total_clicks", "total_trips").alias("click_efficiency")


def average_discount_columns() -> list[Column]:
    """Mean offered flight and hotel discount fractions, flags ignored; 0 when none is known."""
    return [
        F.coalesce(F.col("mean_flight_discount"), F.lit(0.0)).alias("average_flight_discount"),
        F.coalesce(F.col("mean_hotel_discount"), F.lit(0.0)).alias("average_hotel_discount"),
    ]


def average_checked_bags() -> Column:
    """Mean checked bags over the user's sessions that have a flight row; 0 without one."""
    return F.coalesce(F.col("mean_checked_bags"), F.lit(0.0)).alias("average_checked_bags")


def flight_spend() -> Column:
    """Sum of net fares (discounted only when the flight discount flag is true); 0 without flights."""
    return F.coalesce(F.col("flight_fare_sum"), F.lit(0.0)).alias("total_flight_usd_spent")


def hotel_spend_columns() -> list[Column]:
    """``ads_hotel`` (mean stay cost, NULL without a priced stay) and the zero-filled total."""
    n = F.col("total_nights").cast("double")
    return [
        (n * F.col("stay_unit_cost_mean")).alias("ads_hotel"),
        F.coalesce(n * F.col("stay_unit_cost_sum"), F.lit(0.0)).alias("total_hotel_usd_spent"),
    ]


def nights_columns() -> list[Column]:
    """``avg_nights`` (negative stays as 0; 0 without stays) and ``total_nights`` (negative stays as 1; NULL without stays)."""
    return [F.coalesce(F.col("mean_nights"), F.lit(0.0)).alias("avg_nights"), F.col("total_nights")]


def discount_per_km_columns() -> list[Column]:
    """Route-by-session totals in closed form.

    Pairing each of a user's R routes with each of the user's S sessions gives a discount total of
    R x D and a distance total of S x K (D the sum of flight discount amounts over the sessions, K
    the sum of route distances); the pairs themselves are never built.
    """
    r = F.col("routes").cast("double")
    s = F.col("total_sessions").cast("double")
    discount = r * F.col("flight_discount_sum")
    distance = s * F.col("route_km_sum")
    return [
        F.coalesce(discount, F.lit(0.0)).alias("total_discount_amount"),
        F.coalesce(distance, F.lit(0.0)).alias("total_distance"),
        ratio(discount, distance).alias("ads_per_km"),
    ]


def min_max_scaled(x: Column | str, lo: Column | str, hi: Column | str) -> Column:
    """``(x - lo) / (hi - lo)``; 0 when x is NULL or the range is empty."""
    xc = F.col(x) if isinstance(x, str) else x
    loc = F.col(lo) if isinstance(lo, str) else lo
    hic = F.col(hi) if isinstance(hi, str) else hi
    return ratio(xc - loc, hic - loc)
