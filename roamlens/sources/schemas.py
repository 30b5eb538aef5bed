"""Declared schemas of the four input tables.

Readers apply these schemas instead of inferring them, so a file with a drifted type fails at
read time rather than changing a feature silently. Timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType(), False),
        T.StructField("birthdate", T.DateType()),
        T.StructField("gender", T.StringType()),
        T.StructField("married", T.BooleanType()),
        T.StructField("has_children", T.BooleanType()),
        T.StructField("home_country", T.StringType()),
        T.StructField("home_city", T.StringType()),
        T.StructField("home_airport", T.StringType()),
        T.StructField("home_airport_lat", T.DoubleType()),
        T.StructField("home_airport_lon", T.DoubleType()),
        T.StructField("sign_up_date", T.DateType(), False),
    ]
)

SESSIONS = T.StructType(
    [
        T.StructField("session_id", T.StringType(), False),
        T.StructField("user_id", T.LongType(), False),
        T.StructField("trip_id", T.StringType()),
        T.StructField("session_start", T.TimestampNTZType(), False),
        T.StructField("session_end", T.TimestampNTZType(), False),
        T.StructField("flight_discount", T.BooleanType()),
        T.StructField("hotel_discount", T.BooleanType()),
        T.StructField("flight_discount_amount", T.DoubleType()),
        T.StructField("hotel_discount_amount", T.DoubleType()),
        T.StructField("flight_booked", T.BooleanType(), False),
        T.StructField("hotel_booked", T.BooleanType(), False),
        T.StructField("page_clicks", T.IntegerType()),
        T.StructField("cancellation", T.BooleanType(), False),
    ]
)

FLIGHTS = T.StructType(
    [
        T.StructField("trip_id", T.StringType(), False),
        T.StructField("origin_airport", T.StringType(), False),
        T.StructField("destination", T.StringType()),
        T.StructField("destination_airport", T.StringType(), False),
        T.StructField("seats", T.IntegerType(), False),
        T.StructField("return_flight_booked", T.BooleanType(), False),
        T.StructField("departure_time", T.TimestampNTZType(), False),
        T.StructField("return_time", T.TimestampNTZType()),
        T.StructField("checked_bags", T.IntegerType()),
        T.StructField("trip_airline", T.StringType()),
        T.StructField("destination_airport_lat", T.DoubleType()),
        T.StructField("destination_airport_lon", T.DoubleType()),
        T.StructField("base_fare_usd", T.DoubleType()),
    ]
)

HOTELS = T.StructType(
    [
        T.StructField("trip_id", T.StringType(), False),
        T.StructField("hotel_name", T.StringType(), False),
        T.StructField("nights", T.IntegerType(), False),
        T.StructField("rooms", T.IntegerType()),
        T.StructField("check_in_time", T.TimestampNTZType(), False),
        T.StructField("check_out_time", T.TimestampNTZType(), False),
        T.StructField("hotel_per_room_usd", T.DoubleType()),
    ]
)

SCHEMAS = {"users": USERS, "sessions": SESSIONS, "flights": FLIGHTS, "hotels": HOTELS}


def nullable(schema: T.StructType) -> T.StructType:
    """The same schema with every field nullable, as file readers report it."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
