"""A small hand-built booking history whose feature values are worked out by hand.

All users, sessions, trips and prices here are made up for the test. Every home airport is at
(0, 0) and every session has 10 clicks.
"""

from __future__ import annotations

import datetime as dt

import pytest

from roamlens.plans.features import FEATURE_COLUMNS, user_features
from roamlens.sources import schemas
from roamlens.sources.tables import TravelTables

AFTER = dt.datetime(2023, 3, 1, 12, 0)
BEFORE = dt.datetime(2022, 6, 1, 12, 0)
CUTOFF = dt.datetime(2023, 1, 4, 0, 0)


def _session(sid, uid, start, trip=None, booked=(False, False), fd=(False, None), hd=(False, None), cancel=False):
    return (
        sid,
        uid,
        trip,
        start,
        start + dt.timedelta(minutes=30),
        fd[0],
        hd[0],
        fd[1],
        hd[1],
        booked[0],
        booked[1],
        10,
        cancel,
    )


def _browsing(uid, n, start=AFTER, prefix="b"):
    return [_session(f"{prefix}{uid}-{i}", uid, start + dt.timedelta(days=i)) for i in range(n)]


@pytest.fixture(scope="module")
def example(spark):
    users = spark.createDataFrame(
        [
            (1, dt.date(1990, 9, 2), "F", True, False, "aland", "alby", "AAA", 0.0, 0.0, dt.date(2021, 5, 1)),
            (2, dt.date(2012, 1, 1), "M", False, False, "aland", "alby", "AAA", 0.0, 0.0, dt.date(2021, 5, 1)),
            (3, dt.date(1959, 9, 1), "O", None, True, "aland", "alby", "AAA", 0.0, 0.0, dt.date(2021, 5, 1)),
            (4, dt.date(1980, 1, 1), "F", True, True, "aland", "alby", "AAA", 0.0, 0.0, dt.date(2021, 5, 1)),
        ],
        schemas.nullable(schemas.USERS),
    )
    rows = [
        _session("s1", 1, AFTER, "t1", (True, True), (True, 0.10), (True, 0.20)),
        _session("s2", 1, AFTER + dt.timedelta(days=1), "t1", (True, True), cancel=True),
        _session("s3", 1, AFTER + dt.timedelta(days=2), "t2", (True, False), (True, 0.30)),
        _session("s4", 1, AFTER + dt.timedelta(days=3), "t3", (False, True), hd=(True, 0.10)),
        *_browsing(1, 5),
        _session("old1", 1, BEFORE),
        *_browsing(2, 7),
        _session("edge2", 2, CUTOFF),
        _session("s5", 3, AFTER, "t4", (True, True), (True, None)),
        *_browsing(3, 7),
        *_browsing(4, 7),
        *_browsing(4, 3, start=BEFORE, prefix="old"),
    ]
    # The same session arriving twice must count once.
    rows.append(rows[0])
    sessions = spark.createDataFrame(rows, schemas.nullable(schemas.SESSIONS))
    flights = spark.createDataFrame(
        [
            ("t1", "AAA", "Far", "FAR", 1, False, AFTER, None, 1, "Air", 0.0, 90.0, 500.0),
            ("t2", "AAA", "Mid", "MID", 1, False, AFTER, None, 4, "Air", 0.0, 45.0, 200.0),
            ("t4", "AAA", "Mid", "MID", 1, False, AFTER, None, 0, "Air", 0.0, 45.0, 300.0),
        ],
        schemas.nullable(schemas.FLIGHTS),
    )
    hotels = spark.createDataFrame(
        [
            ("t1", "Inn - Far", 3, 1, AFTER, AFTER, 100.0),
            ("t3", "Inn - Near", -2, 2, AFTER, AFTER, 50.0),
            ("t4", "Inn - Mid", 2, 1, AFTER, AFTER, 80.0),
        ],
        schemas.nullable(schemas.HOTELS),
    )
    features = user_features(TravelTables(users, sessions, flights, hotels))
    return {r["user_id"]: r.asDict() for r in features.collect()}, features


EXPECTED = {
    1: dict(
        age=33, age_group="25-34", total_sessions=10, total_trips=4, total_cancellations=1, conversion_rate=0.4,
        total_cancellation_rate=0.25, prefers_flights=0.25, prefers_hotels=0.25, prefers_both=0.5, average_clicks=10.0,
        total_clicks=100, click_efficiency=25.0, average_checked_bags=2.0, average_flight_discount=0.2,
        average_hotel_discount=0.15, flight_discount_proportion=0.1, hotel_discount_proportion=0.1,
        both_discount_proportion=0.1, discount_responsiveness=0.1, total_nights=7, avg_nights=2.0,
        total_hotel_usd_spent=1890.0, total_flight_usd_spent=1090.0, total_usd_spent=2980.0, scaled_hotel_ads=1.0,
        ads_per_km=5.329313e-06, scaled_ads_per_km=1.0, hotel_hunter_index=0.015, flight_hunter_index=0.02,
    ),
    2: dict(
        age=12, age_group="65+", total_sessions=8, total_trips=0, total_cancellations=0, conversion_rate=0.0,
        total_cancellation_rate=0.0, prefers_flights=0.0, prefers_hotels=0.0, prefers_both=0.0, average_clicks=10.0,
        total_clicks=80, click_efficiency=0.0, average_checked_bags=0.0, average_flight_discount=0.0,
        average_hotel_discount=0.0, flight_discount_proportion=0.0, hotel_discount_proportion=0.0,
        both_discount_proportion=0.0, discount_responsiveness=0.0, total_nights=None, avg_nights=0.0,
        total_hotel_usd_spent=0.0, total_flight_usd_spent=0.0, total_usd_spent=0.0, scaled_hotel_ads=0.0,
        ads_per_km=0.0, scaled_ads_per_km=0.0, hotel_hunter_index=0.0, flight_hunter_index=0.0,
    ),
    3: dict(
        age=65, age_group="65+", total_sessions=8, total_trips=1, total_cancellations=0, conversion_rate=0.125,
        total_cancellation_rate=0.0, prefers_flights=0.0, prefers_hotels=0.0, prefers_both=1.0, average_clicks=10.0,
        total_clicks=80, click_efficiency=80.0, average_checked_bags=0.0, average_flight_discount=0.0,
        average_hotel_discount=0.0, flight_discount_proportion=0.0, hotel_discount_proportion=0.0,
        both_discount_proportion=0.0, discount_responsiveness=0.0, total_nights=2, avg_nights=2.0,
        total_hotel_usd_spent=160.0, total_flight_usd_spent=0.0, total_usd_spent=160.0, scaled_hotel_ads=0.0,
        ads_per_km=0.0, scaled_ads_per_km=0.0, hotel_hunter_index=0.0, flight_hunter_index=0.0,
    ),
}


def test_cohort_is_users_with_more_than_seven_recent_sessions(example):
    rows, _ = example
    assert sorted(rows) == [1, 2, 3]


@pytest.mark.parametrize("user", [1, 2, 3])
def test_worked_values(example, user):
    rows, _ = example
    got = rows[user]
    for name, want in EXPECTED[user].items():
        if isinstance(want, float):
            assert got[name] == pytest.approx(want, rel=1e-6, abs=1e-12), name
        else:
            assert got[name] == want, name


def test_feature_columns_in_order(example):
    _, features = example
    assert tuple(features.columns) == FEATURE_COLUMNS


def test_empty_cohort_keeps_all_columns(spark, example):
    _, features = example
    users = spark.createDataFrame([], schemas.nullable(schemas.USERS))
    sessions = spark.createDataFrame([], schemas.nullable(schemas.SESSIONS))
    flights = spark.createDataFrame([], schemas.nullable(schemas.FLIGHTS))
    hotels = spark.createDataFrame([], schemas.nullable(schemas.HOTELS))
    empty = user_features(TravelTables(users, sessions, flights, hotels))
    assert empty.count() == 0
    assert empty.schema == features.schema
