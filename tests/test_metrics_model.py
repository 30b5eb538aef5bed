"""Per-user jobs against a plain Python model that goes over each user's rows once."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roamlens.config import CLUSTER_FEATURES
from roamlens.plans import jobs

CUTOFF = dt.datetime(2023, 1, 4)


def mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


def total(values):
    values = [v for v in values if v is not None]
    return sum(values) if values else None


def net(price, flag, amount):
    """A price after its discount; missing if a factor is missing."""
    if price is None or (flag and amount is None):
        return None
    return price * (1 - amount) if flag else price


def share(part, whole):
    return part / whole if whole else 0


def distance(user, flight):
    angles = [user["home_airport_lat"], user["home_airport_lon"], flight["destination_airport_lat"], flight["destination_airport_lon"]]
    if None in angles:
        return None
    a, b, c, d = map(math.radians, angles)
    return 6371 * math.acos(max(-1, min(1, math.cos(a) * math.cos(c) * math.cos(d - b) + math.sin(a) * math.sin(c))))


def one_user(user, sessions, flights, hotels):
    trips = [s for s in sessions if s["trip_id"] is not None]
    flown = [(s, flights[s["trip_id"]]) for s in trips if s["trip_id"] in flights]
    stays = [(s, hotels[s["trip_id"]]) for s in trips if s["trip_id"] in hotels]
    clicks = [s["page_clicks"] for s in sessions]
    booked = [(s["flight_booked"], s["hotel_booked"]) for s in trips]
    offer = lambda s, kind: s[f"{kind}_discount"] and (s[f"{kind}_discount_amount"] or 0) > 0
    n = len(sessions)
    out = {
        "total_sessions": n,
        "total_trips": len(trips),
        "total_clicks": total(clicks),
        "average_clicks": mean(clicks),
        "total_cancellations": len({s["trip_id"] for s in trips if s["cancellation"]}),
        "total_only_flights": booked.count((True, False)),
        "total_only_hotels": booked.count((False, True)),
        "total_together": booked.count((True, True)),
        "latest_session": max(s["session_end"] for s in sessions).date(),
        "conversion_rate": len(trips) / n,
        "click_efficiency": share(total(clicks) or 0, len(trips)),
        "engagement_index": share((mean(clicks) or 0) * len(trips), total(clicks)),
        "average_flight_discount": mean(s["flight_discount_amount"] for s in sessions) or 0,
        "average_hotel_discount": mean(s["hotel_discount_amount"] for s in sessions) or 0,
        "flight_discount_proportion": sum(bool(offer(s, "flight") and s["hotel_discount"] is False) for s in sessions) / n,
        "hotel_discount_proportion": sum(bool(offer(s, "hotel") and s["flight_discount"] is False) for s in sessions) / n,
        "both_discount_proportion": sum(bool(offer(s, "flight") and offer(s, "hotel")) for s in sessions) / n,
        "average_checked_bags": mean(f["checked_bags"] for _, f in flown) or 0,
        "total_flight_usd_spent": total(net(f["base_fare_usd"], s["flight_discount"], s["flight_discount_amount"]) for s, f in flown) or 0,
        "avg_nights": mean(max(h["nights"], 0) for _, h in stays) or 0,
        "total_nights": total(1 if h["nights"] < 0 else h["nights"] for _, h in stays),
    }
    for name, count in (("prefers_flights", "total_only_flights"), ("prefers_hotels", "total_only_hotels"), ("prefers_both", "total_together"), ("total_cancellation_rate", "total_cancellations")):
        out[name] = share(out[count], len(trips))
    out["discount_responsiveness"] = sum(out[f"{k}_discount_proportion"] * out[p] for k, p in (("flight", "prefers_flights"), ("hotel", "prefers_hotels"), ("both", "prefers_both")))
    costs = []
    for s, h in stays:
        room = None if None in (h["hotel_per_room_usd"], h["rooms"]) else h["hotel_per_room_usd"] * h["rooms"] * out["total_nights"]
        costs.append(net(room, s["hotel_discount"], s["hotel_discount_amount"]))
    out |= {"ads_hotel": mean(costs), "total_hotel_usd_spent": total(costs) or 0}
    out["total_usd_spent"] = out["total_hotel_usd_spent"] + out["total_flight_usd_spent"]
    routes = {(f["origin_airport"], f["destination_airport"], f["destination_airport_lat"], f["destination_airport_lon"]): distance(user, f) for _, f in flown}
    out["routes"] = len(routes)
    out["total_discount_amount"] = len(routes) * (total(s["flight_discount_amount"] for s in sessions) or 0)
    out["total_distance"] = n * (total(routes.values()) or 0)
    out["ads_per_km"] = share(out["total_discount_amount"], out["total_distance"])
    return out


def model(source):
    """Every measure of every active user."""
    rows = {name: pq.read_table(f"{source}/{name}.parquet").to_pylist() for name in ("users", "sessions", "flights", "hotels")}
    flights, hotels = ({r["trip_id"]: r for r in rows[name]} for name in ("flights", "hotels"))
    by_user = defaultdict(list)
    for s in {s["session_id"]: s for s in rows["sessions"]}.values():
        by_user[s["user_id"]].append(s)
    out = {u["user_id"]: one_user(u, by_user[u["user_id"]], flights, hotels) for u in rows["users"] if sum(s["session_start"] >= CUTOFF for s in by_user[u["user_id"]]) > 7}
    for raw, scaled, counts in (("ads_hotel", "scaled_hotel_ads", lambda r: r["ads_hotel"] is not None), ("ads_per_km", "scaled_ads_per_km", lambda r: r["routes"])):
        values = [r[raw] for r in out.values() if counts(r)]
        for r in out.values():
            r[scaled] = share(r[raw] - min(values), max(values) - min(values)) if counts(r) else 0
    for r in out.values():
        r["hotel_hunter_index"] = r["scaled_hotel_ads"] * r["hotel_discount_proportion"] * r["average_hotel_discount"]
        r["flight_hunter_index"] = r["scaled_ads_per_km"] * r["flight_discount_proportion"] * r["average_flight_discount"]
    return out


def check(rows, expected):
    assert len(rows) == len(expected)
    for row in rows:
        want = expected[row["user_id"]]
        for name, value in row.asDict().items():
            if name in want:
                close = want[name] is not None and not isinstance(want[name], dt.date)
                assert value == (pytest.approx(want[name], rel=1e-6, abs=1e-9) if close else want[name]), (name, row["user_id"])


@pytest.fixture(scope="module")
def small(sf0001):
    return model(sf0001)


@pytest.mark.parametrize("copy", ["sf0001", "odd"])
def test_user_features(spark, copy, request):
    source = request.getfixturevalue(copy)
    check(jobs.user_features(spark, source).collect(), model(source))


#: The tables that each job may read.
SESSIONS, FLIGHTS, HOTELS = {"sessions", "users"}, {"sessions", "users", "flights"}, {"sessions", "users", "hotels"}
READS = {
    **dict.fromkeys(["session_activity", "cancelled_trips", "booking_mix", "booking_preferences", "conversion_rate", "cancellation_rate", "click_efficiency"], SESSIONS),
    **dict.fromkeys(["engagement_index", "average_discounts", "discount_proportions", "discount_responsiveness", "latest_session", "discount_overview"], SESSIONS),
    **dict.fromkeys(["average_checked_bags", "flight_spend"], FLIGHTS),
    **dict.fromkeys(["nights_summary", "hotel_spend"], HOTELS),
    "total_spend": FLIGHTS | HOTELS,
}


@pytest.mark.parametrize("name", READS)
def test_metric_is_right_and_reads_only_its_tables(spark, sf0001, small, name):
    out = getattr(jobs, name)(spark, sf0001)
    assert {path.rsplit("/", 1)[1].removesuffix(".parquet") for path in out.inputFiles()} == READS[name]
    check(out.collect(), small)


@pytest.mark.parametrize("name", ["discount_per_km", "scaled_ads_per_km"])
def test_route_metrics(spark, sf0001, small, name):
    check(getattr(jobs, name)(spark, sf0001).collect(), {k: r for k, r in small.items() if r["routes"]})


@pytest.mark.parametrize("name", ["scaled_hotel_ads", "hotel_hunter_index", "flight_hunter_index"])
def test_bargain_indices(spark, sf0001, small, name):
    check(getattr(jobs, name)(spark, sf0001).collect(), small)


def test_scaled_features_have_mean_zero_and_unit_deviation(spark, sf0001):
    scaled = jobs.standardize_features(spark, sf0001).toPandas()
    for name in CLUSTER_FEATURES:
        column = scaled[f"{name}_scaled"]
        assert column.mean() == pytest.approx(0, abs=1e-9)
        assert column.std(ddof=0) == pytest.approx(1) or (column == 0).all()


def test_one_hot_features_has_an_indicator_for_each_value_but_the_first(spark, sf0001):
    out = jobs.one_hot_features(spark, sf0001)
    assert [c for c in out.columns if c.startswith("gender")] == ["gender_M", "gender_O"]
    assert out.where("gender_M and gender_O").count() == 0


def test_segment_reports_agree_with_the_labelled_users(spark, sf0001):
    users = jobs.label_segments(spark, sf0001).toPandas()
    sizes = {r["cluster_label"]: r["users"] for r in jobs.segment_sizes(spark, sf0001).collect()}
    assert sizes == users.groupby("cluster_label").size().to_dict()
    married = {r["user_id"]: r["married"] for r in spark.read.parquet(f"{sf0001}/users.parquet").where(F.col("married").isNotNull()).collect()}
    cells = users.assign(married=users["user_id"].map(married)).dropna().groupby(["cluster_label", "married"]).size().to_dict()
    for r in jobs.segment_crosstab(spark, sf0001).collect():
        assert r["users"] == cells.get((r["cluster_label"], r["married"] == "true"), 0)
