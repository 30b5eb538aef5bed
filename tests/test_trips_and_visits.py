"""Trip timing, the booking funnel and experiment results against plain Python that goes over each user's rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roamlens.operators.experiments import experiment_effects
from roamlens.operators.funnel import booking_funnel
from roamlens.plans import jobs

AS_OF = dt.date(2024, 9, 1)


@pytest.fixture(params=["sf0001", "odd"])
def source(request):
    return request.getfixturevalue(request.param)


def read(source, table):
    return pq.read_table(f"{source}/{table}.parquet").to_pylist()


def by_user(source):
    out = defaultdict(list)
    for s in {s["session_id"]: s for s in read(source, "sessions")}.values():
        out[s["user_id"]].append(s)
    return out


def timing(sessions, departures, arrivals):
    cancelled = {s["trip_id"] for s in sessions if s["cancellation"]}
    booked = {}
    for s in sessions:
        if s["trip_id"] is not None and s["trip_id"] not in cancelled:
            booked[s["trip_id"]] = min(s["session_start"], booked.get(s["trip_id"], s["session_start"]))
    starts = [(departures.get(t, arrivals.get(t)), at) for t, at in booked.items()]
    starts = sorted((start, at) for start, at in starts if start is not None and start.date() <= AS_OF)
    if not starts:
        return (0, None, None, None, None)
    first, last = starts[0][0].date(), starts[-1][0].date()
    between = (last - first).days / (len(starts) - 1) if len(starts) > 1 else None
    return (len(starts), last, (AS_OF - last).days, between, statistics.mean((start - at).total_seconds() / 86400 for start, at in starts))


def test_trip_timing(spark, source):
    users = {u["user_id"] for u in read(source, "users")}
    departures = {f["trip_id"]: f["departure_time"] for f in read(source, "flights")}
    arrivals = {h["trip_id"]: h["check_in_time"] for h in read(source, "hotels")}
    want = {u: timing(rows, departures, arrivals) for u, rows in by_user(source).items() if u in users and sum(s["session_start"] >= dt.datetime(2023, 1, 4) for s in rows) > 7}
    found = jobs.trip_timing(spark, source).collect()
    assert len(found) == len(want)
    for row in found:
        assert tuple(row)[1:5] == want[row.user_id][:4]
        assert row.lead_days == (want[row.user_id][4] and pytest.approx(want[row.user_id][4]))


def funnel(histories):
    visits, bookings, abandoned = Counter(), Counter(), Counter()
    for rows in histories:
        step = 0
        rows = sorted((s["session_start"], s["session_id"], s["trip_id"]) for s in rows if not s["cancellation"])
        for i, (_, _, trip) in enumerate(rows):
            step += 1
            visits[step] += 1
            bookings[step] += trip is not None
            abandoned[step] += trip is None and i == len(rows) - 1
            step = 0 if trip is not None else step
    return {n: (visits[n], bookings[n], abandoned[n], bookings[n] / visits[n]) for n in visits}


def test_booking_funnel(spark, source):
    found = jobs.booking_funnel(spark, source).collect()
    assert {r.step: tuple(r)[1:] for r in found} == funnel(by_user(source).values())
    assert len(found) == max(r.step for r in found)


def test_booking_funnel_with_ties_in_time(spark):
    """Sessions made up for the test: few moments, so that ids decide the order."""
    pick = random.Random(8)
    rows = [(f"s{i:03}", pick.randrange(4), pick.choice([None, None, f"t{i}"]), dt.datetime(2023, 1, 1 + 3 * pick.randrange(9)), pick.random() < 0.1) for i in range(200)]
    names = ["session_id", "user_id", "trip_id", "session_start", "cancellation"]
    sessions = spark.createDataFrame(rows, "session_id string, user_id long, trip_id string, session_start timestamp_ntz, cancellation boolean")
    histories = defaultdict(list)
    for row in rows:
        histories[row[1]].append(dict(zip(names, row, strict=True)))
    assert {r.step: tuple(r)[1:] for r in booking_funnel(sessions.union(sessions)).collect()} == funnel(histories.values())
    assert booking_funnel(sessions.limit(0)).count() == 0


def effects(histories, start):
    out = {}
    for metric in ("conversion_rate", "average_clicks"):
        value = lambda rows: [s["trip_id"] is not None for s in rows] if metric == "conversion_rate" else [s["page_clicks"] for s in rows if s["page_clicks"] is not None]
        mean = lambda values: sum(values) / len(values) if values else 0
        users = []
        for user, rows in histories.items():
            since, before = ([s for s in rows if (s["session_start"] >= start) == late] for late in (True, False))
            if since:
                users.append((user % 2, mean(value(before)), mean(value(since))))
        mean_x, mean_y = (mean([u[k] for u in users]) for k in (1, 2))
        spread = sum((x - mean_x) ** 2 for _, x, _ in users)
        theta = sum((x - mean_x) * (y - mean_y) for _, x, y in users) / spread if spread else 0
        z = [[y - theta * (x - mean_x) for g, x, y in users if g == group] for group in (0, 1)]
        effect = mean(z[1]) - mean(z[0])
        error = 1.96 * math.sqrt(sum(statistics.variance(v) / len(v) for v in z))
        out[metric] = (len(z[0]), len(z[1]), mean([y for g, _, y in users if not g]), mean([y for g, _, y in users if g]), effect, effect - error, effect + error)
    return out


def test_experiment_effects(spark, source):
    found = experiment_effects(spark.read.parquet(f"{source}/sessions.parquet"), F.col("user_id") % 2 != 0).collect()
    want = effects(by_user(source), dt.datetime(2023, 5, 1))
    assert {r.metric for r in found} == set(want)
    for r in found:
        assert tuple(r)[1:] == pytest.approx(want[r.metric])


def test_intervals_cover_no_effect_at_the_stated_rate(spark, sf0001):
    """Users fall into groups by chance, so 95% intervals should hold 0 about 19 times in 20."""
    sessions = spark.read.parquet(f"{sf0001}/sessions.parquet").select("session_id", "user_id", "trip_id", "session_start", "page_clicks").cache()
    covered = [r.ci_low <= 0 <= r.ci_high for k in range(20) for r in experiment_effects(sessions, F.xxhash64("user_id", F.lit(k)) % 2 == 0).collect()]
    assert len(covered) == 40 and sum(covered) >= 33
    sessions.unpersist()


def test_experiment_without_a_second_group_or_users(spark, sf0001):
    sessions = spark.read.parquet(f"{sf0001}/sessions.parquet")
    for r in experiment_effects(sessions, F.lit(False)).collect():
        assert (r.treatment_users, r.treatment_mean, r.effect, r.ci_low, r.ci_high) == (0, None, None, None, None)
    assert [tuple(r)[1:5] for r in experiment_effects(sessions.limit(0), F.lit(True)).collect()] == [(0, 0, None, None)] * 2
