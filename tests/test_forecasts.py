"""Churn and demand forecasts: their rows against plain Python, their errors, and that later data changes nothing."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roamlens.plans import jobs
from roamlens.plans.churn import churn_probabilities
from roamlens.plans.demand import forecast_demand
from tests.conftest import data_root

CUTOFF, MONDAY = dt.datetime(2023, 5, 1), dt.date(2023, 7, 3)


def held_out():
    return F.col("user_id") % 5 == 0


def table(source, name):
    return pq.read_table(f"{source}/{name}.parquet").to_pandas()


def ranking_quality(outcome, score):
    """Area under the ROC curve."""
    ranks, n = pd.Series(score).rank().to_numpy(), outcome.sum()
    return (ranks[outcome].sum() - n * (n + 1) / 2) / (n * (len(outcome) - n))


def log_loss(outcome, p):
    return -np.where(outcome, np.log(p), np.log(1 - p)).mean()


@pytest.mark.parametrize("copy", ["sf0001", "odd"])
def test_churn_has_every_earlier_visitor(spark, copy, request):
    source = request.getfixturevalue(copy)
    sessions, users = table(source, "sessions"), set(table(source, "users")["user_id"])
    last, first = (sessions.groupby("user_id")["session_start"].agg(f) for f in ("max", "min"))
    want = {u: last[u] < CUTOFF for u in first.index if first[u] < CUTOFF and u in users}
    found = jobs.predict_churn(spark, source).collect()
    assert {r.user_id: r.churned for r in found} == want and len(found) == len(want)
    assert all(r.held_out == (r.user_id % 5 == 0) and 0 <= r.churn_probability <= 1 for r in found)


def test_churn_is_predicted_better_than_by_number_of_sessions(spark):
    source = str(data_root() / "sf0.1")
    found = jobs.predict_churn(spark, source).toPandas()
    sessions = table(source, "sessions").drop_duplicates("session_id")
    before = sessions[sessions["session_start"] < CUTOFF].groupby("user_id").size()
    held = found[found["held_out"]]
    outcome, p = held["churned"].to_numpy(), held["churn_probability"].to_numpy()
    assert min(outcome.sum(), (~outcome).sum()) >= 100
    assert ranking_quality(outcome, p) > ranking_quality(outcome, -held["user_id"].map(before).to_numpy()) + 0.02
    assert log_loss(outcome, p) < log_loss(outcome, np.full(len(held), found[~found["held_out"]]["churned"].mean())) - 0.05


def test_later_sessions_of_held_out_users_change_no_probability(spark, sf0001):
    users, sessions = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("users", "sessions"))
    without = sessions.where(~(held_out() & (F.col("session_start") >= F.lit(str(CUTOFF)).cast("timestamp_ntz"))))
    as_is, changed = ({r.user_id: r for r in churn_probabilities(users, s, held_out()).collect()} for s in (sessions, without))
    assert any(as_is[u].churned != changed[u].churned for u in as_is)
    for user, row in as_is.items():
        assert row.churn_probability == pytest.approx(changed[user].churn_probability, abs=1e-9)


def test_churn_without_different_outcomes(spark, sf0001):
    users, sessions = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("users", "sessions"))
    before = sessions.where(F.col("session_start") < F.lit(str(CUTOFF)).cast("timestamp_ntz"))
    assert {r.churned for r in churn_probabilities(users, before, held_out()).collect()} == {True}
    assert churn_probabilities(users, sessions.limit(0), held_out()).count() == 0


def first_bookings(source):
    """Week and destination of every booked flight."""
    sessions = table(source, "sessions")
    booked = sessions[~sessions["cancellation"] & sessions["trip_id"].notna()].groupby("trip_id")["session_start"].min()
    flights = table(source, "flights")
    flights = flights[flights["trip_id"].isin(booked.index)]
    at = flights["trip_id"].map(booked).dt.date
    return list(zip(flights["destination_airport"], at - at.map(lambda d: dt.timedelta(days=d.weekday())), strict=True))


@pytest.mark.parametrize("copy", ["sf0001", "odd"])
def test_demand_rows_and_actual_bookings(spark, copy, request):
    source = request.getfixturevalue(copy)
    booked = Counter(first_bookings(source))
    weeks = [MONDAY + dt.timedelta(weeks=k) for k in range(4)]
    want = {(a, w): booked[a, w] for a in {a for a, week in booked if week < MONDAY} for w in weeks}
    found = jobs.forecast_destination_demand(spark, source).collect()
    assert {(r.destination_airport, r.week_start): r.actual_bookings for r in found} == want and len(found) == len(want)
    assert all(r.forecast_bookings >= 0 for r in found)


def test_demand_is_forecast_better_than_by_recent_means(spark):
    source = str(data_root() / "sf0.1")
    found = jobs.forecast_destination_demand(spark, source).toPandas()
    recent = Counter(a for a, week in first_bookings(source) if MONDAY - dt.timedelta(weeks=4) <= week < MONDAY)
    error = lambda forecast: ((found["actual_bookings"] - forecast) ** 2).mean()
    assert found["actual_bookings"].sum() >= 500
    assert error(found["forecast_bookings"]) < 0.7 * error(found["destination_airport"].map(lambda a: recent[a] / 4))


def test_later_bookings_change_no_demand_forecast(spark, sf0001):
    sessions, flights = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("sessions", "flights"))
    before = sessions.where(F.col("session_start") < F.lit(str(MONDAY)).cast("timestamp_ntz"))
    as_is, changed = ({(r.destination_airport, r.week_start): r for r in forecast_demand(s, flights).collect()} for s in (sessions, before))
    assert as_is.keys() == changed.keys()
    assert sum(r.actual_bookings for r in as_is.values()) > 0 == sum(r.actual_bookings for r in changed.values())
    for key, row in as_is.items():
        assert row.forecast_bookings == pytest.approx(changed[key].forecast_bookings)


def test_demand_needs_a_monday_and_may_be_empty(spark, sf0001):
    sessions, flights = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("sessions", "flights"))
    with pytest.raises(ValueError, match="Monday"):
        forecast_demand(sessions, flights, dt.date(2023, 7, 4))
    assert forecast_demand(sessions.limit(0), flights).count() == 0
