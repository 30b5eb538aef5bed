"""Which customers will stop visiting, predicted from what they did before a cutoff.

Every user's sessions before the cutoff become one row of measures: how much they visit, book and cancel,
how that changed between the last two quarters, and how long ago they came. A logistic regression learns
from the users that aren't held out which of them stayed away afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlens.config import materialize
from roamlens.functions.columns import timestamp_ntz
from roamlens.operators.sessions import unique_sessions
from roamlens.operators.trips import days_between

CUTOFF = dt.datetime(2023, 5, 1)
#: Length of the two periods before the cutoff that show a change in behaviour.
PERIOD_DAYS = 90
#: No outcome is taken for less likely than this.
CERTAINTY = 1e-6


def user_history(sessions: DataFrame, cutoff: dt.datetime = CUTOFF, period_days: int = PERIOD_DAYS) -> DataFrame:
    """Per user with a session before ``cutoff``: sessions, bookings and cancellations in all, in the last
    period (``_now``) and in the one before (``_then``), mean clicks, and first and last visit."""
    start = F.col("session_start")
    before = unique_sessions(sessions.where(start < timestamp_ntz(cutoff)).select("session_id", "user_id", "trip_id", "session_start", "page_clicks", "cancellation"))
    now, then = (timestamp_ntz(cutoff - dt.timedelta(days=k * period_days)) for k in (1, 2))
    periods = {"": F.lit(True), "_now": start >= now, "_then": (start >= then) & (start < now)}
    events = {"sessions": F.lit(True), "bookings": F.col("trip_id").isNotNull() & ~F.col("cancellation"), "cancellations": F.col("cancellation")}
    counts = [F.count_if(inside & event).alias(name + period) for period, inside in periods.items() for name, event in events.items()]
    return before.groupBy("user_id").agg(*counts, F.avg("page_clicks").alias("clicks"), F.min(start).alias("first_visit"), F.max(start).alias("last_visit"))


def _measures(cutoff: dt.datetime) -> dict[str, Column]:
    """The inputs of the regression, none of them NULL."""
    log = lambda name: F.log1p(F.col(name).cast("double"))
    change = lambda name: F.log((F.col(f"{name}_now") + 0.5) / (F.col(f"{name}_then") + 0.5))
    rate = lambda period: F.col(f"cancellations{period}") / (F.col(f"bookings{period}") + 1)
    away, known = (F.log1p(days_between(F.col(c), timestamp_ntz(cutoff))) for c in ("last_visit", "first_visit"))
    out = {f"log_{name}": log(name) for name in ("sessions", "bookings", "cancellations", "sessions_now", "sessions_then", "bookings_now")}
    out |= {"session_change": change("sessions"), "booking_change": change("bookings"), "cancellation_rate_change": rate("_now") - rate("_then")}
    out |= {"days_away": away, "days_known": known, "log_clicks": F.coalesce(log("clicks"), F.lit(0.0)), "away_share": away / (known + 1)}
    out |= {f"{name}_squared": out[name] * out[name] for name in ("log_sessions", "days_away")}
    signed_up = F.date_diff(F.lit(cutoff.date().isoformat()).cast("date"), "sign_up_date") / 365
    flags = {name: F.coalesce(F.col(name).cast("double"), F.lit(0.5)) for name in ("married", "has_children")}
    return out | flags | {"years_signed_up": F.coalesce(signed_up, F.lit(0.0))}


def churn_probabilities(users: DataFrame, sessions: DataFrame, held_out: Column, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Per user with a session before ``cutoff``: ``churned`` (no later session), ``held_out`` and ``churn_probability``.

    Only outcomes of users for whom the condition ``held_out`` is false are learned from. If those all
    have the same outcome, or there are none, everyone gets their smoothed share.
    """
    later = sessions.where(F.col("session_start") >= timestamp_ntz(cutoff)).select("user_id").distinct().withColumn("returned", F.lit(True))
    measures = _measures(cutoff)
    history = user_history(sessions, cutoff).join(users.select("user_id", "married", "has_children", "sign_up_date"), "user_id")
    rows = history.select("user_id", *[value.alias(name) for name, value in measures.items()]).join(later, "user_id", "left")
    rows = materialize(rows.withColumn("churned", F.col("returned").isNull()).withColumn("held_out", held_out).drop("returned"), "churn-measures")

    known = rows.where(~F.col("held_out"))
    n, churned = known.agg(F.count(F.lit(1)), F.count_if("churned")).first()
    if churned in (0, n):
        return rows.select("user_id", "churned", "held_out", F.lit((churned + 1) / (n + 2)).alias("churn_probability"))
    vectors = VectorAssembler(inputCols=list(measures), outputCol="features")
    labelled = vectors.transform(known).select("features", F.col("churned").cast("double").alias("label"))
    model = LogisticRegression(regParam=1e-4, maxIter=100).fit(labelled)
    scored = model.transform(vectors.transform(rows))
    probability = F.greatest(F.lit(CERTAINTY), F.least(F.lit(1 - CERTAINTY), vector_to_array("probability")[1]))
    return scored.select("user_id", "churned", "held_out", probability.alias("churn_probability"))
