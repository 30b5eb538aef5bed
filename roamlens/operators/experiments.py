"""Results of an experiment on users, with intervals narrowed by how they behaved before it.

The variance reduction is the regression adjustment known as CUPED: each user's outcome is corrected by
what their earlier behaviour predicts, which removes differences that the treatment can't have caused.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlens.config import materialize
from roamlens.functions.columns import timestamp_ntz
from roamlens.operators.sessions import unique_sessions

START = dt.datetime(2023, 5, 1)
METRICS = ("average_clicks", "conversion_rate")
#: Standard errors on either side of a 95% interval.
WIDTH = 1.96


def user_outcomes(sessions: DataFrame, start: dt.datetime = START) -> DataFrame:
    """Per user with a session from ``start`` on: each metric since then (``y_``) and before (``x_``), 0 without values."""
    seen = unique_sessions(sessions.select("session_id", "user_id", "trip_id", "session_start", "page_clicks"))
    since = F.col("session_start") >= timestamp_ntz(start)
    values = {"average_clicks": F.col("page_clicks").cast("double"), "conversion_rate": F.col("trip_id").isNotNull().cast("double")}
    means = [F.coalesce(F.avg(F.when(when, values[name])), F.lit(0.0)).alias(side + name) for side, when in (("y_", since), ("x_", ~since)) for name in METRICS]
    return seen.groupBy("user_id").agg(F.count_if(since).alias("since"), *means).where("since > 0").drop("since")


def experiment_effects(sessions: DataFrame, treated: Column, start: dt.datetime = START) -> DataFrame:
    """The effect of a treatment on conversion and clicks, one row per metric.

    ``treated`` is a condition on ``user_id``; everyone else with a session from ``start`` on is the control
    group. The interval is NULL if a group has fewer than two users. One aggregate over the users gives the
    moments of both groups, from which everything follows.
    """
    users = user_outcomes(sessions, start).withColumn("treated", treated)
    pair = lambda name: F.struct(F.lit(name).alias("metric"), F.col(f"x_{name}").alias("x"), F.col(f"y_{name}").alias("y"))
    long = materialize(users.select("treated", F.inline(F.array(*map(pair, METRICS)))), "experiment-outcomes")

    slope = long.groupBy("metric").agg(
        F.avg("x").alias("mean_x"), F.coalesce(F.try_divide(F.covar_pop("x", "y"), F.var_pop("x")), F.lit(0.0)).alias("theta")
    )
    adjusted = long.join(F.broadcast(slope), "metric").withColumn("z", F.col("y") - F.col("theta") * (F.col("x") - F.col("mean_x")))
    groups = {"control": ~F.col("treated"), "treatment": F.col("treated")}
    moments = [
        f(F.when(member, F.col(value))).alias(f"{group}_{name}")
        for group, member in groups.items()
        for name, f, value in (("users", F.count, "y"), ("mean", F.avg, "y"), ("adjusted", F.avg, "z"), ("variance", F.var_samp, "z"))
    ]
    metrics = long.sparkSession.createDataFrame([(m,) for m in METRICS], "metric string")  # both have a row, also without users
    found = metrics.join(adjusted.groupBy("metric").agg(*moments), "metric", "left")
    size = lambda group: F.coalesce(F.col(f"{group}_users"), F.lit(0))
    known = (size("control") > 1) & (size("treatment") > 1)
    effect = F.col("treatment_adjusted") - F.col("control_adjusted")
    error = WIDTH * F.sqrt(sum(F.try_divide(F.col(f"{g}_variance"), size(g)) for g in groups))
    return found.select(
        "metric",
        size("control").alias("control_users"),
        size("treatment").alias("treatment_users"),
        "control_mean",
        "treatment_mean",
        F.when(known, effect).alias("effect"),
        F.when(known, effect - error).alias("ci_low"),
        F.when(known, effect + error).alias("ci_high"),
    )
