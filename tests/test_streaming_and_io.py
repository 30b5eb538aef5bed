"""Restart safety of the streaming jobs, idempotent ingest, CSV round trips and plan shapes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roamlens.operators import reports
from roamlens.operators.sessions import SESSION_COLUMNS
from roamlens.plans import features, ingest
from roamlens.plans import jobs
from roamlens.sources import schemas
from roamlens.sources.tables import load_tables, read_table
from roamlens.streaming import sessions as streams


def _split_sessions(spark, source, folder, parts):
    """Write the sessions table as ``parts`` files of ``folder``, in arrival order."""
    sessions = read_table(spark, source, "sessions")
    pieces = sessions.withColumn("_p", F.abs(F.hash("session_id")) % parts)
    for p in range(parts):
        pieces.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(f"{folder}/part{p}")
    return sessions


def _same(a, b, key):
    return sorted(map(tuple, a.select(*b.columns).orderBy(key).collect())) == sorted(map(tuple, b.orderBy(key).collect()))


def test_upsert_resumes_without_loss_or_repeats(spark, sf0001, tmp_path):
    staged = tmp_path / "staged"
    sessions = _split_sessions(spark, sf0001, str(staged), 4)
    landing = tmp_path / "landing"
    landing.mkdir()
    target, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    for p in (0, 1):
        (staged / f"part{p}").rename(landing / f"part{p}")
    streams.start_sessions_upsert(spark, f"{landing}/*", target, ckpt, max_files_per_trigger=1).awaitTermination()
    first = spark.read.parquet(target).count()
    # A restart after more files arrive, one of them repeating rows already merged.
    for p in (2, 3):
        (staged / f"part{p}").rename(landing / f"part{p}")
    sessions.limit(50).coalesce(1).write.parquet(str(landing / "repeat"))
    streams.start_sessions_upsert(spark, f"{landing}/*", target, ckpt, max_files_per_trigger=1).awaitTermination()
    table = streams.read_sessions_table(spark, target)
    unique = sessions.dropDuplicates(["session_id"]).select(*SESSION_COLUMNS)
    assert 0 < first < table.count()
    assert table.count() == unique.count() == table.select("session_id").distinct().count()
    assert _same(table, unique, "session_id")


@pytest.mark.parametrize("by_stream", [True, False])
def test_upsert_with_a_new_checkpoint_goes_on_with_the_table(spark, sf0001, tmp_path, by_stream):
    sessions = read_table(spark, sf0001, "sessions")
    unique = sessions.dropDuplicates(["session_id"]).select(*SESSION_COLUMNS)
    target, landing = str(tmp_path / "table"), str(tmp_path / "landing")
    older = unique.where(F.abs(F.hash("session_id")) % 2 == 0)
    if by_stream:
        streams.merge_sessions(older, target)
    else:  # a plain folder, as a batch job leaves it
        older.write.parquet(target)
    sessions.write.parquet(landing)
    streams.start_sessions_upsert(spark, landing, target, str(tmp_path / "checkpoint")).awaitTermination()
    assert _same(streams.read_sessions_table(spark, target), unique, "session_id")


def test_merge_reads_only_the_days_of_a_batch(spark, sf0001, tmp_path, monkeypatch):
    target = str(tmp_path / "table")
    sessions = read_table(spark, sf0001, "sessions")
    streams.merge_sessions(sessions, target)
    held = spark.read.parquet(target)
    day = held.select(streams.DAY).first()[0]
    # Without the partitions of other days the merge still knows every session of this day.
    seen = held.where(F.col(streams.DAY) == day)
    monkeypatch.setattr(streams, "_held_sessions", lambda *_: seen)
    streams.merge_sessions(sessions.where(F.to_date("session_start") == day), target)
    assert spark.read.parquet(target).count() == sessions.select("session_id").distinct().count()


@pytest.mark.parametrize("measure", [streams.user_activity, streams.recent_activity])
def test_user_streams_restart_and_match_batch(spark, sf0001, tmp_path, measure):
    sessions = read_table(spark, sf0001, "sessions")
    table, log, ckpt = (str(tmp_path / name) for name in ("table", "log", "ckpt"))
    for part in (0, 1):  # the second part repeats rows of the first
        streams.merge_sessions(sessions.where(F.abs(F.hash("session_id")) % 3 <= part), table)
        streams.start_user_table(measure(streams.read_session_stream(spark, table)), log, ckpt).awaitTermination()
    streams.merge_sessions(sessions, table)
    streams.start_user_table(measure(streams.read_session_stream(spark, table)), log, ckpt).awaitTermination()
    unique = sessions.dropDuplicates(["session_id"])
    if measure is streams.user_activity:
        want = unique.groupBy("user_id").agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count("trip_id").alias("trips"),
            F.sum("page_clicks").alias("total_clicks"),
            F.max("session_end").alias("latest_session_end"),
        )
    else:
        recent = unique.where("session_start >= timestamp_ntz '2023-01-04 00:00:00'").groupBy("user_id").agg(F.count(F.lit(1)).alias("recent_sessions"))
        want = recent.withColumn("active", F.col("recent_sessions") > 7)
    assert _same(streams.current_rows(spark, log), want, "user_id")


def test_ingest_is_idempotent_and_quarantines_unknown_users(spark, sf0001, tmp_path):
    users = read_table(spark, sf0001, "users")
    raw = f"{sf0001}/sessions.parquet"
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    first = ingest.ingest_sessions(spark, raw, users, clean, quarantine).collect()
    again = ingest.ingest_sessions(spark, raw, users, clean, quarantine)
    assert sorted(map(tuple, first)) == sorted(map(tuple, again.collect()))
    held = spark.read.parquet(quarantine)
    assert held.join(users, "user_id", "left_semi").count() == 0
    total = spark.read.parquet(raw).select("session_id").distinct().count()
    assert again.count() + held.count() == total


def test_feature_plan_shape(spark, sf0001):
    plan = features.unscaled_features(load_tables(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "SortAggregate" not in plan
    assert "Window" not in plan


def test_scaling_uses_scalar_bounds_not_a_join_or_global_window(spark, sf0001):
    plan = features.with_scaled_indices(features.unscaled_features(load_tables(spark, sf0001)))._jdf.queryExecution().executedPlan().toString()
    assert "Subquery" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan and "Window" not in plan


def test_report_shares_use_no_pairing_join(spark):
    df = spark.createDataFrame(
        [(1, "a", True), (2, "a", False), (3, "b", True), (4, None, True), (5, "b", None)],
        "user_id int, cluster_label string, married boolean",
    )
    for out in (reports.segment_sizes(df), reports.segment_crosstab(df, "married")):
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_session_filters_reach_the_scan(spark, sf0001):
    plan = jobs.sessions_since(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(session_start), GreaterThanOrEqual(session_start" in plan


def test_declared_schema_is_applied(spark, sf0001):
    assert read_table(spark, sf0001, "sessions").schema == schemas.nullable(schemas.SESSIONS)


def test_a_user_with_a_third_of_sessions_is_split_across_tasks(spark):
    from roamlens.operators import sessions as session_ops

    forced = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k, None) for k in forced}
    try:
        for k, v in forced.items():
            spark.conf.set(k, v)
        sessions = spark.range(30000).select(
            F.concat(F.lit("s"), F.col("id").cast("string")).alias("session_id"),
            F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 997 + 2).cast("bigint").alias("user_id"),
            F.lit(None).cast("string").alias("trip_id"),
            F.lit(dt.datetime(2023, 2, 1)).cast("timestamp_ntz").alias("session_start"),
        )
        users = spark.range(1, 1000).select(
            F.col("id").alias("user_id"),
            F.lit(None).cast("date").alias("birthdate"),
            F.lit("F").alias("gender"),
            F.lit("x").alias("home_city"),
            F.lit(0.0).alias("home_airport_lat"),
            F.lit(0.0).alias("home_airport_lon"),
        )
        out = session_ops.session_users(sessions, users)
        assert len(out.collect()) == 30000
        assert "SortMergeJoin(skew=true)" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_z_score_statistics_run_as_one_merged_subquery(spark):
    from roamlens.operators import scaling

    df = spark.range(100).selectExpr("id AS user_id", "id * 1.0 AS a", "id % 7 AS b", "id % 3 AS c")
    out = scaling.standardize(df, ["a", "b", "c"], keep=["user_id"])
    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "mergedValue" in plan and "ReusedSubquery" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("job", ["stream_active_cohort", "stream_sessions_upsert", "stream_user_activity"])
def test_streams_read_a_table_of_several_files(spark, sf0001, tmp_path, job):
    read_table(spark, sf0001, "sessions").repartition(3).write.parquet(str(tmp_path / "sessions.parquet"))
    stream = getattr(jobs, job)
    want = stream(spark, sf0001)
    assert want.count() > 0
    assert _same(stream(spark, str(tmp_path)), want, want.columns[0])
