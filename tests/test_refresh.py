"""The incremental refresh gives the same features as a full run over all sessions."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from roamlens.config import fresh_output_dir
from roamlens.plans import refresh
from roamlens.plans.features import user_features
from roamlens.sources.tables import TravelTables, load_tables
from tests.conftest import assert_same_rows


def test_refresh_equals_full_run(spark, sf0001):
    tables = load_tables(spark, sf0001)
    late = F.col("session_start") >= F.lit("2023-04-01").cast("timestamp_ntz")
    history = TravelTables(tables.users, tables.sessions.where(~late), tables.flights, tables.hotels)
    # Arrivals: the later sessions, twice, plus every history session again.
    arriving = tables.sessions.where(late).unionByName(tables.sessions.where(late)).unionByName(history.sessions)
    state = refresh.user_state(history)
    new_state, all_sessions = refresh.refresh_state(state, history, arriving)
    assert all_sessions.select("session_id").distinct().count() == tables.sessions.select("session_id").distinct().count()
    assert_same_rows(refresh.features_from_state(new_state), user_features(tables).toPandas())


def test_refresh_without_arrivals_changes_nothing(spark, sf0001):
    tables = load_tables(spark, sf0001)
    state = refresh.user_state(tables)
    new_state, _ = refresh.refresh_state(state, tables, tables.sessions.limit(0))
    assert_same_rows(refresh.features_from_state(new_state), refresh.features_from_state(state).toPandas())


def test_store_reads_and_writes_only_affected_buckets(spark, sf0001):
    tables = load_tables(spark, sf0001)
    part = lambda condition: TravelTables(tables.users, tables.sessions.where(condition), tables.flights, tables.hotels)
    store = refresh.FeatureStore.create(spark, fresh_output_dir(spark, "feature-store"), buckets=16)
    some = [r.user_id for r in tables.users.orderBy("user_id").limit(3).collect()]
    late = (F.col("session_start") >= F.lit("2023-04-01").cast("timestamp_ntz")) & F.col("user_id").isin(some)
    assert len(store.refresh(part(~late))) == 16
    first, _ = store.current()

    touched = store.refresh(part(late))
    assert 0 < len(touched) <= 3
    second, version = store.current()
    assert version == 2 and {b for b in first if first[b] != second[b]} == set(touched)
    assert store.refresh(part(F.lit(False))) == []
    plan = store._read("sessions", {b: second[b] for b in touched})._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"DataFilters: \[\].*PartitionFilters: \[[^]]*bucket", plan)  # other buckets' folders are not read

    want = user_features(tables).toPandas()
    assert_same_rows(store.features(), want)
    store.refresh(part(late))  # known sessions arrive once more
    assert_same_rows(store.features(), want)


def test_store_writes_every_session_once(spark, sf0001):
    tables = load_tables(spark, sf0001)
    part = lambda condition: TravelTables(tables.users, tables.sessions.where(condition), tables.flights, tables.hotels)
    store = refresh.FeatureStore.create(spark, fresh_output_dir(spark, "feature-store"), buckets=4)
    late = F.col("session_start") >= F.lit("2023-04-01").cast("timestamp_ntz")
    store.refresh(part(~late))
    store.refresh(part(F.lit(True)))  # the earlier sessions again, and new ones of the same users
    sessions = tables.sessions.select("session_id").distinct().count()
    assert spark.read.parquet(f"{store.path}/sessions").count() == sessions
    assert store.sessions([0, 1, 2, 3]).select("session_id").distinct().count() == sessions
    assert_same_rows(store.features(), user_features(tables).toPandas())
