"""Incremental refresh of the user features as new sessions arrive.

The expensive part of the feature table is the session-grain work; the global part (cohort
threshold, min-max bounds, indices) is a cheap projection at user grain. So the refresh keeps a
*state* table with every user's unscaled metrics, before the cohort filter, and on each refresh:

1. drops arriving sessions whose ``session_id`` is already known;
2. finds the affected users, those with at least one new session;
3. recomputes only those users from their complete history (old and new sessions), because
   distinct counts (cancelled trips, routes) and the total-nights pricing are not additive;
4. replaces their rows in the state, and derives the feature table from the state by applying the
   cohort threshold and the min-max scalings again.

A :class:`FeatureStore` keeps sessions and state in buckets by user, so that a refresh reads and writes only the
buckets of affected users.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlens.config import ACTIVITY_CUTOFF, AS_OF, MIN_RECENT_SESSIONS
from roamlens.operators.sessions import unique_sessions
from roamlens.plans.features import FEATURE_COLUMNS, unscaled_features, with_scaled_indices
from roamlens.sources.tables import TravelTables


def user_state(tables: TravelTables, as_of: dt.date | str = AS_OF, since: str = ACTIVITY_CUTOFF, unique: bool = False) -> DataFrame:
    """Unscaled metrics and the recent-session count of every known user with sessions.

    ``unique`` says that ``tables.sessions`` holds every session once.
    """
    return unscaled_features(tables, as_of, since, more_than=-1, unique=unique)


def features_from_state(state: DataFrame, more_than: int = MIN_RECENT_SESSIONS) -> DataFrame:
    """The 38-column feature table of the users in the state that pass the cohort threshold."""
    cohort = state.where(F.col("recent_sessions") > more_than)
    return with_scaled_indices(cohort).select(*FEATURE_COLUMNS)


def new_session_rows(known_sessions: DataFrame, arriving: DataFrame) -> DataFrame:
    """Arriving sessions whose id is not known yet, once per id."""
    fresh = arriving.join(known_sessions.select("session_id"), "session_id", "left_anti")
    return fresh.dropDuplicates(["session_id", "trip_id"])


def refresh_state(
    state: DataFrame,
    tables: TravelTables,
    arriving: DataFrame,
    as_of: dt.date | str = AS_OF,
    since: str = ACTIVITY_CUTOFF,
) -> tuple[DataFrame, DataFrame]:
    """(new state, all sessions) after merging ``arriving`` into ``tables.sessions``.

    ``tables.flights`` and ``tables.hotels`` must already hold the trips of the arriving sessions.
    """
    fresh = new_session_rows(tables.sessions, arriving).select(*tables.sessions.columns)
    merged = TravelTables(tables.users, tables.sessions.unionByName(fresh), tables.flights, tables.hotels)
    return updated_state(state, merged, fresh.select("user_id").distinct(), as_of, since), merged.sessions


def updated_state(
    state: DataFrame,
    tables: TravelTables,
    affected: DataFrame,
    as_of: dt.date | str = AS_OF,
    since: str = ACTIVITY_CUTOFF,
    unique: bool = False,
) -> DataFrame:
    """``state`` with the rows of the ``affected`` users worked out from all their sessions in ``tables``."""
    scoped = TravelTables(tables.users, tables.sessions.join(affected, "user_id", "left_semi"), tables.flights, tables.hotels)
    kept = state.join(affected, "user_id", "left_anti")
    return kept.unionByName(user_state(scoped, as_of, since, unique).select(*state.columns))


BUCKETS = 64
LIST_SCHEMA = "bucket int, run string, version long"


@dataclass(frozen=True)
class FeatureStore:
    """Sessions and user state under ``path``, in ``buckets`` by user id.

    Every refresh writes to folders of its own: for each bucket that it changes, the new sessions and the whole state.
    Then it writes a list of these buckets. So a bucket's sessions are those of all refreshes (``run``) listed for it,
    each written once, and its state is that of the last. The list comes last and marks the refresh as done: if one
    fails, the earlier version stays in place, and it can simply run again. Only one refresh may run at a time.
    """

    spark: SparkSession
    path: str
    buckets: int = BUCKETS

    @classmethod
    def create(cls, spark: SparkSession, path: str, buckets: int = BUCKETS) -> FeatureStore:
        """A store without sessions in a new folder."""
        spark.createDataFrame([], LIST_SCHEMA).write.parquet(f"{path}/lists")
        return cls(spark, path, buckets)

    def current(self) -> tuple[dict[int, str], int]:
        """The refresh that last wrote each bucket, and the latest version."""
        lists = self.spark.read.schema(LIST_SCHEMA).parquet(f"{self.path}/lists")
        rows = lists.groupBy("bucket").agg(F.max_by("run", "version").alias("run"), F.max("version").alias("version")).collect()
        return {row.bucket: row.run for row in rows}, max((row.version for row in rows), default=0)

    def _read(self, table: str, runs: dict[int, str]) -> DataFrame:
        """The rows that one refresh wrote of each bucket; Spark reads only their folders."""
        return self._folders(table, list(runs.items()))

    def _folders(self, table: str, written: list[tuple[int, str]]) -> DataFrame:
        wanted = F.lit(False)
        for run in sorted({run for _, run in written}):
            wanted |= (F.col("run") == run) & F.col("bucket").isin([b for b, r in written if r == run])
        return self.spark.read.parquet(f"{self.path}/{table}").where(wanted).drop("run", "bucket")

    def sessions(self, buckets: list[int]) -> DataFrame:
        """All sessions of some buckets, each once."""
        lists = self.spark.read.schema(LIST_SCHEMA).parquet(f"{self.path}/lists")
        return self._folders("sessions", [(row.bucket, row.run) for row in lists.where(F.col("bucket").isin(buckets)).collect()])

    def _write(self, rows: DataFrame, table: str, run: str) -> None:
        """Add the rows in folders by bucket; a bucket's rows are spread over several tasks, whoever they belong to."""
        bucket = F.pmod(F.xxhash64("user_id"), F.lit(self.buckets)).cast("int")
        spread = rows.withColumn("run", F.lit(run)).withColumn("bucket", bucket).repartition("bucket", F.pmod(F.xxhash64(*rows.columns[:2]), F.lit(8)))
        spread.write.mode("append").partitionBy("run", "bucket").parquet(f"{self.path}/{table}")

    def refresh(self, arriving: TravelTables, as_of: dt.date | str = AS_OF, since: str = ACTIVITY_CUTOFF) -> list[int]:
        """Add the sessions of ``arriving`` and recompute their users; returns the buckets that this read and wrote.

        Repeated rows and sessions that are already known change nothing. ``users``, ``flights`` and ``hotels`` are the
        current tables, and must hold the trips of the arriving sessions.
        """
        runs, version = self.current()
        bucket = F.pmod(F.xxhash64("user_id"), F.lit(self.buckets)).cast("int")
        touched = sorted(row.bucket for row in arriving.sessions.select(bucket.alias("bucket")).distinct().collect())
        if not touched:
            return []
        run, known = f"run-{uuid.uuid4().hex}", {b: runs[b] for b in touched if b in runs}
        new = new_session_rows(self.sessions(list(known)), arriving.sessions) if known else unique_sessions(arriving.sessions)
        self._write(new.select(arriving.sessions.columns), "sessions", run)
        new = self._read("sessions", dict.fromkeys(touched, run))
        if known:
            tables = TravelTables(arriving.users, self.sessions(list(known)).unionByName(new), arriving.flights, arriving.hotels)
            state = updated_state(self._read("state", known), tables, new.select("user_id").distinct(), as_of, since, unique=True)
        else:
            state = user_state(TravelTables(arriving.users, new, arriving.flights, arriving.hotels), as_of, since, unique=True)
        self._write(state, "state", run)
        self.spark.createDataFrame([(b, run, version + 1) for b in touched], LIST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/lists")
        return touched

    def features(self, more_than: int = MIN_RECENT_SESSIONS) -> DataFrame:
        """The 38-column feature table after the latest refresh."""
        return features_from_state(self._read("state", self.current()[0]), more_than)
