"""Batch ingest of raw session files into a clean sessions table.

Raw files are read with the declared schema, repeated rows collapse to one per ``session_id``,
sessions of users missing from ``users`` go to a quarantine table, and the rest replace the clean
table. Both outputs are pure functions of the input, so re-running the job gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlens.config import materialize
from roamlens.operators.sessions import SESSION_COLUMNS, unique_sessions
from roamlens.sources import schemas


def read_raw_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Raw session rows, read with the declared sessions schema (no inference)."""
    return spark.read.schema(schemas.nullable(schemas.SESSIONS)).parquet(path)


def split_known_users(sessions: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sessions of known users, sessions of unknown users), each once per ``session_id``.

    The sessions are de-duplicated and looked up among the user keys once; that is written to the
    shared folder, and both parts are read from there.
    """
    keys = users.select("user_id").distinct().withColumn("known", F.lit(True))
    flagged = unique_sessions(sessions).join(keys, "user_id", "left").select(*SESSION_COLUMNS, "known")
    flagged = materialize(flagged, "sessions-by-user")
    return flagged.where("known").drop("known"), flagged.where("known is null").drop("known")


def ingest_sessions(spark: SparkSession, raw_path: str, users: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Publish the clean sessions table at ``clean_path`` and return it.

    Sessions of unknown users are written to ``quarantine_path``. Both writes replace what was
    there, so the job is idempotent.
    """
    known, unknown = split_known_users(read_raw_sessions(spark, raw_path), users)
    unknown.write.mode("overwrite").parquet(quarantine_path)
    known.write.mode("overwrite").parquet(clean_path)
    return spark.read.schema(schemas.nullable(schemas.SESSIONS)).parquet(clean_path)
