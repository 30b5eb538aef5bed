"""Structured Streaming jobs over arriving session files.

Arriving rows are merged into a sessions table that is partitioned by the day a session starts. A
batch is compared with the days it touches only, so no state holds the ids seen so far, late rows
count, and a new checkpoint may go on with a table that another job wrote.

The per-user streams read the files of that table, where every session stands once. Their state holds
one row per user. Progress and state are kept under a checkpoint location, so a stopped job resumes
where it left off without losing or repeating rows.

Per-user tables are kept as a log of changed rows: each micro-batch writes the users it changed
to a folder named after its batch id (rewriting that folder if the batch is replayed), and
:func:`current_rows` reads the newest version of every user. The log is append-only and
idempotent per batch, which is what makes restarts safe without a transactional table format.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roamlens.config import ACTIVITY_CUTOFF, MIN_RECENT_SESSIONS
from roamlens.functions.columns import timestamp_ntz
from roamlens.operators.sessions import SESSION_COLUMNS, unique_sessions
from roamlens.sources import schemas

#: Partition column of the sessions table.
DAY = "session_day"


def read_session_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """Session files in ``folder`` as a stream, oldest first, with the declared schema.

    ``file_glob`` restricts the stream to matching file names, for a folder that holds other
    tables too.
    """
    reader = spark.readStream.schema(schemas.nullable(schemas.SESSIONS)).option("latestFirst", "false")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob is not None:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def _held_sessions(spark: SparkSession, target_path: str) -> DataFrame | None:
    """The sessions table as it is, or None before its first row."""
    try:
        return spark.read.parquet(target_path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def merge_sessions(batch: DataFrame, target_path: str) -> None:
    """Insert the sessions of ``batch`` that the table at ``target_path`` lacks.

    Rows with the same ``session_id`` are copies, so replacing one would change nothing, and they
    start on the same day, so only the partitions of the batch's days are read. Repeating a merge,
    also one that stopped half-way, adds just what is missing. A table without the day partition
    keeps its layout and is compared as a whole.
    """
    new = unique_sessions(batch.select(*SESSION_COLUMNS)).withColumn(DAY, F.to_date("session_start"))
    held = _held_sessions(batch.sparkSession, target_path)
    if held is not None:
        if DAY in held.columns:
            days = [row[0] for row in batch.select(F.to_date("session_start")).distinct().collect()]
            held = held.where(F.col(DAY).isin([day for day in days if day]) | (F.col(DAY).isNull() & F.lit(None in days)))
        new = new.join(held.select("session_id"), "session_id", "left_anti")
        if DAY not in held.columns:
            new.drop(DAY).write.mode("append").parquet(target_path)
            return
    new.hint("rebalance", DAY).write.mode("append").partitionBy(DAY).parquet(target_path)


def read_sessions_table(spark: SparkSession, target_path: str) -> DataFrame:
    """The merged sessions, with the declared columns."""
    return spark.read.schema(schemas.nullable(schemas.SESSIONS)).parquet(target_path).select(*SESSION_COLUMNS)


def start_sessions_upsert(
    spark: SparkSession,
    source_folder: str,
    target_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> StreamingQuery:
    """Merge arriving session rows into a table keyed by ``session_id`` (see :func:`merge_sessions`)."""
    rows = read_session_stream(spark, source_folder, max_files_per_trigger, file_glob)
    writer = rows.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(lambda batch, _: merge_sessions(batch, target_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _log_writer(target_path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(f"{target_path}/batch_id={batch_id}")

    return write


def current_rows(spark: SparkSession, target_path: str, key: str = "user_id") -> DataFrame:
    """The newest logged version of every key: one grouped ``max_by`` over the change log."""
    log = spark.read.parquet(target_path)
    value_cols = [c for c in log.columns if c not in (key, "batch_id")]
    latest = log.groupBy(key).agg(F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("v"))
    return latest.select(key, *[F.col(f"v.{c}").alias(c) for c in value_cols])


def user_activity(stream: DataFrame) -> DataFrame:
    """Per-user session, trip and click totals over a stream of the sessions table."""
    return stream.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("trip_id").alias("trips"),
        F.sum("page_clicks").alias("total_clicks"),
        F.max("session_end").alias("latest_session_end"),
    )


def recent_activity(stream: DataFrame, since: str = ACTIVITY_CUTOFF, more_than: int = MIN_RECENT_SESSIONS) -> DataFrame:
    """Per-user count of sessions since the cutoff in a stream of the sessions table, and whether the user is active."""
    return (
        stream.where(F.col("session_start") >= timestamp_ntz(since))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("recent_sessions"))
        .withColumn("active", F.col("recent_sessions") > more_than)
    )


def start_user_table(
    aggregated: DataFrame, target_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Run a per-user streaming aggregate in update mode, logging changed users per batch."""
    writer = aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(_log_writer(target_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def compact_user_table(spark: SparkSession, target_path: str, out_path: str) -> None:
    """Write the current version of every user as a plain table (for readers that want one)."""
    current_rows(spark, target_path).write.mode("overwrite").parquet(out_path)

