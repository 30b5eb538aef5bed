"""Defaults shared by every job, and session helpers.

The constants are the analysis parameters of the segmentation study; every operator takes them
as keyword arguments so that a caller can change them.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Sessions starting at or after midnight of this date decide who is active.
ACTIVITY_CUTOFF = "2023-01-04 00:00:00"
# A user is active with strictly more than this many sessions since the cutoff.
MIN_RECENT_SESSIONS = 7
# Ages are computed on this date so that results do not depend on the clock.
AS_OF = dt.date(2024, 9, 1)

# The seventeen clustering features, in the order the segmentation uses them.
CLUSTER_FEATURES = (
    "total_cancellation_rate",
    "average_checked_bags",
    "conversion_rate",
    "prefers_flights",
    "prefers_hotels",
    "prefers_both",
    "discount_responsiveness",
    "flight_discount_proportion",
    "average_flight_discount",
    "hotel_discount_proportion",
    "average_hotel_discount",
    "both_discount_proportion",
    "flight_hunter_index",
    "hotel_hunter_index",
    "total_hotel_usd_spent",
    "total_flight_usd_spent",
    "avg_nights",
)
SCALED_FEATURES = tuple(f"{name}_scaled" for name in CLUSTER_FEATURES)

# Loyalty perk attached to each segment id by default.
PERK_LABELS = {
    0: "1 Night Free Hotel with Flight",
    1: "Exclusive Discounts",
    2: "No Cancellation Fee",
    3: "Free Checked Bag",
    4: "Free Hotel Meal",
}

# k-means defaults: five segments, ten seeded restarts, seed 42.
N_SEGMENTS = 5
RESTARTS = 10
SEED = 42

TABLES = ("users", "sessions", "flights", "hotels")


def local_session(app_name: str = "roamlens", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local SparkSession configured like the cluster profile, for tests and command-line runs.

    On a cluster, build the session from the cluster's own configuration instead; the settings
    below (AQE with partition coalescing and skew-join splitting, UTC session time zone, no UI)
    are the ones the jobs assume.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("ROAMLENS_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from the session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).
    Only a local-mode session without one gets a fresh folder of its own; a cluster session
    without a shared folder is an error, because a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="roamlens-ckpt-"))
        return sc.getCheckpointDir().rstrip("/")
    raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, empty location under the shared folder, unique to this run."""
    return f"{shared_dir(spark)}/roamlens/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write ``df`` once as parquet under a new folder of the shared folder and read it back.

    This cuts the lineage like a checkpoint, survives the loss of executors, and computes the
    plan a single time (an RDD checkpoint of an uncached plan computes it twice).
    """
    spark = df.sparkSession
    path = fresh_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
