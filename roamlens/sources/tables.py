"""Reading the input tables and checking what a source holds.

A *source* is either a folder of parquet tables (``<folder>/<name>.parquet``) or a JDBC URL
(``jdbc:...``). Parquet reads keep Catalyst's filter pushdown and column pruning; JDBC reads can be
split into parallel range scans on a numeric column.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlens.config import TABLES
from roamlens.functions.columns import global_values
from roamlens.operators.profiling import column_info
from roamlens.sources import schemas


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    source: str,
    name: str,
    *,
    jdbc_properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Scan one table of a source with its declared schema.

    For a JDBC source, ``partition_column`` with bounds and ``num_partitions`` splits the scan
    into parallel range queries; without them the table is read by a single task, which is only
    sensible for small tables.
    """
    if source.startswith("jdbc:"):
        reader = spark.read.format("jdbc").option("url", source).option("dbtable", name)
        for key, value in (jdbc_properties or {}).items():
            reader = reader.option(key, value)
        if partition_column is not None:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", str(lower_bound))
                .option("upperBound", str(upper_bound))
                .option("numPartitions", str(num_partitions))
            )
        df = reader.load()
        if name in schemas.SCHEMAS:
            df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.SCHEMAS[name].fields])
        return df
    schema = schemas.SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schemas.nullable(schema))
    return reader.parquet(table_path(source, name))


@dataclass(frozen=True)
class TravelTables:
    """The four inputs of every job."""

    users: DataFrame
    sessions: DataFrame
    flights: DataFrame
    hotels: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"users": self.users, "sessions": self.sessions, "flights": self.flights, "hotels": self.hotels}


def load_tables(spark: SparkSession, source: str, scans: dict[str, dict] | None = None) -> TravelTables:
    """Lazily scan the four tables of a source.

    ``scans`` holds further arguments of :func:`read_table` by table name, such as the partition
    column and bounds of a large table behind a JDBC URL.
    """
    return TravelTables(*(read_table(spark, source, name, **(scans or {}).get(name, {})) for name in TABLES))


def register_views(tables: TravelTables, prefix: str = "") -> list[str]:
    """Register the tables as temporary views, so SQL text can refer to them by name."""
    names = []
    for name, df in tables.as_dict().items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


def list_tables(spark: SparkSession, namespace: str | None = None) -> DataFrame:
    """Names of the tables of a catalog namespace in lower case; without one, the session's
    temporary views (where :func:`register_views` puts the inputs)."""
    if namespace is None:
        shown = spark.sql("SHOW TABLES").where(F.col("isTemporary"))
    else:
        shown = spark.sql(f"SHOW TABLES IN {namespace}")
    return shown.select(F.lower(F.col("tableName")).alias("table_name")).distinct()


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact row count of each table, repeated rows included, as one small frame.

    Each count is a separate global aggregate (partial counts per task, one row per table), so
    nothing but the counts reaches a single task.
    """
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


# The key each one-to-one merge relies on: a user row per user id, a flight and a hotel row per trip id.
MERGE_KEYS = {"users": "user_id", "flights": "trip_id", "hotels": "trip_id"}


def key_checks(tables: dict[str, DataFrame], keys: dict[str, str] = MERGE_KEYS) -> DataFrame:
    """Per table, how many key values occur more than once and how many rows have a NULL key.

    The feature plan joins per-user and per-trip results one to one, which is right only when
    these keys are unique; both counts should be 0. The repeated keys come from a grouped count
    (combined per task before the shuffle), so no key's rows meet in one task.
    """
    parts = []
    for name, key in keys.items():
        df = tables[name]
        per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        repeated = per_key.agg(F.count_if(F.col("n") > 1).alias("repeated_keys"))
        nulls = global_values(df.agg(F.count_if(F.col(key).isNull()).alias("null_keys")))["null_keys"]
        parts.append(repeated.select(F.lit(name).alias("table_name"), F.lit(key).alias("key"), "repeated_keys", nulls.alias("null_keys")))
    return reduce(DataFrame.unionByName, parts)


def table_column_info(tables: dict[str, DataFrame]) -> DataFrame:
    """Type and non-null count of every column of every table, one aggregate per table."""
    parts = [column_info(df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)
