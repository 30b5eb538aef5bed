"""Running a saved Spark SQL query over the registered tables."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

QUERIES = Path(__file__).parent / "queries"


def read_sql_text(spark: SparkSession, path: str) -> str:
    """The text of a SQL file: a local path is read directly, a URI through Spark's file systems."""
    if "://" in path and not path.startswith("file://"):
        rows = spark.read.text(path, wholetext=True).collect()
        return rows[0][0] if rows else ""
    return Path(path.removeprefix("file://")).read_text()


def run_sql_file(spark: SparkSession, path: str) -> DataFrame:
    """Run the one unparameterised Spark SQL statement held in a file and return its rows.

    The statement refers to tables or temporary views by name (see
    :func:`roamlens.sources.tables.register_views`); Spark plans and runs it, and the result stays
    distributed.
    """
    return spark.sql(read_sql_text(spark, path).strip().rstrip(";"))
