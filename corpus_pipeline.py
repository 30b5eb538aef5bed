"""From raw documents to packed training sequences, in stages that are each written as parquet.

Each stage takes (spark, docs, source folder) and returns a DataFrame, the next stage's ``docs``. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamlens.config import materialize
from roamlens.llm import contamination, jobs, lines, packing, quality, similar


def keep_good(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = jobs.quality_model(docs, jobs.read(spark, source, "labels"))
    return quality.score(docs, model).filter(f"score >= {jobs.GOOD_FROM}").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Remove long lines that many documents share, except from the last of them."""
    return lines.remove_repeated_lines(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return similar.keep_one_per_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return contamination.remove_contaminated(docs, jobs.read(spark, source, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Pack the tokens of the remaining documents into sequences."""
    return packing.pack(docs, jobs.tokenizer_json())


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the ``documents`` of the source folder."""
    docs = jobs.read(spark, source, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, source), name.replace(" ", "-"))
    return docs
