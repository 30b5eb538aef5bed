"""Exact duplicates found by sorting whole texts.

Texts are equal when they agree after lower-casing A-Z. All texts are range-partitioned at sampled
splitters and sorted, so that equal texts lie next to each other; an aggregate over the sorted rows
compares neighbours in full and gathers the ids of equal ones. Texts move once. They are ordered by their
first characters, then by a hash and then in full, which keeps the splitters that Spark samples small.

A text with very many copies would fill one range. Such texts are known by a count of short hashes
beforehand, and their copies are sorted as several runs, whose results are merged afterwards.

Defined results: a missing text is empty; every row counts, also one that repeats a ``doc_id``; of rows
that repeat both id and text one is kept. A missing ``doc_id`` ranks below all others.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlens.config import materialize

#: A text is spread over runs if more than one in ``MOST_SPREAD`` rows, and more than ``RUN_ROWS``, hold it.
#: At most ``MOST_SPREAD`` texts can do so, however large the table is.
MOST_SPREAD, RUN_ROWS = 50_000, 1_000
#: Characters of a text in a splitter.
SPLITTER_CHARS = 16


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; a missing text is empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.length(text)  # only ASCII, where the faster lower() does the same
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _spread_texts(docs: DataFrame, run_rows: int) -> DataFrame:
    """``digest`` and ``runs`` of the texts with too many copies for one run."""
    digests = docs.groupBy(F.xxhash64(F.lower(F.coalesce("text", F.lit("")))).alias("digest")).agg(F.count(F.lit(1)).alias("copies"))
    limit = F.greatest(F.lit(run_rows), F.lit(docs.count() // MOST_SPREAD))
    return digests.filter(F.col("copies") > limit).select("digest", F.ceil(F.col("copies") / limit).alias("runs"))


def find_copies(docs: DataFrame, run_rows: int = RUN_ROWS) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with its group of equal texts.

    Returns ``doc_id``, ``keep_id`` (the largest id of the group), ``group_size``, ``kept`` and
    ``text_sha256``, the digest of the lower-cased text.
    """
    docs = docs.select("doc_id", "text")
    runs = F.broadcast(_spread_texts(docs, run_rows))  # at most MOST_SPREAD rows
    digest = F.xxhash64(F.lower(F.coalesce("text", F.lit(""))))
    rows = docs.withColumn("digest", digest).join(runs, "digest", "left").select(
        "doc_id", "digest", lower_ascii(F.col("text")).alias("content"), F.coalesce(F.pmod(F.xxhash64("doc_id"), "runs"), F.lit(-1)).alias("run")
    )
    rows = rows.withColumn("start", F.substring("content", 1, SPLITTER_CHARS))
    ranges = ["start", "digest", "run"]
    sorted_rows = rows.repartitionByRange(*ranges).sortWithinPartitions(*ranges, "content")
    equal = sorted_rows.groupBy(*ranges, "content").agg(F.sort_array(F.collect_list(F.struct("doc_id")), asc=False).alias("ids"))
    groups = materialize(equal.select(F.sha2(F.col("content").cast("binary"), 256).alias("text_sha256"), "run", "ids"), "equal-texts")

    size, newest = F.size("ids").cast("long"), F.col("ids")[0]["doc_id"]
    whole = groups.filter("run >= 0").groupBy("text_sha256").agg(F.max(newest).alias("all_newest"), F.sum(size).alias("all_size"))
    merged = groups.join(F.broadcast(whole), "text_sha256", "left")  # again at most MOST_SPREAD rows
    listed = merged.select(
        "text_sha256", F.coalesce("all_newest", newest).alias("keep_id"), F.coalesce("all_size", size).alias("group_size"), F.posexplode("ids").alias("place", "id")
    )
    kept = (F.col("place") == 0) & F.col("id.doc_id").eqNullSafe(F.col("keep_id"))
    return listed.select("id.doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, run_rows: int = RUN_ROWS) -> DataFrame:
    """The rows of ``docs`` without copies of other rows, with all columns as they were."""
    kept = find_copies(docs, run_rows).filter("kept").select(F.col("doc_id").alias("id"), F.col("text_sha256").alias("digest"))
    rows = docs.select("doc_id", F.sha2(lower_ascii(F.col("text")).cast("binary"), 256).alias("text_sha256"), F.struct("*").alias("row"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_sha256") == F.col("digest"))
    once = rows.join(kept, same, "left_semi").groupBy("doc_id", "text_sha256").agg(F.first("row").alias("row"))
    return once.select("row.*")
