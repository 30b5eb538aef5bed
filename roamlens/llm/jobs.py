"""One entry point per text operator: each takes (spark, source folder) and returns a DataFrame.

The folder holds ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``pages`` (page_id, url),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding, label) as parquet; other columns are ignored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlens.llm import centroids, contamination, copies, entropy, lines, packing, passages, privacy, quality, rules, similar, urls

#: Documents that score below this are of low quality.
GOOD_FROM = 0.3

#: Which pages may be used: verdict by host and start of the path.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def read(spark: SparkSession, source: str, table: str) -> DataFrame:
    """One parquet table of the source folder."""
    return spark.read.parquet(f"{source}/{table}.parquet")


def tokenizer_json(name: str = "word_bpe_49k.json") -> str:
    """The content of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every document with its class of near duplicates and its number of links to other texts."""
    return similar.near_duplicates(read(spark, source, "documents"))


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, literally or with other names and numbers."""
    return contamination.benchmark_passages(read(spark, source, "documents"), read(spark, source, "benchmark"))


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.pack(read(spark, source, "documents"), tokenizer_json())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Per document, its lines, those dropped as repeated in other documents, and a digest of the rest."""
    kept = lines.remove_repeated_lines(read(spark, source, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.FactorisationMachine:
    """The classifier fitted on the labelled documents outside the held-out fifth."""
    return quality.fit_on(docs, labels.filter(~quality.held_out()).select("doc_id", F.col("quality").alias("label")))


def text_quality(spark: SparkSession, source: str) -> DataFrame:
    """Every document's quality score, and whether it is good; a fifth of the labels is held out."""
    docs = read(spark, source, "documents").select("doc_id", "text")
    scored = quality.score(docs, quality_model(docs, read(spark, source, "labels")))
    good = (F.col("score") >= GOOD_FROM).cast("int")
    return scored.select("doc_id", quality.held_out().alias("held_out"), "score", good.alias("predicted"))


def judged_texts(spark: SparkSession, source: str) -> DataFrame:
    """Per document, the counts that the quality rules use and whether the rules keep it."""
    judged = rules.apply_rules(read(spark, source, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def judged_urls(spark: SparkSession, source: str) -> DataFrame:
    """Per page, the host and path of its URL, the rule that decides on it and the verdict."""
    table = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = urls.judge(read(spark, source, "pages").select("page_id", "url"), table)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Per document, the bytes that earlier documents hold in passages of 50 or more, and a digest of the rest."""
    kept = passages.remove_repeated_passages(read(spark, source, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_probability(spark: SparkSession, source: str) -> DataFrame:
    """Every document's log10 probability by word counts and by the maximum-entropy model; a seventh is held out."""
    docs = read(spark, source, "documents").select("doc_id", "text", quality.held_out(parts=7, part=2).alias("held_out"))
    return entropy.score_texts(docs).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Per document, how many e-mail addresses, IP addresses, card and phone numbers it holds, and where."""
    found = privacy.sanitise(read(spark, source, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in privacy.FORMS]
    digest = F.sha2(listed(F.filter("spans", lambda s: s["kind"] != privacy.TERM)).cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def equal_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every document with the newest one of equal text, the size of their group, and whether it stays."""
    return copies.find_copies(read(spark, source, "documents"))


def clustered_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Every vector's cluster and squared distance after three rounds over 16 centroids, with a digest of its centroid."""
    found = centroids.cluster_vectors(read(spark, source, "embeddings"), k=16, rounds=3)
    digest = F.sha2(F.array_join("centroid", ",").cast("binary"), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
