"""Line de-duplication over levelled, sorted runs of line keys.

A line's key is the line without white space at its ends and with A-Z in lower case. ``LineRuns``
keeps, in a folder, what is known of every long key: in how many documents it was found and the
largest of their ids. Each batch of documents is anti-joined with the runs, so that lines known to be
frequent are left out, and adds its other lines as one run, sorted by key. When a level holds
``fanout`` runs they are merged into one run of the next level, so that n batches leave about
log(n) levels and every row is rewritten about log(n) times. Frequent lines are then removed from
any documents by joining them with the runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlens.config import fresh_output_dir, materialize

SPACE = " \t\n\x0b\x0c\r"


def line_key(line: str, min_chars: int) -> bytes | None:
    """Digest of a line's key, or None for a key of fewer than ``min_chars`` characters."""
    line = line.strip(SPACE)
    return hashlib.blake2b(line.encode().lower(), digest_size=16).digest() if len(line) >= min_chars else None


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """doc_id and key of the long lines, each key once a document."""

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                own = {line_key(line, min_chars) for line in (text.as_py() or "").split("\n")} - {None}
                ids += [doc_id] * len(own)
                found += own
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], ["doc_id", "key"])

    return docs.select("doc_id", "text").mapInArrow(keys, "doc_id long, key binary")


class LineRuns:
    """What is known of all lines seen so far, as sorted runs in levels.

    Runs are written to a new folder below the session's shared folder. ``add`` takes documents
    whose ids were not added before. Beyond ``enough`` documents a line need not be counted further
    (by default all are counted).
    """

    def __init__(self, spark: SparkSession, min_chars: int = 40, fanout: int = 4, enough: int | None = None):
        self.spark, self.min_chars, self.fanout, self.enough = spark, min_chars, fanout, enough
        self.folder = fresh_output_dir(spark, "line-runs")
        self.levels: list[list[str]] = []
        self.written = 0

    def _merged(self, runs: list[str]) -> DataFrame:
        return self.spark.read.parquet(*runs).groupBy("key").agg(F.sum("docs").alias("docs"), F.max("last_doc").alias("last_doc"))

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}/run-{self.written}"
        self.written += 1
        run.sortWithinPartitions("key").write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)

    def add(self, docs: DataFrame) -> None:
        """Add a run with the lines of a batch of documents; merge the levels that became full.

        A line that the runs know from enough documents, one of them with a larger id than all in the batch
        that hold the line, would change nothing and is left out.
        """
        run = line_keys(docs, self.min_chars).groupBy("key").agg(F.count("*").alias("docs"), F.max("doc_id").alias("last_doc"))
        if self.enough and self.levels:
            known = self.frequent(self.enough).withColumnRenamed("last_doc", "known_doc")
            run = run.join(known, (run["key"] == known["key"]) & (run["last_doc"] < known["known_doc"]), "left_anti")
        self._write(run, 0)

    def frequent(self, min_docs: int) -> DataFrame:
        """Keys found in at least ``min_docs`` documents (no more than ``enough``), with the largest id that holds them."""
        runs = [path for level in self.levels for path in level]
        if not runs:
            return self.spark.createDataFrame([], "key binary, last_doc long")
        return self._merged(runs).filter(F.col("docs") >= min_docs).select("key", "last_doc")


def _without_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``docs`` with the lines whose keys are in the column ``drop`` removed from ``text``, and counts."""

    def rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, drop in zip(batch.column("text"), batch.column("drop").to_pylist(), strict=True):
                text = text.as_py()
                lines = (text or "").split("\n")
                kept = lines
                if drop:
                    drop = set(drop)
                    kept = [line for line in lines if line_key(line, min_chars) not in drop]
                texts.append("\n".join(kept) if drop else text)
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
            new = {"text": pa.array(texts, pa.string()), "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())}
            rest = [name for name in batch.schema.names if name not in ("drop", *new)]
            yield pa.RecordBatch.from_pydict({name: batch.column(name) for name in rest} | new)

    rest = [f for f in docs.schema if f.name not in ("drop", "text", "n_lines", "n_dropped")]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest)
    return docs.mapInArrow(rewrite, f"{kinds}, text string, n_lines long, n_dropped long")


def _from_last(docs: DataFrame, batches: int) -> list[DataFrame]:
    """``docs`` in about equal ranges of ``doc_id``, the largest ids first."""
    cuts = docs.approxQuantile("doc_id", [k / batches for k in range(1, batches)], 0.01)
    cuts = sorted({int(cut) for cut in cuts}, reverse=True)
    if not cuts:
        return [docs]
    between = [docs.filter((F.col("doc_id") > low) & (F.col("doc_id") <= high)) for high, low in zip(cuts[:-1], cuts[1:], strict=True)]
    return [docs.filter(F.col("doc_id") > cuts[0]), *between, docs.filter(F.col("doc_id") <= cuts[-1])]


def remove_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """Remove long lines that many documents share, except from the largest ``doc_id`` that holds them.

    ``docs`` needs ``doc_id`` (bigint, unique, not null) and ``text``. Texts are split at ``\\n`` only; a
    missing or empty text is one empty line. Keys of at least ``min_chars`` characters found in at least
    ``min_docs`` documents lose all their lines elsewhere; the other lines stay as they are, joined by ``\\n``.
    Rows that repeat a ``doc_id`` count as documents of their own. The documents are added to the runs in
    ``batches`` ranges of their ids, the largest first, so that a line once known as frequent is never written again.

    Returns ``docs`` with the new ``text`` (unchanged, also when missing, if nothing was removed) and
    ``n_lines`` (before) and ``n_dropped``, which replace columns of those names.
    """
    runs = LineRuns(docs.sparkSession, min_chars, enough=min_docs)
    for batch in _from_last(docs, batches):
        runs.add(batch)
    frequent = materialize(runs.frequent(min_docs), "frequent-lines")
    hits = line_keys(docs, min_chars).join(frequent, "key").filter("doc_id < last_doc")
    drops = hits.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list("key").alias("drop"))
    marked = docs.join(drops.hint("shuffle_hash"), docs["doc_id"] == drops["_doc"], "left").drop("_doc")
    return _without_lines(marked, min_chars)
