"""Benchmark decontamination by templates: finds benchmark passages, re-parameterised ones included.

Texts are read as words of letters and digits. In a template, numbers, names and units are typed
placeholders. Every run of ``window`` words of a benchmark item is stored under its literal words and
under its template. A document's runs first pass a bit filter of fixed size made from the benchmark;
those that pass are joined on the full hash. The values in the slots must then be consistent: equal
values of the benchmark stand for equal values of the document, and different ones for different ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlens.config import materialize
from roamlens.llm.text import FOLDED, Block, RollingHash, Words, blocks, mix, windows, words

#: Words that count as units of measure when a number stands before them.
UNITS = """
mm cm m km inch inches foot feet ft yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces
lb lbs pound pounds ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour
hours day days week weeks month months year years cent cents dollar dollars euro euros percent degrees
""".split()

_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

NUMBER, NAME, UNIT = (np.uint64(k) for k in (0x6E756D62, 0x6E616D65, 0x756E6974))
FILTER_BITS = 24


def _unit_hashes() -> np.ndarray:
    text = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    ends = np.cumsum([len(u) + 1 for u in UNITS]) - 1
    return np.sort(RollingHash(text, FOLDED)(ends - [len(u) for u in UNITS], ends))


@dataclass
class Template:
    """The parts of a block's template: a word, a number with its separators or a name of several words.

    ``hashes`` has placeholders for slots and ``values`` what stands there; ``word`` is each part's first word, with
    the number of all words at the end, and ``first`` counts parts before each document.
    """

    hashes: np.ndarray
    values: np.ndarray
    slot: np.ndarray
    word: np.ndarray
    first: np.ndarray


def templates(block: Block) -> tuple[Words, Template]:
    """The words of a block and its template."""
    found = words(block, between=_BETWEEN)
    if not len(found.starts):
        return found, Template(found.hashes, found.hashes, np.zeros(0, bool), np.zeros(1, np.int64), found.first)
    digits = np.concatenate([[0], np.cumsum(_DIGIT[block.data])])
    number = digits[found.ends] > digits[found.starts]
    second = np.minimum(found.starts + 1, len(block.data) - 1)
    name = _UPPER[block.data[found.starts]] & (found.ends - found.starts > 1) & ~_UPPER[block.data[second]] & ~number
    # Words that go on with the number or name before them.
    before = block.data[found.starts[1:] - 1]
    near = (found.starts[1:] - found.ends[:-1] == 1) & (found.doc[1:] == found.doc[:-1])
    inside = np.isin(before, (44, 46)) & _DIGIT[block.data[found.starts[1:]]] & _DIGIT[block.data[found.ends[:-1] - 1]]
    goes_on = near & (inside | ((before == 32) & name[1:] & name[:-1]))
    word = np.flatnonzero(np.concatenate([[True], ~goes_on]))
    stop = np.append(word[1:], len(found.starts))
    values = RollingHash(block.data, FOLDED)(found.starts[word], found.ends[stop - 1])
    number, name, doc = number[word], name[word], found.doc[word]
    unit = np.isin(values, _unit_hashes())
    unit[1:] &= number[:-1] & (doc[1:] == doc[:-1])
    unit[0] = False
    hashes = np.select([number, name, unit], [NUMBER, NAME, UNIT], values)
    return found, Template(hashes, values, number | name | unit, np.append(word, len(found.starts)), np.searchsorted(word, found.first))


_FOUND = "window long, size long, first_word long, n_words long, literal boolean, slots array<long>"


def _rows(docs: DataFrame, key: str, sizes: list[int], passes=None) -> DataFrame:
    """One row per run of words, or of parts of the template, of each text.

    ``passes`` is a broadcast bit filter on the hashes. Without one, texts are benchmark items: runs shorter than the
    longest size must be whole items. Templates without any literal word are left out: they fit all tables of numbers.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found, template = templates(block)
            slots = np.concatenate([[0], np.cumsum(template.slot)])
            out = []
            for size in sizes:
                for literal, hashes, start in ((True, found.hashes, found.first), (False, template.hashes, template.first)):
                    value, first = windows(hashes, start, size)
                    doc = np.repeat(np.arange(block.n), np.diff(first))
                    at = np.arange(len(value)) - first[doc] + start[doc]
                    counts = np.diff(start)[doc]
                    fits = counts == size if passes is None and size < max(sizes) else counts >= size
                    value = mix(value + np.uint64(2 * size + literal))
                    if not literal:
                        some = slots[np.minimum(at + size, len(slots) - 1)] - slots[at]
                        fits &= (some > 0) & (some < size)
                    if passes is not None:
                        low = (value & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
                        fits &= (passes.value[low >> 3] >> (low & 7)) & 1 == 1
                    value, at, doc = value[fits], at[fits], doc[fits]
                    word, end = (at, at + size) if literal else (template.word[at], template.word[at + size])
                    out.append((value, np.full(len(at), size), word - found.first[doc], end - word, np.full(len(at), literal), at, doc))
            *columns, at, doc = (np.concatenate(x) for x in zip(*out, strict=True))
            values = [[] if c else template.values[a : a + n][template.slot[a : a + n]].view(np.int64).tolist() for a, n, c in zip(at, columns[1], columns[4], strict=True)]
            columns[0] = columns[0].view(np.int64)
            ids = block.rows.column(key).cast(pa.int64()).take(pa.array(doc))
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns), pa.array(values, pa.list_(pa.int64()))], [key, "window", "size", "first_word", "n_words", "literal", "slots"])

    return docs.select(key, "text").mapInArrow(run, f"{key} long, {_FOUND}")


def _bit_filter(hashes: DataFrame) -> np.ndarray:
    """A bit for the low bits of every hash: always ``2**FILTER_BITS`` bits, made on the executors."""
    low = hashes.select(F.col("window").bitwiseAND((1 << FILTER_BITS) - 1).alias("low")).distinct()
    low = low.select(F.shiftright("low", 16).alias("part"), F.col("low").bitwiseAND(0xFFFF).alias("bit"))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << 16, np.uint8)
        bits[group["bit"]] = 1
        return pd.DataFrame({"part": group["part"].iloc[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    out = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in low.groupBy("part").applyInPandas(pack, "part long, bits binary").collect():
        out[row.part << 13 : (row.part + 1) << 13] = np.frombuffer(row.bits, np.uint8)
    return out


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, min_literals: float = 0.5) -> DataFrame:
    """Where ``docs`` (``doc_id``, ``text``) hold passages of ``benchmark`` (``item_id``, ``text``).

    Returns a row per document and item with a common run of ``window`` words: ``n_windows``, the number
    of such runs; ``first_word`` and ``end_word``, the stretch of the document's words that they
    cover; and ``literal``, whether one agrees word by word. Items of fewer words must occur whole. A run
    that several items share counts for each of them. Runs agree either in their literal
    words (A-Z like a-z) or in a template with consistent slots. In a template, at least a share of ``min_literals``
    must agree, be it literal words or equal values in slots; with fewer, but two or more, all runs of the item's
    template must be found. A number with its separators and a name of several words count as one word there. Missing texts, empty texts and empty tables have no passages. Rows that repeat a ``doc_id`` or an
    ``item_id`` count as one text with all their passages.
    """
    spark = docs.sparkSession
    items = _rows(benchmark, "item_id", list(range(1, window + 1)))
    items = materialize(items.groupBy("item_id", "window", "size", "literal", F.col("slots").alias("item_slots")).count(), "benchmark-runs")
    whole = items.filter("not literal").groupBy("item_id").agg(F.count_distinct("window").alias("item_windows"))
    runs = materialize(items.groupBy("window", "size", "item_slots").agg(F.collect_set("item_id").alias("items")), "benchmark-windows")
    sizes = sorted(row[0] for row in runs.select("size").distinct().collect())

    passes = spark.sparkContext.broadcast(_bit_filter(runs))
    pairs = _rows(docs, "doc_id", sizes or [window], passes).join(runs.drop("size"), "window")
    both = F.arrays_zip("slots", "item_slots")
    together = F.size(F.array_distinct(both))
    consistent = (F.size(F.array_distinct("slots")) == together) & (F.size(F.array_distinct("item_slots")) == together)
    agree = F.col("size") - F.size(F.filter(both, lambda x: x["slots"] != x["item_slots"]))
    pairs = pairs.filter(consistent & (agree >= 2) | F.col("literal")).withColumn("strong", F.col("literal") | (agree >= min_literals * F.col("size")))
    pairs = pairs.withColumn("item_id", F.explode("items"))

    def passage(of: Column) -> list[Column]:
        value = lambda column: F.when(of, column)
        return [F.count_distinct(value(F.col("first_word"))), F.min(value(F.col("first_word"))), F.max(value(F.col("first_word") + F.col("n_words")))]

    names = ["n_windows", "first_word", "end_word"]
    every = [x.alias(f"all_{name}") for x, name in zip(passage(F.lit(True)), names, strict=True)]
    strong = [x.alias(name) for x, name in zip(passage(F.col("strong")), names, strict=True)]
    found = pairs.groupBy("doc_id", "item_id").agg(*strong, *every, F.max("literal").alias("literal"), F.max("strong").alias("strong"), F.count_distinct(F.when(~F.col("literal"), F.col("window"))).alias("windows"))
    found = found.join(whole, "item_id", "left").filter("strong or windows = item_windows")
    return found.select("doc_id", "item_id", *(F.when(F.col("strong"), F.col(name)).otherwise(F.col(f"all_{name}")).alias(name) for name in names), "literal")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without those that hold a benchmark passage."""
    found = benchmark_passages(docs, benchmark, **options).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
