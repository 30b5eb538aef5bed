"""Near-duplicate documents: an n-gram Jaccard join by MinHash banding.

1. One pass hashes the word n-grams of every whole text to a MinHash signature, cut into bands.
   The numbers of bands and rows follow from the wanted recall at the similarity threshold.
2. Documents with equal n-gram sets form one class; only its representative, the smallest id, goes on.
3. Representatives that share a band meet at the smallest of them, which gives linear numbers of
   rows however large a group is. Connected groups are the candidates.
4. Inside each group all pairs are verified on their full n-gram sets. Large groups are cut into
   blocks, and each pair of blocks is a task of its own; it reports numbers of links and the
   parts that hang together, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlens.config import materialize
from roamlens.llm.text import blocks, mix, windows, words
from roamlens.operators.graphs import connected_components, first_linked

#: Documents and n-grams of one verification block; larger groups get more blocks.
BLOCK_DOCS, BLOCK_GRAMS = 3000, 2_000_000


def plan_bands(threshold: float, recall: float, max_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows per band that find a pair at ``threshold`` with probability ``recall``.

    Of the plans that fit ``max_hashes``, the one with most rows gives the fewest false candidates.
    """
    plans = []
    for rows in range(1, max_hashes + 1):
        hit = threshold**rows
        bands = 1 if hit >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-hit))
        if bands * rows <= max_hashes:
            plans.append((rows, bands))
    if not plans:
        raise ValueError(f"no plan with {max_hashes} hashes reaches recall {recall} at similarity {threshold}")
    rows, bands = max(plans)
    return bands, rows


def _gram_sets(block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each document, in order, and where each document's begin."""
    found = words(block)
    grams, first = windows(found.hashes, found.first, size)
    doc = np.repeat(np.arange(block.n), np.diff(first))
    order = np.lexsort((grams, doc))
    grams, doc = grams[order], doc[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (doc[1:] != doc[:-1])
    grams, doc = grams[new], doc[new]
    return grams, np.searchsorted(doc, np.arange(block.n + 1))


def signatures(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """doc_id, two hashes of the whole n-gram set, its size, and one hash per band."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1)
        for block in blocks(batches):
            grams, first = _gram_sets(block, size)
            counts = np.diff(first)
            full = np.flatnonzero(counts)
            set_a, set_b = np.zeros(block.n, np.uint64), np.zeros(block.n, np.uint64)
            band = np.zeros((block.n, bands), np.uint64)
            if len(full):
                at = first[:-1][full]
                set_a[full] = np.add.reduceat(mix(grams), at)
                set_b[full] = np.add.reduceat(mix(grams ^ np.uint64(0x2545F4914F6CDD1D)), at)
                low = grams.astype(np.uint32)
                for k in range(bands):
                    value = np.full(len(full), k, np.uint64)
                    for r in range(k * rows, (k + 1) * rows):
                        least = np.minimum.reduceat(low * (seeds[0, r] | np.uint32(1)) + seeds[1, r], at)
                        value = mix(value * np.uint64(0xD1342543DE82EF95) + least)
                    band[full, k] = value
            yield pa.RecordBatch.from_arrays(
                [
                    block.rows.column("doc_id").cast(pa.int64()),
                    pa.array(set_a.view(np.int64)),
                    pa.array(set_b.view(np.int64)),
                    pa.array(counts.astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, band.size + 1, bands, dtype=np.int32)), pa.array(band.ravel().view(np.int64))),
                ],
                ["doc_id", "set_a", "set_b", "n_grams", "bands"],
            )

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, set_a long, set_b long, n_grams long, bands array<long>")


def _shared_counts(owner: np.ndarray, gram: np.ndarray, n_left: int, n: int) -> np.ndarray:
    """How many n-grams each left document (row) shares with each right one (column).

    Common n-grams are counted by matrix products, rare ones by listing their pairs.
    """
    n_right = n - n_left
    _, gram = np.unique(gram, return_inverse=True)
    kinds = int(gram.max(initial=-1)) + 1
    is_left = owner < n_left
    in_left, in_right = np.bincount(gram[is_left], minlength=kinds), np.bincount(gram[~is_left], minlength=kinds)
    work = in_left.astype(np.int64) * in_right
    shared = np.zeros((n_left, n_right), np.float32)
    dense = np.flatnonzero(work > max(64, n_left * n_right // 64))
    for at in range(0, len(dense), 512):
        slot = np.full(kinds, -1)
        slot[dense[at : at + 512]] = np.arange(len(dense[at : at + 512]))
        hit = slot[gram] >= 0
        table = np.zeros((n, len(dense[at : at + 512])), np.float32)
        table[owner[hit], slot[gram[hit]]] = 1
        shared += table[:n_left] @ table[n_left:].T
    work[dense] = 0
    order = np.argsort(gram[~is_left], kind="stable")
    right, starts = owner[~is_left][order] - n_left, np.concatenate([[0], np.cumsum(in_right)])
    rows = np.flatnonzero(is_left & (work[gram] > 0))
    if len(rows):
        reach = np.cumsum(in_right[gram[rows]])
        for part in np.split(rows, np.unique(np.searchsorted(reach, np.arange(4_000_000, reach[-1], 4_000_000)))):
            many = in_right[gram[part]]
            within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            pairs = np.repeat(owner[part], many) * n_right + right[np.repeat(starts[gram[part]], many) + within]
            if len(pairs) * 8 > shared.size:
                shared += np.bincount(pairs, minlength=shared.size).reshape(shared.shape)
            else:
                np.add.at(shared.reshape(-1), pairs, 1)
    return shared


def verify_cell(cell: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """All pairs between two blocks of one candidate group, or inside one block.

    Returns per document its number of links here and one linked document that it hangs together with.
    """
    if cell["doc_id"].duplicated().any():  # repeated rows are one document
        cell = cell.sort_values("grams").drop_duplicates("doc_id")
    within = bool((cell["left"] == cell["right"]).all())
    side = np.zeros(len(cell), int) if within else (cell["block"] != cell["left"]).to_numpy().astype(int)
    cell = cell.iloc[np.lexsort((cell["doc_id"].to_numpy(), side))]
    sets = [np.frombuffer(x, np.uint64) for x in cell["grams"]]
    sizes = np.array([len(x) for x in sets])
    ids, n_left = cell["doc_id"].to_numpy(), len(cell) if within else int((side == 0).sum())
    owner, gram = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    if within:
        owner, gram, sizes = np.concatenate([owner, owner + n_left]), np.concatenate([gram, gram]), np.concatenate([sizes, sizes])
    shared = _shared_counts(owner, gram, n_left, len(sizes))
    together = sizes[:n_left, None].astype(np.float32) + sizes[None, n_left:] - shared
    linked = shared >= np.float32(threshold) * together - np.float32(1e-2)
    if within:
        np.fill_diagonal(linked, False)
        links = linked.sum(axis=1)
        np.fill_diagonal(linked, True)
        roots = ids[first_linked(linked)[:n_left]]
    else:
        links = np.concatenate([linked.sum(axis=1), linked.sum(axis=0)])
        roots = ids[first_linked(linked)]
    return pd.DataFrame({"doc_id": ids, "links": links.astype(np.int64), "root": roots})


def _gram_rows(docs: DataFrame, size: int) -> DataFrame:
    """The columns of ``docs`` but its text, and the n-gram set as packed 64-bit hashes."""
    kept = [f for f in docs.schema if f.name != "text"]

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            grams, first = _gram_sets(block, size)
            packed = [grams[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*(block.rows.column(f.name) for f in kept), pa.array(packed, pa.binary())], [*(f.name for f in kept), "grams"])

    return docs.mapInArrow(pack, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept) + ", grams binary")


def near_duplicates(docs: DataFrame, size: int = 5, threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """Link documents whose sets of ``size``-word n-grams have a Jaccard similarity of ``threshold`` or more.

    ``docs`` needs ``doc_id`` (bigint, unique) and ``text``; other columns are ignored. Returns one row
    per document:

    * ``copy_of``: the smallest id with the same n-gram set;
    * ``class_id``: the smallest id of all documents reached over links, its own for an unlinked one;
    * ``n_links``: other n-gram sets that this document is linked to (copies count once).

    Words ignore the case of A-Z. A text of fewer words than ``size`` has one n-gram, all its words;
    missing texts and texts without a word have none and are never linked. Rows that repeat a ``doc_id``
    each get a row and count as one document in the links of others. ``recall`` is the
    probability that a pair exactly at the threshold becomes a candidate; closer pairs have a higher one.
    """
    bands, rows = plan_bands(threshold, recall)
    signed = materialize(signatures(docs, size, bands, rows), "signatures")
    classes = signed.filter("n_grams > 0").groupBy("set_a", "set_b").agg(F.min_by(F.struct("doc_id", "n_grams", "bands"), "doc_id").alias("r"))
    heads = materialize(classes.select("set_a", "set_b", "r.*"), "similar-heads")

    banded = heads.select("doc_id", F.posexplode("bands").alias("band", "value")).select("doc_id", F.xxhash64("band", "value").alias("bucket"))
    hubs = banded.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).filter("hub < last").select("bucket", "hub")
    stars = banded.join(hubs, "bucket").filter("doc_id > hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    groups = connected_components(stars.distinct())

    members = groups.join(heads.select(F.col("doc_id").alias("node"), "n_grams"), "node")
    extent = members.groupBy("component").agg(F.count("*").alias("docs"), F.sum("n_grams").alias("grams"))
    n_blocks = F.greatest(F.ceil(F.col("docs") / BLOCK_DOCS), F.ceil(F.col("grams") / BLOCK_GRAMS)).cast("int")
    members = members.join(extent.select("component", n_blocks.alias("n_blocks")), "component")
    members = members.select(F.col("node").alias("doc_id"), "component", "n_blocks", F.pmod(F.xxhash64("node"), "n_blocks").cast("int").alias("block"))

    texts = docs.select("doc_id", "text").join(materialize(members, "similar-candidates"), "doc_id")
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    cells = _gram_rows(texts, size).select("doc_id", "grams", "component", "block", other.alias("other"))
    cells = cells.withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")}).drop("other")
    checked = cells.groupBy("component", "left", "right").applyInPandas(lambda cell: verify_cell(cell, threshold), "doc_id long, links long, root long")
    checked = materialize(checked, "similar-links")
    linked = checked.filter("links > 0")
    found = linked.groupBy("doc_id").agg(F.sum("links").alias("n_links"))
    joined = connected_components(linked.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    found = found.join(joined.withColumnRenamed("node", "doc_id"), "doc_id")

    heads = heads.select("set_a", "set_b", F.col("doc_id").alias("copy_of")).join(found.withColumnRenamed("doc_id", "copy_of"), "copy_of", "left")
    out = signed.select("doc_id", "set_a", "set_b", "n_grams").join(heads, ["set_a", "set_b"], "left")
    return out.select(
        "doc_id",
        F.coalesce("copy_of", "doc_id").alias("copy_of"),
        F.coalesce("component", "copy_of", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "n_grams",
    )


def keep_one_per_class(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the near duplicates of a document with a smaller id."""
    found = near_duplicates(docs, **options).filter("class_id < doc_id")
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
