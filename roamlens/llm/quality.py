"""Text quality classifier: a factorisation machine over hashed words and structure statistics.

The score of a document is sigmoid(w0 + sum w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j). The pairwise sum
equals half of (sum_i v_i x_i)^2 - sum_i (v_i x_i)^2, summed over the factors, so that scoring takes
linear time in the features of a document.

Features are made on the executors from whole texts. The model, of fixed size, is fitted on a bounded
sample of labelled documents and sent to the tasks that score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlens.llm.text import Block, blocks, windows, words

WORD_SLOTS = 1 << 14

#: Kinds of bytes whose shares describe a text's structure.
_KINDS = np.zeros(256, np.uint8)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"?-", b"!", b"#*$%&|<>{}[]\\/=_~^@+", b"\n"), 1):
    _KINDS[list(_bytes)] = _kind
_N_KINDS = 8
#: Structure statistics are cut into this many steps, each a feature of its own.
_STEPS = 16
_STATS = _N_KINDS + 5
N_FEATURES = WORD_SLOTS + _STATS * _STEPS


def _statistics(block: Block) -> tuple[np.ndarray, object]:
    """Shares between 0 and 1 that describe the structure of each document, and its words."""
    size = np.maximum(np.diff(block.offsets), 1)
    kinds = _KINDS[block.data]
    found = words(block)
    n_words = np.diff(found.first)
    many = np.maximum(n_words, 1)
    stats = np.zeros((block.n, _STATS))
    for kind in range(_N_KINDS):
        seen = np.concatenate([[0], np.cumsum(kinds == kind)])
        stats[:, kind] = (seen[block.offsets[1:]] - seen[block.offsets[:-1]]) / size
    again = np.zeros(len(found.doc), bool)
    again[1:] = (found.hashes[1:] == found.hashes[:-1]) & (found.doc[1:] == found.doc[:-1])
    stats[:, _N_KINDS] = np.bincount(found.doc, again, block.n) / many
    triples, first = windows(found.hashes, found.first, 3)
    doc = np.repeat(np.arange(block.n), np.diff(first))
    order = np.lexsort((triples, doc))
    repeat = np.zeros(len(order), bool)
    repeat[1:] = (np.diff(triples[order].view(np.int64)) == 0) & (np.diff(doc[order]) == 0)
    stats[:, _N_KINDS + 1] = np.bincount(doc[order], repeat, block.n) / np.maximum(np.diff(first), 1)
    stats[:, _N_KINDS + 2] = np.bincount(found.doc, found.ends - found.starts, block.n) / many / 20
    stats[:, _N_KINDS + 3] = np.log2(1 + n_words) / 16
    stats[:, _N_KINDS + 4] = n_words == 0
    return np.clip(stats, 0, 1), found


def features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse features of a block: slots, values, and where each document's begin (one more than rows).

    The distinct words of a document form a vector of length 1. Each statistic lights the step that its
    square root falls in, so that small shares are told apart.
    """
    stats, found = _statistics(block)
    keys = np.unique(found.doc.astype(np.int64) * WORD_SLOTS + (found.hashes % np.uint64(WORD_SLOTS)).astype(np.int64))
    doc, slot = keys // WORD_SLOTS, keys % WORD_SLOTS
    value = 1 / np.sqrt(np.maximum(np.bincount(doc, minlength=block.n), 1))[doc]
    step = np.minimum((np.sqrt(stats) * _STEPS).astype(np.int64), _STEPS - 1) + np.arange(_STATS) * _STEPS + WORD_SLOTS
    doc = np.concatenate([doc, np.repeat(np.arange(block.n), _STATS)])
    order = np.argsort(doc, kind="stable")
    slot, value = np.concatenate([slot, step.ravel()]), np.concatenate([value, np.ones(step.size)])
    return slot[order].astype(np.int32), value[order].astype(np.float32), np.searchsorted(doc[order], np.arange(block.n + 1))


@dataclass
class FactorisationMachine:
    """Weights of one sparse logistic model with pairwise interactions of rank ``factors.shape[1]``."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def _terms(self, slot: np.ndarray, value: np.ndarray, first: np.ndarray):
        scaled = self.factors[slot] * value[:, None]
        total = np.add.reduceat(scaled, first[:-1])
        raw = self.bias + np.add.reduceat(self.weights[slot] * value, first[:-1])
        return raw + 0.5 * (total**2 - np.add.reduceat(scaled**2, first[:-1])).sum(axis=1), scaled, total

    def score(self, slot: np.ndarray, value: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each document; every document has at least one feature."""
        return 1 / (1 + np.exp(-np.clip(self._terms(slot, value, first)[0], -30, 30)))


def fit(docs: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rank: int = 8, steps: int = 600, rate: float = 0.05, batch: int = 64, seed: int = 7) -> FactorisationMachine:
    """Fit by AdaGrad ``steps`` on the logistic loss of shuffled mini-batches, whatever the number of documents."""
    rng = np.random.default_rng(seed)
    share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(N_FEATURES, np.float32), rng.normal(0, 0.05, (N_FEATURES, rank)).astype(np.float32))
    if len(labels) == 0 or labels.min() == labels.max():
        return FactorisationMachine(model.bias, model.weights, np.zeros_like(model.factors))
    grown_w, grown_v = np.full(N_FEATURES, 1e-3, np.float32), np.full((N_FEATURES, rank), 1e-3, np.float32)
    per_pass = -(-len(docs) // batch)
    for done in range(0, steps, per_pass):
        order = rng.permutation(len(docs))
        for at in range(min(per_pass, steps - done)):
            part = order[at * batch : (at + 1) * batch]
            slot, value = np.concatenate([docs[i][0] for i in part]), np.concatenate([docs[i][1] for i in part])
            sizes = np.array([len(docs[i][0]) for i in part])
            first = np.concatenate([[0], np.cumsum(sizes)])
            raw, scaled, total = model._terms(slot, value, first)
            error = np.repeat(((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[part]) / len(part)).astype(np.float32), sizes)
            used, where = np.unique(slot, return_inverse=True)
            slope_w = np.bincount(where, error * value, len(used)).astype(np.float32)
            each = (error * value)[:, None] * (np.repeat(total, sizes, axis=0) - scaled)
            slope_v = np.stack([np.bincount(where, each[:, f], len(used)) for f in range(rank)], axis=1).astype(np.float32)
            grown_w[used] += slope_w**2
            grown_v[used] += slope_v**2
            model.weights[used] -= rate * slope_w / np.sqrt(grown_w[used])
            model.factors[used] -= rate * slope_v / np.sqrt(grown_v[used])
            model.bias -= rate * float(error[first[:-1]].sum())
    return model


def fit_on(docs: DataFrame, labels: DataFrame, sample_rows: int = 6_000) -> FactorisationMachine:
    """Fit on at most ``sample_rows`` rows of ``labels`` (``doc_id``, ``label`` 0 or 1, others ignored).

    The rows with the smallest hashes of their ids are taken, so that the sample does not depend on
    the order of the table. Their features are made on the executors.
    """
    labels = labels.select("doc_id", F.col("label").cast("int").alias("label")).filter("label in (0, 1) and doc_id is not null")
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows)

    def make(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            slot, value, first = features(block)
            pack = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id").cast(pa.int64()), block.rows.column("label"), pack(slot), pack(value)], ["doc_id", "label", "slot", "value"])

    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "label")
    rows = chosen.mapInArrow(make, "doc_id long, label int, slot binary, value binary").toPandas().sort_values(["doc_id", "label"])
    made = [(np.frombuffer(s, np.int32), np.frombuffer(v, np.float32)) for s, v in zip(rows["slot"], rows["value"], strict=True)]
    return fit(made, rows["label"].to_numpy(np.float32))


def score(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``docs`` with the column ``score``, the probability that a text is good; missing texts count as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in docs.schema if f.name != "score"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            scores = sent.value.score(*features(block)).astype(np.float64)
            yield pa.RecordBatch.from_arrays([*(block.rows.column(f.name) for f in kept), pa.array(scores)], [*(f.name for f in kept), "score"])

    return docs.mapInArrow(run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", score double")


def held_out(doc_id: str = "doc_id", parts: int = 5, part: int = 0):
    """Whether a document belongs to the part that is never learnt from, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))
