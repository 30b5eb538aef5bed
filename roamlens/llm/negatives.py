"""Hard negatives: vectors of another label that are almost as similar to an anchor as its positives.

Similarity is the inner product of integer vectors. Both searches, for an anchor's positives and for the
negatives below each of them, are threshold joins between a block of anchors and a block of vectors. A block
is indexed by its leading dimensions only: trailing ones are left out where their norms are too small to
lift a pair over the threshold by themselves. Partial scores of the indexed dimensions are accumulated,
pairs whose remaining norms can't close the gap are dropped, and the rest is scored in full. Thresholds
start high and are lowered for the anchors whose windows aren't full yet, down to no threshold at all.

Anchors and vectors meet block by block, so neither a common label nor a common vector fills one task,
and a block returns only the best few rows of each anchor.

Defined results: rows with a missing id, label or vector, or with a missing or non-finite component, take no
part. Shorter vectors count as filled with zeros. Components are limited to +-2**20 after scaling. Rows that
repeat a ``vec_id`` count once, as the one with the least label and then the least vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamlens.config import materialize

LARGEST = 1 << 20
#: Anchors and vectors that meet in one task, and pairs that are scored at once.
ANCHORS, VECTORS, PAIRS = 16_384, 131_072, 1 << 22
#: Sampled scores whose ranks give the falling thresholds.
SAMPLE, RANKS = 256, (1, 4, 16, 64)


def integer_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``point``, the components times ``scale`` rounded down, once for each id."""
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    limited = lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int")
    row = F.struct(F.col("label").cast("long").alias("label"), F.transform(value, limited).alias("point"))
    return usable.select("vec_id", row.alias("row")).groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def _matrix(points: pa.ChunkedArray, width: int) -> np.ndarray:
    points = points.combine_chunks()
    lengths = points.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(points), width))
    out[np.arange(width) < lengths[:, None]] = points.flatten().to_numpy(zero_copy_only=False)
    return out


class Index:
    """Vectors by dimension, those with the largest values first, and the norms that remain after each."""

    def __init__(self, x: np.ndarray):
        self.order = np.argsort(-(x * x).sum(axis=0), kind="stable")
        self.x = x[:, self.order]
        self.left = self.remaining(self.x)

    @staticmethod
    def remaining(x: np.ndarray) -> np.ndarray:
        """Norm of the dimensions from each one on; the last column is 0."""
        return np.sqrt(np.pad(np.cumsum((x * x)[:, ::-1], axis=1)[:, ::-1], ((0, 0), (0, 1))))

    def above(self, q: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs of a row of ``q`` and a vector that score at least ``least`` of the row, with their scores."""
        q = q[:, self.order]
        left = self.remaining(q)
        open_norms = np.median(left, axis=0) * np.median(self.left, axis=0)
        cut = int(np.argmax(open_norms <= max(np.median(least) / 4, 0)))  # dimensions from here on are not indexed
        exact = np.float32 if left[:, 0].max() * self.left[:, 0].max() < 1 << 23 else np.float64  # both add integers exactly
        head = self.x[:, :cut].astype(exact).T
        found = []
        step = max(1, PAIRS // len(self.x))
        for at in range(0, len(q), step):
            rows = slice(at, at + step)
            score = q[rows, :cut].astype(exact) @ head
            i, j = np.nonzero(score + np.outer(left[rows, cut], self.left[:, cut]) + 1 >= least[rows, None])
            full = score[i, j].astype(np.int64)
            for d in range(cut, q.shape[1]):
                full += (q[at + i, d] * self.x[j, d]).astype(np.int64)
            keep = full >= least[at + i]
            found.append((at + i[keep], j[keep], full[keep]))
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _lowering(index: Index, q: np.ndarray, top: np.ndarray, floor: np.ndarray) -> Iterator[np.ndarray]:
    """Falling thresholds for each row of ``q``: scores at set ranks of a sample, at most ``top``; the last is ``floor``."""
    picked = index.x[:: -(-len(index.x) // SAMPLE)]
    sample = q[:, index.order] @ picked.T
    sample = -np.sort(-np.where(sample <= top[:, None], sample, -np.inf), axis=1)
    for rank in RANKS:
        if rank <= sample.shape[1]:
            yield np.maximum(sample[:, rank - 1], floor)
    yield floor


def _best(row: np.ndarray, score: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Order by row, then by falling score, then by id."""
    return np.lexsort((ids, -score, row))


def positives_in(anchors: dict, vectors: dict, n: int) -> dict:
    """The best ``n`` vectors of the same label for every anchor of a block, without the anchor itself."""
    out = []
    for label in np.intersect1d(anchors["label"], vectors["label"]):
        asked, members = np.flatnonzero(anchors["label"] == label), np.flatnonzero(vectors["label"] == label)
        index, ids = Index(vectors["x"][members]), vectors["vec_id"][members]
        q, own = anchors["x"][asked], anchors["vec_id"][asked]
        waiting, none = np.arange(len(q)), np.full(len(q), -np.inf)
        for least in _lowering(index, q, -none, none):
            i, j, score = index.above(q[waiting], least[waiting])
            i = waiting[i]
            other = ids[j] != own[i]
            i, j, score = i[other], j[other], score[other]
            full = (np.bincount(i, minlength=len(q)) >= n) | np.isneginf(least)
            order = _best(i, score, ids[j])
            i, j, score = i[order], j[order], score[order]
            take = full[i] & (np.arange(len(i)) - np.searchsorted(i, i) < n)
            out.append((own[i[take]], ids[j[take]], score[take]))
            waiting = waiting[~full[waiting]]
            if not len(waiting):
                break
    return _columns(out, ["anchor_id", "other_id", "score"])


def negatives_in(anchors: dict, vectors: dict, n: int) -> dict:
    """The best ``n`` vectors of other labels in each window of scores (``low`` to ``high``) of every anchor of a block."""
    index, ids, labels = Index(vectors["x"]), vectors["vec_id"], vectors["label"]
    q, own, low, high = anchors["x"], anchors["vec_id"], anchors["low"], anchors["high"]
    usable = low <= high  # windows that can hold a score
    floor = np.where(usable, low, np.inf).min(axis=1)
    waiting, out = np.flatnonzero(usable.any(axis=1)), []
    top = np.where(usable, high, np.inf).min(axis=1)
    for least in _lowering(index, q, top, floor):
        if not len(waiting):
            break
        i, j, score = index.above(q[waiting], least[waiting])
        i = waiting[i]
        other = (labels[j] != anchors["label"][i]) & (score <= np.where(usable, high, -np.inf).max(axis=1)[i])
        i, j, score = i[other], j[other], score[other]
        order = _best(i, score, ids[j])
        i, j, score = i[order], j[order], score[order]
        most = int(max(score.max(initial=0), high.max(initial=0))) + 1
        span = most - int(min(score.min(initial=0), low.min(initial=0))) + 2
        row, window = np.nonzero(usable[waiting])
        row = waiting[row]
        first = np.searchsorted(i * span + (most - score), row * span + (most - high[row, window]))
        at = first[:, None] + np.arange(n)
        inside = at < len(i)
        at = np.minimum(at, max(len(i) - 1, 0))
        if len(i):
            inside &= (i[at] == row[:, None]) & (score[at] >= low[row, window][:, None])
        full = inside.all(axis=1) | (least[row] <= low[row, window])
        done = np.ones(len(q), bool)
        np.logical_and.at(done, row, full)
        w, place = np.nonzero(inside & done[row][:, None])
        picked = at[w, place]
        out.append((own[row[w]], ids[j[picked]], score[picked], window[w]))
        waiting = waiting[~done[waiting]]
    return _columns(out, ["anchor_id", "other_id", "score", "window"])


def _columns(parts: list[tuple], names: list[str]) -> dict:
    return {name: np.concatenate([np.zeros(0, np.int64), *(p[k] for p in parts)]).astype(np.int64) for k, name in enumerate(names)}


def _meet(anchors: DataFrame, vectors: DataFrame, n_anchors: int, n_vectors: int, search: Callable, schema: str) -> DataFrame:
    """``search`` for every block of anchors in every block of vectors."""
    rows, columns = 1 + n_anchors // ANCHORS, 1 + n_vectors // VECTORS
    number = lambda i, n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))) if i is None else F.pmod(F.xxhash64(i), F.lit(n)).cast("int")
    ask = anchors.withColumn("asks", F.lit(True)).withColumn("r", number("vec_id", rows)).withColumn("c", number(None, columns))
    answer = vectors.withColumn("asks", F.lit(False)).withColumn("c", number("vec_id", columns)).withColumn("r", number(None, rows))

    def run(block: pa.Table) -> pa.Table:
        width = int(max((v for v in block.column("point").combine_chunks().value_lengths().to_pylist()), default=0))
        sides = []
        for mask in (block.column("asks"), pa.compute.invert(block.column("asks"))):
            side = block.filter(mask)
            columns = {c: side.column(c).to_numpy() for c in ("vec_id", "label")} | {"x": _matrix(side.column("point"), max(width, 1))}
            if "low" in block.column_names:
                columns |= {c: _windows(side.column(c)) for c in ("low", "high")}
            sides.append(columns)
        if not len(sides[0]["vec_id"]) or not len(sides[1]["vec_id"]):
            return pa.table(_columns([], schema.replace(" long", "").split(", ")))
        return pa.table(search(*sides))

    return ask.unionByName(answer, allowMissingColumns=True).groupBy("r", "c").applyInArrow(run, schema)


def _windows(bounds: pa.ChunkedArray) -> np.ndarray:
    """One row of bounds for each anchor; rows with fewer windows end in bounds that hold no score."""
    lists = bounds.to_pylist()
    width = max((len(b) for b in lists if b), default=0)
    return np.array([(b or []) + [0] * (width - len(b or [])) for b in lists], np.int64).reshape(len(lists), width)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256
) -> DataFrame:
    """For every anchor and each of its best ``positives``, the best ``negatives`` of other labels.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on ``vec_id``. A
    negative's score is between ``low`` and ``high`` per cent of the positive's. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    points = materialize(integer_vectors(vectors.select("vec_id", "label", "embedding"), scale), "labelled-points")
    asked = points.filter(is_anchor)
    sizes = asked.count(), points.count()
    near = _meet(asked, points, *sizes, lambda a, v: positives_in(a, v, positives), "anchor_id long, other_id long, score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id")
    near = materialize(near.withColumn("window", F.row_number().over(best) - 1).filter(F.col("window") < positives), "positives")

    listed = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("window", "score"))).alias("found"))  # at most ``positives`` each
    bounds = listed.select(
        F.col("anchor_id").alias("vec_id"),
        F.transform("found", lambda p: F.ceil(p["score"] * low / 100)).alias("low"),
        F.transform("found", lambda p: F.floor(p["score"] * high / 100)).alias("high"),
    )
    schema = "anchor_id long, other_id long, score long, window long"
    far = _meet(asked.join(bounds, "vec_id"), points, *sizes, lambda a, v: negatives_in(a, v, negatives), schema)
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "other_id")
    far = far.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= negatives)
    named = far.withColumnsRenamed({"other_id": "negative_id", "score": "negative_score"})
    pairs = near.withColumnsRenamed({"other_id": "positive_id", "score": "positive_score"})
    return pairs.join(named, ["anchor_id", "window"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
