"""Clusters of vectors around centroids, with exact integer distances.

Vectors become integer points, so sums, means and distances are exact and do not depend on the order
in which Spark adds them up. In every round the centroids are arranged in a vantage-point tree: each
inner node has a centroid as its vantage point and parts the others by their distance to it. The tree
is broadcast, and every point searches it best first, skipping a node only if it lies strictly farther
away than the nearest centroid so far. Tasks return sums per cluster, never points.

Defined results: vectors of another length, or with a missing or non-finite component, take no part;
components are limited to +-2**20 after scaling, which keeps all distances exact; equal distances go to
the lower centroid number; a centroid without points stays; without points there are no centroids.
Every row counts, also one that repeats a ``vec_id``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlens.config import materialize

LARGEST = 1 << 20
#: Centroids in a leaf of the tree, and points that search it at once.
LEAF, SEARCH_ROWS = 4, 8192


def integer_points(vectors: DataFrame, length: int, scale: int) -> DataFrame:
    """``vec_id`` and ``point``, the components times ``scale`` rounded down, of all complete vectors."""
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    usable = vectors.filter((F.size(value) == length) & finite)
    limited = lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int")
    return usable.select("vec_id", F.transform(value, limited).alias("point"))


@dataclass
class VantagePointTree:
    """Nodes in arrays: an inner node has a vantage point, a radius and two children; a leaf has centroids."""

    centroids: np.ndarray
    vantage: list[int]
    radius: list[float]
    children: list[tuple[int, int]]
    leaves: list[np.ndarray]

    @classmethod
    def build(cls, centroids: np.ndarray) -> VantagePointTree:
        tree = cls(centroids.astype(float), [], [], [], [])
        tree._add(np.arange(len(centroids)))
        return tree

    def _add(self, members: np.ndarray) -> int:
        node = len(self.vantage)
        for part, empty in ((self.vantage, -1), (self.radius, 0.0), (self.children, (-1, -1)), (self.leaves, members)):
            part.append(empty)
        if len(members) > LEAF:
            apart = np.sqrt(((self.centroids[members[:, None]] - self.centroids[members]) ** 2).sum(axis=2))
            chosen = int(apart.var(axis=1).argmax())  # the centroid that tells the others apart best
            rest, far = np.delete(members, chosen), np.delete(apart[chosen], chosen)
            radius = float(np.median(far))
            if (far > radius).any():
                self.vantage[node], self.radius[node] = int(members[chosen]), radius
                self.leaves[node] = members[chosen : chosen + 1]
                self.children[node] = self._add(rest[far <= radius]), self._add(rest[far > radius])
        return node

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest centroid of every point, the lower one of equals, and the squared distance."""
        points = points.astype(float)
        rows = np.arange(len(points))
        best, found = np.full(len(points), np.inf), np.full(len(points), len(self.centroids))
        bound = np.full((len(points), len(self.vantage)), np.inf)  # least possible distance of each node still to visit
        bound[:, 0] = 0
        while len(rows):
            node = bound[rows].argmin(axis=1)
            least = bound[rows, node]
            alive = np.isfinite(least) & (least <= np.sqrt(best[rows]) * (1 + 1e-12) + 1e-6)  # as near as the best: a lower number may win
            rows, node, least = rows[alive], node[alive], least[alive]
            for at in np.unique(node):
                here = rows[node == at]
                members = self.leaves[at]
                distance = ((points[here, None] - self.centroids[members]) ** 2).sum(axis=2)
                for column, number in enumerate(members):
                    d = distance[:, column]
                    nearer = (d < best[here]) | ((d == best[here]) & (number < found[here]))
                    best[here[nearer]], found[here[nearer]] = d[nearer], number
                inner, outer = self.children[at]
                if inner >= 0:
                    to_vantage, lower = np.sqrt(distance[:, 0]), least[node == at]
                    bound[here, inner] = np.maximum(lower, to_vantage - self.radius[at])
                    bound[here, outer] = np.maximum(lower, self.radius[at] - to_vantage)
                bound[here, at] = np.inf
        return found, best.astype(np.int64)


def _points(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, SEARCH_ROWS):
            part = batch.slice(at, SEARCH_ROWS)
            yield part, part.column("point").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def assign(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and ``distance`` (squared) of every point."""
    tree = VantagePointTree.build(centroids)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, values in _points(batches):
            cluster, distance = tree.nearest(values)
            yield pa.RecordBatch.from_arrays([rows.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return points.mapInArrow(run, "vec_id long, cluster int, distance long")


def _means(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid moved to the rounded-down mean of the points nearest to it."""
    tree, length = VantagePointTree.build(centroids), centroids.shape[1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for _, values in _points(batches):
            cluster, _ = tree.nearest(values)
            np.add.at(sums, cluster, values)
            counts += np.bincount(cluster, minlength=len(counts))
        used = np.flatnonzero(counts)
        totals = {f"s{i}": sums[used, i] for i in range(length)}
        yield pa.RecordBatch.from_pydict({"cluster": used.astype(np.int32), "n": counts[used], **totals})

    columns = ["n", *(f"s{i}" for i in range(length))]
    partial = points.mapInArrow(run, "cluster int, " + ", ".join(f"{c} long" for c in columns))
    moved = centroids.copy()
    for row in partial.groupBy("cluster").agg(*[F.sum(c).alias(c) for c in columns]).collect():  # a row for each centroid
        moved[row.cluster] = [total // row.n for total in row[2:]]
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, scale: int = 64, length: int = 64, seed: int = 1) -> DataFrame:
    """Assign every complete vector (``vec_id``, ``embedding``) to one of ``k`` centroids.

    The first centroids are the ``k`` vectors with the smallest SHA-256 of ``seed:vec_id``. Each round
    moves them to the means of their points. Returns ``vec_id``, ``cluster``, the squared ``distance``, its
    sum over the cluster (``cluster_inertia``) and over all (``inertia``), and the final ``centroid``.
    """
    spark = vectors.sparkSession
    points = materialize(integer_points(vectors.select("vec_id", "embedding"), length, scale), "integer-points")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = points.orderBy(order, "vec_id", "point").limit(k).select("point").collect()
    centroids = np.array([row.point for row in first], np.int64).reshape(-1, length)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<int>")
    for _ in range(rounds):
        centroids = _means(points, centroids)
    assigned = materialize(assign(points, centroids), "assigned-vectors")
    sums = {row.cluster: row.total for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    final = [(i, sums.get(i, 0), sum(sums.values()), c.tolist()) for i, c in enumerate(centroids)]
    table = spark.createDataFrame(final, "cluster int, cluster_inertia long, inertia long, centroid array<int>")
    return assigned.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
