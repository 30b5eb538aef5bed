"""Nested segments: each further segment splits one of the coarser ones.

Many small clusters, found in passes over all rows, stand for the rows. Their number does not grow with the
data, so they can be merged one pair at a time, always the two whose union adds least to the squared distances
(Ward's rule). The last merges, read backwards, are the splits from two segments on.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from roamlens.operators import kmeans

#: Small clusters that stand for all rows, and the passes that improve them.
SMALL_CLUSTERS, PASSES = 300, 5


def ward_merges(means: np.ndarray, counts: np.ndarray) -> list[tuple[int, int, float]]:
    """The order in which clusters merge: the one that stays, the one that joins it, and the added squared distances."""
    means, counts = means.astype(float).copy(), counts.astype(float).copy()
    cost = ((means[:, None] - means) ** 2).sum(axis=2) * counts[:, None] * counts / (counts[:, None] + counts)
    np.fill_diagonal(cost, np.inf)
    merges = []
    for _ in range(len(means) - 1):
        a, b = sorted(np.unravel_index(int(cost.argmin()), cost.shape))
        merges.append((int(a), int(b), float(cost[a, b])))
        means[a] = (counts[a] * means[a] + counts[b] * means[b]) / (counts[a] + counts[b])
        counts[a] += counts[b]
        counts[b] = 0
        near = ((means - means[a]) ** 2).sum(axis=1) * counts * counts[a] / (counts + counts[a])
        near[(counts == 0) | (np.arange(len(counts)) == a)] = np.inf
        cost[a], cost[:, a], cost[b], cost[:, b] = near, near, np.inf, np.inf
    return merges


def paths(n: int, merges: list[tuple[int, int, float]], most: int) -> np.ndarray:
    """For each of ``n`` clusters, its segment when there are 2, 3, ... ``most`` of them, numbered in the order they split off."""
    segment = np.zeros(n, int)
    members = {i: [i] for i in range(n)}
    joined = []
    for a, b, _ in merges:
        joined.append(members[b])
        members[a] = members[a] + members[b]
    levels = []
    for number, part in enumerate(reversed(joined[len(joined) - (most - 1) :] if most > 1 else []), 1):
        segment[part] = number
        levels.append(segment.copy())
    return np.array(levels, int).reshape(-1, n).T


def segment_tree(df: DataFrame, columns: Sequence[str], most: int = 14, key: str = "user_id") -> DataFrame:
    """``key`` and ``path``: each row's segment when there are 2, 3, ... ``most`` segments.

    With fewer different rows the path ends at their number. Rows with equal values share their whole path.
    """
    centroids = different = df.select(*columns).distinct().limit(SMALL_CLUSTERS + 1).toPandas().to_numpy(dtype=float)
    if len(different) > SMALL_CLUSTERS:
        centroids = kmeans.small_clusters(df, columns, SMALL_CLUSTERS, PASSES)
    elif not len(different):
        return df.select(key).selectExpr(key, "cast(array() as array<int>) as path")
    means, counts = kmeans.members(df, columns, centroids)
    used = np.flatnonzero(counts)
    route = np.zeros((len(centroids), min(most, len(used)) - 1), int)
    route[used] = paths(len(used), ward_merges(means[used], counts[used]), min(most, len(used)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            near = kmeans.nearest(pdf[list(columns)].to_numpy(dtype=float), centroids)
            yield pd.DataFrame({key: pdf[key], "path": list(route[near])})

    return df.select(key, *columns).mapInPandas(run, f"{key} {df.schema[key].dataType.simpleString()}, path array<int>")
