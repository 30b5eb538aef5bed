"""What hangs together: over a distributed table of links, and between two small blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlens.config import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (columns ``a`` and ``b``, bigint).

    Returns ``node`` and ``component``, the smallest node that can be reached. Every pass takes the
    smallest label among the neighbours and then the label of that label, so long chains shrink
    quickly. Labels are written to the shared folder after each pass; nodes never reach the driver.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = materialize(both.distinct(), "component-edges")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "component-labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        step = labels.join(near, "node").select("node", F.col("component").alias("was"), F.least("component", "near").alias("now"))
        further = labels.select(F.col("node").alias("now"), F.col("component").alias("then"))
        step = step.join(further, "now", "left").select("node", "was", F.least("now", "then").alias("component"))
        step = materialize(step, "component-labels")
        if step.filter("component < was").isEmpty():
            return step.select("node", "component")
        labels = step.select("node", "component")


def first_linked(linked: np.ndarray) -> np.ndarray:
    """For each row and then each column of a table of links, the first one (rows first) that it hangs together with."""
    n_left, n_right = linked.shape
    root = np.arange(n_left + n_right)
    seen_left, seen_right = np.zeros(n_left, bool), np.zeros(n_right, bool)
    for start in range(n_left):
        edge = np.array([start]) if not seen_left[start] else np.zeros(0, int)
        while len(edge):
            seen_left[edge] = True
            root[edge] = start
            right = np.flatnonzero(linked[edge].any(axis=0) & ~seen_right)
            seen_right[right] = True
            root[n_left + right] = start
            edge = np.flatnonzero(linked[:, right].any(axis=1) & ~seen_left)
    return root
