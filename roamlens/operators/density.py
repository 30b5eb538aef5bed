"""Density clusters: dense groups of similar rows, and the rows that belong to none.

1. Equal rows become one point with a weight.
2. Points are dealt into cells of a grid over the few directions in which the data spread most. Distances
   never grow when points are projected, so neighbours lie in the same cell or in adjoining ones. Cells are
   cut into blocks of bounded size.
3. Most core points are known, and linked, from the neighbours in their own block. Only the other points are
   compared with the adjoining cells to count their neighbours.
4. A few core points of each block look for links to other blocks, which joins most blocks to one large part.
   Any link still missing has an end outside that part. So only the points outside it are compared with all
   core points around them, for links or for their nearest core point.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlens.config import materialize
from roamlens.operators.graphs import connected_components, first_linked

#: Points of one block, points that it is compared with at a time, and the directions of the grid.
BLOCK_POINTS, ASKING_POINTS, DIRECTIONS = 8000, 20_000, 3
#: One of so many core points looks for links to other blocks first.
SCOUTS = 64
#: Distances that a task holds at a time.
HELD = 1 << 20


def _directions(points: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Orthogonal directions of the largest spread, one per row."""
    n = min(DIRECTIONS, len(columns))
    if len(points.take(2)) < 2:
        return np.eye(len(columns))[:n]
    vectors = VectorAssembler(inputCols=list(columns), outputCol="vector").transform(points.select(*columns))
    return PCA(k=n, inputCol="vector", outputCol="along").fit(vectors).pc.toArray().T


def _apart(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distance between the rows of two tables, one by one."""
    return sum((a - b) ** 2 for a, b in zip(left.T, right.T, strict=True))


def _near(left: pd.DataFrame, right: pd.DataFrame, radius: float) -> np.ndarray:
    """Which points of two blocks are neighbours.

    Distances come from a product of matrices; those too close to the radius for its rounding are computed directly.
    """
    near = np.zeros((len(left), len(right)), bool)
    if not near.size:
        return near
    x, y = np.stack(left["place"]), np.stack(right["place"])
    a, b = x - y.mean(axis=0), y - y.mean(axis=0)
    a_length, b_length = (a * a).sum(axis=1), (b * b).sum(axis=1)
    step = max(1, HELD // len(b))
    for i in range(0, len(a), step):
        beyond = a[i : i + step] @ (-2 * b.T)
        beyond += a_length[i : i + step, None] - radius**2
        beyond += b_length
        near[i : i + step] = beyond <= 0
        rounding = 1e-13 * (a_length[i : i + step].max() + b_length.max() + radius**2)
        row, column = np.nonzero(np.abs(beyond, out=beyond) <= rounding)
        near[i + row, column] = _apart(x[i + row], y[column]) <= radius**2
    return near


def _rows_near(near: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """How many rows the neighbours of each point stand for."""
    several = np.flatnonzero(weight > 1)
    return np.count_nonzero(near, axis=1) + near[:, several] @ (weight[several] - 1)


def _within(block: pd.DataFrame, radius: float, min_rows: int) -> pd.DataFrame:
    """The points of a block with ``core``, if its own points suffice for that, and ``part``, the least core point linked to each."""
    block = block.sort_values("point")
    near = _near(block, block, radius)
    core = _rows_near(near, block["weight"].to_numpy()) >= min_rows
    part = block["point"].to_numpy().copy()
    part[core] = part[core][first_linked(near[np.ix_(core, core)])[: core.sum()]]
    return block.assign(core=core, part=part)


def _meet(asking: DataFrame, points: DataFrame, cells: DataFrame, n: int):
    """A group for each block of ``points`` and bounded share of the ``asking`` points in its own and the adjoining cells."""
    shares = max(1, -(-asking.count() // ASKING_POINTS))
    step = F.explode(F.array(*(F.array(*map(F.lit, step)) for step in itertools.product((-1, 0, 1), repeat=n))))
    asking = asking.withColumn("step", step).withColumn("cell", F.zip_with("cell", "step", lambda a, b: a + b)).drop("step", "block")
    asking = asking.join(cells, "cell").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    asking = asking.withColumn("share", F.pmod(F.xxhash64("point"), F.lit(shares)).cast("int")).withColumn("asks", F.lit(True))
    points = points.withColumn("share", F.explode(F.array(*map(F.lit, range(shares))))).withColumn("asks", F.lit(False))
    return asking.unionByName(points).groupBy("cell", "block", "share")


def _count(group: pd.DataFrame, radius: float) -> pd.DataFrame:
    """How many rows of the block are neighbours of each asking point."""
    asking, block = group[group["asks"]], group[~group["asks"]]
    return pd.DataFrame({"point": asking["point"], "near": _rows_near(_near(asking, block, radius), block["weight"].to_numpy())})


def _link(group: pd.DataFrame, radius: float) -> pd.DataFrame:
    """Parts that hang together through asking core points, and the nearest core point of each other asking point."""
    asking, block = group[group["asks"]], group[~group["asks"]]
    near, core = _near(asking, block, radius), asking["core"].to_numpy(bool)
    parts = np.concatenate([asking["part"][core], block["part"]])
    links = pd.DataFrame({"core": True, "point": parts, "apart": 0.0, "to": 0, "part": parts[first_linked(near[core])]})
    row, column = np.nonzero(near & ~core[:, None])
    others, cores = asking.iloc[row], block.iloc[column]
    apart = _apart(np.stack(others["place"]), np.stack(cores["place"])) if len(row) else np.zeros(0)
    nearest = pd.DataFrame({"core": False, "point": others["point"].to_numpy(), "apart": apart, "to": cores["point"].to_numpy(), "part": cores["part"].to_numpy()})
    nearest = nearest.sort_values(["apart", "to"]).drop_duplicates("point")
    return pd.concat([links[links["point"] != links["part"]].drop_duplicates(), nearest])


def _joined(points: DataFrame, links: DataFrame) -> DataFrame:
    """``points`` with each ``part`` named after the least part that it hangs together with."""
    joined = connected_components(links.filter("core").select(F.col("point").alias("a"), F.col("part").alias("b")))
    joined = joined.withColumnRenamed("node", "part")
    return points.join(joined, "part", "left").withColumn("part", F.coalesce("component", "part")).drop("component")


def density_clusters(df: DataFrame, columns: Sequence[str], radius: float, min_rows: int, key: str = "user_id") -> DataFrame:
    """``key``, ``core`` and ``cluster`` of every row.

    Rows are neighbours if the Euclidean distance of their ``columns`` (numbers, none missing) is at most
    ``radius``; each row is its own neighbour. A row with at least ``min_rows`` neighbours is a core row. Core rows
    linked by a chain of neighbouring core rows form one cluster, named by the least ``key`` (bigint) among them.
    Another row belongs to the cluster of its nearest core neighbour, the one with the lower ``key`` if two are
    equally near, and to none (null) without one. Rows with equal values get equal results.
    """
    points = df.groupBy(*columns).agg(F.min(key).alias("point"), F.count(F.lit(1)).alias("weight"))
    points = materialize(points, "density-points")
    # Slightly wider cells than the radius make up for rounding in the projection.
    along = [sum(F.col(c) * float(w) for c, w in zip(columns, direction, strict=True)) for direction in _directions(points, columns)]
    placed = points.withColumn("cell", F.array(*(F.floor(x / (radius * (1 + 1e-6))) for x in along)))
    cells = materialize(placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_POINTS).alias("blocks")), "density-cells")
    placed = placed.join(cells, "cell").withColumn("block", F.pmod(F.xxhash64("point"), "blocks"))
    placed = placed.select("cell", "block", "point", "weight", F.array(*(F.col(c).cast("double") for c in columns)).alias("place"))
    kind = "cell array<long>, block long, point long, weight long, place array<double>, core boolean, part long"
    placed = materialize(placed.groupBy("cell", "block").applyInPandas(lambda block: _within(block, radius, min_rows), kind), "density-blocks")

    near = _meet(placed.filter("not core"), placed, cells, len(along)).applyInPandas(lambda group: _count(group, radius), "point long, near long")
    more = near.groupBy("point").agg((F.sum("near") >= min_rows).alias("more"))
    placed = placed.join(more, "point", "left").withColumn("core", F.coalesce("more", "core")).drop("more")
    placed = materialize(placed, "density-core")

    def links(asking: DataFrame) -> DataFrame:
        kind = "core boolean, point long, apart double, to long, part long"
        return materialize(_meet(asking, placed.filter("core"), cells, len(along)).applyInPandas(lambda group: _link(group, radius), kind), "density-links")

    placed = materialize(_joined(placed, links(placed.filter(F.col("core") & (F.pmod(F.xxhash64("point"), F.lit(SCOUTS)) == 0)))), "density-parts")
    largest = placed.filter("core").groupBy("part").count().orderBy(F.desc("count"), "part").first()
    rest = links(placed.filter(~F.col("core") | (F.col("part") != (largest.part if largest else 0))))
    nearest = rest.filter("not core").groupBy("point").agg(F.min(F.struct("apart", "to", "part")).alias("nearest"))
    found = placed.select("point", "core", "part").join(nearest, "point", "left").withColumn("part", F.when(F.col("core"), F.col("part")).otherwise(F.col("nearest.part")))
    found = _joined(found, rest).select("point", "core", F.col("part").alias("cluster"))
    found = materialize(points.join(found, "point").select(*columns, "core", "cluster"), "density-clusters")
    return df.select(key, *columns).join(found, list(columns)).select(key, "core", "cluster")
