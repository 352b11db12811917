"""Exact k-nearest neighbours without comparing all pairs.

Points are split into leaves of a k-d tree built from approximate medians
(one grouped ``percentile_approx`` per level), so each leaf holds about
``leaf_size`` points.  For each point an upper bound on its k-th neighbour
distance comes from its own leaf.  The point then descends the tree to every
leaf whose bounding box lies within that bound and is compared with the points
of those leaves.  Because the bound is never below the true k-th distance and a
box's distance never exceeds the distance to any point inside it, no true
neighbour is missed.  Distances are taken inside the task that holds a leaf,
and only what may be among the nearest leaves it: what is shuffled and stored
grows with the points, not with the pairs compared.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Code from this module runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Distances held at once: few enough to stay in a core's cache.
BLOCK = 1 << 17


def _box_dist(point: Sequence[Column], lo: Sequence[Column], hi: Sequence[Column]) -> Column:
    parts = []
    for p, low, high in zip(point, lo, hi):
        gap = F.greatest(low - p, F.lit(0.0), p - high)
        parts.append(gap * gap)
    return F.sqrt(sum(parts, F.lit(0.0)))


def build_leaves(points: DataFrame, dims: Sequence[str], leaf_size: int) -> tuple[DataFrame, DataFrame, int]:
    """Assign each point a leaf of a k-d tree; return the points with
    ``_node`` (leaf id), the node boxes of every level, and the depth.

    Each node splits at the approximate median of its widest dimension, so
    boxes stay compact even where tracks cluster.  Points that tie at the
    median are dealt to both sides by a hash, as many as each side lacks, so
    every split halves its node however often a value repeats.
    """
    n = points.count()
    depth = max(0, math.ceil(math.log2(max(1, n) / leaf_size)))
    vec = F.array(*[F.col(d) for d in dims])
    current = points.withColumn("_node", F.lit(1).cast("bigint"))
    for level in range(depth):
        spreads = current.groupBy("_node").agg(*[(F.max(d) - F.min(d)).alias(f"_w{i}") for i, d in enumerate(dims)])
        widest = F.array_position(
            F.array(*[F.col(f"_w{i}") for i in range(len(dims))]),
            F.greatest(*[F.col(f"_w{i}") for i in range(len(dims))]),
        ).cast("int")
        split_dim = spreads.select("_node", widest.alias("_d"))
        with_dim = current.join(split_dim, on="_node").withColumn("_v", F.element_at(vec, F.col("_d")))
        medians = with_dim.groupBy("_node").agg(F.percentile_approx("_v", 0.5, 1000).alias("_m"))
        placed = with_dim.join(medians, on="_node")
        below, tied = F.count_if(F.col("_v") < F.col("_m")), F.count_if(F.col("_v") == F.col("_m"))
        shares = placed.groupBy("_node").agg(((F.count(F.lit(1)) / 2 - below) / F.nullif(tied, F.lit(0))).alias("_s"))
        draw = F.pmod(F.xxhash64(*points.columns, F.lit(level)), F.lit(1 << 20)) / (1 << 20)
        right = (F.col("_v") > F.col("_m")) | ((F.col("_v") == F.col("_m")) & (draw >= F.col("_s")))
        current = (
            placed.join(shares, on="_node")
            .withColumn("_node", F.col("_node") * 2 + F.when(right, 1).otherwise(0))
            .drop("_m", "_d", "_v", "_s")
        )
        # Each level reads the points several times; stored, they are computed once.
        current = current.checkpoint()
    return current, _boxes(current, dims, depth), depth


def _boxes(leaves: DataFrame, dims: Sequence[str], depth: int) -> DataFrame:
    """Bounding boxes of every tree node, from its leaves upwards."""
    # Not-a-number is far from everything and must not stretch a box.
    known = {d: F.when(~F.isnan(d), F.col(d)) for d in dims}
    aggs = [F.min(c).alias(f"_lo_{d}") for d, c in known.items()] + [F.max(c).alias(f"_hi_{d}") for d, c in known.items()]
    level = leaves.groupBy("_node").agg(*aggs).withColumn("_level", F.lit(depth))
    boxes = level
    for lvl in range(depth - 1, -1, -1):
        parent = level.withColumn("_node", F.shiftright("_node", 1)).groupBy("_node").agg(
            *[F.min(f"_lo_{d}").alias(f"_lo_{d}") for d in dims], *[F.max(f"_hi_{d}").alias(f"_hi_{d}") for d in dims]
        ).withColumn("_level", F.lit(lvl))
        boxes = boxes.unionByName(parent)
        level = parent
    return boxes.checkpoint()


def _distances(asking: np.ndarray, points: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Rows of ``asking``, some at a time, with their distances to all ``points``."""
    step = max(1, BLOCK // max(1, len(points)))
    for start in range(0, len(asking), step):
        rows = slice(start, start + step)
        total = np.zeros((len(asking[rows]), len(points)))
        for a, b in zip(asking[rows].T, points.T):
            apart = a[:, None] - b
            total += apart * apart
        yield rows, np.sqrt(total)


def candidates(points: DataFrame, id_col: str, dims: Sequence[str], k: int, leaf_size: int) -> DataFrame:
    """``_place, neighbor_id, distance``: for every point with ``_copy`` 1, at
    least the ``k`` nearest ``points``, itself included, and few more."""
    dims = list(dims)
    leaves, boxes, depth = build_leaves(points, dims, leaf_size)
    id_type = points.schema[id_col].dataType
    real = T.DoubleType()

    def bounded(leaf: pd.DataFrame) -> pd.DataFrame:
        """The points that ask, each with the k-th distance within its own leaf."""
        asking = leaf[leaf["_copy"] == 1]
        bound = np.full(len(asking), np.inf)
        if len(leaf) >= k:
            for rows, far in _distances(asking[dims].to_numpy(float), leaf[dims].to_numpy(float)):
                bound[rows] = np.partition(far, k - 1, axis=1)[:, k - 1]
        return asking[[id_col, *dims]].set_axis(["_place", *dims], axis=1).assign(_bound=bound)

    def nearest(asking: pd.DataFrame, leaf: pd.DataFrame) -> pd.DataFrame:
        """The points of a leaf within the bound of each that asks; of more than k, the k nearest and their ties."""
        bound, found = asking["_bound"].to_numpy(float), [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for rows, far in _distances(asking[dims].to_numpy(float), leaf[dims].to_numpy(float)):
            most = bound[rows].copy()
            many = (far <= most[:, None]).sum(axis=1) > k
            if many.any():
                most[many] = np.partition(far[many], k - 1, axis=1)[:, k - 1]
            at, to = np.nonzero(~(far > most[:, None]))
            found.append((at + rows.start, to, far[at, to]))
        at, to, far = map(np.concatenate, zip(*found))
        return pd.DataFrame({
            "_place": asking["_place"].to_numpy()[at], "neighbor_id": leaf[id_col].to_numpy()[to], "distance": far,
        })

    asking = T.StructType([T.StructField("_place", id_type), *[T.StructField(c, real) for c in (*dims, "_bound")]])
    frontier = leaves.groupBy("_node").applyInPandas(bounded, asking).withColumn("_node", F.lit(1).cast("bigint"))
    # Descend from the root to every leaf within the bound; boxes are few, one for thousands of points.
    here = [F.col(d) for d in dims]
    for level in range(1, depth + 1):
        children = frontier.withColumn("_node", F.explode(F.array(F.col("_node") * 2, F.col("_node") * 2 + 1)))
        near = _box_dist(here, [F.col(f"_lo_{d}") for d in dims], [F.col(f"_hi_{d}") for d in dims]) <= F.col("_bound")
        frontier = children.join(F.broadcast(boxes.where(F.col("_level") == level)), "_node").where(near).select(*frontier.columns)
    found = T.StructType([T.StructField("_place", id_type), T.StructField("neighbor_id", id_type), T.StructField("distance", real)])
    return frontier.groupBy("_node").cogroup(leaves.groupBy("_node")).applyInPandas(nearest, found)


def nearest_neighbours(points: DataFrame, id_col: str, dims: Sequence[str], k: int, leaf_size: int = 2048) -> DataFrame:
    """For every point, its ``k`` nearest other points by Euclidean distance,
    ties broken by neighbour id; columns ``id, rank, neighbor_id, distance``.

    Points at one place have the same neighbours: the one with the smallest id
    asks for all, and only the ``k + 1`` with the smallest ids can be an answer.
    """
    place = Window.partitionBy(*dims).orderBy(id_col)
    placed = points.select(
        id_col, *[F.col(d).cast("double").alias(d) for d in dims],
        F.first(id_col).over(place).alias("_place"), F.row_number().over(place).alias("_copy"),
    ).checkpoint()
    answers = placed.where(F.col("_copy") <= k + 1).drop("_place")
    best = Window.partitionBy("_place").orderBy("distance", "neighbor_id")
    near = candidates(answers, id_col, dims, k + 1, leaf_size).withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= k + 1)
    lists = near.groupBy("_place").agg(F.array_sort(F.collect_list(F.struct("distance", "neighbor_id"))).alias("_near"))
    others = F.slice(F.filter("_near", lambda n: n["neighbor_id"] != F.col(id_col)), 1, k)
    return placed.select(id_col, "_place").join(lists, "_place").select(id_col, F.posexplode(others).alias("_at", "_n")).select(
        id_col, (F.col("_at") + 1).cast("int").alias("rank"), "_n.neighbor_id", "_n.distance"
    )
