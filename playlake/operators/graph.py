"""Connected components of an undirected graph held as an edge DataFrame.

Edges are rewired until every component is a star around its least vertex.
A round has two steps: each vertex ties its larger neighbours to the least
vertex it knows, then itself and its smaller neighbours.  Distances shrink by
a constant factor per round, so long chains need few rounds.  The edges are
checkpointed to the shared checkpoint folder every round, so lineage stays
short and a lost executor only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_edges(groups: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Link every member of a group to the group's least member.

    This keeps each group connected with one edge per member instead of one
    per pair of members.
    """
    members = groups.select(group_col, member_col).where(F.col(member_col).isNotNull()).distinct()
    least = members.groupBy(group_col).agg(F.min(member_col).alias("_hub"))
    linked = members.join(least, on=group_col)
    return linked.where(F.col(member_col) != F.col("_hub")).select(
        F.col("_hub").alias("src"), F.col(member_col).alias("dst")
    ).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertex, component``: the least vertex reachable from each vertex.

    ``vertices.vertex`` lists every vertex, ``edges`` has ``src`` and ``dst``.
    Rounds go on until the edges are stars and nothing changes, so a result
    is always complete.
    """
    links = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    links = links.where(F.col("u") != F.col("v")).distinct().checkpoint()
    state = _state(links)
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        state, before = _state(links), state
        if state == before:
            break
    roots = links.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
    return vertices.select("vertex").distinct().join(roots, "vertex", "left").select(
        "vertex", F.coalesce("component", "vertex").alias("component")
    )


def _state(links: DataFrame):
    return links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()


def _large_star(links: DataFrame) -> DataFrame:
    """Tie the larger neighbours of every vertex to the least of its neighbourhood."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie every vertex and its smaller neighbours to the least of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    smaller = links.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return smaller.unionByName(least.withColumnRenamed("m", "v")).distinct()
