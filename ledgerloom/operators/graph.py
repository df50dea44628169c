"""Connected groups of records, in a number of rounds that grows with the logarithm of chain length.

Each round points every node's larger neighbours, then its smaller ones, at
its least neighbour, until every group is a star around its least node.
Both steps are an aggregate and a join over edges, so a node with millions
of neighbours adds edges, not pairs, and its rows may spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.storage import Scratch


def _point_at_least(edges: DataFrame, with_node: bool) -> DataFrame:
    """Edges ``(a, b)``, a > b kept: link each b-side neighbour of a node to the node's least neighbour."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = edges.join(least, "a")
    if with_node:  # neighbours below the node, and the node itself
        moved = joined.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved.union(least.select("a", F.col("least").alias("b")))
    return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has at most one edge down, and none if others point at it."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg((F.sum("down") + F.max("up")).alias("roles"))
    return (nodes.agg(F.max("roles")).first()[0] or 0) <= 1


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, group)`` for every node of ``edges``; ``group`` is the least node it reaches.

    Edges may repeat, point either way or lead back to their node; those with
    a null end are ignored.
    """
    scratch = Scratch(edges.sparkSession, "components")
    given = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    down = scratch.store(given.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    alone = down.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("group"))
    given = stars = down.where("a > b")
    while not _are_stars(stars):  # rounds keep every group connected, so stars are whole groups
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _point_at_least(both, with_node=False).distinct()
        earlier, stars = stars, scratch.store(_point_at_least(large, with_node=True).distinct())
        if earlier is not given:
            scratch.drop(earlier)
    members = stars.select(F.col("a").alias("node"), F.col("b").alias("group"))
    centres = stars.select(F.col("b").alias("node"), F.col("b").alias("group"))
    return members.union(centres).union(alone).groupBy("node").agg(F.min("group").alias("group"))


def connected_groups(links: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Label every node with the least node id of its connected group.

    ``links`` holds one row per (node, key).  Nodes with the same key are
    linked through the least of them, never pairwise.  Nodes with no key
    should appear with a null key and form groups of their own.  Returns
    ``(node, group)``.
    """
    keyed = links.where(F.col(key).isNotNull())
    centre = keyed.groupBy(key).agg(F.min(node).alias("_centre"))
    edges = keyed.join(centre, key).select(F.col(node).alias("a"), F.col("_centre").alias("b"))
    alone = links.where(F.col(key).isNull()).select(F.col(node).alias("a"), F.col(node).alias("b"))
    return connected_components(edges.union(alone)).select(F.col("node").alias(node), "group")
