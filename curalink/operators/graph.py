"""Connected components of an undirected graph given as an edge table.

Edges are rewired towards the least node they can see, first among a node's
greater neighbours, then among its lesser ones, until every edge points at the
least node of its component. The number of rounds grows with the logarithm of
the graph's size, long chains included. Each round ends in a reliable
checkpoint, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curalink.session import checkpoint_dir

#: Few edges stay in few partitions: each one costs a task and files in every step of a round.
PARTITION_EDGES = 1 << 15


def star_edges(memberships: DataFrame, group_col: str, node_col: str) -> DataFrame:
    """Edges linking every member of a group to the group's least member: a
    group of k nodes gives k-1 edges instead of all pairs, with the same
    components."""
    members = memberships.select(group_col, node_col).filter(F.col(node_col).isNotNull()).distinct()
    hubs = members.groupBy(group_col).agg(F.min(node_col).alias("_hub"))
    return (
        members.join(hubs, group_col)
        .filter(F.col(node_col) != F.col("_hub"))
        .select(F.col("_hub").alias("src"), F.col(node_col).alias("dst"))
        .distinct()
    )


def _pull_greater(edges: DataFrame) -> DataFrame:
    """Links every greater neighbour of a node to the least node around it."""
    both = edges.union(edges.select("dst", "src"))
    least = both.groupBy("src").agg(F.min(F.least("src", "dst")).alias("least"))
    return both.filter(F.col("dst") > F.col("src")).join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))


def _pull_lesser(edges: DataFrame, partitions: int) -> DataFrame:
    """Links a node and its lesser neighbours to the least of them."""
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    moved = edges.join(least, "src").filter(F.col("dst") != F.col("least")).select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return moved.union(least).coalesce(partitions).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, node_col: str = "node") -> DataFrame:
    """(node, component) with component the least node of its component."""
    checkpoint_dir(nodes.sparkSession)
    stars = (
        edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        partitions = -(-state[0] // PARTITION_EDGES)
        stars = _pull_lesser(_pull_greater(stars).coalesce(partitions), partitions).coalesce(partitions).checkpoint()
    labels = stars.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    every = nodes.select(F.col(node_col).alias("node")).distinct()
    return every.join(labels, "node", "left").select(
        F.col("node").alias(node_col), F.coalesce("component", "node").alias("component")
    )
