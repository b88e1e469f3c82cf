"""Connected components of a large graph, computed as joins and grouped minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import staged


def _centred(edges: DataFrame, both_ways: bool) -> DataFrame:
    """One star operation over edges (u, v) with u > v.

    Every neighbour of a node is linked to the smallest of them instead of to the node.
    With ``both_ways`` all neighbours count and those above the node move; otherwise
    only the smaller neighbours count and move, and the node follows them.
    """
    if both_ways:
        near = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        near = edges
    least = near.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    joined = near.join(least, "u")
    if both_ways:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select("u", F.col("m").alias("v"))
        )
    return moved.where("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of undirected edges (a, b) with the smallest node it can reach.

    Returns (node, root) for nodes whose root is another node. Two star operations
    alternate until every node hangs directly on its root. Each round is a grouped
    minimum, combined before the shuffle, and a join; it is stored in the shared folder
    and only its edge count and a checksum reach the driver. Edges with a null end and
    loops are ignored; no edges give no rows.
    """
    current = staged(
        edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where("a is not null and b is not null and a <> b")
        .distinct(),
        "components",
    )
    state = None
    while True:
        before, state = state, current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return current.select(F.col("u").alias("node"), F.col("v").alias("root"))
        current = staged(_centred(_centred(current, both_ways=True), both_ways=False), "components")
