"""Connected components of an undirected graph given as an edge table.

Implements the alternating Large-Star / Small-Star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every round is a
grouped aggregate and a join over the edge list, no node ever emits pairs of
its neighbours, and the number of rounds grows with the logarithm of the
component size. Each round's edges are written to the shared checkpoint
folder, so the lineage stays short and each round is computed once. The result
labels every node with the smallest node id of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to u's smallest neighbour-or-self."""
    sym = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = sym.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (sym.join(low, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    to_min = down.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    self_min = low.select("u", F.col("m").alias("v"))
    return to_min.unionByName(self_min).where(F.col("u") != F.col("v")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node either has one edge, to a smaller node, or only receives edges."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("in")
                        ).unionByName(edges.select(F.col("v").alias("node"), F.lit(0).alias("out"),
                                                   F.lit(1).alias("in")))
    roles = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("in").alias("in"))
    return roles.where("out > 1 OR (out = 1 AND in = 1)").isEmpty()


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label each node (column ``node``) with the smallest id in its component.

    ``edges`` has BIGINT columns ``u`` and ``v``; ``nodes`` lists every node,
    including isolated ones. Returns ``node`` and ``component``.
    """
    current = materialize(
        edges.where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
        "cc-edges")
    while not _is_star_forest(current):
        current = materialize(_small_star(_large_star(current)), "cc-edges")
    # Now every edge points from a node to its component minimum.
    labels = current.groupBy("u").agg(F.min("v").alias("component"))
    return (nodes.select(F.col("node")).distinct()
            .join(labels.withColumnRenamed("u", "node"), "node", "left")
            .select("node", F.least(F.coalesce("component", "node"), F.col("node"))
                    .alias("component")))
