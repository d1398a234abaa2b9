"""Connected components of a graph too large for one machine.

Alternating stars: each node hands its neighbours the smallest node that it
knows, first to the larger neighbours, then to the smaller ones, until every
node hangs directly on the smallest of its component.  Each step is one
aggregation and one join; only edges move, and each round's edges are
checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("root", "node"))
    least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    handed = edges.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return handed.union(least)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all nodes but the roots.

    ``edges`` has the columns node and root, in any direction.  Loops, repeated
    edges and nulls don't matter.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).where("node > root").distinct().checkpoint()
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges
        state = now
        edges = _small_star(_large_star(edges).distinct()).where("node > root").distinct().checkpoint()
