"""Connected components of a graph of any size, by alternating star contraction.

Every step lets each node's neighbours point at its smallest neighbour, first for the larger
neighbours and then for the smaller ones. Long chains halve and hubs never gather their
neighbours in one row, so the number of steps grows with the logarithm of the graph's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stored


def _smallest(pairs: DataFrame, least: str) -> DataFrame:
    return pairs.groupBy("u").agg(F.min("v").alias(least))


def components(edges: DataFrame) -> DataFrame:
    """``edges`` has two long columns u and v. Returns ``node`` and ``component``, its smallest reachable node.

    Nodes without an edge to another one are left out.
    """
    edges = stored(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v").distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # each node's larger neighbours point at its smallest neighbour, or at itself if it is smaller
        large = both.join(_smallest(both, "m"), "u").where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct()
        # each node's smaller neighbours, and the node, point at the smallest of them
        near = large.join(_smallest(large, "m"), "u")
        small = near.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = stored(small.select("e.*").where("u != v").distinct(), "edges")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
