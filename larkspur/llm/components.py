"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from larkspur.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) of every node of the edges' first two columns.

    Each round links the larger neighbours of a node, and then the node itself, to the smallest node
    in reach. The rounds end when all links point at the smallest member of their component, after
    a number of rounds that grows with the logarithm of the longest chain. Self-links and nulls
    are ignored.
    """
    one, other = edges.columns[:2]
    links = cut_lineage(edges.where(F.col(one) != F.col(other)).select(
        F.greatest(one, other).alias("high"), F.least(one, other).alias("low")).distinct())
    before = None
    while (state := links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()) != before:
        before = state
        both = links.union(links.select("low", "high")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        links = (both.join(least, "node").where("near > node")
                 .select(F.col("near").alias("high"), F.least("node", "least").alias("low")).distinct())
        least = links.groupBy("high").agg(F.min("low").alias("least"))
        links = cut_lineage(links.join(least, "high").where("low > least").select(F.col("low").alias("high"), "least")
                            .union(least).toDF("high", "low").distinct())
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct())
