"""Connected components of a distributed graph, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firnline.storage import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` (smallest node reachable) for every node of ``links`` (``a``, ``b``).

    Each round first hangs every node's larger neighbours, then its smaller
    ones, on the smallest node that it knows, until nothing changes: about as
    many rounds as the logarithm of the longest chain. Nodes are aggregated,
    never gathered, so a node may have any number of links. Every round is
    checkpointed. Loops and repeated links are allowed; no links give no rows.
    """
    checkpoint_dir(links.sparkSession)

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a <> b").distinct().checkpoint())
    before = state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = smaller.unionByName(least.withColumnRenamed("least", "b")).distinct().checkpoint()
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
