"""Connected components of a large graph, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTITION_LINKS = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; a component is its smallest node.

    Each round hangs the neighbours of a node on the smallest of them, first the larger ones and
    then the smaller ones, so that chains shorten to stars within a few rounds. Neighbours are
    never gathered: a node's smallest neighbour is an aggregate that is joined back, and joins
    on a hub can be split. Both halves of a round are checkpointed, in as few partitions as the
    links need, so that the many steps over a small graph leave few files.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    parts = 1 + links.count() // PARTITION_LINKS
    links = links.coalesce(parts).distinct()
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.unionAll(least.where("least < a").select("a", F.col("least").alias("b")))
        larger = larger.coalesce(parts).distinct().coalesce(parts).checkpoint()
        root = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(root, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        links = smaller.unionAll(root.select("a", F.col("least").alias("b")))
        links = links.coalesce(parts).distinct().coalesce(parts).checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
