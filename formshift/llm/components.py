"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formshift.llm.joins import join_frequent_keys
from formshift.session import storage_root


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, component)`` for every node of ``links(a, b)``, where the
    component is the smallest node that links reach.

    Each pass moves every node's links to its smallest neighbour, first those to
    larger nodes and then those to smaller ones, until each component is a star
    around its smallest node. Both halves of a pass are checkpointed in the shared
    folder, since a plan that repeats the first half wherever the second reads it
    takes much of the driver's memory; only a count and a checksum of the links come
    back to decide when to stop. Links of
    a node that holds more than a thousandth of them stay where they are instead of
    meeting in one task. Null ends and links of a node with itself are ignored.
    """
    storage_root(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges, before = edges.distinct().checkpoint(), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        many = F.col("n") > max(1, now[0] / 1000)
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count("*").alias("n"))
        larger = join_frequent_keys(both.where("v > u"), least, ["u"], many).select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.checkpoint()
        least = larger.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
        smaller = join_frequent_keys(larger, least, ["u"], many)
        edges = (
            smaller.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(least.select("u", F.col("m").alias("v")))
            .distinct()
            .checkpoint()
        )
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
