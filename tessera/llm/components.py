"""Connected components of a link table, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def _towards_smallest(edges: DataFrame, only_larger: bool) -> DataFrame:
    """Re-link neighbours to the smallest member of each node's neighbourhood."""
    if only_larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = edges.groupBy("a").agg(F.least(F.min("b"), "a").alias("low"))
    near = edges.join(lowest, "a")
    if only_larger:
        moved = near.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = near.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return moved.filter("a > b").distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node: columns ``node`` and ``root``.

    ``links`` has the long columns ``a`` and ``b``. Rounds of large and small stars run
    until the links stop changing, about the logarithm of the largest component's size.
    Each round is written to the shared checkpoint folder. Nodes without links are absent.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    seen = None
    while True:
        edges = cut_lineage(spark, edges, "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        edges = _towards_smallest(_towards_smallest(edges, True), False)
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
