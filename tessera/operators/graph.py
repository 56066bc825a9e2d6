"""Graph operators over link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def connected_components(spark: SparkSession, edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connected components by minimum-label propagation with pointer jumping over
    ``edges`` (a, b); each node's label becomes the smallest id in its component. Each round's labels are written
    under the shared checkpoint root, so a lost executor never replays the history."""
    labels = nodes.select(F.col("id"), F.col("id").alias("comp"))
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    while True:
        prop = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy("a").agg(F.min("comp").alias("nc"))
        new = labels.join(prop.withColumnRenamed("a", "id"), "id", "left").select(
            "id", F.least("comp", F.coalesce("nc", "comp")).alias("comp"))
        # Pointer jumping: a node also takes its label's label, which shortens the
        # number of rounds from the component diameter to about its logarithm.
        jump = new.select(F.col("id").alias("_l"), F.col("comp").alias("_lc"))
        new = new.join(jump, new["comp"] == jump["_l"], "left").select(
            "id", F.least("comp", F.coalesce("_lc", "comp")).alias("comp"))
        new = cut_lineage(spark, new, "components")
        changed = new.join(labels.withColumnRenamed("comp", "old"), "id").where(F.col("comp") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    return labels
