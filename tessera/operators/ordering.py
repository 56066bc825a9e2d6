"""Global positions and running sums without a single-partition window.

``Window.orderBy`` without ``partitionBy`` moves every row into one task. Here the rows
are range-partitioned on the ordering (Spark samples the bounds), numbered or summed
inside each partition, and shifted by the totals of the earlier partitions - a table
with one row per partition - the way ``zipWithIndex`` works. Range bounds are sampled, so
two reads of the same plan may cut the rows differently; the partitioned rows are therefore
written once, with their partition, before rows and totals are taken from them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def _ranged(df: DataFrame, order: Sequence[str]) -> DataFrame:
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order)


def _with_offsets(ranged: DataFrame, local_cols: dict[str, F.Column], total_cols: dict[str, F.Column]) -> DataFrame:
    ranged = cut_lineage(ranged.sparkSession, ranged.withColumn("_pid", F.spark_partition_id()), "ordered")
    ranged = ranged.withColumns(local_cols)
    totals = ranged.groupBy("_pid").agg(*[v.alias(k) for k, v in total_cols.items()])
    before = Window.partitionBy(F.lit(0)).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offs = totals.select("_pid", *[F.coalesce(F.sum(k).over(before), F.lit(0)).alias(f"_off_{k}") for k in total_cols])
    return ranged.join(offs, "_pid")


def with_position(df: DataFrame, order: Sequence[str], name: str = "pos") -> DataFrame:
    """Add a 0-based global position in ``order`` (ascending; make the order total)."""
    r = _ranged(df, order)
    w = Window.partitionBy("_pid").orderBy(*order)
    out = _with_offsets(r, {"_local": F.row_number().over(w)}, {"_cnt": F.count("*")})
    return out.withColumn(name, F.col("_off__cnt") + F.col("_local") - 1).drop("_pid", "_local", "_off__cnt")


def prefix_sums(df: DataFrame, order: str, cols: Sequence[str]) -> DataFrame:
    """Add ``cum_<col>``: inclusive running sums in ascending ``order`` (unique values)."""
    r = _ranged(df, [order])
    w = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = _with_offsets(r, {f"_l_{c}": F.sum(c).over(w) for c in cols}, {c: F.sum(c) for c in cols})
    return out.select(*df.columns, *[(F.col(f"_l_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in cols])
