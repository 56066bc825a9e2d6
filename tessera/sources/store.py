"""Writing results: report exports and keyed bar stores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Export a report as headered CSV into a new folder (an existing one is an error;
    nothing is deleted). Reports are small aggregates, so ``single_file`` may coalesce
    them into one part file for spreadsheet users."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").option("header", True).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a table as Parquet into a new folder, optionally partitioned. An existing
    folder is an error - nothing is ever deleted; the jobs are deterministic, so a rerun
    into another folder gives the same table."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing has been written there yet."""
    return spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)


def append_new(spark: SparkSession, batch: DataFrame, target: str, keys: Sequence[str],
               order: Sequence[str], drop: Sequence[str] = (), month_of: str | None = None) -> None:
    """Insert-or-ignore: append the rows of ``batch`` whose ``keys`` are not yet stored.

    Within the batch the first row per key by ``order`` wins; a key already in the
    store is never replaced. So batches that arrive in ``order`` give the same store
    however they are cut, and replaying them adds nothing. Parquet has no key
    constraint, so one writer per target is assumed. ``drop`` lists ordering columns
    that are not stored.

    With ``month_of``, a date among the keys, the store is partitioned by ``month``
    (yyyymm), and the anti-join reads only the months of the batch: the cost of a day's
    batch does not grow with the history, however many series it holds.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    first = batch.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", *drop)
    if month_of:
        first = first.withColumn("month", F.year(month_of) * 100 + F.month(month_of))
    if _exists(spark, target):
        stored = spark.read.parquet(target)
        if month_of:
            months = [r[0] for r in batch.select(F.year(month_of) * 100 + F.month(month_of)).distinct().collect()]
            stored = stored.where(F.col("month").isin(months))
        first = first.join(stored.select(*keys), keys, "left_anti")
    if month_of:
        first.repartition("month").write.mode("append").partitionBy("month").parquet(target)
    else:
        first.write.mode("append").parquet(target)
