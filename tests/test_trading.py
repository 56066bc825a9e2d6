"""Orders against holdings, and the bar store under replays."""

import os

import pytest
from pyspark.sql import functions as F
from tessera.plans.quotes import bars
from tessera.plans.trading import daily_portfolio_orders
from tessera.sources.store import append_new


def test_a_batch_reads_only_its_months(spark, scratch):
    rows = [("A", "2024-01-05", 1.0), ("A", "2024-02-05", 2.0), ("B", "2024-02-05", 3.0), ("A", "2024-02-05", 9.0)]
    batch = spark.createDataFrame(rows, "ticker string, day string, close double").withColumn("day", F.to_date("day"))
    for part in (batch.where("close < 3"), batch.where("close >= 3"), batch):
        append_new(spark, part, f"{scratch}/bars", ["ticker", "day"], ["close"], month_of="day")
    assert sorted(r.close for r in spark.read.parquet(f"{scratch}/bars").collect()) == [1.0, 2.0, 3.0]
    assert {d for d in os.listdir(f"{scratch}/bars") if d.startswith("month")} == {"month=202401", "month=202402"}
