"""The day-by-asset feature panel that portfolio models learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.indicators import smoothed_rsi, true_range
from tessera.operators.portfolio import study_universe
from tessera.operators.series import asof_align
from tessera.plans.quotes import STUDY_END, STUDY_START, bars
from tessera.session import scratch_path
from tessera.sources.store import write_parquet

PRICES = ["open", "high", "low", "close", "turnover"]
TEST_SHARE = 0.15


def first_test_day(calendar: DataFrame, share: float = TEST_SHARE):
    """First day of the test range: the last ``floor(share n) - 1`` of n days; None if there are none."""
    test = int(round(calendar.count() * share, 9)) - 1
    return calendar.orderBy(F.desc("day")).offset(test - 1).first()[0] if test > 0 else None


def portfolio_feature_panel(spark: SparkSession, data_dir: str, panel_to: str | None = None) -> DataFrame:
    """Latest known prices and turnover, RSI and ATR of every fully covered share on every trading day.

    Values from before the study range fill its first days. The train and the test panel are written
    as separate datasets below ``panel_to``, a new folder (by default in shared storage).
    """
    b = bars(spark, data_dir).join(study_universe(bars(spark, data_dir), STUDY_START, STUDY_END).select("ticker"), "ticker")
    b = b.withColumn("open", F.nullif("open", F.lit(0.0))).where(F.col("day") <= F.lit(STUDY_END))
    calendar = b.where(F.col("day") >= F.lit(STUDY_START)).select("day").distinct()
    panel = true_range(asof_align(b, ["ticker"], "day", calendar, PRICES))
    panel = smoothed_rsi(panel.select("day", "ticker", *PRICES, "atr"))
    cut = first_test_day(calendar)
    root = panel_to or scratch_path(spark, "feature-panel")
    panel = panel.withColumn("split", F.when(F.col("day") >= F.lit(cut), "test").otherwise("train")) \
        .select("day", "ticker", *PRICES, "rsi", "atr", "split")
    for split in ("train", "test"):
        write_parquet(panel.where(F.col("split") == split), f"{root}/{split}")
    return spark.read.parquet(f"{root}/train", f"{root}/test")
