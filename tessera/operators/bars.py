"""Daily bars from raw scraped quote rows.

A raw row is usable when its ``day`` text is a real ``dd-MM-yyyy`` date and its close
is neither NULL nor 0. Rescrapes of the same (ticker, day) keep the first scrape (the
smallest ``quote_id``). The bars are hash-partitioned by ticker once; the per-key
de-duplication window and every later per-ticker window or grouped pandas step
reuse that partitioning, so the whole indicator chain costs one shuffle. A ticker's
series is bounded by the trading calendar (about 250 bars a year).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import parse_day

BAR_COLUMNS = ["ticker", "market", "day", "open", "high", "low", "close", "volume", "turnover", "quote_id"]


def quote_problems(quotes: DataFrame) -> DataFrame:
    """Raw rows with ``day`` parsed and ``reason`` = why a row is unusable (NULL if usable)."""
    d = quotes.withColumn("day_text", F.col("day")).withColumn("day", parse_day("day_text"))
    reason = (F.when(F.col("day").isNull(), F.lit("impossible_day"))
              .when(F.col("close").isNull() | (F.col("close") == 0), F.lit("no_close")))
    return d.withColumn("reason", reason)


def daily_bars(quotes: DataFrame, partitions: int | None = None) -> DataFrame:
    """One bar per (ticker, day): the first scrape among usable rows, partitioned by ticker."""
    good = quote_problems(quotes).where(F.col("reason").isNull()).select(*BAR_COLUMNS)
    good = good.repartition(partitions, "ticker") if partitions else good.repartition("ticker")
    w = Window.partitionBy("ticker", "day").orderBy("quote_id")
    return good.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def ticker_market(bars: DataFrame) -> DataFrame:
    """Each ticker's most frequent market; ties go to the alphabetically smallest."""
    counts = bars.groupBy("ticker", "market").agg(F.count("*").alias("n"))
    best = counts.groupBy("ticker").agg(F.min(F.struct(-F.col("n"), F.col("market"))).alias("b"))
    return best.select("ticker", F.col("b.market").alias("market"))


def by_ticker(order: str = "day") -> Window:
    return Window.partitionBy("ticker").orderBy(order)


def trailing(n: int, order: str = "day") -> Window:
    """The last ``n`` bars up to and including the current one."""
    return by_ticker(order).rowsBetween(-(n - 1), 0)


def rolling_mean(col: str, n: int) -> F.Column:
    """Mean of the last ``n`` values, NULL until ``n`` non-NULL values are in the frame."""
    w = trailing(n)
    return F.when(F.count(col).over(w) == n, F.avg(col).over(w))


def previous(col: str, n: int = 1) -> F.Column:
    return F.lag(col, n).over(by_ticker())
