"""From fetched quote pages to share orders, with holdings carried from run to run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.bars import ticker_market
from tessera.operators.portfolio import aligned_closes, simple_returns, study_universe
from tessera.plans.ingest import BAR_KEYS, STORE_COLUMNS, ingest_pages
from tessera.plans.portfolios import BUDGET, allocated_shares
from tessera.plans.quotes import bars
from tessera.session import cut_lineage, scratch_path
from tessera.sources.store import append_new, read_stored
from tessera.sources.tables import read_table

#: Days of history that weights are fitted on, and days without a bar after which a share is no longer traded.
HISTORY, STALE = 730, 31
_HOLDINGS = "market string, ticker string, shares long, price double, run int"


def portfolio_orders(spark: SparkSession, root: str, markets: DataFrame, pages: DataFrame | None = None,
                     budget: float = BUDGET) -> DataFrame:
    """One daily run on the bar store, quarantine and holdings below ``root``; returns the orders.

    New pages extend the store. Shares with bars over the whole history up to the last days are
    weighed anew and bought in whole numbers for ``budget`` per market (``markets``: ticker, market).
    The difference to the last run's holdings is ordered, and the new holdings are written as the next
    run. A run without news orders nothing. Returns market, ticker, side, shares, price (of the last
    bar; null for a share that is no longer traded) and run.
    """
    if pages is not None:
        ingest_pages(spark, pages, f"{root}/bars", f"{root}/quarantine")
    stored = spark.read.parquet(f"{root}/bars").where("close > 0").join(markets, "ticker")
    last = stored.agg(F.max("day")).first()[0]
    start, end = last - dt.timedelta(days=HISTORY), last - dt.timedelta(days=STALE)
    recent = stored.where(F.col("day") >= F.lit(start - dt.timedelta(days=STALE)))
    universe = study_universe(recent, start, end)
    returns = cut_lineage(spark, simple_returns(aligned_closes(recent, universe, start, last)), "recent-returns")
    wanted = allocated_shares(returns, budget).where("shares > 0").select("market", "ticker", "shares", "price")

    held = read_stored(spark, f"{root}/holdings", _HOLDINGS)
    run = (held.agg(F.max("run")).first()[0] or 0) + 1
    wanted = cut_lineage(spark, wanted, "wanted-shares")
    before = held.where(F.col("run") == run - 1).select("market", "ticker", F.col("shares").alias("held"))
    change = F.coalesce("shares", F.lit(0)) - F.coalesce("held", F.lit(0))
    orders = wanted.join(before, ["market", "ticker"], "full").withColumn("change", change).where("change <> 0").select(
        "market", "ticker", F.when(F.col("change") > 0, "buy").otherwise("sell").alias("side"),
        F.abs("change").alias("shares"), "price", F.lit(run).alias("run"))
    orders = cut_lineage(spark, orders, "orders")
    wanted.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(f"{root}/holdings")
    return orders


def daily_portfolio_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders after the fetched pages came in, for a portfolio bought on the stored quotes."""
    root = scratch_path(spark, "daily-orders")
    known = bars(spark, data_dir)
    seed = known.withColumns({"bad_range": F.col("high") < F.col("low"), "page_id": F.lit(None).cast("long")}).select(*STORE_COLUMNS)
    append_new(spark, seed, f"{root}/bars", BAR_KEYS, ["close"], month_of="day")
    markets = cut_lineage(spark, ticker_market(known), "markets")
    portfolio_orders(spark, root, markets)
    return portfolio_orders(spark, root, markets, read_table(spark, data_dir, "quote_pages"))
