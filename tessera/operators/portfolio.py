"""Portfolio data preparation and evaluation as Spark jobs.

* :func:`study_universe` / :func:`aligned_closes` - the tickers that cover a study
  window and their closes on the market's trading calendar, carried forward;
* :func:`pairwise_moments` - pairwise-complete covariance sums from per-block Gram
  matrices: days are cut into blocks and tickers into tiles, each block of two tiles
  becomes one small dense day x ticker matrix in pandas, and the per-block sums are added
  by a Spark aggregation. This never materialises one row per (day, ticker pair);
* :func:`equal_weight_backtest` - the cost-aware daily rebalancing ledger written as
  aggregations and running window products, with no loop over days.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.bars import ticker_market

BLOCK_DAYS = 256  # days per Gram block: block matrices stay small, sums merge in Spark
TILE = 512  # tickers per side of a Gram block


def study_universe(bars: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """(market, ticker) of tickers whose bars start on or before ``start``, reach ``end``
    and show some volume; each ticker under its most frequent market."""
    cov = bars.groupBy("ticker").agg(F.min("day").alias("first"), F.max("day").alias("last"),
                                     F.max("volume").alias("vmax"))
    ok = cov.where((F.col("first") <= F.lit(start)) & (F.col("last") >= F.lit(end)) & (F.col("vmax") > 0))
    return ok.select("ticker").join(ticker_market(bars), "ticker").select("market", "ticker")


def aligned_closes(bars: DataFrame, universe: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """(market, ticker, day, close) on each market's calendar - the days in [start, end]
    with a bar of any of its universe tickers - with closes carried forward (also from
    bars before ``start``)."""
    ub = bars.select("ticker", "day", "close").join(universe, "ticker")
    cal = ub.where(F.col("day").between(F.lit(start), F.lit(end))).select("market", "day").distinct()
    # Each ticker's candidate dates come from ``sequence`` and meet the calendar in an
    # equi-join on (market, day), which spreads well across tasks.
    grid = universe.select("market", "ticker", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    grid = grid.join(cal, ["market", "day"])
    seed = ub.where(F.col("day") < F.lit(start)).groupBy("ticker").agg(F.max_by("close", "day").alias("seed"))
    rows = grid.join(ub.select("ticker", "day", "close"), ["ticker", "day"], "left").join(seed, "ticker", "left")
    run = Window.partitionBy("ticker").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    filled = F.coalesce(F.last("close", ignorenulls=True).over(run), F.col("seed"))
    return rows.select("market", "ticker", "day", filled.alias("close"))


def simple_returns(closes: DataFrame, by: str = "ticker", order: str = "day") -> DataFrame:
    w = Window.partitionBy(by).orderBy(order)
    return closes.withColumn("r", F.col("close") / F.lag("close").over(w) - 1)


_MOMENT_SCHEMA = ("market string, ticker_a string, ticker_b string, n long, sa double, sb double, "
                  "sab double, saa double, sbb double")


def _block_gram(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sums over one block of days for every pair of tickers of two tiles, or within one."""
    wide = pdf.pivot_table(index="day", columns=["tile", "ticker"], values="r", aggfunc="first")
    tiles, names = (wide.columns.get_level_values(k).to_numpy() for k in (0, 1))
    x = wide.to_numpy(dtype=float)
    m = (~np.isnan(x)).astype(float)
    x = np.nan_to_num(x)
    left, right = tiles == pdf["tile_a"].iloc[0], tiles == pdf["tile_b"].iloc[0]
    (ma, mb), (xa, xb) = ((v[:, left], v[:, right]) for v in (m, x))
    sums = {"n": ma.T @ mb, "sa": xa.T @ mb, "sb": ma.T @ xb, "sab": xa.T @ xb, "saa": (xa * xa).T @ mb, "sbb": ma.T @ (xb * xb)}
    a, b = (np.repeat(names[left], right.sum()), np.tile(names[right], left.sum()))
    pairs = pd.DataFrame({"ticker_a": a, "ticker_b": b, **{k: v.ravel() for k, v in sums.items()}})
    if pdf["tile_a"].iloc[0] == pdf["tile_b"].iloc[0]:
        pairs = pairs[pairs["ticker_a"] <= pairs["ticker_b"]]
    turned = pairs["ticker_a"] > pairs["ticker_b"]  # pairs are named in order of ticker, whatever their tiles
    swapped = pairs[turned].rename(columns={"ticker_a": "ticker_b", "ticker_b": "ticker_a", "sa": "sb", "sb": "sa", "saa": "sbb", "sbb": "saa"})
    return pd.concat([pairs[~turned], swapped]).assign(market=pdf["market"].iloc[0], n=lambda p: p["n"].astype("int64"))[
        ["market", "ticker_a", "ticker_b", "n", "sa", "sb", "sab", "saa", "sbb"]]


def pairwise_moments(returns: DataFrame, block_days: int = BLOCK_DAYS, tile: int = TILE) -> DataFrame:
    """Per market and ticker pair (a <= b by name): common-day count and the sums needed
    for pairwise-complete covariance and correlation. ``returns``: market, ticker, day, r.

    Tickers are dealt into tiles of about ``tile``; a task sees two tiles over ``block_days``
    days, so its memory does not grow with the market."""
    tickers = returns.select("market", "ticker").distinct()
    largest = tickers.groupBy("market").count().agg(F.max("count")).first()[0] or 1
    tiles = -(-largest // tile)
    other = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    r = returns.where(F.col("r").isNotNull()).select(
        "market", "ticker", "day", "r", F.floor(F.unix_date("day") / block_days).alias("block"),
        F.pmod(F.xxhash64("ticker"), F.lit(tiles)).cast("int").alias("tile"), other.alias("other"))
    r = r.withColumns({"tile_a": F.least("tile", "other"), "tile_b": F.greatest("tile", "other")}).drop("other")
    parts = r.groupBy("market", "block", "tile_a", "tile_b").applyInPandas(_block_gram, _MOMENT_SCHEMA)
    sums = parts.groupBy("market", "ticker_a", "ticker_b").agg(
        *[F.sum(c).alias(c) for c in ("n", "sa", "sb", "sab", "saa", "sbb")])
    pairs = tickers.alias("a").join(tickers.alias("b"), "market").where(F.col("a.ticker") <= F.col("b.ticker")).select(
        "market", F.col("a.ticker").alias("ticker_a"), F.col("b.ticker").alias("ticker_b"))
    return pairs.join(sums, ["market", "ticker_a", "ticker_b"], "left").fillna(0, ["n", "sa", "sb", "sab", "saa", "sbb"])


def covariance_from_moments(m: DataFrame) -> DataFrame:
    """Sample covariance and correlation over each pair's common days (NULL if n < 2)."""
    n = F.col("n").cast("double")
    cov = F.when(F.col("n") >= 2, (F.col("sab") - F.col("sa") * F.col("sb") / n) / (n - 1))
    va = F.when(F.col("n") >= 2, (F.col("saa") - F.col("sa") ** 2 / n) / (n - 1))
    vb = F.when(F.col("n") >= 2, (F.col("sbb") - F.col("sb") ** 2 / n) / (n - 1))
    corr = F.when((va > 0) & (vb > 0), cov / F.sqrt(va * vb))
    return m.select("market", "ticker_a", "ticker_b", "n", cov.alias("cov"), corr.alias("corr"))


def equal_weight_backtest(closes: DataFrame, cost: float = 0.0025) -> DataFrame:
    """Daily ledger per market of an equal-weight portfolio rebalanced every day.

    ``closes``: market, ticker, day, close (aligned). With price relatives ``y`` (1 for
    cash) and target weights ``w1`` = 1/n per asset: day 1 starts all in cash, later
    days start from ``w1``; ``g = y.w0``, ``cost = c * sum |y w0 / g - w1|`` over assets,
    and ``value`` multiplies by ``(1 - cost) g`` (floored at 0). The benchmark multiplies
    by the mean price relative over the assets and cash."""
    y = simple_returns(closes).withColumn("y", F.col("r") + 1).where(F.col("y").isNotNull())
    y = y.withColumn("gy", F.avg("y").over(Window.partitionBy("market", "day")))
    daily = y.groupBy("market", "day").agg(
        F.first("gy").alias("gy"), F.count("*").alias("n"),
        F.sum(F.abs(F.col("y") / F.col("gy") - 1)).alias("absdev"))
    w = Window.partitionBy("market").orderBy("day")
    first = F.row_number().over(w) == 1
    daily = daily.withColumn("first", first)
    turnover = F.col("absdev") / F.col("n")
    daily = daily.withColumn("g", F.when(F.col("first"), F.lit(1.0)).otherwise(F.col("gy"))).withColumn(
        "cost", F.when(F.col("first"), F.lit(cost)).otherwise(F.lit(cost) * turnover)).withColumn(
        "bench_step", (F.col("gy") * F.col("n") + 1) / (F.col("n") + 1))
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    step = F.greatest((1 - F.col("cost")) * F.col("g"), F.lit(0.0))
    daily = daily.withColumn("value", F.product(step).over(run)).withColumn(
        "benchmark", F.product("bench_step").over(run))
    prev = F.coalesce(F.lag("value").over(w), F.lit(1.0))
    return daily.select("market", "day", "value", (F.col("value") / prev - 1).alias("ret"),
                        F.log(F.col("value") / prev).alias("log_ret"), "cost", "benchmark")


def ledger_report(ledger: DataFrame, periods: int = 30) -> DataFrame:
    """Per market and series (strategy, benchmark): maximum drawdown, realised Sharpe
    ``sqrt(periods) mean / population std``, mean return, total cost and final value."""
    strat = ledger.select("market", "day", F.lit("strategy").alias("series"), "value", "cost")
    bench = ledger.select("market", "day", F.lit("benchmark").alias("series"),
                          F.col("benchmark").alias("value"), F.lit(0.0).alias("cost"))
    both = strat.unionByName(bench)
    w = Window.partitionBy("market", "series").orderBy("day")
    both = both.withColumn("ret", F.col("value") / F.coalesce(F.lag("value").over(w), F.lit(1.0)) - 1).withColumn(
        "dd", F.col("value") / F.max("value").over(w.rowsBetween(Window.unboundedPreceding, 0)) - 1)
    return both.groupBy("market", "series").agg(
        F.min("dd").alias("max_drawdown"),
        (F.sqrt(F.lit(float(periods))) * F.try_divide(F.avg("ret"), F.stddev_pop("ret"))).alias("sharpe"),
        F.avg("ret").alias("mean_ret"), F.sum("cost").alias("total_cost"),
        F.max_by("value", "day").alias("final_value"))
