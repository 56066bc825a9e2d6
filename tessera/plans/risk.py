"""Value at risk of single shares, checked against what happened next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.bars import by_ticker
from tessera.plans.quotes import BARS_SQL, bars, daily_returns

LOOKBACK = 252          # returns that each day's value at risk is drawn from
NORMAL_95 = 1.644854    # 95 % quantile of the normal distribution
CHI2_95 = 3.841459      # 95 % quantile of the chi-squared distribution with one degree of freedom
TAIL = 0.05


def value_at_risk(returns: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Add ``value_at_risk`` to each return ``r``: the 95 % normal loss by the mean and deviation of the
    ``lookback`` returns just before it; days with fewer earlier returns are left out."""
    before = by_ticker().rowsBetween(-lookback, -1)
    loss = F.abs(F.avg("r").over(before) - NORMAL_95 * F.stddev_samp("r").over(before))
    known = returns.withColumn("_earlier", F.count("r").over(before)).withColumn("value_at_risk", loss)
    return known.where(F.col("r").isNotNull() & (F.col("_earlier") == lookback)).drop("_earlier")


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each share lost more in a day than its 95 % value at risk, by how much on average, and
    whether the likelihood ratio test of Kupiec refutes the promised rate of 5 %."""
    excess = -F.col("r") - F.col("value_at_risk")
    days = value_at_risk(daily_returns(bars(spark, data_dir)))
    found = days.groupBy("ticker").agg(F.count("*").alias("n_days"), F.count_if(excess > 0).alias("n_breaches"),
                                       F.avg(F.when(excess > 0, excess)).alias("mean_excess"))
    n, x = F.col("n_days"), F.col("n_breaches")
    term = lambda count, p: F.when(count == 0, 0.0).otherwise(count * F.ln(p))
    promised = term(n - x, F.lit(1 - TAIL)) + term(x, F.lit(TAIL))
    observed = term(n - x, 1 - x / n) + term(x, x / n)
    return found.withColumn("lr", -2 * (promised - observed)).select(
        "ticker", "n_days", "n_breaches", (100.0 * x / n).alias("breach_pct"), "mean_excess", "lr",
        (F.col("lr") > CHI2_95).alias("rejected"))


VALUE_AT_RISK_BACKTEST_SQL = f"""
WITH {BARS_SQL},
r AS (SELECT ticker, day, close / lag(close) OVER (PARTITION BY ticker ORDER BY day) - 1 AS r FROM bars),
v AS (SELECT ticker, r, count(r) OVER w AS n, abs(avg(r) OVER w - 1.644854 * stddev_samp(r) OVER w) AS var FROM r
      WINDOW w AS (PARTITION BY ticker ORDER BY day ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING)),
b AS (SELECT ticker, count(*) AS n, count(*) FILTER (-r > var) AS x, avg(-r - var) FILTER (-r > var) AS mean_excess
      FROM v WHERE n = 252 GROUP BY ticker),
l AS (SELECT *, -2 * ((n - x) * ln(0.95) + x * ln(0.05) - CASE WHEN x < n THEN (n - x) * ln(1 - x / n) ELSE 0 END
                      - CASE WHEN x > 0 THEN x * ln(x / n) ELSE 0 END) AS lr FROM b)
SELECT ticker, n AS n_days, x AS n_breaches, 100.0 * x / n AS breach_pct, mean_excess, lr, lr > 3.841459 AS rejected FROM l
"""
