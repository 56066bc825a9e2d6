"""Report operators over named columns: grouped missingness and median imputation,
monthly means on a month spine with growth, and compounded trend forecasts.

These are the generic forms of the athlete and spot-price reports; the jobs in
``tessera.plans`` call them with their tables' column names.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import safe_div
from tessera.operators.percentiles import percentile_report


def _missing(cols: Sequence[str], token: str | None) -> Column:
    cond = None
    for c in cols:
        m = (F.col(c) == token) if token is not None else F.col(c).isNull()
        cond = m if cond is None else cond | m
    return cond


def missingness(df: DataFrame, cols: Sequence[str], by: Sequence[str], token: str | None = None,
                min_complete: int = 10, max_pct_missing: float = 50.0) -> DataFrame:
    """Per group: rows missing any of ``cols`` (NULL, or equal to ``token``), complete rows,
    total, percent incomplete, complete-minus-incomplete, and whether the group is usable
    (at least ``min_complete`` complete rows and under ``max_pct_missing`` percent incomplete)."""
    agg = df.groupBy(*by).agg(F.count_if(_missing(cols, token)).alias("n_incomplete"), F.count("*").alias("n_total"))
    agg = agg.withColumn("n_complete", F.col("n_total") - F.col("n_incomplete"))
    pct = F.col("n_incomplete") * 100.0 / F.col("n_total")
    return agg.select(*by, "n_incomplete", "n_complete", "n_total", pct.alias("pct_incomplete"),
                      (F.col("n_complete") - F.col("n_incomplete")).alias("diff"),
                      ((F.col("n_complete") >= min_complete) & (pct < max_pct_missing)).alias("eligible"))


def impute_group_median(df: DataFrame, cols: Sequence[str], by: Sequence[str], token: str | None = None,
                        min_complete: int = 10, max_pct_missing: float = 50.0) -> DataFrame:
    """Rows of usable groups (see :func:`missingness`) with ``<col>_num`` (the value as a
    number) and ``<col>_filled`` (the value, else the group's discrete median of the
    numbers). All columns' medians come from one stacked profile and ranking pass."""
    num = df
    for c in cols:
        v = F.nullif(F.col(c), F.lit(token)) if token is not None else F.col(c)
        num = num.withColumn(f"{c}_num", v.try_cast("double"))
    stacked = num.select(*by, F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(f"{c}_num").alias("v"))
                                                  for c in cols])).alias("m")).select(*by, "m.*")
    med = percentile_report(stacked, list(by) + ["measure"], "v", {0.5: "median"})
    wide = med.groupBy(*by).agg(*[F.max(F.when(F.col("measure") == c, F.col("median"))).alias(f"_med_{c}") for c in cols])
    usable = missingness(df, cols, by, token, min_complete, max_pct_missing).where("eligible").select(*by)
    rows = num.join(usable, list(by), "left_semi").join(wide, list(by))
    return rows.withColumns({f"{c}_filled": F.coalesce(f"{c}_num", f"_med_{c}") for c in cols}).drop(
        *[f"_med_{c}" for c in cols])


def monthly_means(df: DataFrame, by: str, ts: str, value: str, zero_is_missing: bool = True) -> DataFrame:
    """Mean of the non-missing ``value`` per series and calendar month (``month`` = first day)."""
    v = F.col(value).cast("double")
    if zero_is_missing:
        v = F.nullif(v, F.lit(0.0))
    return df.where(v.isNotNull()).groupBy(by, F.trunc(ts, "month").alias("month")).agg(F.avg(v).alias("mean"))


def month_spine(bounds: DataFrame, by: str, start: str, end: str) -> DataFrame:
    """One row per series and month from ``start`` to ``end`` (month-start dates)."""
    return bounds.select(by, F.explode(F.sequence(F.col(start), F.col(end), F.expr("INTERVAL 1 MONTH"))).alias("month"))


def monthly_growth(df: DataFrame, by: str, ts: str, value: str) -> DataFrame:
    """Monthly means on a gap-free spine from each series' first to last month with data,
    with the month-on-month percent change from the closest earlier month with data."""
    m = monthly_means(df, by, ts, value)
    prev = F.lag("mean").over(Window.partitionBy(by).orderBy("month"))
    m = m.withColumn("mom_pct", safe_div((F.col("mean") - prev) * 100, prev))
    bounds = m.groupBy(by).agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    return month_spine(bounds, by, "lo", "hi").join(m, [by, "month"], "left").select(by, "month", "mean", "mom_pct")


def trend_forecast(df: DataFrame, by: str, ts: str, value: str, until: dt.date, places: int = 5) -> DataFrame:
    """Monthly means extended to ``until``: a month without data takes the latest observed
    mean compounded by the series' mean monthly growth for the months since then;
    ``is_forecast`` marks those months. Values are rounded half away from zero."""
    m = monthly_means(df, by, ts, value)
    w = Window.partitionBy(by).orderBy("month")
    m = m.withColumn("growth", F.col("mean") / F.lag("mean").over(w) - 1)
    g = m.groupBy(by).agg(F.min("month").alias("lo"), F.coalesce(F.avg("growth"), F.lit(0.0)).alias("g"))
    spine = month_spine(g.withColumn("hi", F.lit(until)), by, "lo", "hi").join(g.select(by, "g"), by)
    rows = spine.join(m.select(by, "month", "mean"), [by, "month"], "left")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("lm", F.last(F.when(F.col("mean").isNotNull(), F.col("month")), ignorenulls=True).over(run))
    rows = rows.withColumn("lv", F.last("mean", ignorenulls=True).over(run))
    h = F.months_between("month", "lm").cast("int")
    val = F.when(F.col("mean").isNotNull(), F.col("mean")).otherwise(F.col("lv") * F.pow(1 + F.col("g"), h))
    return rows.select(by, "month", F.round(val, places).alias("value"), F.col("mean").isNull().alias("is_forecast"))
