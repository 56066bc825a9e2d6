"""Generic operators over long time-series tables ``(key..., order, value...)``.

All take the series key columns ``by`` and a unique ordering column ``order``.
Windows are always partitioned by the series key, so each series is processed in
its own task after one shuffle; none of them orders a whole table in one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import safe_div
from tessera.operators.smoothing import ewm_adjusted, ewm_recursive


def _w(by: Sequence[str], order: str) -> Window:
    return Window.partitionBy(*by).orderBy(order)


def lag_diff(df: DataFrame, by: Sequence[str], order: str, col: str, n: int = 1) -> DataFrame:
    """Previous value ``n`` rows back and the difference to it."""
    prev = F.lag(col, n).over(_w(by, order))
    return df.withColumn(f"{col}_prev", prev).withColumn(f"{col}_diff", F.col(col) - prev)


def pct_change(df: DataFrame, by: Sequence[str], order: str, col: str, n: int = 1) -> DataFrame:
    """``100 (x - x[t-n]) / x[t-n]``; NULL where the earlier value is missing or 0."""
    prev = F.lag(col, n).over(_w(by, order))
    return df.withColumn(f"{col}_pct", safe_div((F.col(col) - prev) * 100, prev))


def rolling(df: DataFrame, by: Sequence[str], order: str, col: str, n: int, fn: str = "mean") -> DataFrame:
    """Trailing ``n``-row mean, sum, min or max; NULL until ``n`` non-NULL values exist."""
    w = _w(by, order).rowsBetween(-(n - 1), 0)
    agg = {"mean": F.avg, "sum": F.sum, "min": F.min, "max": F.max}[fn](col).over(w)
    return df.withColumn(f"{col}_{fn}{n}", F.when(F.count(col).over(w) == n, agg))


def cumulative(df: DataFrame, by: Sequence[str], order: str, col: str, fn: str = "sum") -> DataFrame:
    """Running sum or product from the start of each series."""
    w = _w(by, order).rowsBetween(Window.unboundedPreceding, 0)
    agg = F.sum(col) if fn == "sum" else F.product(col)
    return df.withColumn(f"{col}_cum{fn}", agg.over(w))


def fill_forward(df: DataFrame, by: Sequence[str], order: str, cols: Sequence[str], then: float | None = None) -> DataFrame:
    """Carry the last non-NULL value forward; optionally fill what is still missing."""
    w = _w(by, order).rowsBetween(Window.unboundedPreceding, 0)
    out = df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})
    return out.fillna(then, list(cols)) if then is not None else out


def fill_backward(df: DataFrame, by: Sequence[str], order: str, cols: Sequence[str]) -> DataFrame:
    """Carry the next non-NULL value back (looks ahead in time)."""
    w = _w(by, order).rowsBetween(0, Window.unboundedFollowing)
    return df.withColumns({c: F.first(c, ignorenulls=True).over(w) for c in cols})


def asof_align(df: DataFrame, by: Sequence[str], order: str, calendar: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Backward as-of alignment onto ``calendar`` (one column named ``order``): every series
    gets a row per calendar point from its first observation on, carrying its latest
    value at or before that point. Built as a union with the calendar spine and a
    running ``last(ignorenulls)``, so no range join is needed."""
    starts = df.groupBy(*by).agg(F.min(order).alias("_first"))
    last = calendar.agg(F.max(order).alias("_last"))
    # Each series' dates from its first observation come from ``sequence`` and meet the
    # calendar in an equi-join (the calendar column must be a date).
    spans = starts.withColumn("_one", F.lit(1)).join(last.withColumn("_one", F.lit(1)), "_one")
    spine = spans.select(*by, F.explode(F.sequence("_first", "_last")).alias(order)).join(calendar, order)
    rows = spine.select(*by, order, *[F.lit(None).cast(dict(df.dtypes)[c]).alias(c) for c in cols],
                        F.lit(True).alias("_spine")).unionByName(
        df.select(*by, order, *cols, F.lit(False).alias("_spine")))
    w = Window.partitionBy(*by).orderBy(order, "_spine").rowsBetween(Window.unboundedPreceding, 0)
    filled = rows.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})
    return filled.where("_spine").drop("_spine")


def resample(df: DataFrame, by: Sequence[str], ts: str, period: str, col: str, how: str = "mean") -> DataFrame:
    """Per series and period (``year``, ``month``, ``week`` ...): the mean or the last value."""
    p = F.date_trunc(period, ts).cast("date").alias("period")
    agg = F.avg(col) if how == "mean" else F.max_by(col, ts)
    return df.groupBy(*by, p).agg(agg.alias(col))


def pivot_panel(df: DataFrame, index: str, columns: str, values: str, fill: float | None = 0.0) -> DataFrame:
    """Long to wide (one column per ``columns`` value); duplicates averaged, gaps filled.
    Meant for export: the width grows with the number of series."""
    wide = df.groupBy(index).pivot(columns).agg(F.avg(values))
    return wide.fillna(fill) if fill is not None else wide


def pack_series(df: DataFrame, by: Sequence[str], order: str, features: Sequence[str]) -> DataFrame:
    """One row per series with its feature vectors in order (series length bounded by
    the calendar)."""
    s = F.array_sort(F.collect_list(F.struct(F.col(order).alias("_o"), F.array(*[F.col(c).cast("double") for c in features]).alias("v"))))
    return df.groupBy(*by).agg(F.transform(s, lambda e: e["v"]).alias("values"))


def ewm(df: DataFrame, by: Sequence[str], order: str, cols: Sequence[str], alpha: float, adjust: bool = True,
        min_periods: int = 0) -> DataFrame:
    """Exponentially weighted mean of ``cols`` per series (``<col>_ewm``), computed for each
    series in one grouped pandas step: adjusted (weights ``(1 - alpha)^i`` over the
    non-NULL past, positions counted) or recursive (seeded with the first value)."""
    by, cols = list(by), list(cols)
    out_schema = T.StructType(df.schema.fields + [T.StructField(f"{c}_ewm", T.DoubleType()) for c in cols])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        for c in cols:
            x = pdf[c].astype(float)
            pdf[f"{c}_ewm"] = ewm_adjusted(x, alpha, min_periods) if adjust else ewm_recursive(x, alpha)
        return pdf
    return df.groupBy(*by).applyInPandas(run, out_schema)


def head_tail(df: DataFrame, by: Sequence[str], order: str, n: int, last: bool = False) -> DataFrame:
    """The first (or last) ``n`` rows of every series."""
    w = Window.partitionBy(*by).orderBy(F.col(order).desc() if last else F.col(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
