"""Monthly spot-price reports: month-on-month growth and compounded trend forecast.

A close that is NULL or 0 means "no quote". Months are represented by their first day.
Per-instrument month series are short (twelve rows a year), so the ordered windows
here run over small per-instrument aggregates after one shuffle on the instrument.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.reports import monthly_growth, trend_forecast
from tessera.sources.tables import read_table

FORECAST_UNTIL = dt.date(2027, 12, 1)


def monthly_price_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean close on a gap-free month spine with month-on-month percent change
    from the closest earlier month that has data."""
    g = monthly_growth(read_table(spark, data_dir, "spot_prices"), "instrument", "day", "close")
    return g.select("instrument", "month", F.col("mean").alias("mean_close"), "mom_pct")


def price_trend_forecast(spark: SparkSession, data_dir: str, until: dt.date = FORECAST_UNTIL) -> DataFrame:
    """Monthly means extended to ``until``: months without data take the latest observed
    mean compounded by the instrument's mean monthly growth; rounded to 5 places."""
    return trend_forecast(read_table(spark, data_dir, "spot_prices"), "instrument", "day", "close", until)


_MONTHLY = """
m AS (SELECT instrument, date_trunc('month', day)::DATE AS month, avg(close::DOUBLE) AS mean_close
      FROM spot_prices WHERE close IS NOT NULL AND close <> 0 GROUP BY 1, 2),
mg AS (SELECT *, lag(mean_close) OVER (PARTITION BY instrument ORDER BY month) AS prev FROM m)"""

MONTHLY_PRICE_GROWTH_SQL = f"""
WITH {_MONTHLY},
b AS (SELECT instrument, min(month) AS lo, max(month) AS hi FROM m GROUP BY 1),
spine AS (SELECT instrument, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS month FROM b)
SELECT s.instrument, s.month, mg.mean_close, 100 * (mg.mean_close - mg.prev) / mg.prev AS mom_pct
FROM spine s LEFT JOIN mg USING (instrument, month)
"""

PRICE_TREND_FORECAST_SQL = f"""
WITH {_MONTHLY},
g AS (SELECT instrument, min(month) AS lo, coalesce(avg(mean_close / prev - 1), 0) AS g FROM mg GROUP BY 1),
spine AS (SELECT instrument, g, unnest(generate_series(lo, DATE '2027-12-01', INTERVAL 1 MONTH))::DATE AS month FROM g),
j AS (SELECT s.instrument, s.month, s.g, m.mean_close,
             (SELECT max(m2.month) FROM m m2 WHERE m2.instrument = s.instrument AND m2.month <= s.month) AS lm
      FROM spine s LEFT JOIN m USING (instrument, month))
SELECT j.instrument, j.month,
       round(CASE WHEN j.mean_close IS NOT NULL THEN j.mean_close
                  ELSE m.mean_close * pow(1 + j.g, date_diff('month', j.lm, j.month)) END, 5) AS value,
       j.mean_close IS NULL AS is_forecast
FROM j LEFT JOIN m ON m.instrument = j.instrument AND m.month = j.lm
"""
