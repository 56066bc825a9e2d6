"""Jobs over the stored quote rows: the validated bar store, calendars, coverage,
price panels, technical indicators, return statistics and sequence datasets.

Every job starts from :func:`tessera.operators.bars.daily_bars` - usable rows, first
scrape per (ticker, day), partitioned by ticker - so indicator chains run after a
single shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import share_of
from tessera.operators import indicators as ind
from tessera.operators.bars import by_ticker, daily_bars, previous, quote_problems
from tessera.sources.store import export_csv, write_parquet
from tessera.sources.tables import read_table

STUDY_START = dt.date(2017, 1, 2)
STUDY_END = dt.date(2026, 12, 11)
PERIODS_PER_YEAR = 252


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_bars(read_table(spark, data_dir, "quotes"))


# ------------------------------------------------------------------ bar store

def quote_store_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One validated bar per (ticker, day): first scrape wins, open 0 becomes NULL,
    ``bad_range`` flags high below low (values kept as stored)."""
    b = bars(spark, data_dir)
    return b.select("ticker", "market", "day", F.nullif("open", F.lit(0.0)).alias("open"), "high", "low",
                    "close", "volume", "turnover", (F.col("high") < F.col("low")).alias("bad_range"), "quote_id")


def quote_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw quote rows that cannot become bars, with the reason."""
    q = quote_problems(read_table(spark, data_dir, "quotes"))
    return q.where(F.col("reason").isNotNull()).select("quote_id", "ticker", "market", "day_text", "close", "reason")


def store_quote_bars(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the bar table partitioned by market, and the quarantined rows beside it, into
    a new folder; the job is deterministic, so a rerun into another folder gives the
    same tables."""
    write_parquet(quote_store_dedup(spark, data_dir), f"{out_dir}/bars", ["market"])
    write_parquet(quote_quarantine(spark, data_dir), f"{out_dir}/quarantine")


# ------------------------------------------------------------------ calendars and coverage

def trading_days_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trading days and distinct (ticker, day) bars per calendar year."""
    b = bars(spark, data_dir)
    return b.groupBy(F.year("day").alias("year")).agg(
        F.count_distinct("day").alias("n_days"), F.count("*").alias("n_bars"))


def series_coverage(b: DataFrame, start: dt.date = STUDY_START, end: dt.date = STUDY_END) -> DataFrame:
    cov = b.groupBy("ticker").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("n_bars"),
        F.bool_and(F.col("volume") == 0).alias("all_zero_volume"))
    covers = (F.col("first_day") <= F.lit(start)) & (F.col("last_day") >= F.lit(end)) & ~F.col("all_zero_volume")
    return cov.withColumn("covers", covers)


def ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last bar day, bar count, all-zero volume flag and study-window coverage."""
    return series_coverage(bars(spark, data_dir))


def forward_filled_panel(b: DataFrame) -> DataFrame:
    """(day, ticker) rows from each ticker's first bar to the calendar's last day, on the
    union trading calendar, with the last close carried forward.

    Each ticker's date range is generated with ``sequence`` and equi-joined to the
    calendar of trading days (small: one row per trading day)."""
    cal = b.select("day").distinct()
    first = b.groupBy("ticker").agg(F.min("day").alias("first"), F.max("day").alias("_tlast"))
    # The calendar's last day is the latest bar day of any ticker: a window over the
    # per-ticker summary (one row per ticker), not over bars.
    spans = first.withColumn("last", F.max("_tlast").over(Window.partitionBy(F.lit(0))))
    days = spans.select("ticker", F.explode(F.sequence("first", "last")).alias("day")).join(cal, "day")
    rows = days.join(b.select("ticker", "day", "close"), ["ticker", "day"], "left")
    run = by_ticker().rowsBetween(Window.unboundedPreceding, 0)
    return rows.select("day", "ticker", F.last("close", ignorenulls=True).over(run).alias("close"),
                       F.col("close").isNotNull().alias("observed"))


def price_panel(spark: SparkSession, data_dir: str, export_wide_to: str | None = None) -> DataFrame:
    """Long day-by-ticker close panel on the union calendar, closes carried forward."""
    panel = forward_filled_panel(bars(spark, data_dir))
    if export_wide_to:
        export_wide_panel(panel, export_wide_to)
    return panel


def export_wide_panel(panel: DataFrame, path: str) -> None:
    """Export the panel as a wide day-by-ticker CSV (one column per ticker)."""
    wide = panel.groupBy("day").pivot("ticker").agg(F.first("close")).orderBy("day")
    export_csv(wide, path, single_file=True)


# ------------------------------------------------------------------ indicators

def quote_rsi_sma(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.rsi_sma(bars(spark, data_dir)).select("ticker", "day", "rsi")


def quote_stochastic(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.stochastic(bars(spark, data_dir)).select("ticker", "day", "k", "d")


def quote_directional_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both lines of directional movement with the ADX built from them, warm-up bars included."""
    return ind.directional_index(bars(spark, data_dir))


def quote_rate_of_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.rate_of_change(bars(spark, data_dir)).select("ticker", "day", "roc")


def quote_money_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.money_flow(bars(spark, data_dir)).select("ticker", "day", "mfi")


def quote_stoch_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.stoch_rsi(bars(spark, data_dir))


def quote_trix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.trix(bars(spark, data_dir))


def quote_indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.indicator_table(bars(spark, data_dir))


# ------------------------------------------------------------------ returns

def daily_returns(b: DataFrame) -> DataFrame:
    """Simple return from the previous bar of the same ticker (gaps ignored)."""
    return b.withColumn("r", F.col("close") / previous("close") - 1)


def asset_return_stats(spark: SparkSession, data_dir: str, periods: int = PERIODS_PER_YEAR) -> DataFrame:
    """Annualised mean and volatility of daily simple returns per ticker."""
    r = daily_returns(bars(spark, data_dir)).where(F.col("r").isNotNull())
    return r.groupBy("ticker").agg(
        F.count("*").alias("n_returns"), (F.avg("r") * periods).alias("ann_mean"),
        (F.stddev_samp("r") * F.sqrt(F.lit(float(periods)))).alias("ann_vol"))


def historical_annual_return(spark: SparkSession, data_dir: str, periods: int = PERIODS_PER_YEAR) -> DataFrame:
    """Mean change between consecutive year-end closes, and the compounded annual return."""
    b = daily_returns(bars(spark, data_dir))
    ye = b.groupBy("ticker", F.year("day").alias("year")).agg(F.max_by("close", "day").alias("ye"))
    w = Window.partitionBy("ticker").orderBy("year")
    ye = ye.withColumn("chg", F.when(F.lag("year").over(w) == F.col("year") - 1,
                                     F.col("ye") / F.lag("ye").over(w) - 1))
    yearly = ye.groupBy("ticker").agg(F.avg("chg").alias("mean_yearly"))
    comp = b.groupBy("ticker").agg((F.exp(F.avg(F.log1p("r")) * periods) - 1).alias("compounded"))
    return yearly.join(comp, "ticker").select("ticker", "mean_yearly", "compounded")


# ------------------------------------------------------------------ sequence datasets

def lookback_windows(spark: SparkSession, data_dir: str, length: int = 60) -> DataFrame:
    """The previous ``length`` closes (oldest first) with the next bar's close as label."""
    b = bars(spark, data_dir)
    w = by_ticker().rowsBetween(-(length - 1), 0)
    x = b.select("ticker", "day", F.collect_list("close").over(w).alias("inputs"),
                 F.lead("close").over(by_ticker()).alias("label"))
    return x.where((F.size("inputs") == length) & F.col("label").isNotNull())


def chronological_split(spark: SparkSession, data_dir: str, test: float = 0.1, validation: float = 0.2) -> DataFrame:
    """Train / validation / test by one calendar cut over the distinct bar days: the last
    ``floor(test n)`` days are test, the ``floor(validation n)`` before them validation."""
    b = bars(spark, data_dir)
    days = b.select("day").distinct()
    # The ranking runs over the trading calendar (one row per day), not over bars.
    ranked = days.select("day", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("day").desc())).alias("from_end"),
                         F.count("*").over(Window.partitionBy(F.lit(0))).alias("n"))
    n_test = share_of("n", test)
    n_val = share_of("n", validation)
    split = (F.when(F.col("from_end") <= n_test, "test")
             .when(F.col("from_end") <= n_test + n_val, "validation").otherwise("train"))
    return b.join(ranked.select("day", split.alias("split")), "day").select("ticker", "day", "split")


def _per_ticker_splits(b: DataFrame, train: float = 0.7, validation: float = 0.2) -> DataFrame:
    w = by_ticker()
    pos = F.row_number().over(w)
    n = F.count("*").over(Window.partitionBy("ticker"))
    b = b.withColumn("_pos", pos).withColumn("_n", n)
    n_tr = share_of("_n", train)
    n_va = share_of("_n", validation)
    split = F.when(F.col("_pos") <= n_tr, "train").when(F.col("_pos") <= n_tr + n_va, "validation").otherwise("test")
    return b.withColumn("split", split)


def scaling_bounds(split_bars: DataFrame) -> DataFrame:
    """Per ticker: min and max close of its training bars (for scaling and inverting)."""
    return split_bars.where(F.col("split") == "train").groupBy("ticker").agg(
        F.min("close").alias("lo"), F.max("close").alias("hi")).where(F.col("hi") > F.col("lo"))


def sequence_dataset(b: DataFrame, n_in: int = 50, n_out: int = 24) -> tuple[DataFrame, DataFrame]:
    """Min-max scaled ``n_in``-in / ``n_out``-out close windows within each split, and the
    per-ticker scaling bounds."""
    s = _per_ticker_splits(b)
    bounds = scaling_bounds(s)
    s = s.join(bounds, "ticker").withColumn("scaled", (F.col("close") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    span = n_in + n_out
    w = Window.partitionBy("ticker", "split").orderBy("day").rowsBetween(0, span - 1)
    x = s.select("ticker", "split", F.col("day").alias("start_day"), F.collect_list("scaled").over(w).alias("_seq"))
    x = x.where(F.size("_seq") == span)
    return x.select("ticker", "split", "start_day", F.slice("_seq", 1, n_in).alias("inputs"),
                    F.slice("_seq", n_in + 1, n_out).alias("labels")), bounds


def sequence_dataset_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scaled 50-in, 24-out windows per ticker and split; optionally exported per split
    together with the scaling bounds used to invert predictions."""
    ds, bounds = sequence_dataset(bars(spark, data_dir))
    if out_dir:
        write_parquet(bounds, f"{out_dir}/scaling_bounds")
        write_parquet(ds, f"{out_dir}/windows", ["split"])
    return ds


def rl_window_feed(spark: SparkSession, data_dir: str, length: int = 50, clip: float = 10.0) -> DataFrame:
    """Observation windows for a trading agent: prices relative to the window's last close
    and volume z-scored per ticker (population std) and clipped."""
    b = bars(spark, data_dir).withColumn("open", F.nullif("open", F.lit(0.0)))
    all_rows = Window.partitionBy("ticker")
    b = b.withColumn("mv", F.avg("volume").over(all_rows)).withColumn("sv", F.stddev_pop("volume").over(all_rows))
    z = F.when(F.col("sv") == 0, F.lit(0.0)).otherwise(
        F.greatest(F.lit(-clip), F.least(F.lit(clip), (F.col("volume") - F.col("mv")) / F.col("sv"))))
    b = b.withColumn("vz", z)
    w = by_ticker().rowsBetween(-(length - 1), 0)
    # Structs keep NULL elements, which collect_list of bare values would drop.
    win = b.select("ticker", "day", "close", F.collect_list(F.struct("open", "high", "low", "close", "vz")).over(w).alias("_w"))
    win = win.where(F.size("_w") == length)
    rel = lambda f: F.transform("_w", lambda e: e[f] / F.col("close"))
    return win.select("ticker", "day", rel("open").alias("open_rel"), rel("high").alias("high_rel"),
                      rel("low").alias("low_rel"), rel("close").alias("close_rel"),
                      F.transform("_w", lambda e: e["vz"]).alias("volume_z"))


# ------------------------------------------------------------------ DuckDB statements

BARS_SQL = """
bars AS (
  SELECT ticker, market, d AS day, open, high, low, close, volume, turnover, quote_id FROM (
    SELECT *, try_strptime(day, '%d-%m-%Y')::DATE AS d,
           row_number() OVER (PARTITION BY ticker, try_strptime(day, '%d-%m-%Y')::DATE ORDER BY quote_id) AS rn
    FROM quotes WHERE try_strptime(day, '%d-%m-%Y') IS NOT NULL AND close IS NOT NULL AND close <> 0)
  WHERE rn = 1
)"""

QUOTE_STORE_DEDUP_SQL = f"""
WITH {BARS_SQL}
SELECT ticker, market, day, nullif(open, 0) AS open, high, low, close, volume, turnover, high < low AS bad_range, quote_id
FROM bars
"""

TRADING_DAYS_PER_YEAR_SQL = f"""
WITH {BARS_SQL}
SELECT year(day)::INTEGER AS year, count(DISTINCT day)::BIGINT AS n_days, count(*)::BIGINT AS n_bars FROM bars GROUP BY 1
"""

TICKER_COVERAGE_SQL = f"""
WITH {BARS_SQL}
SELECT ticker, min(day) AS first_day, max(day) AS last_day, count(*)::BIGINT AS n_bars,
       bool_and(volume = 0) AS all_zero_volume,
       min(day) <= DATE '2017-01-02' AND max(day) >= DATE '2026-12-11' AND NOT bool_and(volume = 0) AS covers
FROM bars GROUP BY ticker
"""

PRICE_PANEL_SQL = f"""
WITH {BARS_SQL},
cal AS (SELECT DISTINCT day FROM bars),
f AS (SELECT ticker, min(day) AS first FROM bars GROUP BY ticker),
grid AS (SELECT c.day, f.ticker FROM cal c JOIN f ON c.day >= f.first)
SELECT g.day, g.ticker,
       last_value(b.close IGNORE NULLS) OVER (PARTITION BY g.ticker ORDER BY g.day
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close,
       b.close IS NOT NULL AS observed
FROM grid g LEFT JOIN bars b ON b.ticker = g.ticker AND b.day = g.day
"""

_WIN = "OVER (PARTITION BY ticker ORDER BY day ROWS BETWEEN {n} PRECEDING AND CURRENT ROW)"

QUOTE_RSI_SMA_SQL = f"""
WITH {BARS_SQL},
c AS (SELECT ticker, day, close - lag(close) OVER (PARTITION BY ticker ORDER BY day) AS ch FROM bars),
g AS (SELECT ticker, day, CASE WHEN ch IS NOT NULL THEN greatest(ch, 0) END AS gain,
             CASE WHEN ch IS NOT NULL THEN greatest(-ch, 0) END AS loss FROM c),
m AS (SELECT ticker, day, CASE WHEN count(gain) {_WIN.format(n=13)} = 14 THEN avg(gain) {_WIN.format(n=13)} END AS G,
             CASE WHEN count(loss) {_WIN.format(n=13)} = 14 THEN avg(loss) {_WIN.format(n=13)} END AS L FROM g)
SELECT ticker, day, CASE WHEN G + L <> 0 THEN 100 * G / (G + L) END AS rsi FROM m
"""

QUOTE_STOCHASTIC_SQL = f"""
WITH {BARS_SQL},
k AS (SELECT ticker, day,
             CASE WHEN count(close) {_WIN.format(n=13)} = 14 AND max(high) {_WIN.format(n=13)} <> min(low) {_WIN.format(n=13)}
                  THEN 100 * (close - min(low) {_WIN.format(n=13)}) / (max(high) {_WIN.format(n=13)} - min(low) {_WIN.format(n=13)})
             END AS k FROM bars)
SELECT ticker, day, k, CASE WHEN count(k) {_WIN.format(n=2)} = 3 THEN avg(k) {_WIN.format(n=2)} END AS d FROM k
"""

QUOTE_RATE_OF_CHANGE_SQL = f"""
WITH {BARS_SQL}
SELECT ticker, day, 100 * (close - lag(close, 15) OVER w) / lag(close, 15) OVER w AS roc
FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY day)
"""

QUOTE_MONEY_FLOW_SQL = f"""
WITH {BARS_SQL},
t AS (SELECT ticker, day, close, (high + low + close) / 3 AS tp, volume FROM bars),
f AS (SELECT ticker, day, close,
             CASE WHEN tp > lag(tp) OVER w THEN tp * volume ELSE 0 END AS pos,
             CASE WHEN tp < lag(tp) OVER w THEN tp * volume ELSE 0 END AS neg
      FROM t WINDOW w AS (PARTITION BY ticker ORDER BY day)),
s AS (SELECT ticker, day, count(close) {_WIN.format(n=13)} AS cnt, sum(pos) {_WIN.format(n=13)} AS P,
             sum(neg) {_WIN.format(n=13)} AS N FROM f)
SELECT ticker, day, CASE WHEN cnt = 14 THEN 1 - 1 / (1 + P / CASE WHEN N = 0 THEN 0.00001 ELSE N END) END AS mfi FROM s
"""

ASSET_RETURN_STATS_SQL = f"""
WITH {BARS_SQL},
r AS (SELECT ticker, close / lag(close) OVER (PARTITION BY ticker ORDER BY day) - 1 AS r FROM bars)
SELECT ticker, count(*)::BIGINT AS n_returns, 252 * avg(r) AS ann_mean, sqrt(252) * stddev_samp(r) AS ann_vol
FROM r WHERE r IS NOT NULL GROUP BY ticker
"""

HISTORICAL_ANNUAL_RETURN_SQL = f"""
WITH {BARS_SQL},
r AS (SELECT ticker, day, close, close / lag(close) OVER (PARTITION BY ticker ORDER BY day) - 1 AS r FROM bars),
ye AS (SELECT ticker, year(day) AS y, arg_max(close, day) AS ye FROM bars GROUP BY 1, 2),
ch AS (SELECT ticker, CASE WHEN lag(y) OVER w = y - 1 THEN ye / lag(ye) OVER w - 1 END AS chg
       FROM ye WINDOW w AS (PARTITION BY ticker ORDER BY y)),
a AS (SELECT ticker, avg(chg) AS mean_yearly FROM ch GROUP BY 1),
c AS (SELECT ticker, exp(252 * avg(ln(1 + r))) - 1 AS compounded FROM r GROUP BY 1)
SELECT a.ticker, a.mean_yearly, c.compounded FROM a JOIN c USING (ticker)
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH {BARS_SQL},
d AS (SELECT day, row_number() OVER (ORDER BY day DESC) AS from_end, count(*) OVER () AS n
      FROM (SELECT DISTINCT day FROM bars))
SELECT b.ticker, b.day,
       CASE WHEN from_end <= floor(0.1 * n) THEN 'test'
            WHEN from_end <= floor(0.1 * n) + floor(0.2 * n) THEN 'validation' ELSE 'train' END AS split
FROM bars b JOIN d USING (day)
"""

LOOKBACK_WINDOWS_SQL = f"""
WITH {BARS_SQL},
w AS (SELECT ticker, day, list(close) OVER (PARTITION BY ticker ORDER BY day ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS inputs,
             lead(close) OVER (PARTITION BY ticker ORDER BY day) AS label FROM bars)
SELECT ticker, day, inputs, label FROM w WHERE len(inputs) = 60 AND label IS NOT NULL
"""

SEQUENCE_DATASET_EXPORT_SQL = f"""
WITH {BARS_SQL},
p AS (SELECT ticker, day, close, row_number() OVER (PARTITION BY ticker ORDER BY day) AS pos,
             count(*) OVER (PARTITION BY ticker) AS n FROM bars),
s AS (SELECT *, CASE WHEN pos <= floor(0.7 * n) THEN 'train' WHEN pos <= floor(0.7 * n) + floor(0.2 * n) THEN 'validation'
                     ELSE 'test' END AS split FROM p),
b AS (SELECT ticker, min(close) AS lo, max(close) AS hi FROM s WHERE split = 'train' GROUP BY ticker HAVING max(close) > min(close)),
sc AS (SELECT s.ticker, s.split, s.day, (s.close - b.lo) / (b.hi - b.lo) AS scaled FROM s JOIN b USING (ticker)),
w AS (SELECT ticker, split, day AS start_day,
             list(scaled) OVER (PARTITION BY ticker, split ORDER BY day ROWS BETWEEN CURRENT ROW AND 73 FOLLOWING) AS seq
      FROM sc)
SELECT ticker, split, start_day, seq[1:50] AS inputs, seq[51:74] AS labels FROM w WHERE len(seq) = 74
"""

RL_WINDOW_FEED_SQL = f"""
WITH {BARS_SQL},
b AS (SELECT ticker, day, nullif(open, 0) AS open, high, low, close, volume,
             avg(volume) OVER (PARTITION BY ticker) AS mv, stddev_pop(volume) OVER (PARTITION BY ticker) AS sv FROM bars),
z AS (SELECT *, CASE WHEN sv = 0 THEN 0.0 ELSE greatest(-10.0, least(10.0, (volume - mv) / sv)) END AS vz FROM b),
w AS (SELECT ticker, day, close,
             list({{'o': open, 'h': high, 'l': low, 'c': close, 'v': vz}})
               OVER (PARTITION BY ticker ORDER BY day ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS win
      FROM z)
SELECT ticker, day,
       list_transform(win, lambda e: e.o / close) AS open_rel, list_transform(win, lambda e: e.h / close) AS high_rel,
       list_transform(win, lambda e: e.l / close) AS low_rel, list_transform(win, lambda e: e.c / close) AS close_rel,
       list_transform(win, lambda e: e.v) AS volume_z
FROM w WHERE len(win) = 50
"""

_EWM_LEVEL = """{name} AS (SELECT a.ticker, a.day, a.pos,
       sum(pow({d}, a.pos - b.pos) * b.v) / sum(pow({d}, a.pos - b.pos)) AS v
  FROM {src} a JOIN {src} b ON a.ticker = b.ticker AND b.pos <= a.pos GROUP BY a.ticker, a.day, a.pos)"""

QUOTE_TRIX_SQL = f"""
WITH {BARS_SQL},
p AS (SELECT ticker, day, close AS v, row_number() OVER (PARTITION BY ticker ORDER BY day) AS pos FROM bars),
{_EWM_LEVEL.format(name="e1", d="(14.0 / 15.0)", src="p")},
{_EWM_LEVEL.format(name="e2", d="(14.0 / 15.0)", src="e1")},
{_EWM_LEVEL.format(name="e3", d="(14.0 / 15.0)", src="e2")},
{_EWM_LEVEL.format(name="sg", d="(9.0 / 10.0)", src="e3")}
SELECT e3.ticker, e3.day, e3.v AS trix, sg.v AS signal FROM e3 JOIN sg USING (ticker, day)
"""

QUOTE_STOCH_RSI_SQL = f"""
WITH {BARS_SQL},
p AS (SELECT ticker, day, close - lag(close) OVER w AS ch, row_number() OVER w AS pos
      FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY day)),
g AS (SELECT a.ticker, a.day, a.pos, count(b.ch) AS nch,
             sum(pow(13.0 / 14.0, a.pos - b.pos) * greatest(b.ch, 0)) / sum(pow(13.0 / 14.0, a.pos - b.pos)) AS u,
             sum(pow(13.0 / 14.0, a.pos - b.pos) * greatest(-b.ch, 0)) / sum(pow(13.0 / 14.0, a.pos - b.pos)) AS dn
      FROM p a LEFT JOIN p b ON a.ticker = b.ticker AND b.pos <= a.pos AND b.ch IS NOT NULL
      GROUP BY a.ticker, a.day, a.pos),
r AS (SELECT ticker, day, CASE WHEN nch >= 14 AND u + dn <> 0 THEN 100 * u / (u + dn) END AS rsi FROM g)
SELECT ticker, day, rsi,
       CASE WHEN count(rsi) OVER w = 14 AND max(rsi) OVER w > min(rsi) OVER w
            THEN (rsi - min(rsi) OVER w) / (max(rsi) OVER w - min(rsi) OVER w) END AS stoch_rsi
FROM r WINDOW w AS (PARTITION BY ticker ORDER BY day ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
"""
