"""Technical indicators over daily bars (``ticker, day, open, high, low, close, volume``).

Indicators made of trailing windows (simple means, extremes, sums, lags) are window
expressions and stay in the JVM. Indicators built on exponential smoothing are
computed per ticker in one grouped pandas step (see :mod:`tessera.operators.smoothing`).
All of them expect bars partitioned by ticker, as :func:`tessera.operators.bars.daily_bars`
returns them, so no further shuffle is needed.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tessera.functions.columns import safe_div
from tessera.operators.bars import previous, rolling_mean, trailing
from tessera.operators.smoothing import clean, com_alpha, ewm_adjusted, ewm_recursive, span_alpha

RSI_N = 14
ATR_N = 14
ADX_N = 14
SMA_PERIODS = (5, 15, 30, 60)
MFI_FLOOR = 0.00001   # a zero negative money flow is replaced by this value


def with_changes(bars: DataFrame) -> DataFrame:
    """Close change from the previous bar, and its gain and loss parts (NULL on the first bar)."""
    ch = F.col("close") - previous("close")
    return bars.withColumn("change", ch).withColumn(
        "gain", F.when(F.col("change").isNotNull(), F.greatest(F.col("change"), F.lit(0.0)))).withColumn(
        "loss", F.when(F.col("change").isNotNull(), F.greatest(-F.col("change"), F.lit(0.0))))


def rsi_sma(bars: DataFrame, n: int = RSI_N) -> DataFrame:
    """RSI from simple ``n``-bar means of gains and losses: ``100 G / (G + L)``."""
    b = with_changes(bars)
    g, l = rolling_mean("gain", n), rolling_mean("loss", n)
    return b.withColumn("rsi", safe_div(g * 100, g + l))


def stochastic(bars: DataFrame, k: int = 14, d: int = 3) -> DataFrame:
    """%K = 100 (close - min low) / (max high - min low) over ``k`` bars; %D = mean of ``d`` %K."""
    w = trailing(k)
    lo, hi = F.min("low").over(w), F.max("high").over(w)
    kk = F.when(F.count("close").over(w) == k, safe_div((F.col("close") - lo) * 100, hi - lo))
    return bars.withColumn("k", kk).withColumn("d", rolling_mean("k", d))


def rate_of_change(bars: DataFrame, n: int = 15) -> DataFrame:
    """Percent change of the close from ``n`` bars earlier."""
    p = previous("close", n)
    return bars.withColumn("roc", safe_div((F.col("close") - p) * 100, p))


def money_flow(bars: DataFrame, n: int = 14) -> DataFrame:
    """Money flow index in [0, 1]; a rising typical price is positive flow, ties neither."""
    b = bars.withColumn("tp", (F.col("high") + F.col("low") + F.col("close")) / 3)
    ptp = previous("tp")
    flow = F.col("tp") * F.col("volume")
    b = b.withColumn("pos", F.when(F.col("tp") > ptp, flow).otherwise(0.0)).withColumn(
        "neg", F.when(F.col("tp") < ptp, flow).otherwise(0.0))
    w = trailing(n)
    ready = F.count("close").over(w) == n
    p, neg = F.sum("pos").over(w), F.sum("neg").over(w)
    neg = F.when(neg == 0, F.lit(MFI_FLOOR)).otherwise(neg)
    return b.withColumn("mfi", F.when(ready, 1 - 1 / (1 + p / neg)))


def true_range(bars: DataFrame, n: int = ATR_N) -> DataFrame:
    """True range (``high - low`` on the first bar) and its simple ``n``-bar mean."""
    pc = previous("close")
    tr = F.when(pc.isNull(), F.col("high") - F.col("low")).otherwise(
        F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - pc), F.abs(F.col("low") - pc)))
    return bars.withColumn("tr", tr).withColumn("atr", rolling_mean("tr", n))


# ------------------------------------------------------------------ smoothed indicators

def _rsi_ewm(close: pd.Series, n: int) -> pd.Series:
    ch = close.diff()
    up = ewm_adjusted(ch.clip(lower=0), 1.0 / n, min_periods=n)
    down = ewm_adjusted((-ch).clip(lower=0), 1.0 / n, min_periods=n)
    tot = up + down
    return clean(100 * up / tot.where(tot != 0))


def smoothed_rsi(rows: DataFrame) -> DataFrame:
    """Add ``rsi``, from exponentially smoothed gains and losses of the close, to rows of ticker and day."""
    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        return pdf.assign(rsi=_rsi_ewm(pdf["close"], RSI_N))
    return rows.groupBy("ticker").applyInPandas(add, StructType([*rows.schema.fields, StructField("rsi", DoubleType())]))


def _stoch_rsi_frame(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("day")
    rsi = _rsi_ewm(pdf["close"], RSI_N)
    roll = rsi.rolling(RSI_N, min_periods=RSI_N)
    lo, hi = roll.min(), roll.max()
    st = (rsi - lo) / (hi - lo).where(hi > lo)
    return pd.DataFrame({"ticker": pdf["ticker"], "day": pdf["day"], "rsi": rsi, "stoch_rsi": clean(st)})


def stoch_rsi(bars: DataFrame) -> DataFrame:
    """Exponentially smoothed RSI and where it sits within its last 14 values (0 to 1)."""
    return bars.select("ticker", "day", "close").groupBy("ticker").applyInPandas(
        _stoch_rsi_frame, "ticker string, day date, rsi double, stoch_rsi double")


def _trix_frame(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("day")
    a = com_alpha(14)
    t = ewm_adjusted(ewm_adjusted(ewm_adjusted(pdf["close"], a), a), a)
    s = ewm_adjusted(t, com_alpha(9))
    return pd.DataFrame({"ticker": pdf["ticker"], "day": pdf["day"], "trix": t, "signal": s})


def trix(bars: DataFrame) -> DataFrame:
    """Triple adjusted smoothing of the close (``com = 14``): a price level, with a
    ``com = 9`` signal line."""
    return bars.select("ticker", "day", "close").groupBy("ticker").applyInPandas(
        _trix_frame, "ticker string, day date, trix double, signal double")


TABLE_COLUMNS = ["ticker", "day", "close", "sma_5", "sma_15", "sma_30", "sma_60", "macd", "macd_signal",
                 "atr", "adx", "rsi", "profit", "profit_pct"]


def _directional_lines(pdf: pd.DataFrame) -> tuple[pd.Series, pd.Series, pd.Series]:
    """+DI, -DI and the ADX of one series in order of day, with its ``atr``."""
    high, low, alpha = pdf["high"], pdf["low"], 1.0 / ADX_N
    up = (high - high.shift(1)).clip(lower=0)            # NaN on the first bar stays NaN
    down = (low - low.shift(1)).clip(upper=0).abs()
    plus, minus = 100 * ewm_adjusted(up, alpha) / pdf["atr"], 100 * ewm_adjusted(down, alpha) / pdf["atr"]
    dx = clean(100 * (plus - minus).abs() / (plus + minus).abs())
    adx = ewm_adjusted(((ADX_N - 1) * dx.shift(1) + dx) / ADX_N, alpha)
    return clean(plus), clean(minus), clean(adx)


def directional_index(bars: DataFrame) -> DataFrame:
    """Upward (+DI) and downward (-DI) movement per ticker and day relative to the true range, and the ADX."""
    def lines(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day").reset_index(drop=True)
        plus, minus, adx = _directional_lines(pdf)
        return pdf[["ticker", "day"]].assign(plus_di=plus, minus_di=minus, adx=adx)
    return true_range(bars).select("ticker", "day", "high", "low", "atr").groupBy("ticker").applyInPandas(
        lines, "ticker string, day date, plus_di double, minus_di double, adx double")


def _smoothed_frame(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("day").reset_index(drop=True)
    c = pdf["close"]
    macd = ewm_recursive(c, span_alpha(12)) - ewm_recursive(c, span_alpha(26))
    signal = ewm_recursive(macd, span_alpha(9))
    out = pdf[["ticker", "day", "close", "sma_5", "sma_15", "sma_30", "sma_60", "atr", "profit", "profit_pct"]].copy()
    out["macd"], out["macd_signal"] = macd, signal
    out["adx"], out["rsi"] = _directional_lines(pdf)[2], _rsi_ewm(c, RSI_N)
    return out[TABLE_COLUMNS]


def indicator_table(bars: DataFrame) -> DataFrame:
    """Moving averages, MACD, ATR, ADX, RSI and bar profit per ticker and day, keeping
    only bars where every indicator is defined (warm-up rows dropped)."""
    b = true_range(bars)
    for n in SMA_PERIODS:
        b = b.withColumn(f"sma_{n}", rolling_mean("close", n))
    b = b.withColumn("profit", F.col("close") - F.col("open")).withColumn(
        "profit_pct", safe_div(F.col("profit") * 100, F.col("open")))
    cols = ["ticker", "day", "open", "high", "low", "close", "atr", "profit", "profit_pct"] + [
        f"sma_{n}" for n in SMA_PERIODS]
    schema = ", ".join(f"{c} {'string' if c == 'ticker' else 'date' if c == 'day' else 'double'}"
                       for c in TABLE_COLUMNS)
    out = b.select(*cols).groupBy("ticker").applyInPandas(_smoothed_frame, schema)
    return out.dropna()


INPUT_COLUMNS = ["close", "volume", "sma_5", "sma_10", "sma_20", "sma_100", "macd", "macd_signal", "atr", "plus_di",
                 "minus_di", "adx", "rsi", "profit"]


def _input_frame(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("day").reset_index(drop=True)
    macd = ewm_recursive(pdf["close"], span_alpha(12)) - ewm_recursive(pdf["close"], span_alpha(26))
    plus, minus, adx = _directional_lines(pdf)
    return pdf.assign(macd=macd, macd_signal=ewm_recursive(macd, span_alpha(9)), plus_di=plus, minus_di=minus, adx=adx,
                      rsi=_rsi_ewm(pdf["close"], RSI_N))[["ticker", "day", *INPUT_COLUMNS]]


def forecast_inputs(bars: DataFrame) -> DataFrame:
    """``INPUT_COLUMNS`` of every bar, warm-up bars included; what is not defined yet is NULL."""
    b = true_range(bars).withColumn("profit", F.col("close") - F.nullif("open", F.lit(0.0)))
    b = b.withColumns({f"sma_{n}": rolling_mean("close", n) for n in (5, 10, 20, 100)})
    return b.select("ticker", "day", "high", "low", "close", "volume", "atr", "profit", "sma_5", "sma_10", "sma_20", "sma_100") \
        .groupBy("ticker").applyInPandas(_input_frame, "ticker string, day date, " + ", ".join(f"{c} double" for c in INPUT_COLUMNS))
