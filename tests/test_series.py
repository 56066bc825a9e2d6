import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators import series as S
from tessera.plans.quotes import bars


@pytest.fixture(scope="module")
def closes(spark, sf001):
    return bars(spark, sf001).select("ticker", "day", "close", "volume")


def _pdf(df):
    return df.toPandas().sort_values(["ticker", "day"]).reset_index(drop=True)


def test_window_operators_match_pandas(spark, closes):
    out = S.lag_diff(closes, ["ticker"], "day", "close")
    out = S.pct_change(out, ["ticker"], "day", "close", 3)
    out = S.rolling(out, ["ticker"], "day", "close", 5, "max")
    out = S.cumulative(out, ["ticker"], "day", "close", "sum")
    got = _pdf(out)
    g = got.groupby("ticker")["close"]
    assert np.allclose(got.close_diff, g.diff(), equal_nan=True)
    assert np.allclose(got.close_pct, 100 * g.pct_change(3), equal_nan=True)
    assert np.allclose(got.close_max5, g.transform(lambda s: s.rolling(5).max()), equal_nan=True)
    assert np.allclose(got.close_cumsum, g.cumsum())


def test_ewm_matches_pandas(spark, closes):
    got = _pdf(S.ewm(closes, ["ticker"], "day", ["close"], 0.2, adjust=True, min_periods=3))
    ref = got.groupby("ticker")["close"].transform(lambda s: s.ewm(alpha=0.2, adjust=True, min_periods=3).mean())
    assert np.allclose(got.close_ewm, ref, equal_nan=True)


def test_fill_and_asof(spark):
    # Made-up series with gaps for the test.
    rows = [("a", "2024-01-01", 1.0), ("a", "2024-01-03", None), ("a", "2024-01-05", 5.0), ("b", "2024-01-03", 7.0)]
    df = spark.createDataFrame(rows, "k string, d string, v double").withColumn("d", F.to_date("d"))
    fw = {(r.k, str(r.d)): r.v for r in S.fill_forward(df, ["k"], "d", ["v"]).collect()}
    bw = {(r.k, str(r.d)): r.v for r in S.fill_backward(df, ["k"], "d", ["v"]).collect()}
    assert fw[("a", "2024-01-03")] == 1.0 and bw[("a", "2024-01-03")] == 5.0
    cal = spark.createDataFrame([(f"2024-01-0{i}",) for i in (1, 2, 4, 5, 6)], "d string").withColumn("d", F.to_date("d"))
    got = {(r.k, str(r.d)): r.v for r in S.asof_align(df.where(F.col("v").isNotNull()), ["k"], "d", cal, ["v"]).collect()}
    assert got == {("a", "2024-01-01"): 1.0, ("a", "2024-01-02"): 1.0, ("a", "2024-01-04"): 1.0,
                   ("a", "2024-01-05"): 5.0, ("a", "2024-01-06"): 5.0, ("b", "2024-01-04"): 7.0,
                   ("b", "2024-01-05"): 7.0, ("b", "2024-01-06"): 7.0}


def test_resample_pivot_pack(spark, closes):
    yearly = S.resample(closes, ["ticker"], "day", "year", "close", how="last").toPandas()
    p = _pdf(closes)
    ref = p.assign(y=pd.to_datetime(p.day).dt.year).groupby(["ticker", "y"]).close.last()
    assert len(yearly) == len(ref)
    assert sorted(yearly.close) == pytest.approx(sorted(ref.values))
    wide = S.pivot_panel(closes, "day", "ticker", "close")
    assert len(wide.columns) == 1 + p.ticker.nunique()
    packed = S.pack_series(closes, ["ticker"], "day", ["close", "volume"]).toPandas()
    first = packed.iloc[0]
    series = p[p.ticker == first.ticker]
    assert [v[0] for v in first["values"]] == pytest.approx(list(series.close))
