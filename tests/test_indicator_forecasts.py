import datetime as dt

import numpy as np
import pytest

from tessera.plans import indicator_forecasts as Fc
from tessera.plans.quotes import BARS_SQL
from tessera.sources.tables import SCHEMAS
from tests.oracle import duck

WINDOWS_SQL = f"""
WITH {BARS_SQL},
p AS (SELECT ticker, day, close, row_number() OVER (PARTITION BY ticker ORDER BY day) AS i,
             count(*) OVER (PARTITION BY ticker) AS n FROM bars)
SELECT t.ticker, t.day, list(c.close ORDER BY c.i) FROM p t JOIN p c ON c.ticker = t.ticker AND c.i BETWEEN t.i + 1 AND t.i + 24
WHERE t.i >= 149 AND 10 * (t.i + 1) > 9 * t.n AND t.i + 24 <= t.n GROUP BY t.ticker, t.day
"""


def test_forecast_of_every_test_window(spark, sf001, scratch):
    got = Fc.indicator_forecast(spark, sf001, f"{scratch}/model").collect()
    assert {(r.ticker, r.day): r.actual for r in got} == {(t, d): c for t, d, c in duck(sf001, WINDOWS_SQL)[1]}
    assert all(len(r.predicted) == 24 and np.isfinite(r.predicted).all() for r in got)
    actual, guess = (np.array([r[c] for r in got]) for c in ("actual", "predicted"))
    assert np.mean(np.abs(actual - guess) / actual) < 0.5
    assert spark.read.parquet(f"{scratch}/model/scaling").count() > 0


def test_weights_equal_a_direct_solution(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, Fc.LAGS * len(Fc.INPUT_COLUMNS)))
    close, scale = rng.uniform(5, 9, 200), rng.uniform(1, 2, 200)
    actual = close[:, None] + scale[:, None] * (x[:, :1] * np.arange(1, 25))
    rows = [(a.tolist(), b.tolist(), float(c), float(s)) for a, b, c, s in zip(x, actual, close, scale)]
    train = spark.createDataFrame(rows, "inputs array<double>, actual array<double>, close double, scale double").repartition(3)
    kind, penalty, weights = Fc.fit_candidates(train)[0]
    full = np.hstack([x, np.ones((200, 1))])
    want = np.linalg.solve(full.T @ full + penalty * np.eye(full.shape[1]), full.T @ (x[:, :1] * np.arange(1, 25)))
    assert kind == "linear" and np.allclose(weights, want)


def test_short_series_stay_at_their_last_close(spark, scratch):
    """Two hundred and forty bars leave no window for training; forecasts are finite all the same."""
    day = dt.date(2024, 1, 1)
    rows = [(i, "A (A)", "MAIN40", (day + dt.timedelta(i)).strftime("%d-%m-%Y"), 0.0, 9.0, 7.0, 8.0 + i % 3, None, None, None)
            for i in range(240)]
    spark.createDataFrame(rows, SCHEMAS["quotes"]).write.parquet(f"{scratch}/quotes.parquet")
    got = Fc.indicator_forecast(spark, scratch).collect()
    assert len(got) == 1
    for r in got:
        assert r.predicted == pytest.approx([8.0 + ((r.day - day).days % 3)] * 24)
