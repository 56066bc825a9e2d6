import math
from collections import defaultdict

import pytest

from tessera.plans import quotes as Q
from tests.oracle import assert_same, duck

CASES = [
    (Q.quote_store_dedup, Q.QUOTE_STORE_DEDUP_SQL, ["ticker", "day"]),
    (Q.trading_days_per_year, Q.TRADING_DAYS_PER_YEAR_SQL, ["year"]),
    (Q.ticker_coverage, Q.TICKER_COVERAGE_SQL, ["ticker"]),
    (Q.price_panel, Q.PRICE_PANEL_SQL, ["day", "ticker"]),
    (Q.quote_rsi_sma, Q.QUOTE_RSI_SMA_SQL, ["ticker", "day"]),
    (Q.quote_stochastic, Q.QUOTE_STOCHASTIC_SQL, ["ticker", "day"]),
    (Q.quote_rate_of_change, Q.QUOTE_RATE_OF_CHANGE_SQL, ["ticker", "day"]),
    (Q.quote_money_flow, Q.QUOTE_MONEY_FLOW_SQL, ["ticker", "day"]),
    (Q.asset_return_stats, Q.ASSET_RETURN_STATS_SQL, ["ticker"]),
    (Q.historical_annual_return, Q.HISTORICAL_ANNUAL_RETURN_SQL, ["ticker"]),
    (Q.chronological_split, Q.CHRONOLOGICAL_SPLIT_SQL, ["ticker", "day"]),
    (Q.lookback_windows, Q.LOOKBACK_WINDOWS_SQL, ["ticker", "day"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_quote_jobs_match_sql(spark, request, fn, sql, key, which):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(spark, data_dir), data_dir, sql, key)


# ---------------------------------------------------------------- brute-force loops

def _bars(data_dir):
    _, rows = duck(data_dir, f"WITH {Q.BARS_SQL} SELECT ticker, day, open, high, low, close FROM bars ORDER BY ticker, day")
    series = defaultdict(list)
    for t, d, o, h, l, c in rows:
        series[t].append((d, o, h, l, c))
    return series


def _adjusted(xs, alpha, min_periods=0):
    out, num, den, cnt = [], 0.0, 0.0, 0
    for x in xs:
        num *= 1 - alpha
        den *= 1 - alpha
        if x is not None:
            num += x
            den += 1
            cnt += 1
        out.append(num / den if den > 0 and cnt >= max(min_periods, 1) else None)
    return out


def _recursive(xs, alpha):
    out, y = [], None
    for x in xs:
        y = x if y is None else (1 - alpha) * y + alpha * x
        out.append(y)
    return out


def _rsi(closes):
    ch = [None] + [closes[i] - closes[i - 1] for i in range(1, len(closes))]
    up = _adjusted([None if c is None else max(c, 0.0) for c in ch], 1 / 14, 14)
    dn = _adjusted([None if c is None else max(-c, 0.0) for c in ch], 1 / 14, 14)
    return [None if u is None or u + d == 0 else 100 * u / (u + d) for u, d in zip(up, dn)]


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)


def test_trix_matches_loop(spark, sf001):
    got = {(r.ticker, r.day): (r.trix, r.signal) for r in Q.quote_trix(spark, sf001).collect()}
    for t, rows in _bars(sf001).items():
        a = 1 / 15
        tr = _adjusted(_adjusted(_adjusted([r[4] for r in rows], a), a), a)
        sg = _adjusted(tr, 1 / 10)
        for (d, *_), x, s in zip(rows, tr, sg):
            assert _close(got[(t, d)][0], x) and _close(got[(t, d)][1], s)


def test_stoch_rsi_matches_loop(spark, sf001):
    got = {(r.ticker, r.day): (r.rsi, r.stoch_rsi) for r in Q.quote_stoch_rsi(spark, sf001).collect()}
    for t, rows in _bars(sf001).items():
        rsi = _rsi([r[4] for r in rows])
        for i, (d, *_) in enumerate(rows):
            win = rsi[max(0, i - 13): i + 1]
            st = None
            if len(win) == 14 and None not in win and max(win) > min(win):
                st = (rsi[i] - min(win)) / (max(win) - min(win))
            assert _close(got[(t, d)][0], rsi[i]) and _close(got[(t, d)][1], st)


def test_indicator_table_matches_loop(spark, sf001):
    got = {(r.ticker, r.day): r for r in Q.quote_indicator_table(spark, sf001).collect()}
    expected = 0
    for t, rows in _bars(sf001).items():
        o = [r[1] for r in rows]
        h = [r[2] for r in rows]
        lo = [r[3] for r in rows]
        c = [r[4] for r in rows]
        n = len(rows)
        sma = {k: [sum(c[i - k + 1:i + 1]) / k if i >= k - 1 else None for i in range(n)] for k in (5, 15, 30, 60)}
        e12, e26 = _recursive(c, 2 / 13), _recursive(c, 2 / 27)
        macd = [a - b for a, b in zip(e12, e26)]
        sig = _recursive(macd, 2 / 10)
        tr = [h[0] - lo[0]] + [max(h[i] - lo[i], abs(h[i] - c[i - 1]), abs(lo[i] - c[i - 1])) for i in range(1, n)]
        atr = [sum(tr[i - 13:i + 1]) / 14 if i >= 13 else None for i in range(n)]
        dmp = [None] + [max(h[i] - h[i - 1], 0.0) for i in range(1, n)]
        dmm = [None] + [abs(min(lo[i] - lo[i - 1], 0.0)) for i in range(1, n)]
        ap, am = _adjusted(dmp, 1 / 14), _adjusted(dmm, 1 / 14)
        dip = [None if x is None or a is None else 100 * x / a for x, a in zip(ap, atr)]
        dim = [None if x is None or a is None else 100 * x / a for x, a in zip(am, atr)]
        dx = [None if p is None or m is None or p + m == 0 else 100 * abs(p - m) / abs(p + m) for p, m in zip(dip, dim)]
        sm = [None] + [None if dx[i - 1] is None or dx[i] is None else (13 * dx[i - 1] + dx[i]) / 14 for i in range(1, n)]
        adx = _adjusted(sm, 1 / 14)
        rsi = _rsi(c)
        for i, (d, *_) in enumerate(rows):
            profit = c[i] - o[i]
            pct = None if o[i] == 0 else 100 * profit / o[i]
            vals = [sma[5][i], sma[15][i], sma[30][i], sma[60][i], macd[i], sig[i], atr[i], adx[i], rsi[i], profit, pct]
            if any(v is None for v in vals):
                assert (t, d) not in got
                continue
            expected += 1
            r = got[(t, d)]
            mine = [r.sma_5, r.sma_15, r.sma_30, r.sma_60, r.macd, r.macd_signal, r.atr, r.adx, r.rsi, r.profit, r.profit_pct]
            assert all(_close(a, b) for a, b in zip(mine, vals)), (t, d, mine, vals)
    assert expected == len(got)


def test_store_writes_partitioned_and_rerun_is_stable(spark, sf0001, scratch):
    Q.store_quote_bars(spark, sf0001, f"{scratch}/one")
    Q.store_quote_bars(spark, sf0001, f"{scratch}/two")
    first, second = spark.read.parquet(f"{scratch}/one/bars"), spark.read.parquet(f"{scratch}/two/bars")
    assert "market" in first.columns
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    bad = spark.read.parquet(f"{scratch}/one/quarantine")
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {"impossible_day", "no_close"}
    with pytest.raises(Exception):
        Q.store_quote_bars(spark, sf0001, f"{scratch}/one")   # an existing folder is never replaced


def test_sequence_export_and_rl_feed(spark, sf001, scratch):
    ds = Q.sequence_dataset_export(spark, sf001, scratch)
    rows = ds.collect()
    assert rows and all(len(r.inputs) == 50 and len(r.labels) == 24 for r in rows)
    assert all(0.0 <= x <= 1.0 for r in rows if r.split == "train" for x in r.inputs)
    assert spark.read.parquet(f"{scratch}/scaling_bounds").count() > 0
    feed = Q.rl_window_feed(spark, sf001).collect()
    assert feed and all(len(r.close_rel) == 50 and r.close_rel[-1] == 1.0 for r in feed)
    assert all(-10 <= v <= 10 for r in feed for v in r.volume_z)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_sequence_windows_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(Q.sequence_dataset_export(spark, d), d, Q.SEQUENCE_DATASET_EXPORT_SQL, ["ticker", "split", "start_day"])


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_rl_feed_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(Q.rl_window_feed(spark, d), d, Q.RL_WINDOW_FEED_SQL, ["ticker", "day"])


def test_trix_matches_sql(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert_same(Q.quote_trix(spark, d), d, Q.QUOTE_TRIX_SQL, ["ticker", "day"])


def test_stoch_rsi_matches_sql(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert_same(Q.quote_stoch_rsi(spark, d), d, Q.QUOTE_STOCH_RSI_SQL, ["ticker", "day"])
