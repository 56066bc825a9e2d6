import datetime as dt
import itertools
import math

import numpy as np
import pytest
from tessera.operators.portfolio import pairwise_moments


def test_tiles_do_not_change_moments(spark):
    rng = np.random.default_rng(8)  # made-up returns with gaps
    rows = [("M", f"t{k:02}", dt.date(2020, 1, 1) + dt.timedelta(days=d), float(rng.normal()))
            for k in range(14) for d in range(400) if rng.random() < 0.8]
    r = spark.createDataFrame(rows, "market string, ticker string, day date, r double")
    whole, tiled = (pairwise_moments(r, 256, tile).toPandas().sort_values(["market", "ticker_a", "ticker_b"]) for tile in (512, 4))
    assert len(whole) == len(tiled) == 105 and (whole.iloc[:, :4].to_numpy() == tiled.iloc[:, :4].to_numpy()).all()
    assert np.allclose(whole.iloc[:, 4:].to_numpy(float), tiled.iloc[:, 4:].to_numpy(float))


def _random_problem(n, seed):
    rng = np.random.default_rng(seed)
    a = rng.normal(size=(200, n)) * 0.01 + rng.normal(size=n) * 0.001
    return np.cov(a.T), a.mean(axis=0)


def _simplex_grid(n, steps=40):
    for c in itertools.product(range(steps + 1), repeat=n - 1):
        if sum(c) <= steps:
            yield np.array(list(c) + [steps - sum(c)]) / steps


def _segment_min_vol(S, mu, t, steps=200_001):
    # With three assets, {w >= 0, sum w = 1, w.mu = t} is a segment: scan it densely.
    A = np.vstack([np.ones(3), mu])
    w0 = np.linalg.lstsq(A, np.array([1.0, t]), rcond=None)[0]
    d = np.linalg.svd(A)[2][-1]
    lo, hi = -np.inf, np.inf
    for wi, di in zip(w0, d):
        if abs(di) > 1e-15:
            if di > 0:
                lo = max(lo, -wi / di)
            else:
                hi = min(hi, -wi / di)
    s = np.linspace(lo, hi, steps)
    W = w0[None, :] + s[:, None] * d[None, :]
    return float(np.sqrt(np.einsum("ij,jk,ik->i", W, S, W).min()))
