import itertools
import math

import numpy as np
import pytest

from tessera.functions.special import chi2_sf, t_ppf
from tessera.operators.stats import principal_axis_factors
from tessera.plans import analysis as N
from tessera.plans.applicants import NUMERIC
from tests.oracle import duck


def _matrix(data_dir, cols=NUMERIC, where=""):
    _, rows = duck(data_dir, f"SELECT {', '.join(cols)} FROM applicants WHERE "
                             + " AND ".join(f"{c} IS NOT NULL" for c in cols) + where)
    return np.array(rows, dtype=float)


def test_special_functions_known_values():
    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert chi2_sf(18.307038053275146, 10) == pytest.approx(0.05, rel=1e-9)
    assert t_ppf(0.975, 10) == pytest.approx(2.228138851986274, rel=1e-9)
    assert t_ppf(0.975, 1e6) == pytest.approx(1.959966, rel=1e-5)


def test_adequacy_and_pca_match_numpy(spark, sf001):
    X = _matrix(sf001)
    R = np.corrcoef(X.T)
    got = {r.variable: r for r in N.factor_adequacy(spark, sf001).collect()}
    Q = np.linalg.inv(R)
    A = -Q / np.sqrt(np.outer(np.diag(Q), np.diag(Q)))
    off = ~np.eye(len(R), dtype=bool)
    s, a = (R ** 2 * off).sum(0), (A ** 2 * off).sum(0)
    for i, c in enumerate(NUMERIC):
        assert got[c].kmo == pytest.approx(s[i] / (s[i] + a[i]), rel=1e-9)
    n, p = X.shape
    chi2 = -(n - 1 - (2 * p + 5) / 6) * math.log(np.linalg.det(R))
    assert got["overall"].chi2 == pytest.approx(chi2, rel=1e-8) and got["overall"].df == 21
    vals = np.sort(np.linalg.eigvalsh(R))[::-1]
    pca = sorted(N.applicant_pca(spark, sf001).collect(), key=lambda r: r.component)
    assert [r.eigenvalue for r in pca] == pytest.approx(list(vals), rel=1e-9)
    for r in pca:
        v = np.array(r.loadings)
        assert np.linalg.norm(R @ v - r.eigenvalue * v) < 1e-8 and v[np.argmax(np.abs(v))] > 0
    scores = {r.applicant_id: r.scores for r in N.pca_scores(spark, sf001).collect()}
    assert len(scores) == n
    Z = (X - X.mean(0)) / X.std(0)
    first = np.array([v for v in scores.values()])
    assert np.var(first[:, 0]) == pytest.approx(vals[0], rel=1e-6)
    assert abs(np.mean(Z @ np.array(pca[0].loadings))) < 1e-9


def test_factor_analysis_reproduces_correlations(spark, sf001):
    m = N.factor_loadings(spark, sf001).collect()[0]
    L = np.array(m.loadings).reshape(len(NUMERIC), N.N_FACTORS)
    R = np.corrcoef(_matrix(sf001).T)
    off = ~np.eye(len(R), dtype=bool)
    assert np.abs((L @ L.T - R)[off]).max() < 0.2
    assert N.factor_analysis(spark, sf001).count() == len(_matrix(sf001))


def test_factors_settle_with_a_nearly_unrelated_variable():
    # Made-up correlations: the last but one variable hardly shares anything with the others.
    R = np.array([[1, .836, .837, -.009, -.016, 3e-4, .408], [.836, 1, .991, .105, .053, 2.5e-4, .731],
                  [.837, .991, 1, .107, .054, 2.5e-4, .717], [-.009, .105, .107, 1, .023, -1e-4, .164],
                  [-.016, .053, .054, .023, 1, -2e-4, .071], [3e-4, 2.5e-4, 2.5e-4, -1e-4, -2e-4, 1, 2e-4],
                  [.408, .731, .717, .164, .071, 2e-4, 1]])
    L = principal_axis_factors(R, 5)
    assert np.abs((L @ L.T - R)[~np.eye(7, dtype=bool)]).max() < 1e-9 and (L ** 2).sum(axis=1).max() < 1 + 1e-9


def test_linear_fit_matches_numpy(spark, sf001):
    XY = _matrix(sf001, ["rating", "credit_limit"])
    x, y = XY[:, 0], XY[:, 1]
    b, a = np.polyfit(x, y, 1)
    rss = float(((y - a - b * x) ** 2).sum())
    rows = {r.x: r for r in N.limit_linear_fit(spark, sf001).collect()}
    assert len(rows) == 9
    r = rows[500.0]
    n = len(x)
    s = math.sqrt(rss / (n - 2))
    half = t_ppf(0.975, n - 2) * s * math.sqrt(1 / n + (500 - x.mean()) ** 2 / ((x - x.mean()) ** 2).sum())
    assert (r.slope, r.intercept, r.rse) == pytest.approx((b, a, s), rel=1e-8)
    assert (r.lo, r.hi) == pytest.approx((a + 500 * b - half, a + 500 * b + half), rel=1e-8)


def test_penalized_regression_satisfies_kkt(spark, sf001):
    base = N.BASE
    X = _matrix(sf001, base + ["balance"], " AND age BETWEEN 18 AND 99 AND education BETWEEN 5 AND 20 "
                                           "AND applied_at < TIMESTAMP '2025-07-01'")
    y = X[:, -1]
    Z = (X[:, :-1] - X[:, :-1].mean(0)) / X[:, :-1].std(0)
    feats = [Z[:, i] for i in range(len(base))] + [Z[:, i] * Z[:, j] for i, j in
                                                     itertools.combinations_with_replacement(range(len(base)), 2)]
    F_ = np.column_stack(feats)
    F_ = (F_ - F_.mean(0)) / F_.std(0)
    names = N.poly_names()
    coef = {(r.model, r.feature): r.coefficient for r in N.penalized_regression(spark, sf001).collect()}
    n = len(y)
    for model, r in N.PENALTIES.items():
        b = np.array([coef[(model, f)] for f in names])
        c0 = coef[(model, "intercept")]
        assert c0 == pytest.approx(y.mean(), rel=1e-9)
        grad = F_.T @ (y - c0 - F_ @ b) / n - N.ALPHA * (1 - r) * b
        for g, bj in zip(grad, b):
            if abs(bj) > 1e-9:
                assert g == pytest.approx(N.ALPHA * r * np.sign(bj), abs=1e-5)
            else:
                assert abs(g) <= N.ALPHA * r + 1e-5
