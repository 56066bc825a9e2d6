"""Matrix statistics from one Spark aggregation, finished on small dense matrices.

The data are reduced to sufficient statistics (counts, sums, cross products) by a
single aggregation; everything after that - correlation matrices, eigenvectors,
factor solutions, elastic-net coordinate descent - works on ``p x p`` matrices whose
size does not depend on the row count.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cross_products(df: DataFrame, cols: list[str], extra: list[str] = ()) -> DataFrame:
    """One row: ``n``, ``s_i`` = sum of each column and ``p_i_j`` = sum of products (i <= j)
    over rows where all of ``cols`` and ``extra`` are non-NULL."""
    allc = list(cols) + list(extra)
    d = df.select(*[F.col(c).cast("double").alias(c) for c in allc]).dropna()
    aggs = [F.count("*").alias("n")] + [F.sum(c).alias(f"s_{i}") for i, c in enumerate(allc)]
    for i, a in enumerate(allc):
        for j in range(i, len(allc)):
            aggs.append(F.sum(F.col(a) * F.col(allc[j])).alias(f"p_{i}_{j}"))
    return d.agg(*aggs)


def moments_from_row(row, p: int) -> tuple[float, np.ndarray, np.ndarray]:
    """(n, means, sample covariance) from a :func:`cross_products` row (as a mapping)."""
    n = float(row["n"])
    s = np.array([row[f"s_{i}"] for i in range(p)], dtype=float)
    P = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            P[i, j] = P[j, i] = row[f"p_{i}_{j}"]
    mean = s / n
    cov = (P - n * np.outer(mean, mean)) / (n - 1)
    return n, mean, cov


def correlation(cov: np.ndarray) -> np.ndarray:
    sd = np.sqrt(np.diag(cov))
    with np.errstate(divide="ignore", invalid="ignore"):
        return cov / np.outer(sd, sd)


def signed_eigh(R: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors (columns), each sign chosen so its
    largest-magnitude entry is positive."""
    vals, vecs = np.linalg.eigh(R)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for k in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, k])), k] < 0:
            vecs[:, k] = -vecs[:, k]
    return vals, vecs


def principal_axis_factors(R: np.ndarray, k: int, iters: int = 50_000, tol: float = 1e-10) -> np.ndarray:
    """Loadings (p x k) by iterated principal axis factoring, starting from squared
    multiple correlations as communalities.

    The steps shrink ever more slowly where a variable shares next to nothing with the others. If
    they have not settled after ``iters`` rounds, :func:`_fitted_loadings` finishes the solution,
    which must then pass the same test."""
    h = 1.0 - 1.0 / np.diag(np.linalg.inv(R))
    L = None
    for finished in (False, True):
        if finished:
            h = np.clip((_fitted_loadings(R, L) ** 2).sum(axis=1), 0, 1)
        for _ in range(iters):
            Rh = R.copy()
            np.fill_diagonal(Rh, h)
            vals, vecs = signed_eigh(Rh)
            L = vecs[:, :k] * np.sqrt(np.clip(vals[:k], 0, None))
            new_h = np.clip((L ** 2).sum(axis=1), 0, 1)
            if np.max(np.abs(new_h - h)) < tol:
                return L
            h = new_h
    raise RuntimeError(f"factor loadings have not converged after {iters} iterations")


def _fitted_loadings(R: np.ndarray, L: np.ndarray, iters: int = 100) -> np.ndarray:
    """Loadings near ``L`` that reproduce the correlations between different variables (Gauss-Newton
    steps of least length), with communalities of at most 1."""
    p, k = L.shape
    i, j = np.triu_indices(p, 1)
    pair = np.arange(len(i))
    for _ in range(iters):
        over = np.flatnonzero((L ** 2).sum(axis=1) > 1)
        miss = np.concatenate([R[i, j] - (L[i] * L[j]).sum(axis=1), 1 - (L[over] ** 2).sum(axis=1)])
        if np.max(np.abs(miss)) < 1e-14:
            break
        slope = np.zeros((len(miss), p, k))
        slope[pair, i], slope[pair, j] = L[j], L[i]
        slope[len(i) + np.arange(len(over)), over] = 2 * L[over]
        L = L + np.linalg.lstsq(slope.reshape(len(miss), -1), miss, rcond=None)[0].reshape(p, k)
    return L


def elastic_net_gram(G: np.ndarray, c: np.ndarray, n: float, alpha: float, l1_ratio: float,
                     iters: int = 100_000, tol: float = 1e-13) -> np.ndarray:
    """Coefficients minimising ``(1/2n)|y - Xb|^2 + alpha (r |b|_1 + (1 - r)/2 |b|^2)`` for
    centred ``X`` and ``y`` from ``G = X'X`` and ``c = X'y`` (cyclic coordinate descent in
    covariance form)."""
    p = len(c)
    b = np.zeros(p)
    l1, l2 = alpha * l1_ratio, alpha * (1 - l1_ratio)
    diag = np.diag(G) / n
    for _ in range(iters):
        delta = 0.0
        for j in range(p):
            rho = (c[j] - G[j] @ b + G[j, j] * b[j]) / n
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (diag[j] + l2) if diag[j] + l2 > 0 else 0.0
            delta = max(delta, abs(new - b[j]))
            b[j] = new
        if delta < tol * max(1.0, np.abs(b).max()):
            return b
    raise RuntimeError(f"coefficients have not converged after {iters} iterations")
