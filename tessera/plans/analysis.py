"""Multivariate analysis of the numeric applicant columns: factor adequacy, principal
components, factor analysis, a least-squares line with a confidence band, and
penalised polynomial regressions.

Each job reduces the table with one or two Spark aggregations and finishes on the
resulting small matrices in a ``mapInPandas`` step over the one-row aggregate, so the
finish runs on an executor and nothing is collected by the caller.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.special import chi2_sf, t_ppf
from tessera.operators import stats as st
from tessera.plans.applicants import NUMERIC, SPLIT_DAY
from tessera.sources.tables import read_table

N_COMPONENTS_KEPT = 3
N_FACTORS = 5
BAND_XS = [100.0 * i for i in range(1, 10)]
BASE = ["income", "credit_limit", "rating", "cards", "age", "education"]
PENALTIES = {"ridge": 0.0, "lasso": 1.0, "elastic_net": 0.5}
ALPHA = 1.0


def _finish(agg: DataFrame, fn, schema: str) -> DataFrame:
    return agg.mapInPandas(lambda it: (fn(pdf.iloc[0]) for pdf in it if len(pdf)), schema)


def _numeric(spark, data_dir):
    return read_table(spark, data_dir, "applicants")


# ------------------------------------------------------------------ adequacy and components

def factor_adequacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaiser-Meyer-Olkin adequacy per variable and overall, with Bartlett's sphericity test."""
    p = len(NUMERIC)

    def finish(row) -> pd.DataFrame:
        n, _, cov = st.moments_from_row(row, p)
        R = st.correlation(cov)
        Q = np.linalg.inv(R)
        A = -Q / np.sqrt(np.outer(np.diag(Q), np.diag(Q)))
        off = ~np.eye(p, dtype=bool)
        S_j = np.where(off, R ** 2, 0).sum(axis=0)
        A_j = np.where(off, A ** 2, 0).sum(axis=0)
        kmo = S_j / (S_j + A_j)
        overall = S_j.sum() / (S_j.sum() + A_j.sum())
        chi2 = -(n - 1 - (2 * p + 5) / 6) * math.log(np.linalg.det(R))
        df = p * (p - 1) // 2
        pv = chi2_sf(chi2, df)
        rows = [(c, float(k), None, None, None, None) for c, k in zip(NUMERIC, kmo)]
        rows.append(("overall", float(overall), chi2, df, pv, bool(overall > 0.6 and pv < 0.001)))
        return pd.DataFrame(rows, columns=["variable", "kmo", "chi2", "df", "p_value", "suitable"])
    return _finish(st.cross_products(_numeric(spark, data_dir), NUMERIC), finish,
                   "variable string, kmo double, chi2 double, df long, p_value double, suitable boolean")


def _pca_model(spark, data_dir) -> DataFrame:
    p = len(NUMERIC)

    def finish(row) -> pd.DataFrame:
        n, mean, cov = st.moments_from_row(row, p)
        vals, vecs = st.signed_eigh(st.correlation(cov))
        sd_pop = np.sqrt(np.diag(cov) * (n - 1) / n)
        return pd.DataFrame({"eigenvalues": [vals.tolist()], "vectors": [vecs.T.ravel().tolist()],
                             "mean": [mean.tolist()], "sd": [sd_pop.tolist()]})
    return _finish(st.cross_products(_numeric(spark, data_dir), NUMERIC), finish,
                   "eigenvalues array<double>, vectors array<double>, mean array<double>, sd array<double>")


def applicant_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eigenvalues of the correlation matrix with explained, cumulative and retained shares,
    the Kaiser flag and unit loadings (largest entry positive) per component."""
    p = len(NUMERIC)
    m = _pca_model(spark, data_dir)
    comps = m.select("eigenvalues", "vectors", F.posexplode("eigenvalues").alias("k0", "eig"))
    total = F.aggregate("eigenvalues", F.lit(0.0), lambda a, x: a + x)
    kept = F.aggregate(F.slice("eigenvalues", 1, N_COMPONENTS_KEPT), F.lit(0.0), lambda a, x: a + x)
    cum = F.aggregate(F.slice("eigenvalues", 1, F.col("k0") + 1), F.lit(0.0), lambda a, x: a + x)
    return comps.select((F.col("k0") + 1).cast("int").alias("component"), F.col("eig").alias("eigenvalue"),
                        (F.col("eig") / F.lit(float(p))).alias("share"), (cum / F.lit(float(p))).alias("cumulative"),
                        F.when(F.col("k0") < N_COMPONENTS_KEPT, F.col("eig") / kept).alias("retained_share"),
                        (F.col("eig") > 1).alias("kaiser"),
                        F.slice("vectors", F.col("k0") * p + 1, p).alias("loadings"))


def _project(df: DataFrame, model: DataFrame, weights_col: str, k: int, p: int, name: str) -> DataFrame:
    """Scores ``sum_j z_j w[j, c]`` for c < k, where ``z`` is standardised with the model's
    mean and population std; the one-row model is sent to every task."""
    j = df.crossJoin(F.broadcast(model))
    z = F.array(*[(F.col(c) - F.col("mean")[i]) / F.col("sd")[i] for i, c in enumerate(NUMERIC)])
    j = j.withColumn("_z", z)
    score = lambda c: F.aggregate(F.sequence(F.lit(0), F.lit(p - 1)), F.lit(0.0),
                                  lambda a, i: a + F.element_at("_z", i + 1) * F.element_at(weights_col, i * k + c + 1))
    return j.select("applicant_id", F.array(*[score(c) for c in range(k)]).alias(name))


def pca_scores(spark: SparkSession, data_dir: str, k: int = N_COMPONENTS_KEPT) -> DataFrame:
    """Scores of every complete applicant on the first ``k`` principal components."""
    p = len(NUMERIC)
    m = _pca_model(spark, data_dir)
    # Loadings as a p x k row-major matrix (variable-major) for the projection.
    w = m.select("mean", "sd", F.flatten(F.transform(F.sequence(F.lit(0), F.lit(p - 1)),
                 lambda i: F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                                       lambda c: F.element_at("vectors", c * p + i + 1)))).alias("w"))
    rows = _numeric(spark, data_dir).dropna(subset=NUMERIC)
    return _project(rows, w, "w", k, p, "scores")


def write_pca_scores(spark: SparkSession, data_dir: str, path: str) -> None:
    pca_scores(spark, data_dir).write.mode("errorifexists").parquet(path)


def factor_loadings(spark: SparkSession, data_dir: str, k: int = N_FACTORS) -> DataFrame:
    """(variable, factor, loading) of a ``k``-factor principal axis solution, with the
    regression-method score weights ``R^-1 L`` alongside."""
    p = len(NUMERIC)

    def finish(row) -> pd.DataFrame:
        n, mean, cov = st.moments_from_row(row, p)
        R = st.correlation(cov)
        L = st.principal_axis_factors(R, k)
        W = np.linalg.solve(R, L)
        sd_pop = np.sqrt(np.diag(cov) * (n - 1) / n)
        return pd.DataFrame({"loadings": [L.ravel().tolist()], "w": [W.ravel().tolist()],
                             "mean": [mean.tolist()], "sd": [sd_pop.tolist()]})
    return _finish(st.cross_products(_numeric(spark, data_dir), NUMERIC), finish,
                   "loadings array<double>, w array<double>, mean array<double>, sd array<double>")


def factor_analysis(spark: SparkSession, data_dir: str, k: int = N_FACTORS) -> DataFrame:
    """Factor scores of every complete applicant on ``k`` principal-axis factors
    (regression method); :func:`factor_loadings` gives the loadings."""
    p = len(NUMERIC)
    model = factor_loadings(spark, data_dir, k)
    rows = _numeric(spark, data_dir).dropna(subset=NUMERIC)
    return _project(rows, model, "w", k, p, "factor_scores")


# ------------------------------------------------------------------ regression band

def limit_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of credit limit on rating, with r2, RMSE, residual standard error
    and a 95% confidence band for the mean at ratings 100..900."""
    a = _numeric(spark, data_dir).where(F.col("rating").isNotNull() & F.col("credit_limit").isNotNull())
    y, x = F.col("credit_limit").cast("double"), F.col("rating").cast("double")
    agg = a.agg(F.regr_count(y, x).alias("n"), F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"),
                F.regr_sxy(y, x).alias("sxy"), F.regr_avgx(y, x).alias("mx"), F.regr_avgy(y, x).alias("my"))

    def finish(row) -> pd.DataFrame:
        n, sxx, syy, sxy, mx, my = (float(row[c]) for c in ("n", "sxx", "syy", "sxy", "mx", "my"))
        b = sxy / sxx
        a0 = my - b * mx
        rss = max(syy - b * sxy, 0.0)
        s = math.sqrt(rss / (n - 2))
        t = t_ppf(0.975, n - 2)
        out = []
        for xv in BAND_XS:
            fit = a0 + b * xv
            half = t * s * math.sqrt(1 / n + (xv - mx) ** 2 / sxx)
            out.append((xv, fit, fit - half, fit + half, a0, b, int(n), 1 - rss / syy, math.sqrt(rss / n), s))
        return pd.DataFrame(out, columns=["x", "fitted", "lo", "hi", "intercept", "slope", "n", "r2", "rmse", "rse"])
    return _finish(agg, finish, "x double, fitted double, lo double, hi double, intercept double, slope double, "
                                "n long, r2 double, rmse double, rse double")


# ------------------------------------------------------------------ penalised regressions

def poly_names(base: list[str] = BASE) -> list[str]:
    names = list(base)
    for i, j in itertools.combinations_with_replacement(range(len(base)), 2):
        names.append("*".join(sorted((base[i], base[j]))))
    return names


def penalized_regression(spark: SparkSession, data_dir: str, alpha: float = ALPHA) -> DataFrame:
    """Ridge, lasso and elastic-net coefficients of balance on the standardised degree-2
    polynomial features of the standardised numeric columns.

    Two aggregations (base moments, then feature cross products) reduce the data to a
    27 x 27 Gram matrix; coordinate descent solves the exact objective on it."""
    a = _numeric(spark, data_dir).where(
        F.col("income").isNotNull() & F.col("rating").isNotNull() & F.col("age").between(18, 99)
        & F.col("education").between(5, 20) & (F.col("applied_at") < F.lit(SPLIT_DAY)))
    base = a.agg(*[F.avg(c).alias(f"m_{c}") for c in BASE], *[F.stddev_pop(c).alias(f"s_{c}") for c in BASE])
    j = a.withColumn("_one", F.lit(1)).join(base.withColumn("_one", F.lit(1)), "_one")
    z = {c: (F.col(c) - F.col(f"m_{c}")) / F.col(f"s_{c}") for c in BASE}
    feats = [z[c] for c in BASE] + [z[BASE[i]] * z[BASE[k]]
                                    for i, k in itertools.combinations_with_replacement(range(len(BASE)), 2)]
    names = poly_names()
    cols = [f"f{i}" for i in range(len(feats))]
    d = j.select(*[f.alias(c) for f, c in zip(feats, cols)], F.col("balance").cast("double").alias("y"))
    agg = st.cross_products(d, cols, ["y"])
    p = len(cols)

    def finish(row) -> pd.DataFrame:
        n, mean, cov = st.moments_from_row(row, p + 1)
        C = cov * (n - 1)                         # centred cross products
        sd = np.sqrt(np.diag(C)[:p] / n)
        ok = sd > 0
        scale = np.where(ok, sd, 1.0)
        G = C[:p, :p] / np.outer(scale, scale)
        c = C[:p, p] / scale
        G[~ok, :] = 0
        G[:, ~ok] = 0
        c[~ok] = 0
        out = []
        for model, r in PENALTIES.items():
            b = st.elastic_net_gram(G, c, n, alpha, r)
            out += [(model, nm, float(v)) for nm, v in zip(names, b)]
            out.append((model, "intercept", float(mean[p])))
        return pd.DataFrame(out, columns=["model", "feature", "coefficient"])
    return _finish(agg, finish, "model string, feature string, coefficient double")
