"""Model-building blocks: a population-std scaler stage, deterministic fold assignment,
random Fourier features and evaluation metrics.

Fitted preprocessing always lives inside the saved ``PipelineModel``, so the scaling
learned on training rows is the one applied at scoring time.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import unit_uniform
from tessera.operators.ordering import prefix_sums, with_position
from tessera.operators.percentiles import percentile_report

#: Rows in a partition that models are fitted on again and again: a pass costs more than the start of its tasks.
FIT_ROWS = 50_000


class _ScalerParams(HasInputCols, HasOutputCols):
    means = Param(Params._dummy(), "means", "fitted means", TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "fitted population standard deviations", TypeConverters.toListFloat)


class PopulationStandardScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Z-scores with the population standard deviation (``ddof = 0``), fitted on the rows
    given to ``fit``; a zero deviation maps the column to 0. MLlib's ``StandardScaler``
    only offers the sample deviation."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "PopulationStandardScalerModel":
        cols = self.getInputCols()
        row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                     *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
        model = PopulationStandardScalerModel()
        model._set(inputCols=cols, outputCols=self.getOutputCols(),
                   means=[float(row[f"m{i}"]) for i in range(len(cols))],
                   stds=[float(row[f"s{i}"]) for i in range(len(cols))])
        return model


class PopulationStandardScalerModel(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, o, m, s in zip(self.getInputCols(), self.getOutputCols(), self.getOrDefault(self.means),
                              self.getOrDefault(self.stds)):
            out[o] = F.lit(0.0) if s == 0 else (F.col(c).cast("double") - m) / s
        return df.withColumns(out)


def balanced_folds(df: DataFrame, k: int, seed: int, id_col: str) -> DataFrame:
    """Add ``fold`` in 1..k so that fold sizes differ by at most one: rows are ordered by a
    seeded hash of ``id_col`` and dealt out round-robin by their global position."""
    h = with_position(df.withColumn("_h", unit_uniform(seed, id_col)), ["_h", id_col], "_pos")
    return h.withColumn("fold", (F.col("_pos") % k + 1).cast("int")).drop("_h", "_pos")


def random_fourier_features(x: Column, dim: int, gamma: float, out_dim: int, seed: int) -> Column:
    """``sqrt(2/D) cos(W x + b)`` approximating the RBF kernel ``exp(-gamma |x - y|^2)``
    (Rahimi and Recht, 2007); ``x`` is an array column of length ``dim``. The random
    matrix is drawn from ``seed``; the projection is one NumPy product per Arrow batch."""
    rng = np.random.default_rng(seed)
    W = rng.normal(0.0, math.sqrt(2 * gamma), size=(dim, out_dim))
    b = rng.uniform(0, 2 * math.pi, size=out_dim)
    scale = math.sqrt(2.0 / out_dim)

    def project(batch: pd.Series) -> pd.Series:
        X = np.stack(batch.to_numpy()) if len(batch) else np.zeros((0, dim))
        return pd.Series(list(scale * np.cos(X @ W + b)))
    return array_to_vector(F.pandas_udf(project, T.ArrayType(T.DoubleType()))(x))


# ------------------------------------------------------------------ metrics

def regression_metrics(df: DataFrame, y: str, yhat: str) -> DataFrame:
    """MSE, RMSE, R2 and residual standard error ``sqrt(RSS / (n - 2))``."""
    r = F.col(y).cast("double") - F.col(yhat)
    agg = df.agg(F.count("*").alias("n"), F.sum(r * r).alias("rss"), F.var_pop(F.col(y).cast("double")).alias("vy"))
    return agg.select("n", (F.col("rss") / F.col("n")).alias("mse"), F.sqrt(F.col("rss") / F.col("n")).alias("rmse"),
                      (1 - F.col("rss") / (F.col("vy") * F.col("n"))).alias("r2"),
                      F.sqrt(F.col("rss") / (F.col("n") - 2)).alias("rse"))


def forecast_errors(df: DataFrame, y: str, yhat: str, by: list[str] = ()) -> DataFrame:
    """MAE, MAPE and median absolute percentage error."""
    errors = df.withColumn("_ape", F.abs((F.col(y) - F.col(yhat)) / F.col(y)) * 100)
    return percentile_report(errors, by, "_ape", {0.5: "mdape"}, interpolate=True, aggs=[
        F.avg(F.abs(F.col(y) - F.col(yhat))).alias("mae"), F.avg("_ape").alias("mape")])


def confusion_matrix(df: DataFrame, y: str, yhat: str) -> DataFrame:
    return df.groupBy(F.col(y).alias("actual"), F.col(yhat).alias("predicted")).agg(F.count("*").alias("n"))


def binary_report(df: DataFrame, y: str, yhat: str) -> DataFrame:
    """Accuracy, precision, recall and specificity of a 0/1 prediction."""
    t, p = F.col(y) == 1, F.col(yhat) == 1
    a = df.agg(F.count_if(t & p).alias("tp"), F.count_if(~t & p).alias("fp"), F.count_if(t & ~p).alias("fn"),
               F.count_if(~t & ~p).alias("tn"))
    d = lambda x, z: F.try_divide(x.cast("double"), z.cast("double"))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return a.select("tp", "fp", "fn", "tn", d(tp + tn, tp + fp + fn + tn).alias("accuracy"),
                    d(tp, tp + fp).alias("precision"), d(tp, tp + fn).alias("recall"),
                    d(tn, tn + fp).alias("specificity"))


def multiclass_report(df: DataFrame, y: str, yhat: str) -> DataFrame:
    """Macro and micro precision and recall over the classes seen in either column; a class
    that is never predicted has precision 0."""
    cm = confusion_matrix(df, y, yhat)
    per = cm.select(F.explode(F.array(
        F.struct(F.col("actual").alias("cls"), F.lit("actual").alias("side"), "n", (F.col("actual") == F.col("predicted")).alias("hit")),
        F.struct(F.col("predicted").alias("cls"), F.lit("pred").alias("side"), "n", (F.col("actual") == F.col("predicted")).alias("hit")))).alias("x")).select("x.*")
    cls = per.groupBy("cls").agg(
        F.sum(F.when((F.col("side") == "actual") & F.col("hit"), F.col("n")).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("side") == "actual", F.col("n")).otherwise(0)).alias("support"),
        F.sum(F.when(F.col("side") == "pred", F.col("n")).otherwise(0)).alias("predicted"))
    return cls.agg(F.avg(F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted")), F.lit(0.0))).alias("macro_precision"),
                   F.avg(F.try_divide(F.col("tp").cast("double"), F.col("support"))).alias("macro_recall"),
                   (F.sum("tp") / F.sum("predicted")).alias("micro_precision"),
                   (F.sum("tp") / F.sum("support")).alias("micro_recall"))


def roc_curve(df: DataFrame, y: str, score: str) -> DataFrame:
    """ROC points (fpr, tpr) at every distinct score threshold, from per-score counts and
    distributed running sums (highest threshold first)."""
    c = df.groupBy(F.col(score).alias("threshold")).agg(F.count_if(F.col(y) == 1).alias("pos"),
                                                         F.count_if(F.col(y) != 1).alias("neg"))
    c = prefix_sums(c.withColumn("_desc", -F.col("threshold")), "_desc", ["pos", "neg"])
    tot = c.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    j = c.withColumn("_one", F.lit(1)).join(tot.withColumn("_one", F.lit(1)), "_one")
    return j.select("threshold", "pos", "neg", F.try_divide("cum_neg", "N").alias("fpr"),
                    F.try_divide("cum_pos", "P").alias("tpr"), "cum_pos", "cum_neg", "N", "P")


def roc_auc(roc: DataFrame) -> DataFrame:
    """Exact area under the ROC curve (Mann-Whitney form, ties counted half) from the
    per-threshold table of :func:`roc_curve`."""
    part = F.col("pos") * (F.col("N") - F.col("cum_neg") + 0.5 * F.col("neg"))
    return roc.agg((F.sum(part) / (F.first("P") * F.first("N"))).alias("auc"))


def log_loss(df: DataFrame, y: str, p: str, eps: float = 1e-7) -> DataFrame:
    q = F.least(F.greatest(F.col(p), F.lit(eps)), F.lit(1 - eps))
    return df.agg((-F.avg(F.when(F.col(y) == 1, F.log(q)).otherwise(F.log(1 - q)))).alias("log_loss"))


def probability_of(col: str, index: int) -> Column:
    return vector_to_array(col)[index]


def in_few_partitions(df: DataFrame) -> DataFrame:
    """``df`` in partitions of about ``FIT_ROWS`` rows, for fits that make many short passes over it."""
    return df.repartition(max(1, -(-df.count() // FIT_ROWS)))


def cross_validated(data: DataFrame, fold: str, folds: int, prepare: list, estimator: Estimator, grid: list[dict],
                    evaluator: Evaluator, threads: int = 8) -> np.ndarray:
    """Score of every setting of ``grid`` (rows) on each fold 0..folds-1 of the column ``fold`` (columns).

    A fold's preprocessing depends on its training rows alone, so the stages ``prepare`` are fitted once a
    fold and their output is kept for all settings, in few partitions, as every fit makes hundreds of
    short passes over it. Fits of all folds and settings run side by side, each in a thread of its own."""
    used = [estimator.getOrDefault(p) for p in estimator.params
            if p.name in ("featuresCol", "labelCol", "validationIndicatorCol") and estimator.isDefined(p)]

    def prepared(k: int) -> tuple[DataFrame, DataFrame]:
        rows = data.where(F.col(fold) != k)
        model = Pipeline(stages=prepare).fit(rows)
        return tuple(in_few_partitions(model.transform(part).select(*used)).persist()
                     for part in (rows, data.where(F.col(fold) == k)))

    def score(case: tuple[int, int]) -> float:
        rows, held = parts[case[0]]
        return evaluator.evaluate(estimator.fit(rows, grid[case[1]]).transform(held))

    cases = [(k, i) for k in range(folds) for i in range(len(grid))]
    with ThreadPoolExecutor(threads) as pool:
        parts = list(pool.map(prepared, range(folds)))
        scores = list(pool.map(score, cases))
    for part in parts:
        for df in part:
            df.unpersist()
    return np.array(scores).reshape(folds, len(grid)).T
