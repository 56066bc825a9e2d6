"""Forecasts of the next 24 closes from 50 bars of prices and technical indicators.

Each share's first 70 % of bars train, the next 20 % choose the model and the last 10 % test it; the 24
targets of a window lie in one part. Two kinds of model compete, each with several penalties: ridge regression on the
inputs, and ridge regression on random Fourier features of them, which can bend. Both predict how far the
closes move away from the window's last close, so a share without a pattern is forecast to stay where it is.

A ridge regression needs only sums of products of its inputs and targets. Tasks add these up over their rows
and Spark adds up the tasks' matrices, whose size does not depend on the number of bars.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.bars import by_ticker
from tessera.operators.indicators import INPUT_COLUMNS, forecast_inputs
from tessera.plans.quotes import bars
from tessera.session import cut_lineage, scratch_path
from tessera.sources.store import write_parquet

LAGS, AHEAD, FIRST_BAR = 50, 24, 149
KINDS = ("linear", "fourier")
PENALTIES = (10.0, 1000.0, 100000.0)    # on standardised inputs
FOURIER_FEATURES = 300
SEED = 5


def _design(kind: str, inputs: pd.Series) -> np.ndarray:
    """Model inputs of each window, with a constant."""
    x = np.stack(inputs.to_numpy())
    if kind == "fourier":
        rng = np.random.default_rng(SEED)
        turn = rng.normal(0.0, 1 / np.sqrt(x.shape[1]), (x.shape[1], FOURIER_FEATURES))
        x = np.cos(x @ turn + rng.uniform(0, 2 * np.pi, FOURIER_FEATURES))
    return np.hstack([x, np.ones((len(x), 1))])


def placed_inputs(inputs: DataFrame) -> DataFrame:
    """Add each bar's place ``pos`` in its series and the series' length ``n``."""
    return inputs.withColumn("pos", F.row_number().over(by_ticker())).withColumn(
        "n", F.count("*").over(Window.partitionBy("ticker")))


def input_scaling(placed: DataFrame) -> DataFrame:
    """Mean and deviation of every input over each share's training bars."""
    train = placed.where(10 * F.col("pos") <= 7 * F.col("n"))
    return train.groupBy("ticker").agg(F.array(*[F.avg(c) for c in INPUT_COLUMNS]).alias("means"),
                                       F.array(*[F.stddev_pop(c) for c in INPUT_COLUMNS]).alias("stds"))


def forecast_windows(placed: DataFrame, scaling: DataFrame) -> DataFrame:
    """``ticker, day, close, scale, part, inputs, actual`` of every window whose targets lie in one part.
    Missing inputs count as the mean; an input that never moved in training is not divided."""
    std = lambda i: F.when(F.col("stds")[i] > 0, F.col("stds")[i]).otherwise(1.0)
    z = [F.coalesce((F.col(c) - F.col("means")[i]) / std(i), F.lit(0.0)) for i, c in enumerate(INPUT_COLUMNS)]
    rows = placed.join(scaling, "ticker").select("ticker", "day", "close", "pos", "n", std(0).alias("scale"), F.array(*z).alias("z"))
    rows = rows.withColumn("inputs", F.collect_list("z").over(by_ticker().rowsBetween(1 - LAGS, 0))).withColumn(
        "actual", F.collect_list("close").over(by_ticker().rowsBetween(1, AHEAD)))
    first, last, n = 10 * (F.col("pos") + 1), 10 * (F.col("pos") + AHEAD), F.col("n")
    part = (F.when(last <= 7 * n, "train").when(first > 9 * n, "test")
            .when((first > 7 * n) & (last <= 9 * n), "validation"))
    return rows.withColumn("part", part).where(
        (F.col("pos") >= FIRST_BAR) & (F.size("actual") == AHEAD) & F.col("part").isNotNull()).select(
        "ticker", "day", "close", "scale", "part", F.flatten("inputs").alias("inputs"), "actual")


def _solved(train: DataFrame, kind: str) -> DataFrame:
    """Weights for every penalty, from the sums of products of the model inputs with themselves and the targets."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for pdf in batches:
            if len(pdf):
                x = _design(kind, pdf["inputs"])
                moves = (np.stack(pdf["actual"].to_numpy()) - pdf[["close"]].to_numpy()) / pdf[["scale"]].to_numpy()
                part = x.T @ np.hstack([x, moves])
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"row": np.arange(len(total)), "cells": list(total)})

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": pdf["row"].iloc[:1], "cells": [np.sum(np.stack(pdf["cells"].to_numpy()), axis=0)]})

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        sums = np.stack(pdf.sort_values("row")["cells"].to_numpy())
        size = len(sums)
        return pd.DataFrame({"penalty": PENALTIES, "weights": [
            np.linalg.solve(sums[:, :size] + p * np.eye(size), sums[:, size:]).tolist() for p in PENALTIES]})

    rows = "row int, cells array<double>"
    sums = train.select("inputs", "actual", "close", "scale").mapInPandas(add, rows).groupBy("row").applyInPandas(merge, rows)
    # One task solves the system: its matrix has one row per model input, however many bars there are.
    return sums.groupBy().applyInPandas(solve, "penalty double, weights array<array<double>>")


def fit_candidates(train: DataFrame) -> list[tuple[str, float, np.ndarray]]:
    """Kind, penalty and weights of every candidate. Without training windows all weights are 0."""
    found = [(kind, r["penalty"], np.array(r["weights"])) for kind in KINDS for r in _solved(train, kind).collect()]
    return found or [("fourier", PENALTIES[-1], np.zeros((FOURIER_FEATURES + 1, AHEAD)))]


def predict(windows: DataFrame, kind: str, weights: np.ndarray, name: str = "predicted") -> DataFrame:
    """Add the 24 predicted closes, in price units."""
    @F.pandas_udf("array<double>")
    def closes(inputs: pd.Series, close: pd.Series, scale: pd.Series) -> pd.Series:
        if not len(inputs):
            return pd.Series([], dtype=object)
        moves = _design(kind, inputs) @ weights
        return pd.Series(list(close.to_numpy()[:, None] + moves * scale.to_numpy()[:, None]))
    return windows.withColumn(name, closes("inputs", "close", "scale"))


def _scaled_error(name: str):
    gaps = F.zip_with("actual", name, lambda a, p: F.abs(a - p) / F.col("scale"))
    return F.avg(F.aggregate(gaps, F.lit(0.0), lambda s, g: s + g) / AHEAD)


def train_indicator_forecaster(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Fit all candidates, save the one with the smallest mean error on the validation windows, and each
    share's scaling, under ``folder``. Returns all windows."""
    placed = cut_lineage(spark, placed_inputs(forecast_inputs(bars(spark, data_dir))), "forecast-inputs")
    write_parquet(input_scaling(placed), f"{folder}/scaling")
    windows = cut_lineage(spark, forecast_windows(placed, spark.read.parquet(f"{folder}/scaling")), "forecast-windows")
    candidates = fit_candidates(windows.where("part = 'train'"))
    tried = windows.where("part = 'validation'")
    for i, (kind, _, weights) in enumerate(candidates):
        tried = predict(tried, kind, weights, f"p{i}")
    errors = tried.agg(*[_scaled_error(f"p{i}") for i in range(len(candidates))]).first()
    scores = [float("inf") if e is None else e for e in errors]
    kind, penalty, weights = candidates[int(np.argmin(scores))]
    write_parquet(spark.createDataFrame([(kind, penalty, weights.tolist())],
                                        "kind string, penalty double, weights array<array<double>>"), f"{folder}/model")
    return windows


def _tested(spark: SparkSession, data_dir: str, folder: str | None) -> DataFrame:
    folder = folder or scratch_path(spark, "indicator-forecaster")
    windows = train_indicator_forecaster(spark, data_dir, folder)
    model = spark.read.parquet(f"{folder}/model").first()
    return predict(windows.where("part = 'test'"), model["kind"], np.array(model["weights"]))


def indicator_forecast(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Actual and predicted next 24 closes, nearest first, of every test window, by the saved model."""
    return _tested(spark, data_dir, model_dir).select("ticker", "day", "actual", "predicted")


def indicator_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and MAPE for each number of bars ahead, beside those of repeating the last close."""
    each = _tested(spark, data_dir, None).select("close", F.posexplode(F.arrays_zip("actual", "predicted")).alias("i", "c"))
    off = lambda guess: F.abs(F.col("c.actual") - guess)
    share = lambda guess: 100 * F.avg(off(guess) / F.col("c.actual"))
    return each.groupBy((F.col("i") + 1).alias("horizon")).agg(
        F.count("*").alias("n"), F.avg(off(F.col("c.predicted"))).alias("mae"), share(F.col("c.predicted")).alias("mape"),
        F.avg(off(F.col("close"))).alias("last_close_mae"), share(F.col("close")).alias("last_close_mape"))
