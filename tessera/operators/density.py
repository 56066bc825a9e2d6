"""Kernel density of two columns on a grid, as block sums added up by Spark."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCHEMA = "i int, j int, x double, y double, density double"


def joint_density(df: DataFrame, x: str, y: str, points: int = 100) -> DataFrame:
    """Gaussian density of ``(x, y)`` on a grid of ``points`` by ``points`` over their range.

    Bandwidths follow Scott's rule for two dimensions. A Gaussian of two dimensions is the product of
    two of one, so a batch of rows adds one matrix product to the grid, and a task returns a single
    grid. Rows with a null take no part. Returns ``i, j, x, y, density``; no rows if there are fewer
    than two points or one column never changes.
    """
    values = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).dropna()
    n, *spread = values.agg(F.count("*"), F.min("x"), F.max("x"), F.stddev_samp("x"), F.min("y"), F.max("y"), F.stddev_samp("y")).first()
    if n < 2 or not spread[2] or not spread[5]:
        return df.sparkSession.createDataFrame([], _SCHEMA)
    lines = [np.linspace(spread[k], spread[k + 1], points) for k in (0, 3)]
    widths = [spread[k] * n ** (-1 / 6) for k in (2, 5)]

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((points, points))
        for batch in batches:
            along = [np.exp(-0.5 * ((line[:, None] - batch[c].to_numpy()) / h) ** 2) for c, line, h in zip("xy", lines, widths)]
            total += along[0] @ along[1].T
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "total": total.ravel()})

    scale = 2 * np.pi * n * widths[0] * widths[1]
    at = lambda line, place: F.element_at(F.lit(line.tolist()), F.col(place) + 1)
    return values.mapInPandas(sums, "i int, j int, total double").groupBy("i", "j").agg((F.sum("total") / scale).alias("density")) \
        .select("i", "j", at(lines[0], "i").alias("x"), at(lines[1], "j").alias("y"), "density")
