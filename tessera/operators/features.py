"""Row-level feature builders and seeded row selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import unit_uniform


def polar_features(df: DataFrame, x: str, y: str) -> DataFrame:
    """Radius ``sqrt(x^2 + y^2)`` and angle ``atan2(x, y)`` (this argument order)."""
    return df.withColumn("radius", F.hypot(x, y)).withColumn("angle", F.atan2(F.col(x), F.col(y)))


def gap_feature(df: DataFrame, x: str, y: str, sigma: float = 3.0) -> DataFrame:
    """``exp((x - y)^2 / (2 sigma^2))`` - note the positive exponent, which grows with the gap."""
    return df.withColumn("gap", F.exp(F.pow(F.col(x) - F.col(y), 2) / (2 * sigma * sigma)))


def seeded_shuffle(df: DataFrame, id_col: str, seed: int) -> DataFrame:
    """A seeded permutation: rows sorted by a hash of (seed, id), independent of partitioning."""
    return df.withColumn("_u", unit_uniform(seed, id_col)).orderBy("_u", id_col).drop("_u")


def split_random(df: DataFrame, id_col: str, test: float = 0.2, seed: int = 2) -> DataFrame:
    """``split`` = 'test' for a seeded hash below ``test``, else 'train' (stable per id)."""
    return df.withColumn("split", F.when(unit_uniform(seed, id_col) < test, "test").otherwise("train"))
