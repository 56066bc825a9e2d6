"""Score transforms on numeric and array columns (built-in expressions only)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sigmoid(x: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-x))


def relu(x: Column) -> Column:
    return F.when(x.isNull(), None).otherwise(F.greatest(x, F.lit(0.0)))


def leaky_relu(x: Column, slope: float = 0.01) -> Column:
    return F.when(x >= 0, x).otherwise(x * slope)


def softmax(scores: Column) -> Column:
    """Softmax of an array column, shifted by its maximum for numerical stability."""
    m = F.array_max(scores)
    ex = F.transform(scores, lambda s: F.exp(s - m))
    total = F.aggregate(ex, F.lit(0.0), lambda a, e: a + e)
    return F.transform(ex, lambda e: e / total)


def argmax(scores: Column) -> Column:
    """0-based position of the first maximum of an array column (one-hot decoding)."""
    return F.array_position(scores, F.array_max(scores)) - 1
