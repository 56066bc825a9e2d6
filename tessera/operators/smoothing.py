"""Exponential smoothing per series, run inside grouped pandas steps.

An exponentially weighted mean is a recurrence, which no fixed window frame can
express exactly. The jobs therefore compute all smoothed columns of one series in a
single ``applyInPandas`` call after the shuffle that groups the series; pandas'
compiled EWM kernels do the recurrence. Two forms are used:

* adjusted:   ``sum(d^i x[t-i]) / sum(d^i)`` over the non-NULL past values, with
  ``i`` counted in positions (NULLs still age the weights), ``d = 1 - alpha``;
* recursive:  ``y = x`` at the first value, then ``y = d * y_prev + alpha * x``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def ewm_adjusted(x: pd.Series, alpha: float, min_periods: int = 0) -> pd.Series:
    return x.ewm(alpha=alpha, adjust=True, ignore_na=False, min_periods=min_periods).mean()


def ewm_recursive(x: pd.Series, alpha: float) -> pd.Series:
    return x.ewm(alpha=alpha, adjust=False).mean()


def span_alpha(span: float) -> float:
    return 2.0 / (span + 1.0)


def com_alpha(com: float) -> float:
    return 1.0 / (1.0 + com)


def clean(x: pd.Series) -> pd.Series:
    """Infinite or NaN results become missing (NULL once back in Spark)."""
    return x.replace([np.inf, -np.inf], np.nan)
