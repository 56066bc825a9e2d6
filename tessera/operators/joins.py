"""Joins on keys that may be NULL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
                   broadcast_right: bool = False) -> DataFrame:
    """Join on ``keys`` treating NULL as an ordinary key value (``<=>``).

    Group keys in the reports may be NULL and form their own group, so a plain
    equi-join would drop them. Spark still plans ``<=>`` keys as a hash or
    sort-merge equi-join. The right side's key columns are dropped.
    """
    keys = list(keys)
    tmp = {k: f"__r_{k}" for k in keys}
    r = right.select(*[F.col(c).alias(tmp[c]) if c in tmp else F.col(c) for c in right.columns])
    if broadcast_right:
        r = F.broadcast(r)
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[tmp[k]])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*tmp.values())
