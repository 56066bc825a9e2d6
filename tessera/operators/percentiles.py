"""Exact order statistics per group without holding a whole group in one task.

Spark's ``percentile``/``percentile_disc`` aggregates keep every distinct value of a
group in one hash map, which breaks down when one group holds a large share of the
rows. Here the k-th smallest value of a group is found in two distributed passes:

1. **profile** - one aggregation per group: the non-NULL count, ``percentile_approx``
   cut points (a bounded sketch that merges map-side, so a hot group is summarised on
   many executors), and any report aggregates the caller adds;
2. **rank** - equal values are counted first (merging map-side, so a value that fills a
   group becomes one row), then tagged with the bucket between two cut points and summed
   up in order inside their (group, bucket) window. A hot group is therefore sorted in
   ``buckets`` separate tasks. Cumulative bucket sizes (a tiny table) translate a group
   rank into a rank in a bucket.

The result is exact; only the bucket boundaries are approximate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import null_safe_join

DEFAULT_BUCKETS = 64
SKETCH_ACCURACY = 10_000
WHOLE_TABLE = "_all"  # constant key that makes the whole table one group


def _with_key(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str], bool]:
    if keys:
        return df, list(keys), False
    return df.withColumn(WHOLE_TABLE, F.lit(1)), [WHOLE_TABLE], True


def profile_groups(df: DataFrame, keys: Sequence[str], value: str, aggs: Sequence[Column] = (),
                   buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One aggregation: ``_n`` (non-NULL count of ``value``), ``_cuts`` and ``aggs``."""
    probs = [i / buckets for i in range(1, buckets)]
    profile = df.groupBy(*keys).agg(
        F.count(value).alias("_n"),
        F.percentile_approx(value, probs, SKETCH_ACCURACY).alias("_cuts"), *aggs)
    # Without keys the profile is one row, whatever the table's size.
    return F.broadcast(profile) if list(keys) == [WHOLE_TABLE] else profile


def rank_lookup(df: DataFrame, keys: Sequence[str], value: str, profile: DataFrame,
                ranks: DataFrame) -> DataFrame:
    """``ranks`` (keys, tag columns, 1-based ``_k``) joined with ``_value``, the ``_k``-th
    smallest non-NULL ``value`` of the group. Ranks outside 1..n give no row."""
    keys = list(keys)
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    counted = vals.groupBy(*keys, "_v").agg(F.count("*").alias("_same"))
    binned = null_safe_join(counted, profile.select(*keys, "_cuts"), keys).select(
        *keys, "_v", "_same", F.size(F.filter("_cuts", lambda c: c < F.col("_v"))).alias("_b"))
    w = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = binned.select(*keys, "_b", "_v", "_same", F.sum("_same").over(w).alias("_upto"))
    hist = binned.groupBy(*keys, "_b").agg(F.sum("_same").alias("_cnt"))
    cw = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_hi", F.sum("_cnt").over(cw)).withColumn("_lo", F.col("_hi") - F.col("_cnt"))
    if keys == [WHOLE_TABLE]:
        hist = F.broadcast(hist)  # one row a bucket
    targets = null_safe_join(ranks, hist, keys).where(
        (F.col("_lo") < F.col("_k")) & (F.col("_k") <= F.col("_hi"))
    ).withColumn("_local", F.col("_k") - F.col("_lo")).drop("_cnt", "_hi", "_lo")
    got = null_safe_join(targets, ranked, keys + ["_b"]).where(
        (F.col("_upto") - F.col("_same") < F.col("_local")) & (F.col("_local") <= F.col("_upto")))
    return got.drop("_b", "_local", "_same", "_upto").withColumnRenamed("_v", "_value")


def _probs(probs: Sequence[float]) -> Column:
    return F.explode(F.array(*[F.lit(float(p)) for p in probs]))


def _exact_p(col: str = "p") -> Column:
    # Probabilities as decimals so that, e.g., 0.1 * 30 is exactly 3.
    return F.col(col).cast("decimal(12,9)")


def _discrete_ranks(profile: DataFrame, keys: list[str], probs: Sequence[float]) -> DataFrame:
    return profile.where(F.col("_n") > 0).select(*keys, "_n", _probs(probs).alias("p")).select(
        *keys, "p", F.greatest(F.lit(1), F.ceil(_exact_p() * F.col("_n"))).cast("long").alias("_k"))


def discrete_percentiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                         buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Long table ``keys..., p, value``: for each group and ``p``, the smallest value with
    at least a fraction ``p`` of the group's non-NULL values at or below it."""
    df, keys, added = _with_key(df, keys)
    profile = profile_groups(df, keys, value, buckets=buckets)
    got = rank_lookup(df, keys, value, profile, _discrete_ranks(profile, keys, probs))
    out = got.select(*keys, "p", F.col("_value").alias(value))
    return out.drop(WHOLE_TABLE) if added else out


def percentile_report(df: DataFrame, keys: Sequence[str], value: str, names: dict[float, str],
                      aggs: Sequence[Column] = (), having: Column | None = None,
                      interpolate: bool = False, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One row per group: ``aggs`` plus one column per percentile in ``names``.

    ``having`` filters groups on the aggregates before any ranking work. Percentiles
    are discrete (smallest value with at least ``p`` at or below it) or, with
    ``interpolate``, linear between neighbours at position ``p * (n - 1)``.
    """
    df, keys, added = _with_key(df, keys)
    profile = profile_groups(df, keys, value, aggs, buckets)
    if having is not None:
        profile = profile.where(having)
    probs = list(names)
    if not interpolate:
        got = rank_lookup(df, keys, value, profile, _discrete_ranks(profile, keys, probs))
        pick = [F.max(F.when(F.col("p") == p, F.col("_value"))).alias(n) for p, n in names.items()]
    else:
        base = profile.where(F.col("_n") > 0).select(*keys, "_n", _probs(probs).alias("p")).withColumn(
            "_pos", _exact_p() * (F.col("_n") - 1)).withColumn("_flo", F.floor("_pos").cast("long"))
        lo = base.select(*keys, "p", "_pos", "_flo", (F.col("_flo") + 1).alias("_k"), F.lit(0).alias("_hi_side"))
        hi = base.select(*keys, "p", "_pos", "_flo", F.least(F.col("_flo") + 2, F.col("_n")).alias("_k"),
                         F.lit(1).alias("_hi_side"))
        got = rank_lookup(df, keys, value, profile, lo.unionByName(hi))
        frac = (F.col("_pos") - F.col("_flo")).cast("double")
        got = got.groupBy(*keys, "p", "_pos", "_flo").agg(
            F.max(F.when(F.col("_hi_side") == 0, F.col("_value"))).alias("_vlo"),
            F.max(F.when(F.col("_hi_side") == 1, F.col("_value"))).alias("_vhi")).select(
            *keys, "p", (F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo"))).alias("_value"))
        pick = [F.max(F.when(F.col("p") == p, F.col("_value"))).alias(n) for p, n in names.items()]
    wide = got.groupBy(*keys).agg(*pick)
    out = null_safe_join(profile.drop("_cuts"), wide, keys, "left").drop("_n")
    return out.drop(WHOLE_TABLE) if added else out
