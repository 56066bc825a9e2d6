import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.percentiles import discrete_percentiles, percentile_report

PROBS = [0.001, 0.1, 0.25, 0.3, 0.5, 0.75, 0.9, 0.99, 1.0]


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up data for the test: group "hot" holds most rows, a NULL group, ties and NULL values.
    rng = np.random.default_rng(0)
    rows = [("hot", float(v)) for v in rng.integers(0, 500, 20_000)]
    rows += [("cold", float(v)) for v in rng.normal(size=37)]
    rows += [(None, float(v)) for v in (3, 1, 2, 2)]
    rows += [("hot", None), ("empty", None)]
    return spark.createDataFrame(rows, "g string, v double").repartition(8), rows


def _values(rows, g):
    return np.sort([v for k, v in rows if k == g and v is not None])


def test_discrete_percentiles_exact(spark, skewed):
    df, rows = skewed
    got = {(r.g, r.p): r.v for r in discrete_percentiles(df, ["g"], "v", PROBS).collect()}
    for g in ("hot", "cold", None):
        vals = _values(rows, g)
        for p in PROBS:
            k = max(1, math.ceil(round(p * len(vals), 9)))
            assert got[(g, p)] == vals[k - 1], (g, p)
    assert not any(g == "empty" for g, _ in got)


def test_interpolated_report(spark, skewed):
    df, rows = skewed
    rep = {r.g: r for r in percentile_report(df, ["g"], "v", {0.25: "q1", 0.5: "q2", 0.9: "q9"},
                                             [F.count("*").alias("n")], interpolate=True).collect()}
    for g in ("hot", "cold", None):
        vals = _values(rows, g)
        assert (rep[g].q1, rep[g].q2, rep[g].q9) == pytest.approx(tuple(np.quantile(vals, [0.25, 0.5, 0.9])))
    assert rep["empty"].q2 is None and rep["empty"].n == 1


def test_global_percentiles(spark, skewed):
    df, rows = skewed
    vals = np.sort([v for _, v in rows if v is not None])
    got = {r.p: r.v for r in discrete_percentiles(df, [], "v", [0.5, 0.99]).collect()}
    assert got[0.5] == vals[math.ceil(0.5 * len(vals)) - 1]


def test_frequent_value_and_no_keys(spark):
    # Made-up data for the test: one value fills nine tenths of the table.
    values = [0.0] * 9000 + [float(v) for v in range(-300, 700)]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(8)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rep = percentile_report(df, [], "v", {0.01: "low", 0.5: "mid", 0.95: "high"}, interpolate=True)
        assert "CartesianProduct" not in rep._jdf.queryExecution().toString()
        assert tuple(rep.first()) == pytest.approx(tuple(np.quantile(values, [0.01, 0.5, 0.95])))
        got = discrete_percentiles(df, [], "v", [0.02, 0.5])
        assert "CartesianProduct" not in got._jdf.queryExecution().toString()
        assert {r.p: r.v for r in got.collect()} == {0.02: np.sort(values)[199], 0.5: 0.0}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
