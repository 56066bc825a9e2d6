"""Positions and running sums must hold on tables large enough for range bounds to be sampled."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from tessera.operators.neighbors import k_nearest
from tessera.operators.ordering import prefix_sums, with_position


def test_positions_are_complete_on_a_large_table(spark):
    n = 300_000
    df = spark.range(n).select("id", F.xxhash64("id").alias("h"), F.repeat(F.lit("x"), 20).alias("extra"))
    got = with_position(df, ["h", "id"]).agg(F.countDistinct("pos"), F.min("pos"), F.max("pos")).first()
    assert tuple(got) == (n, 0, n - 1)


def test_running_sums_end_at_the_total(spark):
    n = 200_000
    df = spark.range(n).select(F.xxhash64("id").alias("h"), F.lit(1).alias("one"))
    got = prefix_sums(df, "h", ["one"]).agg(F.countDistinct("cum_one"), F.max("cum_one")).first()
    assert tuple(got) == (n, n)


def test_equally_near_rows_rank_by_id(spark):
    points = pd.DataFrame({"id": range(200), "x": [[1.0, 0.0] if i % 2 else [0.0, 1.0] for i in range(200)], "label": 0})
    asked = pd.DataFrame({"id": [1000], "x": [[0.0, 0.0]], "label": [0]})
    got = k_nearest(spark.createDataFrame(asked), spark.createDataFrame(points), 5).toPandas()
    assert sorted(got["rid"]) == [0, 1, 2, 3, 4]
