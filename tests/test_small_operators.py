import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions import scores as Sc
from tessera.operators import features as Fe
from tessera.plans.quotes import bars
from tessera.sources.tables import read_table


def test_score_transforms(spark):
    # Made-up scores for the test.
    df = spark.createDataFrame([([1.0, 2.0, 3.0], -2.0), ([0.0, 0.0, 5.0], 3.0)], "s array<double>, x double")
    r = df.select(Sc.softmax(F.col("s")).alias("p"), Sc.argmax(F.col("s")).alias("k"), Sc.sigmoid(F.col("x")).alias("g"),
                  Sc.relu(F.col("x")).alias("r"), Sc.leaky_relu(F.col("x")).alias("l")).collect()
    e = np.exp([1.0, 2.0, 3.0])
    assert r[0].p == pytest.approx(list(e / e.sum())) and r[0].k == 2 and r[1].k == 2
    assert r[0].g == pytest.approx(1 / (1 + math.e ** 2)) and r[0].r == 0 and r[0].l == pytest.approx(-0.02)


def test_features_and_splits(spark):
    df = spark.createDataFrame([(i, float(i), float(10 - i)) for i in range(100)], "id long, x double, y double")
    pf = Fe.gap_feature(Fe.polar_features(df, "x", "y"), "x", "y").where("id = 3").first()
    assert pf.radius == pytest.approx(math.hypot(3, 7)) and pf.angle == pytest.approx(math.atan2(3, 7))
    assert pf.gap == pytest.approx(math.exp(16 / 18))
    s1 = [r.id for r in Fe.seeded_shuffle(df.repartition(7), "id", 4).collect()]
    s2 = [r.id for r in Fe.seeded_shuffle(df.repartition(3), "id", 4).collect()]
    assert s1 == s2 and sorted(s1) == list(range(100))
    sp = Fe.split_random(df, "id", 0.2, 2).groupBy("split").count().toPandas().set_index("split")["count"]
    assert sp.sum() == 100 and 5 < sp["test"] < 40
