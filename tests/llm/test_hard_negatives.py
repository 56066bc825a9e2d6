"""Mined negatives against a full sort of all scores of made-up vectors."""

import random

import pytest
from pyspark.sql import functions as F

from tessera.llm.hard_negatives import hard_negatives, windows

SCHEMA = "vec_id long, label int, values array<long>, score string"


def made_up_vectors():
    rng = random.Random(11)
    rows = [(i, rng.randrange(3), [rng.randint(-3, 9) for _ in range(4)], "x") for i in range(400)]
    rows += [(1000 + i, i % 2, [5, 5, 5, 5], "x") for i in range(60)]  # copies, with equal scores
    rows += [(2000, 9, [1, 1, 1, 1], "x"), (2001, 0, [7, 7], "x"), (2010, 1, [7, 6], "x"), (2020, 0, [0, 0, 0, 0], "x")]
    return rows, [(3000, None, [1, 1, 1, 1], "x"), (3010, 1, None, "x"), (3020, 1, [1, None, 1, 1], "x"),
                  (3030, 1, [], "x"), (None, 1, [1, 1, 1, 1], "x"), rows[10], rows[20]]


def expected(rows, positives, negatives, percent):
    for anchor, label, values, _ in rows:
        if anchor % 10:
            continue
        order = sorted((-sum(a * b for a, b in zip(values, v)), i, c) for i, c, v, _ in rows if i != anchor and len(v) == len(values))
        for score, positive, _ in [x for x in order if x[2] == label][:positives]:
            fit = [x for x in order if x[2] != label and percent * -score <= 100 * -x[0] <= 100 * -score]
            yield from ((anchor, positive, n, i, -score, -s) for n, (s, i, _) in enumerate(fit[:negatives], 1))


@pytest.mark.parametrize("block, positives, negatives, percent", [(16_384, 5, 5, 80), (50, 5, 5, 80), (90, 2, 7, 95)])
def test_negatives_equal_full_sort(spark, monkeypatch, block, positives, negatives, percent):
    monkeypatch.setattr("tessera.llm.hard_negatives.ROWS", block)
    monkeypatch.setattr("tessera.llm.hard_negatives.ANCHORS", block // 4)
    rows, odd = made_up_vectors()
    found = hard_negatives(spark, spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 10 == 0, positives, negatives, percent)
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows, positives, negatives, percent))


def test_windows_read_rows_once():
    rows = iter([((1, -9, 4), False), ((1, -9, 5), True), ((1, -9, 6), False), ((1, -8, 2), False), ((1, -2, 3), False), ((2, -9, 1), False)])
    found = windows(rows, 2, 80)
    assert next(found) == (1, 5, 1, 4, 9, 9)
    assert next(rows) == ((1, -9, 6), False)  # the first negative is out before the next row is read
    assert list(found) == [(1, 5, 2, 2, 9, 8)]


def test_no_vectors(spark):
    assert hard_negatives(spark, spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
