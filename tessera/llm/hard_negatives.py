"""Hard negatives for contrastive training: rows that score almost as high as an anchor's positives.

Anchors meet all rows in blocks, as matrix products. A first pass finds each anchor's best rows
of its own label, its positives. A second one keeps, in each block, only the rows of other labels
that can follow one of these positives. What is left is shuffled once: scores are packed into keys
of anchor, descending score and id, dealt by anchor and sorted on the way. One iterator then reads
an anchor's rows in order, opens a window at each positive and hands out the negatives after it.
It holds a few open windows, never an anchor's rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

#: Rows and anchors of a block, and anchors multiplied at a time; only speed and memory depend on them.
ROWS, ANCHORS, STEP = 16_384, 4_096, 128
_PAIRS = "anchor_id long, score long, vec_id long"
_MINED = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
          "negative_score long")


def first_places(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first, equal ones in their order."""
    if len(scores) > k:
        high = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return high[np.argsort(-scores[high], kind="stable")[:k]]
    return np.argsort(-scores, kind="stable")


def _matrix(values: pd.Series) -> np.ndarray:
    """Rows as floats where every sum of products stays exact, which is faster; else as integers."""
    rows = np.stack(values.to_numpy()).astype(np.int64)
    return rows.astype(np.float64) if float(np.abs(rows).max(initial=0)) ** 2 * rows.shape[1] < 1 << 52 else rows


def _scored(rows: pd.DataFrame, anchors: pd.DataFrame) -> Iterator[tuple]:
    """Each anchor with its scores against all rows of a block, which are in order of id."""
    both = _matrix(pd.concat((rows["values"], anchors["a_values"])))
    block, asked = both[:len(rows)], both[len(rows):]
    for at in range(0, len(anchors), STEP):
        products = (asked[at:at + STEP] @ block.T).astype(np.int64)
        yield from zip(anchors.iloc[at:at + STEP].itertuples(index=False), products)


def _positives(k: int):
    """Best rows of an anchor's label in one block."""
    def run(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(anchors):
            rows = rows.sort_values("vec_id")
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            for anchor, scores in _scored(rows, anchors):
                same = np.flatnonzero((labels == anchor.a_label) & (ids != anchor.a_vec_id))
                best = same[first_places(scores[same], k)]
                found += [(anchor.a_vec_id, s, i) for s, i in zip(scores[best].tolist(), ids[best].tolist())]
        return pd.DataFrame(found, columns=["anchor_id", "score", "vec_id"])
    return run


def _negatives(k: int, percent: int):
    """Rows of other labels in one block that are among the first ``k`` after one of an anchor's positives."""
    def run(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(anchors):
            rows = rows.sort_values("vec_id")
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            for anchor, scores in _scored(rows, anchors):
                other, kept = labels != anchor.a_label, set()
                for positive in set(anchor.a_positives):
                    near = np.flatnonzero(other & (scores <= positive) & (100 * scores >= percent * positive))
                    kept.update(near[first_places(scores[near], k)].tolist())
                found += [(anchor.a_vec_id, int(scores[i]), int(ids[i])) for i in kept]
        return pd.DataFrame(found, columns=["anchor_id", "score", "vec_id"])
    return run


def windows(rows: Iterable[tuple[tuple[int, int, int], bool]], k: int, percent: int) -> Iterator[tuple]:
    """Read pairs of key and is-positive in order of key, and yield each positive's negatives.

    A key is (anchor, negated score, id). Negatives with a positive's own score count as following
    it, also those with smaller ids.
    """
    anchor = at = None
    opened: list[list[int]] = []  # positive id, its score, negatives found
    equal: list[int] = []  # first negatives of the present score
    for (own, down, other), positive in rows:
        score = -down
        if own != anchor:
            anchor, at, opened = own, None, []
        if score != at:
            at, equal = score, []
            opened = [w for w in opened if w[2] < k and 100 * score >= percent * w[1]]
        if positive:
            found = equal if 100 * score >= percent * score else []
            yield from ((own, other, n, negative, score, score) for n, negative in enumerate(found, 1))
            opened.append([other, score, len(found)])
            continue
        if len(equal) < k:
            equal.append(other)
        for window in opened:
            if window[2] < k and 100 * score >= percent * window[1]:
                window[2] += 1
                yield own, window[0], window[2], other, window[1], score


def hard_negatives(spark: SparkSession, vectors: DataFrame, is_anchor: Column, positives: int = 5,
                   negatives: int = 5, percent: int = 80) -> DataFrame:
    """The first rows of other labels that score at most as high as a positive, and ``percent`` of it at least.

    ``vectors`` has ``vec_id``, ``label`` and ``values``, an array of integers; ``is_anchor`` marks
    the anchors among its rows. Scores are inner products. Higher scores come first, equal ones by
    smaller id. An anchor's positives are its first ``positives`` other rows of the same label; each
    gets up to ``negatives`` rows, ranked from 1. The result is exact.

    Rows without an id, label or values, or with a null among the values, take no part. Rows that
    repeat an id count once, with their smallest values and label. Only vectors of equal width are
    compared. Anchors without positives, and positives without negatives, return no row, and so
    does an empty table. Other columns are ignored.
    """
    valid = vectors.select("vec_id", "label", "values", is_anchor.alias("asked")).filter(
        "vec_id is not null and label is not null and size(values) > 0 and not exists(values, x -> x is null)") \
        .groupBy("vec_id").agg(F.min(F.struct("values", "label")).alias("row"), F.max("asked").alias("asked")) \
        .select("vec_id", "row.values", "row.label", "asked", F.size("row.values").alias("width"))
    valid = cut_lineage(spark, valid, "labelled-vectors")
    count, asked = valid.agg(F.count("*"), F.count_if("asked")).first()
    blocks, groups = max(1, -(-count // ROWS)), max(1, -(-asked // ANCHORS))
    key = ["width", "block", "group"]
    rows = valid.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")) \
        .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    anchors = valid.filter("asked").withColumn("group", F.pmod(F.hash("vec_id"), F.lit(groups)))

    def in_blocks(asking: DataFrame, find) -> DataFrame:
        asking = asking.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        asking = asking.select(*(F.col(c).alias(f"a_{c}") for c in asking.columns))
        pairs = rows.select(*key, "vec_id", "label", "values").groupBy(*key) \
            .cogroup(asking.groupBy(*(f"a_{c}" for c in key)))
        return pairs.applyInPandas(find, _PAIRS)

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    best = in_blocks(anchors, _positives(positives)).withColumn("place", F.row_number().over(order)) \
        .filter(F.col("place") <= positives).drop("place")
    best = cut_lineage(spark, best, "positives")
    limits = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("positives"))
    rest = in_blocks(anchors.join(limits, "vec_id"), _negatives(negatives, percent))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = best.withColumn("positive", F.lit(True)).unionByName(rest.withColumn("positive", F.lit(False))) \
        .rdd.map(lambda r: ((r.anchor_id, -r.score, r.vec_id), r.positive))
    ordered = packed.repartitionAndSortWithinPartitions(parts, lambda k: zlib.crc32(b"%d" % k[0]))
    return spark.createDataFrame(ordered.mapPartitions(lambda part: windows(part, negatives, percent)), _MINED)
