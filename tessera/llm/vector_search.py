"""Exact search for the vectors of highest inner product, by one KD-tree per shard.

Vectors are dealt into shards of bounded size. Each shard becomes a tree: the widest side of
a box is split at its median, and every box is drawn tightly around its vectors. The highest
inner product a query can have in a box follows from the box's sides, so a search opens boxes
from the highest bound down and stops when none can beat its k-th best score. A query
searches its own shard first and takes that k-th score along to all others.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage
from tessera.sources.tables import read_table

#: Vectors in a shard and in a leaf of its tree, and queries that one task searches it for.
SHARD, LEAF, QUERIES = 16_384, 256, 4_096
#: Stands for no k-th score yet.
LEAST = -(1 << 62)
_HITS = "query_id long, vec_id long, score long"


class Tree(NamedTuple):
    """A KD-tree: node n has the rows ``begin[n]`` to ``end[n]`` and the children 2n+1 and 2n+2, if any."""

    ids: np.ndarray
    rows: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray


def build_tree(ids: np.ndarray, rows: np.ndarray) -> Tree:
    """Split at medians down to leaves of at most ``LEAF`` rows; all leaves have the same depth."""
    order, depth = np.arange(len(ids)), max(0, int(np.ceil(np.log2(max(1, len(ids) / LEAF)))))
    nodes = (2 << depth) - 1
    begin, end = np.zeros(nodes, int), np.zeros(nodes, int)
    low, high = np.zeros((nodes, rows.shape[1]), rows.dtype), np.zeros((nodes, rows.shape[1]), rows.dtype)
    end[0] = len(ids)
    for n in range(nodes):
        inside = order[begin[n]:end[n]]
        box = rows[inside]
        low[n], high[n] = box.min(0), box.max(0)
        if 2 * n + 2 < nodes:
            half = len(inside) // 2
            side = int(np.argmax(high[n] - low[n]))
            order[begin[n]:end[n]] = inside[np.argpartition(box[:, side], half)]
            begin[2 * n + 1], end[2 * n + 1] = begin[n], begin[n] + half
            begin[2 * n + 2], end[2 * n + 2] = begin[n] + half, end[n]
    return Tree(ids[order], rows[order], begin, end, low, high)


def search_tree(tree: Tree, ids: np.ndarray, queries: np.ndarray, k: int, kth: np.ndarray) -> list[tuple[int, int, int]]:
    """Best ``k`` rows for each query among those that reach its score ``kth``.

    Hits are triples of query id, row id and score; equal scores go to the smaller id. A query
    never finds its own id.
    """
    bounds = np.maximum(queries, 0) @ tree.high.T + np.minimum(queries, 0) @ tree.low.T
    found = []
    for own, query, bound, least in zip(ids.tolist(), queries, bounds, kth.tolist()):
        best: list[tuple[int, int]] = []  # score and negated id
        boxes = [(-bound[0], 0)]
        while boxes and -boxes[0][0] >= least:
            _, n = heapq.heappop(boxes)
            if 2 * n + 2 < len(tree.begin):
                for child in (2 * n + 1, 2 * n + 2):
                    heapq.heappush(boxes, (-bound[child], child))
                continue
            part = slice(tree.begin[n], tree.end[n])
            scores, near = tree.rows[part] @ query, tree.ids[part]
            hit = (scores >= least) & (near != own)
            best = heapq.nlargest(k, best + list(zip(scores[hit].astype(int).tolist(), (-near[hit]).tolist())))
            if len(best) == k:
                least = max(least, best[-1][0])
        found += [(own, -other, score) for score, other in best]
    return found


def _matrix(values: pd.Series) -> np.ndarray:
    """Rows as floats, which multiply fastest, where every sum of products stays exact; else as integers."""
    rows = np.stack(values.to_numpy()).astype(np.int64)
    return rows.astype(np.float64) if float(np.abs(rows).max(initial=0)) ** 2 * rows.shape[1] < 1 << 52 else rows


def _search(k: int):
    """Search one shard for one block of queries."""
    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if vectors.empty or queries.empty:
            return pd.DataFrame(columns=["query_id", "vec_id", "score"])
        both = _matrix(pd.concat((vectors["values"], queries["q_values"])))
        tree = build_tree(vectors["vec_id"].to_numpy(), both[:len(vectors)])
        kth = queries["kth"].to_numpy(np.int64)
        return pd.DataFrame(search_tree(tree, queries["q_vec_id"].to_numpy(), both[len(vectors):], k, kth),
                            columns=["query_id", "vec_id", "score"])
    return run


def top_inner_products(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` other vectors of highest inner product for each query.

    ``vectors`` has ``vec_id`` and ``values``, an array of longs; ``is_query`` marks the queries
    among its rows. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores
    rank by ``vec_id``. Every vector is searched, and the result is exact.

    Rows without an id or values, or with a null among these, take no part. Rows that repeat an
    id count once, with their smallest values. Only vectors of equal width are compared.
    """
    valid = vectors.select("vec_id", "values").filter(
        "vec_id is not null and size(values) > 0 and not exists(values, x -> x is null)") \
        .groupBy("vec_id").agg(F.min("values").alias("values")).withColumn("width", F.size("values"))
    valid = cut_lineage(spark, valid.withColumn("asked", is_query), "search-vectors")
    count, asked = valid.agg(F.count("*"), F.count_if("asked")).first()
    shards, blocks = max(1, -(-count // SHARD)), max(1, -(-asked // QUERIES))
    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    dealt = valid.withColumn("shard", home)
    queries = dealt.filter("asked").withColumn("block", F.pmod(F.hash("vec_id"), F.lit(blocks)))
    held = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    key = ["width", "shard", "block"]

    def searched(asking: DataFrame) -> DataFrame:
        asking = asking.select(*(F.col(c).alias(f"q_{c}") for c in (*key, "vec_id", "values")), "kth")
        pairs = held.select(*key, "vec_id", "values").groupBy(*key).cogroup(asking.groupBy(*(f"q_{c}" for c in key)))
        return cut_lineage(spark, pairs.applyInPandas(_search(k), _HITS), "search-hits")

    first = searched(queries.withColumn("kth", F.lit(LEAST)))
    kth = first.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") >= k, F.min("score")).otherwise(F.lit(LEAST)).alias("kth"))
    others = queries.join(kth, "vec_id", "left").withColumn("kth", F.coalesce("kth", F.lit(LEAST))) \
        .withColumn("away", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).filter("away != shard") \
        .withColumn("shard", F.col("away"))
    hits = first.unionByName(searched(others)) if shards > 1 else first
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, in steps of 1/256 a component."""
    table = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding").filter(
        "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return top_inner_products(spark, table.select("vec_id", steps.alias("values")), F.col("vec_id") % 50 == 0)
