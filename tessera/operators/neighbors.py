"""Exact neighbour searches over dense vectors, in blocks.

Both sides are cut into hash blocks; every (left block, right block) combination is a
co-grouped pandas task that computes its distance matrix with NumPy and emits only
what is needed - the k nearest per left row, or links between close rows. All-pairs
rows are never materialised. Each row is replicated once per block of the other
side, so vectors travel packed, and in as few blocks as tasks and their memory allow.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.vectors import packed, unpacked
from tessera.session import cut_lineage

#: Rows of a block in a small search of the nearest.
BLOCK_ROWS = 2048
#: Tasks of a larger one, and the bytes of packed vectors that a block has at most, whatever the number of tasks.
SEARCH_TASKS, SEARCH_BYTES = 16, 24 << 20
#: Blocks of packed vectors for a search of links, and the rows each has at least and bytes it has at most.
LINK_BLOCKS, LEAST_ROWS, MOST_BYTES = 12, 512, 100 << 20
#: Rows of a tile of a distance matrix.
TILE_ROWS = 1024


def _tag(df: DataFrame, id_col: str, n_blocks: int, name: str) -> DataFrame:
    return df.withColumn(name, F.pmod(F.xxhash64(id_col), F.lit(n_blocks)).cast("int"))


def _exact2(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


def _products(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Squared distances of all rows by one matrix product, the squared lengths of both sides, and the product's precision."""
    kind = np.float32 if left.dtype == right.dtype == np.uint8 else np.float64
    a, b = left.astype(kind), right.astype(kind)
    na, nb = (np.einsum("ij,ij->i", x, x, dtype=np.float64) for x in (a, b))
    dist2 = a @ b.T
    dist2 *= -2
    dist2 += na.astype(kind)[:, None]
    dist2 += nb.astype(kind)
    return dist2, na, nb, np.finfo(kind).eps * (a.shape[1] + 4)


def search_blocks(rows: tuple[int, int], sizes: tuple[int, int], block_rows: int = BLOCK_ROWS) -> list[int]:
    """Numbers of blocks for the two sides of a search, whose packed vectors have ``sizes`` bytes.

    Each vector goes to every block of the other side. So there are only as many blocks as ``SEARCH_TASKS`` tasks
    need, or as it takes for a block to fit a task, and the side with the larger blocks is cut first."""
    blocks = [1, 1]
    while True:
        block = [size / n for size, n in zip(sizes, blocks)]
        tasks = min(SEARCH_TASKS, rows[0] * rows[1] / block_rows ** 2)
        if max(block) <= SEARCH_BYTES and blocks[0] * blocks[1] >= tasks:
            return blocks
        blocks[block.index(max(block))] += 1


def _k_best(row: np.ndarray, dist2: np.ndarray, rid: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``k`` nearest pairs of each row (equal distances: the smaller id first), and their ranks."""
    order = np.lexsort((rid, dist2, row))
    rank = np.arange(len(order)) - np.searchsorted(row[order], row[order])
    return order[rank < k], rank[rank < k]


def _nearest_in_block(left: np.ndarray, refs: pd.DataFrame, k: int, unit: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest rows of ``refs`` for each row of ``left``: row of each side and squared distance.

    Matrix products leave few candidates, whose distances are then computed exactly."""
    i, j, dist2 = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    rid, farthest = refs["rid"].to_numpy(), np.full(len(left), np.inf)  # the k-th best distance so far
    for at in range(0, len(refs), TILE_ROWS):
        right = unpacked(refs.iloc[at:at + TILE_ROWS])
        approx, na, nb, precision = _products(left, right)
        room = precision * (na + np.nanmax(nb, initial=0))
        top = farthest * unit ** 2 + room
        if np.isinf(farthest).any():
            m = min(len(right), k) - 1
            top = np.fmin(top, np.partition(approx, m, axis=1)[:, m] + 2 * room)
        # All rows up to the k-th distance stay, with room for rounding, so ties are never cut. Vectors with a missing value have no distance.
        a, b = np.nonzero(approx <= top[:, None])
        exact = [_exact2(left[a[p:p + TILE_ROWS]] / unit, right[b[p:p + TILE_ROWS]] / unit) for p in range(0, len(a), TILE_ROWS)]
        i, j, dist2 = np.append(i, a), np.append(j, b + at), np.concatenate([dist2, *exact])
        best, rank = _k_best(i, dist2, rid[j], k)
        i, j, dist2 = i[best], j[best], dist2[best]
        farthest[i[rank == k - 1]] = dist2[rank == k - 1]
    return i, j, dist2


def k_nearest(queries: DataFrame, refs: DataFrame, k: int, id_col: str = "id", vec_col: str = "x",
              extra: str = "label", block_rows: int = BLOCK_ROWS, unit: float = 1.0) -> DataFrame:
    """For each query the ``k`` nearest rows of ``refs`` (Euclidean; equal distances: the
    smaller id first): ``qid, rid, dist2, <extra>``.

    Vectors are divided by ``unit`` first. The packed vectors are written to the shared checkpoint folder once."""
    spark = queries.sparkSession
    q = cut_lineage(spark, packed(queries, id_col, vec_col).withColumnRenamed(id_col, "qid"), "queries")
    named = refs.select(F.col(id_col).alias("rid"), F.col(extra).alias("extra"), vec_col)
    r = cut_lineage(spark, packed(named, ["rid", "extra"], vec_col), "references")
    rows, sizes = zip(*(side.agg(F.count("*"), F.coalesce(F.sum(F.length("vector")), F.lit(0))).first() for side in (q, r)))
    bq, br = search_blocks(rows, sizes, block_rows)
    q = _tag(q, "qid", bq, "qb").withColumn("rb", F.explode(F.sequence(F.lit(0), F.lit(br - 1))))
    r = _tag(r, "rid", br, "rb").withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(bq - 1))))

    def local_top(qp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"qid": [], "rid": [], "dist2": [], "extra": []})]
        # Equal vectors are equally near, so only those with the k smallest ids can be among the nearest.
        rp = rp.sort_values("rid")
        rp = rp[rp.groupby(["whole", "vector"]).cumcount() < k]
        for at in range(0, len(qp) if len(rp) else 0, TILE_ROWS):
            some = qp.iloc[at:at + TILE_ROWS]
            i, j, dist2 = _nearest_in_block(unpacked(some), rp, k, unit)
            found.append(pd.DataFrame({"qid": some["qid"].to_numpy()[i], "rid": rp["rid"].to_numpy()[j], "dist2": dist2,
                                       "extra": rp["extra"].to_numpy()[j]}))
        return pd.concat(found[1:] or found)

    local = q.groupBy("qb", "rb").cogroup(r.groupBy("qb", "rb")).applyInPandas(
        local_top, f"qid long, rid long, dist2 double, extra {dict(refs.dtypes)[extra]}")
    w = Window.partitionBy("qid").orderBy("dist2", "rid")
    return local.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank").withColumnRenamed(
        "extra", extra)


def _earlier_links(nodes: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """For each link, how many its node has before it; ``seen`` counts those of earlier calls."""
    order = np.argsort(nodes, kind="stable")
    ordered = nodes[order]
    rank = np.empty(len(nodes), np.int64)
    rank[order] = np.arange(len(nodes)) - np.searchsorted(ordered, ordered)
    return rank + seen[nodes]


def _joining(a: np.ndarray, b: np.ndarray, root: np.ndarray) -> list[np.ndarray]:
    """Links among ``a``-``b`` that connect what was apart, as rows (a, b). ``root`` names each node's group and is updated."""
    found = []
    while True:
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
        if not len(a):
            return found
        # Every group takes one link to a group of smaller name, so links never close a circle.
        high, first = np.unique(np.maximum(root[a], root[b]), return_index=True)
        found.append(np.stack([a[first], b[first]], axis=1))
        root[high] = np.minimum(root[a[first]], root[b[first]])
        while (root != root[root]).any():
            root[:] = root[root]


def _close(left: np.ndarray, right: np.ndarray, eps: float, unit: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``left`` and ``right`` that lie within ``eps`` after division by ``unit``.

    One matrix product decides most pairs. Those that its rounding leaves in doubt are computed one by one."""
    dist2, na, nb, precision = _products(left, right)
    room = precision * (np.nanmax(na, initial=0) + np.nanmax(nb, initial=0))
    limit = (eps * unit) ** 2
    i, j = np.nonzero(dist2 <= limit + room)
    doubt = np.flatnonzero(dist2[i, j] >= limit - room)
    near = np.ones(len(i), bool)
    for at in range(0, len(doubt), TILE_ROWS):
        some = doubt[at:at + TILE_ROWS]
        near[some] = _exact2(left[i[some]] / unit, right[j[some]] / unit) <= eps * eps
    return i[near], j[near]


def link_blocks(rows: int, size: int) -> int:
    """Number of blocks for ``rows`` vectors of ``size`` bytes in all.

    Each vector goes to every block, so their number stays the same until a block no longer fits a task."""
    return max(1, min(LINK_BLOCKS, -(-rows // LEAST_ROWS)), -(-size // MOST_BYTES))


def density_links(points: DataFrame, eps: float, min_samples: int, id_col: str = "id", vec_col: str = "x",
                  unit: float = 1.0, block_rows: int | None = None) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, at Euclidean distance at most ``eps``, as many as density clustering needs.

    Vectors are divided by ``unit`` first. All pairs are compared, but a dense region has far more close pairs than
    points. So a task returns every point's first ``min_samples - 1`` pairs, and of the others, whose two points are
    cores by then, only those that connect cores not yet connected. Cores, clusters and the neighbours of all other
    points are the same as with every pair. The packed vectors are written to the shared checkpoint folder once."""
    vectors = cut_lineage(points.sparkSession, packed(points, id_col, vec_col).withColumnRenamed(id_col, "pid"), "vectors")
    rows, size = vectors.agg(F.count("*"), F.coalesce(F.sum(F.length("vector")), F.lit(0))).first()
    nb = max(1, -(-rows // block_rows)) if block_rows else link_blocks(rows, size)
    base = _tag(vectors, "pid", nb, "blk")
    left = base.withColumn("b2", F.explode(F.sequence(F.col("blk"), F.lit(nb - 1)))).withColumnRenamed("blk", "b1")
    right = base.withColumn("b1", F.explode(F.sequence(F.lit(0), F.col("blk")))).withColumnRenamed("blk", "b2")
    enough = min_samples - 1

    def links(lp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        if lp.empty or rp.empty:
            return pd.DataFrame({"a": [], "b": []})
        x, y = unpacked(lp), unpacked(rp)
        ids, node = np.unique(np.concatenate([lp["pid"], rp["pid"]]), return_inverse=True)
        left_node, right_node = node[:len(x)], node[len(x):]
        same_block = lp["b1"].iat[0] == lp["b2"].iat[0]
        root, found = np.arange(len(ids)), [np.zeros((0, 2), np.int64)]
        seen_left, seen_right = np.zeros((2, len(ids)), np.int64)
        for p in range(0, len(x), TILE_ROWS):
            for q in range(0, len(y), TILE_ROWS):
                i, j = _close(x[p:p + TILE_ROWS], y[q:q + TILE_ROWS], eps, unit)
                a, b = left_node[p + i], right_node[q + j]
                keep = a < b if same_block else a != b
                a, b = a[keep], b[keep]
                new = np.flatnonzero((seen_left[a] < enough) | (seen_right[b] < enough))
                first = np.zeros(len(a), bool)
                first[new] = (_earlier_links(a[new], seen_left) < enough) | (_earlier_links(b[new], seen_right) < enough)
                seen_left += np.bincount(a, minlength=len(ids))
                seen_right += np.bincount(b, minlength=len(ids))
                found.append(np.stack([a[first], b[first]], axis=1))
                core = first & (seen_left + seen_right >= enough)[np.stack([a, b])].all(0)
                _joining(a[core], b[core], root)
                found += _joining(a[~first], b[~first], root)
        pairs = np.unique(np.sort(ids[np.concatenate(found)], axis=1), axis=0)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    return left.groupBy("b1", "b2").cogroup(right.groupBy("b1", "b2")).applyInPandas(links, "a long, b long")
