import numpy as np
import pytest

from tessera.operators.neighbors import density_links, k_nearest, link_blocks, search_blocks


def _state(n, links, min_samples):
    """Cores, clusters of cores, and the core neighbours of all other points."""
    near = np.zeros((n, n), bool)
    for a, b in links:
        near[a, b] = near[b, a] = True
    core = near.sum(1) + 1 >= min_samples
    name = np.arange(n)
    for _ in range(n):
        new = np.array([min([name[i], *name[near[i] & core]]) if core[i] else i for i in range(n)])
        if (new == name).all():
            break
        name = new
    return list(core), list(name), [set(np.flatnonzero(near[i] & core)) for i in range(n) if not core[i]]


def _close_pairs(x, eps):
    return [(i, j) for i in range(len(x)) for j in range(i + 1, len(x)) if ((x[i] - x[j]) ** 2).sum() <= eps * eps]


@pytest.mark.parametrize("min_samples", [1, 2, 4])
def test_links_keep_cores_clusters_and_borders(spark, min_samples):
    x = np.random.default_rng(3).uniform(0, 9, (150, 2)).round(1)
    points = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(x)], "id long, x array<double>")
    links = [tuple(r) for r in density_links(points, 0.7, min_samples, block_rows=60).collect()]
    pairs = _close_pairs(x, 0.7)
    assert set(links) <= set(pairs) and len(links) == len(set(links))
    assert _state(150, links, min_samples) == _state(150, pairs, min_samples)


def test_a_dense_region_gives_few_links(spark):
    """Made-up images: 300 that are all close to each other, so 44,850 pairs, and one far away."""
    x = np.random.default_rng(4).integers(100, 103, (301, 20)).astype(float)
    x[300] = 0
    points = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(x)], "id long, x array<double>")
    links = [tuple(r) for r in density_links(points, 1.0, 2, unit=255.0).collect()]
    assert len(links) <= 600 and _state(301, links, 2)[1] == [0] * 300 + [300]


def test_more_vectors_are_not_sent_to_more_blocks():
    assert link_blocks(8_000, 8_000 * 784) == link_blocks(80_000, 80_000 * 784) == link_blocks(1_000_000, 1_000_000 * 784)
    assert link_blocks(0, 0) == link_blocks(300, 300 * 784) == 1
    assert link_blocks(100_000_000, 100_000_000 * 784) > 700  # a block has to fit a task


def test_links_over_the_usual_blocks(spark):
    x = np.random.default_rng(5).uniform(0, 40, (1500, 2)).round(1)
    points = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(x)], "id long, x array<double>")
    links = [tuple(r) for r in density_links(points, 0.7, 3).collect()]
    assert link_blocks(1500, 1500 * 16) == 3
    assert _state(1500, links, 3) == _state(1500, _close_pairs(x, 0.7), 3)


def test_a_larger_search_sends_vectors_to_few_blocks():
    def blocks(images):
        return search_blocks((images // 5, images * 4 // 5), (images // 5 * 784, images * 4 // 5 * 784))
    assert blocks(0) == blocks(1000) == [1, 1]
    assert blocks(80_000) == blocks(150_000) and np.prod(blocks(80_000)) >= 16
    few, many = blocks(10_000_000), blocks(100_000_000)  # a block has to fit a task
    assert few[1] > 100 and many[1] > 9 * few[1]


@pytest.mark.parametrize("unit", [1.0, 255.0])
def test_nearest_rows_match_every_distance(spark, unit):
    """Made-up vectors with many equal distances, also fractions, a missing value on each side and an id that comes twice."""
    rng = np.random.default_rng(6)
    x, y = rng.integers(0, 4, (90, 3)).astype(float), rng.integers(0, 4, (400, 3)).astype(float)
    x[5, 1], y[7, 2] = 0.5, 1.25
    x[6, 0] = y[8, 0] = None
    asked = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(3, x[3].tolist(), 0)]
    known = [(i, v.tolist(), i % 7) for i, v in enumerate(y)]
    schema = "id long, x array<double>, label int"
    got = k_nearest(spark.createDataFrame(asked, schema), spark.createDataFrame(known, schema), 4, block_rows=60, unit=unit).collect()
    found = {}
    for r in got:
        assert r.label == r.rid % 7
        found.setdefault(r.qid, []).append((r.dist2, r.rid))
    for i in set(range(90)) - {6}:
        near = sorted((((x[i] / unit - v / unit) ** 2).sum(), j) for j, v in enumerate(y) if j != 8)
        # Each row of an id that comes twice brings its own neighbours.
        assert sorted(found[i]) == (sorted(near[:2] * 2) if i == 3 else near[:4])
    assert 6 not in found


def test_equal_vectors_count_by_their_smallest_ids(spark):
    """Made-up references: 500 equal ones in falling order of id, one of them listed twice, and two others."""
    known = [(i, [1.0, 2.0], i % 3) for i in range(500, 0, -1)] + [(2, [1.0, 2.0], 2), (900, [1.0, 3.0], 0), (901, [1.5, 2.0], 1)]
    asked = [(1, [1.0, 2.0], 0), (2, [1.0, 9.0], 0)]
    schema = "id long, x array<double>, label int"
    asked, known = spark.createDataFrame(asked, schema), spark.createDataFrame(known, schema)
    found = {(r.qid, r.rid, r.dist2, r.label) for r in k_nearest(asked, known, 4, block_rows=20).collect()}
    assert found == {(1, 1, 0.0, 1), (1, 2, 0.0, 2), (1, 3, 0.0, 0), (2, 900, 36.0, 0), (2, 1, 49.0, 1), (2, 2, 49.0, 2)}
    assert k_nearest(asked, known.limit(0), 4).count() == k_nearest(asked.limit(0), known, 4).count() == 0
