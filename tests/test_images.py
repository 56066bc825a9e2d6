import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tessera.operators.graph import connected_components
from tessera.plans import images as I
from tessera.streaming.image_stream import image_stream_scoring
from tests.oracle import assert_same, duck


def _valid(data_dir, need_label=True):
    cond = "len(pixels) = height * width * channels" + (" AND label IS NOT NULL" if need_label else "")
    _, rows = duck(data_dir, f"SELECT image_id, label, pixels FROM image_samples WHERE {cond} ORDER BY image_id")
    return [(i, l, np.array(p) / 255.0) for i, l, p in rows]


def test_prep_matches_sql(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert_same(I.image_dataset_prep(spark, d), d, I.IMAGE_DATASET_PREP_SQL, ["image_id"])


def test_prep_writes_dataset_and_quarantine(spark, odd_dir, scratch):
    I.image_dataset_prep(spark, odd_dir, out=scratch)
    bad = spark.read.parquet(f"{scratch}/quarantine").toPandas()
    assert set(bad.reason) <= {"pixel_count", "no_label"} and len(bad) > 0
    assert spark.read.parquet(f"{scratch}/images").count() == len(_valid(odd_dir))


def test_knn_matches_brute_force(spark, sf001):
    v = _valid(sf001)
    train = [r for r in v if r[0] % 5 != 0]
    got = {r.image_id: r.predicted for r in I.knn_image_classify(spark, sf001).collect()}
    for i, lab, x in v:
        if i % 5:
            continue
        near = sorted(((float(((x - t) ** 2).sum()), tid, tl) for tid, tl, t in train))[:5]
        c = Counter(tl for _, _, tl in near)
        best = min(c, key=lambda l: (-c[l], l))
        assert got[i] == best


def _dbscan_brute_force(v, eps=3.0):
    ids = [i for i, _, _ in v]
    X = np.stack([x for _, _, x in v])
    D = np.sqrt(((X[:, None, :] - X[None, :, :]) ** 2).sum(-1))
    nbr = D <= eps
    core = nbr.sum(1) >= 2
    comp = {}
    for s in range(len(ids)):
        if core[s] and s not in comp:
            stack, members = [s], []
            comp[s] = None
            while stack:
                u = stack.pop()
                members.append(u)
                for w in np.flatnonzero(nbr[u] & core):
                    if w not in comp:
                        comp[w] = None
                        stack.append(w)
            name = min(ids[m] for m in members)
            for m in members:
                comp[m] = name
    out = {}
    for s in range(len(ids)):
        if core[s]:
            out[ids[s]] = (comp[s], True)
        else:
            names = [comp[w] for w in np.flatnonzero(nbr[s] & core)]
            out[ids[s]] = (min(names) if names else None, False)
    return out


def test_dbscan_and_ari_match_brute_force(spark, sf001):
    v = _valid(sf001, need_label=False)
    ref = _dbscan_brute_force(v)
    got = {r.image_id: (r.cluster, r.is_core) for r in I.image_dbscan(spark, sf001).collect()}
    assert got == ref
    lab = {i: l for i, l, _ in _valid(sf001)}
    pairs = [(lab[i], ref[i][0] if ref[i][0] is not None else f"noise{i}") for i in lab]
    c2 = lambda n: n * (n - 1) / 2
    I_ = sum(c2(n) for n in Counter(pairs).values())
    A = sum(c2(n) for n in Counter(p[0] for p in pairs).values())
    B = sum(c2(n) for n in Counter(p[1] for p in pairs).values())
    E = A * B / c2(len(pairs))
    r = I.adjusted_rand_agreement(spark, sf001).first()
    assert r.n == len(pairs)
    assert (r.ari is None and 0.5 * (A + B) - E == 0) or r.ari == pytest.approx((I_ - E) / (0.5 * (A + B) - E))


def test_kmeans_laws(spark, sf001):
    km = I.image_kmeans(spark, sf001).toPandas()
    v = {i: x for i, _, x in _valid(sf001, need_label=False)}
    cents = {c: np.array(g.centroid.iloc[0]) for c, g in km.groupby("cluster")}
    for c, g in km.groupby("cluster"):
        assert np.allclose(np.mean([v[i] for i in g.image_id], axis=0), cents[c], atol=1e-9)
    for i, c in zip(km.image_id, km.cluster):
        d = {k: ((v[i] - m) ** 2).sum() for k, m in cents.items()}
        assert d[c] <= min(d.values()) + 1e-9


def test_whitening_matches_numpy(spark, sf001):
    v = _valid(sf001)
    X = np.stack([x for i, _, x in v if i % 5])
    mu = X.mean(0)
    C = (X - mu).T @ (X - mu) / len(X)
    lam, U = np.linalg.eigh(C)
    W = (U * (1 / np.sqrt(np.clip(lam, 0, None) + 1e-6))) @ U.T
    got = {r.image_id: np.array(r.whitened) for r in I.image_whitening(spark, sf001).collect()}
    for i, _, x in v[:10]:
        assert np.allclose(got[i], W @ (x - mu), atol=1e-6)


def test_splits_and_sampling_laws(spark, sf001):
    v = _valid(sf001)
    st = I.stratified_validation_split(spark, sf001).toPandas()
    for lab, g in st.groupby("label"):
        assert (g.split == "validation").sum() == math.floor(0.2 * len(g))
    pairs = I.image_pairs(spark, sf001).toPandas()
    lab = {i: l for i, l, _ in v}
    assert len(pairs) == 1000 and pairs.pair_id.nunique() == 1000 and pairs.same.sum() == 500
    for l, r, s in zip(pairs.left_id, pairs.right_id, pairs.same):
        assert (lab[l] == lab[r]) == s and (not s or l != r)
    seq = I.image_sequences(spark, sf001, n=20).toPandas()
    assert len(seq) == 20 and all(len(p) == 28 * 168 for p in seq.pixels) and all(len(x) == 6 for x in seq.labels)
    b = I.seeded_batches(spark, sf001).toPandas()
    assert len(b) == math.ceil(len(v) / 32) * 32 and set(b.image_id) <= set(lab)
    noisy = I.image_noise_pairs(spark, sf001).toPandas()
    assert all(min(n) >= 0 and max(n) <= 1 for n in noisy.noisy)
    aug = I.image_augmentation(spark, sf001).toPandas()
    assert len(aug) == 2 * len(v) and all(len(p) == 784 for p in aug.pixels)


def test_classifiers(spark, sf001, scratch):
    mlp = I.image_mlp_classifier(spark, sf001, model_dir=f"{scratch}/mlp").toPandas()
    assert all(abs(sum(p) - 1) < 1e-6 and int(np.argmax(p)) == y for p, y in zip(mlp.probabilities, mlp.predicted))
    nb = I.naive_bayes_images(spark, sf001).toPandas()
    assert nb.probability.between(0, 1).all()
    svm = I.svm_classifier(spark, sf001).toPandas()
    train_labels = {l for i, l, _ in _valid(sf001) if i % 5}
    assert set(svm.kernel) == {"linear", "poly", "rbf"} and set(svm.predicted) <= train_labels
    th = I.transfer_head(spark, sf001).toPandas()
    assert th.probability.between(0, 1).all()
    hc = I.hierarchical_clusters(spark, sf001).toPandas()
    assert hc.cluster.nunique() <= 10
    sel = I.cluster_count_selection(spark, sf001, ks=range(2, 5)).toPandas()
    assert sel.chosen.sum() == 1
    sc = image_stream_scoring(spark, sf001).toPandas()
    assert (sc.probability >= 0.5).all()


def test_components_on_long_chain(spark):
    # Made-up graph for the test: a 200-node path, a 3-node triangle and an isolated node.
    edges = [(i, i + 1) for i in range(200, 399)] + [(1000, 1001), (1001, 1002), (1000, 1002)]
    e = spark.createDataFrame(edges, "a long, b long")
    nodes = spark.createDataFrame([(i,) for i in list(range(200, 400)) + [1000, 1001, 1002, 5000]], "id long")
    got = {r.id: r.comp for r in connected_components(spark, e, nodes).collect()}
    assert all(got[i] == 200 for i in range(200, 400))
    assert got[1001] == got[1002] == 1000 and got[5000] == 5000


def test_knn_matches_sql(spark, sf001, odd_dir):
    from tests.oracle import assert_same
    for d in (sf001, odd_dir):
        assert_same(I.knn_image_classify(spark, d), d, I.KNN_IMAGE_CLASSIFY_SQL, ["image_id"])


def test_tasks_take_few_images_at_a_time():
    batch = pa.RecordBatch.from_pydict({"image_id": list(range(1000)), "x": [[0.5, i] for i in range(1000)]})
    parts = list(I._few_images([batch]))
    assert max(map(len, parts)) <= 256 and [i for p in parts for i in p.image_id] == list(range(1000))
    assert I._array_column(np.stack(parts[0].x)).to_pylist() == batch["x"].slice(0, len(parts[0])).to_pylist()
