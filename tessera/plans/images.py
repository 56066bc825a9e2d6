"""Image dataset jobs over decoded grey images ``(image_id, label, height, width,
channels, pixels)``: validation and scaling, splits and seeded sampling, clustering,
neighbour and density methods, whitening, augmentation, and classifiers.

Randomness is a hash of (seed, row identity), so results do not depend on how the
rows are partitioned. Test images are those whose id is divisible by five.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier, NaiveBayes
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import normal_draw, share_of, unit_uniform
from tessera.operators.clusters import assigned, refine_centers
from tessera.operators.graph import connected_components
from tessera.operators.margins import fit_margins
from tessera.operators.neighbors import density_links, k_nearest
from tessera.operators.ordering import with_position
from tessera.operators.pixels import augmented, channel_statistics, standardized
from tessera.operators.vectors import packed
from tessera.session import cut_lineage, scratch_path
from tessera.sources.store import write_parquet
from tessera.sources.tables import read_table

SEED = 5
K_CLUSTERS = 10
DBSCAN_EPS = 3.0
DBSCAN_MIN = 2
N_SEQUENCES, SEQ_LEN = 1000, 6
N_PAIRS = 1000
BATCH_SIZE = 32
HIDDEN = [100, 100]
TASK_IMAGES = 256


def _scaled(pixels: str = "pixels") -> Column:
    return F.transform(pixels, lambda p: p / 255.0)


def checked_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images with ``reason`` = why an image is unusable (missing label, wrong pixel count)."""
    im = read_table(spark, data_dir, "image_samples")
    size_ok = F.size("pixels") == F.col("height") * F.col("width") * F.col("channels")
    reason = F.when(~F.coalesce(size_ok, F.lit(False)), "pixel_count").when(F.col("label").isNull(), "no_label")
    return im.withColumn("reason", reason)


def valid_images(spark: SparkSession, data_dir: str, need_label: bool = True) -> DataFrame:
    im = checked_images(spark, data_dir)
    im = im.where(F.col("reason").isNull()) if need_label else im.where(
        F.coalesce(F.col("reason") != "pixel_count", F.lit(True)))
    return im.withColumn("x", _scaled()).withColumn("split", F.when(F.col("image_id") % 5 == 0, "test").otherwise("train"))


def _few_images(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """``TASK_IMAGES`` rows at a time: the thousands of a whole batch fill a worker's memory."""
    for batch in batches:
        for at in range(0, len(batch), TASK_IMAGES):
            yield batch.slice(at, TASK_IMAGES).to_pandas()


def _array_column(rows: np.ndarray) -> pa.Array:
    """Arrow column with an array for each of ``rows``."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


# ------------------------------------------------------------------ preparation and sampling

def image_dataset_prep(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Valid images scaled to [0, 1] and normalised per image (own mean and population std;
    a flat image becomes all 0), with the train/test split. Optionally writes the
    dataset and a quarantine of unusable images with their reasons."""
    v = valid_images(spark, data_dir)
    n = F.size("x")
    m = F.aggregate("x", F.lit(0.0), lambda a, p: a + p) / n
    v = v.withColumn("_m", m)
    sd = F.sqrt(F.aggregate("x", F.lit(0.0), lambda a, p: a + (p - F.col("_m")) * (p - F.col("_m"))) / n)
    v = v.withColumn("_s", sd)
    norm = F.when(F.col("_s") == 0, F.transform("x", lambda p: p * 0.0)).otherwise(
        F.transform("x", lambda p: (p - F.col("_m")) / F.col("_s")))
    res = v.select("image_id", "label", "split", F.col("x").alias("scaled"), norm.alias("normalized"))
    if out:
        write_parquet(res, f"{out}/images", ["split"])
        bad = checked_images(spark, data_dir).where(F.col("reason").isNotNull()).select("image_id", "label", "reason")
        write_parquet(bad, f"{out}/quarantine")
    return res


IMAGE_DATASET_PREP_SQL = """
WITH v AS (SELECT image_id, label, list_transform(pixels, lambda p: p / 255.0) AS x FROM image_samples
           WHERE label IS NOT NULL AND len(pixels) = height * width * channels),
s AS (SELECT *, list_avg(x) AS m, sqrt(list_aggregate(x, 'var_pop')) AS sd FROM v)
SELECT image_id, label, CASE WHEN image_id % 5 = 0 THEN 'test' ELSE 'train' END AS split, x AS scaled,
       CASE WHEN sd = 0 THEN list_transform(x, lambda p: 0.0) ELSE list_transform(x, lambda p: (p - m) / sd) END AS normalized
FROM s
"""


def image_dataset_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid images centred and scaled by each channel's mean and deviation over all training images."""
    v = valid_images(spark, data_dir).drop("pixels").withColumnRenamed("x", "pixels")
    statistics = channel_statistics(v.where("split = 'train'"))
    return v.crossJoin(F.broadcast(statistics)) \
        .select("image_id", "label", standardized("pixels", "channels", "statistics").alias("standardized"))


IMAGE_DATASET_SCALING_SQL = """
WITH v AS (SELECT image_id, label, channels, list_transform(pixels, lambda p: p / 255.0) AS x FROM image_samples
           WHERE label IS NOT NULL AND len(pixels) = height * width * channels),
e AS (SELECT image_id, channels, unnest(x) AS x, unnest(range(len(x))) AS i FROM v),
s AS (SELECT i % channels AS channel, avg(x) AS m, stddev_pop(x) AS s FROM e WHERE image_id % 5 <> 0 GROUP BY 1),
z AS (SELECT image_id, list(CASE WHEN s = 0 THEN 0 ELSE (x - m) / s END ORDER BY i) AS standardized
      FROM e LEFT JOIN s ON s.channel = e.i % e.channels GROUP BY image_id)
SELECT image_id, label, standardized FROM v JOIN z USING (image_id)
"""


def _label_positions(v: DataFrame, order_key: Column) -> DataFrame:
    """Rank of each image within its label by ``order_key``: global positions ordered by
    (label, key) are contiguous per label, so rank = position - the label's first one."""
    p = with_position(v.withColumn("_key", order_key), ["label", "_key", "image_id"], "_pos")
    starts = p.groupBy("label").agg(F.min("_pos").alias("_start"), F.count("*").alias("_n"))
    return p.join(starts, "label").withColumn("_rank", F.col("_pos") - F.col("_start"))


def stratified_validation_split(spark: SparkSession, data_dir: str, fraction: float = 0.2) -> DataFrame:
    """Exactly ``floor(fraction n)`` images of each label held out for validation (a seeded
    hash decides which), the rest train."""
    p = _label_positions(valid_images(spark, data_dir), unit_uniform(SEED, "image_id"))
    split = F.when(F.col("_rank") < share_of("_n", fraction), "validation").otherwise("train")
    return p.select("image_id", "label", split.alias("split"))


def _indexed(v: DataFrame) -> tuple[DataFrame, DataFrame]:
    idx = with_position(v, ["image_id"], "idx")
    return idx, idx.agg(F.count("*").alias("n"))


def seeded_batches(spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE, seed: int = SEED) -> DataFrame:
    """One epoch of mini-batches drawn with replacement: ``ceil(n / batch_size)`` batches of
    ``batch_size`` slots, each slot a seeded uniform draw over the valid images."""
    idx, cnt = _indexed(valid_images(spark, data_dir))
    slots = cnt.select("n", F.explode(F.sequence(F.lit(0), F.ceil(F.col("n") / batch_size).cast("int") * batch_size - 1)).alias("s"))
    slots = slots.select((F.col("s") / batch_size).cast("int").alias("batch"), (F.col("s") % batch_size).cast("int").alias("slot"),
                         F.floor(unit_uniform(seed, "s") * F.col("n")).cast("long").alias("idx"))
    return slots.join(idx.select("idx", "image_id", "label"), "idx").select("batch", "slot", "image_id", "label")


def image_sequences(spark: SparkSession, data_dir: str, n: int = N_SEQUENCES, length: int = SEQ_LEN,
                    seed: int = SEED) -> DataFrame:
    """``n`` sequences of ``length`` seeded random images placed side by side, with the
    sequence of their labels."""
    v = valid_images(spark, data_dir)
    idx, cnt = _indexed(v)
    draws = cnt.select("n", F.explode(F.sequence(F.lit(0), F.lit(n * length - 1))).alias("d")).select(
        (F.col("d") / length).cast("int").alias("seq_id"), (F.col("d") % length).cast("int").alias("slot"),
        F.floor(unit_uniform(seed, "d") * F.col("n")).cast("long").alias("idx"))
    picked = draws.join(idx.select("idx", "label", "height", "width", "x"), "idx")
    g = picked.groupBy("seq_id").agg(F.array_sort(F.collect_list(F.struct("slot", "label", "height", "width", "x"))).alias("imgs"))
    h, w = F.col("imgs")[0]["height"], F.col("imgs")[0]["width"]
    total_w = w * length
    pix = F.transform(F.sequence(F.lit(0), h * total_w - 1), lambda i: F.element_at(
        F.element_at("imgs", (i % total_w / w).cast("int") + 1)["x"], (i / total_w).cast("int") * w + i % total_w % w + 1))
    return g.select("seq_id", F.transform("imgs", lambda e: e["label"]).alias("labels"), h.alias("height"),
                    total_w.alias("width"), pix.alias("pixels"))


def image_pairs(spark: SparkSession, data_dir: str, n: int = N_PAIRS, seed: int = SEED) -> DataFrame:
    """``n`` pairs: the first half of distinct images sharing a label, the second half of
    images with different labels, drawn with seeded hashes."""
    v = valid_images(spark, data_dir)
    p = _label_positions(v, F.col("image_id"))
    total = p.agg(F.count("*").alias("N"))
    pos = p.select("_pos", "image_id", "label", "_start", "_n")
    half = n // 2
    # Same label: the left image comes from labels with at least two images.
    multi = with_position(p.where(F.col("_n") >= 2).select("image_id", "label", "_pos", "_start", "_n"), ["_pos"], "_mpos")
    mcount = multi.agg(F.count("*").alias("M"))
    same = mcount.select(F.explode(F.sequence(F.lit(0), F.lit(half - 1))).alias("k"), "M").select(
        "k", F.floor(unit_uniform(seed, "k", F.lit("s")) * F.col("M")).cast("long").alias("_mpos"))
    same = same.join(multi, "_mpos").withColumn(
        "_rpos", F.col("_start") + (F.col("_pos") - F.col("_start") + 1
                                    + F.floor(unit_uniform(seed, "k", F.lit("t")) * (F.col("_n") - 1))) % F.col("_n"))
    same = same.select((F.col("k") + 1).cast("int").alias("pair_id"), F.col("image_id").alias("left_id"), "_rpos")
    same = same.join(pos.select(F.col("_pos").alias("_rpos"), F.col("image_id").alias("right_id")), "_rpos")
    diff = total.select(F.explode(F.sequence(F.lit(0), F.lit(n - half - 1))).alias("k"), "N").select(
        "k", "N", F.floor(unit_uniform(seed, "k", F.lit("d")) * F.col("N")).cast("long").alias("_pos"))
    diff = diff.join(pos, "_pos").where(F.col("_n") < F.col("N")).withColumn(
        "_rpos", (F.col("_start") + F.col("_n") + F.floor(unit_uniform(seed, "k", F.lit("e")) * (F.col("N") - F.col("_n"))))
        % F.col("N"))
    diff = diff.select((F.col("k") + half + 1).cast("int").alias("pair_id"), F.col("image_id").alias("left_id"), "_rpos")
    diff = diff.join(pos.select(F.col("_pos").alias("_rpos"), F.col("image_id").alias("right_id")), "_rpos")
    return same.select("pair_id", "left_id", "right_id", F.lit(True).alias("same")).unionByName(
        diff.select("pair_id", "left_id", "right_id", F.lit(False).alias("same")))


def image_noise_pairs(spark: SparkSession, data_dir: str, sigma: float = 0.3, seed: int = SEED) -> DataFrame:
    """Clean scaled pixels and a noisy copy with seeded Gaussian noise, clipped to [0, 1]."""
    v = valid_images(spark, data_dir)
    idx = F.sequence(F.lit(0), F.size("x") - 1)
    noisy = F.transform(idx, lambda i: F.least(F.lit(1.0), F.greatest(F.lit(0.0),
                        F.element_at("x", i + 1) + sigma * normal_draw(seed, "image_id", i))))
    return v.select("image_id", "label", F.col("x").alias("clean"), noisy.alias("noisy"))


# ------------------------------------------------------------------ augmentation

def image_augmentation(spark: SparkSession, data_dir: str, copies: int = 2, size: int = 28,
                       seed: int = SEED) -> DataFrame:
    """``copies`` seeded variants of every valid image, with all its channels: a square crop with
    zoom, flips, brightness, shift, rotation and shear, resized to ``size`` x ``size``."""
    v = valid_images(spark, data_dir).select("image_id", "label", "height", "width", "channels", "x")

    def run(images: pd.DataFrame) -> pa.RecordBatch:
        rows = []
        for image_id, label, h, w, channels, x in images.itertuples(index=False):
            image = np.asarray(x, dtype=float).reshape(h, w, channels)
            for c in range(copies):
                rng = np.random.default_rng([seed, int(image_id), c])
                rows.append((image_id, label, c, augmented(image, rng, size).ravel()))
        ids, labels, numbers, pixels = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(labels, pa.int32()), pa.array(numbers, pa.int32()),
                                           _array_column(np.stack(pixels))], ["image_id", "label", "copy", "pixels"])
    if copies < 1:
        return v.sparkSession.createDataFrame([], "image_id long, label int, copy int, pixels array<double>")
    return v.filter(F.size("x") > 0).mapInArrow(lambda batches: map(run, _few_images(batches)),
                                                "image_id long, label int, copy int, pixels array<double>")


# ------------------------------------------------------------------ clustering

def _vectors(v: DataFrame) -> DataFrame:
    return v.withColumn("features", array_to_vector("x"))


def image_kmeans(spark: SparkSession, data_dir: str, k: int = K_CLUSTERS) -> DataFrame:
    """k-means (Lloyd iterations run to a fixed point) of the scaled pixel vectors: each
    image's cluster and that cluster's centroid."""
    v = _vectors(valid_images(spark, data_dir, need_label=False))
    model = KMeans(k=k, seed=SEED, maxIter=500, tol=0.0).fit(v)
    centers = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(model.clusterCenters())],
                                    "cluster int, centroid array<double>")
    return model.transform(v).select("image_id", F.col("prediction").alias("cluster")).join(centers, "cluster").select(
        "image_id", "cluster", "centroid")


def image_kmeans_cost(spark: SparkSession, data_dir: str, k: int = K_CLUSTERS) -> DataFrame:
    """Within-cluster sum of squares of :func:`image_kmeans`."""
    km = image_kmeans(spark, data_dir, k).join(valid_images(spark, data_dir, need_label=False).select("image_id", "x"), "image_id")
    d = F.aggregate(F.zip_with("x", "centroid", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, e: s + e)
    return km.agg(F.sum(d).alias("wcss"))


def hierarchical_clusters(spark: SparkSession, data_dir: str, k: int = K_CLUSTERS) -> DataFrame:
    """Ten clusters by repeated bisection of the scaled pixel vectors (divisive)."""
    v = _vectors(valid_images(spark, data_dir, need_label=False))
    model = BisectingKMeans(k=k, seed=SEED, maxIter=50).fit(v)
    return model.transform(v).select("image_id", "label", F.col("prediction").alias("cluster"))


def adjusted_rand(df: DataFrame, a: str, b: str) -> DataFrame:
    """Adjusted Rand index of two labelings from the contingency table (pair counts as doubles)."""
    c2 = lambda x: x * (x - 1) / 2
    cells = df.groupBy(a, b).agg(F.count("*").cast("double").alias("nij"))
    ra = cells.groupBy(a).agg(F.sum("nij").alias("ai")).agg(F.sum(c2(F.col("ai"))).alias("A"))
    rb = cells.groupBy(b).agg(F.sum("nij").alias("bj")).agg(F.sum(c2(F.col("bj"))).alias("B"))
    ri = cells.agg(F.sum(c2(F.col("nij"))).alias("I"), F.sum("nij").alias("n"))
    one = lambda d: d.withColumn("_one", F.lit(1))
    j = one(ri).join(one(ra), "_one").join(one(rb), "_one")
    e = F.col("A") * F.col("B") / c2(F.col("n"))
    return j.select(F.col("n").cast("long").alias("n"),
                    F.try_divide(F.col("I") - e, 0.5 * (F.col("A") + F.col("B")) - e).alias("ari"))


def cluster_count_selection(spark: SparkSession, data_dir: str, ks: range = range(2, 13)) -> DataFrame:
    """k-means for each k in ``ks``, scored by adjusted Rand agreement with the labels; the
    best k is flagged. Spark chooses the first centers of each k; all are refined in the same passes."""
    v = valid_images(spark, data_dir)
    features = _vectors(v).select("features").persist()
    starts = [np.stack(KMeans(k=k, seed=SEED, maxIter=0).fit(features).clusterCenters()) for k in ks]
    features.unpersist()
    images = packed(v, "label", "pixels").persist()
    names = [f"k{k}" for k in ks]
    found = assigned(images, "label", refine_centers(images, starts, unit=255.0), names, unit=255.0).persist()
    rows = []
    for k, name in zip(ks, names):
        r = adjusted_rand(found, "label", name).first()
        rows.append((k, float(r["ari"]) if r["ari"] is not None else None))
    found.unpersist()
    images.unpersist()
    res = spark.createDataFrame(rows, "k int, ari double")
    best = res.agg(F.max_by("k", "ari").alias("best"))
    return res.withColumn("_one", F.lit(1)).join(best.withColumn("_one", F.lit(1)), "_one").select(
        "k", "ari", (F.col("k") == F.col("best")).alias("chosen"))


def image_dbscan(spark: SparkSession, data_dir: str, eps: float = DBSCAN_EPS, min_samples: int = DBSCAN_MIN) -> DataFrame:
    """Density clusters of the scaled pixel vectors: cores have at least ``min_samples``
    images (themselves included) within ``eps``; connected cores form a cluster named by
    its smallest image id; other images within ``eps`` of a core join the smallest such
    cluster, the rest are noise (NULL)."""
    v = valid_images(spark, data_dir, need_label=False).select(F.col("image_id").alias("id"), "pixels")
    pairs = cut_lineage(spark, density_links(v, eps, min_samples, vec_col="pixels", unit=255.0), "dbscan-pairs")
    deg = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).groupBy("id").agg(
        F.count("*").alias("deg"))
    nodes = v.select("id").join(deg, "id", "left").withColumn("is_core", F.coalesce("deg", F.lit(0)) + 1 >= min_samples)
    cores = nodes.where("is_core").select("id")
    core_edges = pairs.join(cores.withColumnRenamed("id", "a"), "a").join(cores.withColumnRenamed("id", "b"), "b")
    comp = connected_components(spark, core_edges, cores)
    # Border images: the smallest cluster among their core neighbours.
    nb = pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    border = nb.join(comp.select(F.col("id").alias("b"), "comp"), "b").groupBy("a").agg(F.min("comp").alias("bc"))
    out = nodes.join(comp, "id", "left").join(border.withColumnRenamed("a", "id"), "id", "left")
    cluster = F.when(F.col("is_core"), F.col("comp")).otherwise(F.col("bc"))
    return out.select(F.col("id").alias("image_id"), cluster.cast("long").alias("cluster"), "is_core")


def adjusted_rand_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted Rand agreement of image labels with the density clusters (each noise image
    its own cluster)."""
    db = image_dbscan(spark, data_dir)
    lab = valid_images(spark, data_dir).select("image_id", "label")
    j = lab.join(db, "image_id").withColumn(
        "c", F.coalesce(F.col("cluster").cast("string"), F.concat(F.lit("noise-"), F.col("image_id").cast("string"))))
    return adjusted_rand(j, "label", "c")


# ------------------------------------------------------------------ whitening

def image_whitening(spark: SparkSession, data_dir: str, eps: float = 1e-6) -> DataFrame:
    """ZCA whitening ``W (x - mu)`` with ``W = U diag(1 / sqrt(l + eps)) U'`` from the
    training images' mean and (1/n) covariance.

    Each task sums its images' cross products into one pixel x pixel block; Spark adds
    the blocks, and the eigen-decomposition runs on that fixed-size matrix."""
    v = valid_images(spark, data_dir)
    train = v.where(F.col("split") == "train").select("x")

    def partial(it):
        acc, s, n = None, None, 0
        for pdf in _few_images(it):
            X = np.stack(pdf["x"].to_numpy())
            acc = X.T @ X if acc is None else acc + X.T @ X
            s = X.sum(0) if s is None else s + X.sum(0)
            n += len(X)
        if acc is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(s), dtype=np.int32)), _array_column(acc), pa.array(s),
                                              pa.array(np.full(len(s), n))], ["i", "row", "s", "n"])
    parts = train.mapInArrow(partial, "i int, row array<double>, s double, n long")
    sums = parts.groupBy("i").agg(
        F.aggregate(F.collect_list("row"), F.array_repeat(F.lit(0.0), F.size(F.first("row"))),
                    lambda acc, r: F.zip_with(acc, r, lambda a, b: a + b)).alias("row"),
        F.sum("s").alias("s"), F.sum("n").alias("n"))
    mat = sums.orderBy("i").toPandas()   # pixels x pixels: fixed by the image size, not the row count
    n = float(mat["n"].iloc[0])
    mu = mat["s"].to_numpy() / n
    C = np.stack(mat["row"].to_numpy()) / n - np.outer(mu, mu)
    lam, U = np.linalg.eigh((C + C.T) / 2)
    W = (U * (1.0 / np.sqrt(np.clip(lam, 0, None) + eps))) @ U.T
    bw = spark.sparkContext.broadcast((W, mu))

    def apply(it):
        Wm, m = bw.value
        for pdf in _few_images(it):
            X = np.stack(pdf["x"].to_numpy()) - m
            yield pa.RecordBatch.from_arrays([pa.array(pdf["image_id"]), _array_column(X @ Wm.T)], ["image_id", "whitened"])
    return v.select("image_id", "x").mapInArrow(apply, "image_id long, whitened array<double>")


# ------------------------------------------------------------------ classifiers

def knn_image_classify(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Majority vote of the ``k`` nearest training images (ties: smaller image id first;
    vote ties: smaller label)."""
    v = valid_images(spark, data_dir).select("image_id", "label", "pixels", "split")
    nn = k_nearest(v.where(F.col("split") == "test"), v.where(F.col("split") == "train"), k, "image_id", "pixels", "label", unit=255.0)
    votes = nn.groupBy("qid", "label").agg(F.count("*").alias("votes"))
    best = votes.groupBy("qid").agg(F.min(F.struct(-F.col("votes"), F.col("label"))).alias("b"))
    truth = v.where(F.col("split") == "test").select(F.col("image_id").alias("qid"), F.col("label").alias("truth"))
    return best.join(truth, "qid").select(F.col("qid").alias("image_id"), F.col("truth").alias("label"),
                                          F.col("b.label").alias("predicted"))


def _split_vectors(spark, data_dir):
    v = _vectors(valid_images(spark, data_dir)).withColumn("label_d", F.col("label").cast("double"))
    return v.where(F.col("split") == "train"), v.where(F.col("split") == "test")


def naive_bayes_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes over scaled pixels: predicted label and its probability."""
    train, test = _split_vectors(spark, data_dir)
    model = NaiveBayes(modelType="gaussian", labelCol="label_d").fit(train)
    out = model.transform(test).withColumn("p", vector_to_array("probability"))
    return out.select("image_id", "label", F.col("prediction").cast("int").alias("predicted"),
                      F.array_max("p").alias("probability"))


def train_image_mlp(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> tuple[PipelineModel, str]:
    """Fit the dense network (pixels, hidden layers of 100 units, 10 softmax outputs) and
    save it; returns the model and where it was saved."""
    train, _ = _split_vectors(spark, data_dir)
    n_in = train.select(F.size("x")).first()[0]
    mlp = MultilayerPerceptronClassifier(layers=[n_in] + HIDDEN + [10], labelCol="label_d", maxIter=200,
                                         seed=SEED, blockSize=128)
    model = Pipeline(stages=[mlp]).fit(train)
    path = model_dir or scratch_path(spark, "image-mlp")
    model.write().save(path)
    return model, path


def image_mlp_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Dense network predictions with the ten class probabilities for test images."""
    model, _ = train_image_mlp(spark, data_dir, model_dir)
    _, test = _split_vectors(spark, data_dir)
    out = model.transform(test)
    return out.select("image_id", "label", F.col("prediction").cast("int").alias("predicted"),
                      vector_to_array("probability").alias("probabilities"))


def image_mlp_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy and multiclass log loss of the dense network."""
    p = image_mlp_classifier(spark, data_dir)
    q = F.greatest(F.lit(1e-15), F.element_at("probabilities", F.col("label") + 1))
    return p.agg(F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("accuracy"),
                 (-F.avg(F.log(q))).alias("log_loss"))


def _feature_map(kernel: str, dim: int, seed: int = SEED) -> tuple[Callable, int]:
    """Features of a kernel for rows of ``dim`` values, and their number."""
    rng = np.random.default_rng(seed)
    if kernel == "linear":
        return lambda X: X, dim
    if kernel == "rbf":
        W, b = rng.normal(0, math.sqrt(2 / dim), (dim, 400)), rng.uniform(0, 2 * math.pi, 400)
        return lambda X: math.sqrt(2.0 / 400) * np.cos(X @ W + b), 400
    P, (i, j) = rng.normal(0, 1.0 / math.sqrt(dim), (dim, 40)), np.triu_indices(40)

    def squares(X):
        Z = X @ P
        return np.hstack([Z, Z[:, i] * Z[:, j]])
    return squares, 40 + len(i)


def svm_classifier(spark: SparkSession, data_dir: str, kernels: tuple[str, ...] = ("linear", "poly", "rbf")) -> DataFrame:
    """One-vs-rest linear maximum-margin classifiers (regularisation C = 1) on the raw
    scaled pixels, on degree-2 features of a random projection (polynomial map), and on
    random Fourier features (RBF map)."""
    v = valid_images(spark, data_dir).select("image_id", "label", "x", "split")
    train, test = v.where("split = 'train'"), v.where("split = 'test'").drop("split")
    # Classifiers are trained for the labels present in training (a handful of classes),
    # indexed 0..m-1; predictions map back to the labels.
    labels = sorted(r[0] for r in train.select("label").distinct().collect())
    if len(labels) < 2:
        return test.select("image_id", F.explode(F.array(*map(F.lit, kernels))).alias("kernel"), "label",
                           F.lit(labels[0] if labels else None).cast("int").alias("predicted"))
    dim = train.select(F.size("x")).first()[0]
    maps, widths = zip(*(_feature_map(kernel, dim) for kernel in kernels))
    index = F.array_position(F.array(*map(F.lit, labels)), F.col("label")) - 1
    weights = fit_margins(train.select(index.alias("y"), "x"), maps, widths, len(labels))

    def predict(batches):
        for batch in batches:
            if len(batch):
                X = np.stack(batch["x"].to_numpy())
                for kernel, features, w in zip(kernels, maps, weights):
                    best = (features(X) @ w[:-1] + w[-1]).argmax(axis=1)
                    yield pd.DataFrame({"image_id": batch["image_id"], "kernel": kernel, "label": batch["label"],
                                        "predicted": np.array(labels)[best]})
    return test.mapInPandas(predict, "image_id long, kernel string, label int, predicted int")


def svm_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of test images that each kernel's classifier labels correctly."""
    return svm_classifier(spark, data_dir).groupBy("kernel").agg(
        F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("accuracy"))


def transfer_head(spark: SparkSession, data_dir: str, per_class: int = 100) -> DataFrame:
    """Softmax head on stored embeddings, trained on the ``per_class`` smallest ids of each
    label, classifying every other row."""
    e = read_table(spark, data_dir, "embeddings").where(F.col("label").isNotNull() & F.col("embedding").isNotNull())
    place = F.row_number().over(Window.partitionBy("label").orderBy("vec_id"))
    first = e.select("label", "vec_id").withColumn("place", place).where(F.col("place") <= per_class)
    p = e.join(first.groupBy("label").agg(F.max("vec_id").alias("last")), "label").withColumns({
        "features": array_to_vector(F.col("embedding").cast("array<double>")), "label_d": F.col("label").cast("double")})
    train, rest = p.where("vec_id <= last"), p.where("vec_id > last")
    model = LogisticRegression(family="multinomial", labelCol="label_d", maxIter=200).fit(train)
    out = model.transform(rest)
    return out.select("vec_id", "label", F.col("prediction").cast("int").alias("predicted"),
                      F.array_max(vector_to_array("probability")).alias("probability"))


KNN_IMAGE_CLASSIFY_SQL = """
WITH v AS (SELECT image_id, label, list_transform(pixels, lambda p: p / 255.0) AS x FROM image_samples
           WHERE label IS NOT NULL AND len(pixels) = height * width * channels),
d AS (SELECT q.image_id AS qid, q.label AS qlabel, t.image_id AS tid, t.label AS tlabel, list_distance(q.x, t.x) AS dist
      FROM v q, v t WHERE q.image_id % 5 = 0 AND t.image_id % 5 <> 0),
k AS (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY dist, tid) AS rk FROM d),
votes AS (SELECT qid, qlabel, tlabel, count(*) AS n FROM k WHERE rk <= 5 GROUP BY qid, qlabel, tlabel),
best AS (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY n DESC, tlabel) AS r FROM votes)
SELECT qid AS image_id, qlabel AS label, tlabel AS predicted FROM best WHERE r = 1
"""
