"""Join documents whose sets of word n-grams are nearly equal, through parity sketches.

The Jaccard similarity of two sets bounds the size of their symmetric difference. Each
element of a set falls into one of m blocks and one of b bits. XOR-ing the hashes in a
block gives the block's name; flipping the element's bit gives a sketch of parities.

* Elements in both sets cancel out, so the Hamming distance of two sketches is at most the
  size of the symmetric difference: pairs too far apart are dropped unread.
* d differing elements touch at most d blocks. With more than d blocks, two similar sets
  agree in some block (pigeonhole), so only documents with a common block name are compared.

The number of blocks follows the size of the sets, so documents are joined per band of
sizes. Pairs that survive are verified on the texts. Equal sets are joined as one.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.words import mix, sequences, slices, split_words
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

#: Ratio of the largest to the smallest set of a band.
BAND_RATIO = 1.5
#: Words of 64 bits to which sketches are folded for the first comparison; only speed depends on it.
FOLDED = 16
#: Bits of the filter that keeps texts without a near partner out of a join; only speed depends on it.
FILTER_BITS = 1 << 22
_SETS = "doc long, version int, n_shingles int, node long, sketches array<struct<band:int, sketch:array<long>>>"
_SKETCHES = pa.list_(pa.struct([("band", pa.int32()), ("sketch", pa.list_(pa.int64()))]))
_NAMES = "node long, band int, spare int, names array<long>"


def _bands(percent: int) -> list[tuple[int, int]]:
    """Smallest set size and number of blocks for each band."""
    found, low = [], 1
    while low < 1 << 31:
        high = max(low, int(low * BAND_RATIO))
        differ = (100 - percent) * 2 * high // (100 + percent)
        found.append((low, differ + 1 + (differ // 5 + 2 if differ else 0)))
        low = high + 1
    return found


def shingle_sets(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the word n-grams of each text, in lower case (A-Z only).

    A text with fewer words is one n-gram as a whole; one without words has none.
    """
    words = split_words(column, lower=True)
    grams = sequences(words.names, length)
    for begin, end in zip(words.first[:-1], words.first[1:]):
        if end - begin >= length:
            yield np.unique(grams[begin:end - length + 1])
        elif end > begin:
            yield sequences(words.names[begin:end], int(end - begin), seed=int(end - begin))
        else:
            yield np.zeros(0, np.uint64)


def _fold(values: np.ndarray, where: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros(size, np.uint64)
    np.bitwise_xor.at(out, where.astype(np.int64), values)
    return out.view(np.int64)


def own_bands(size: int, percent: int, bands: list[tuple[int, int]]) -> Iterator[int]:
    """Bands in which a set of this size can have partners: its own, and the next if near enough."""
    own = bisect_right(bands, (size, 1 << 40)) - 1
    yield own
    if 100 * size >= percent * bands[own + 1][0]:
        yield own + 1


def spare_blocks(size: int, band: int, percent: int, bands: list[tuple[int, int]]) -> int:
    """Blocks in which a set agrees with every partner of the band, beyond the first one."""
    largest = min(100 * size // percent, bands[band + 1][0] - 1)
    return bands[band][1] - 1 - (100 - percent) * (size + largest) // (100 + percent)


def block_names(shingles: np.ndarray, band: int, blocks: int) -> np.ndarray:
    """XOR of the hashes in each of a band's blocks."""
    return _fold(mix(shingles + np.uint64(band + 1)), (shingles >> np.uint64(32)) % np.uint64(blocks), blocks)


def parity_sketch(shingles: np.ndarray, band: int, low: int) -> np.ndarray:
    """Parities of the elements in about two bits for each element of the band's smallest set."""
    words = max(1, low // 32)
    bit = mix(shingles + np.uint64(band + 1)) % np.uint64(64 * words)
    return _fold(np.uint64(1) << (bit & np.uint64(63)), bit >> np.uint64(6), words)


def set_name(shingles: np.ndarray) -> int:
    """One 64-bit name for a whole set."""
    both = np.array([np.bitwise_xor.reduce(mix(shingles)) ^ np.uint64(len(shingles)), shingles.sum(dtype=np.uint64)])
    return int(sequences(both, 2).view(np.int64)[0]) if len(shingles) else 0


def _set_rows(length: int, percent: int):
    bands = _bands(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, to in slices(batch["text"]):
                part = batch.slice(row, to - row)
                sizes, nodes, sketches = [], [], []
                for shingles in shingle_sets(part["text"], length):
                    sizes.append(len(shingles))
                    nodes.append(set_name(shingles))
                    sketches.append([{"band": b, "sketch": parity_sketch(shingles, b, bands[b][0])}
                                     for b in own_bands(len(shingles), percent, bands)] if len(shingles) else [])
                yield pa.RecordBatch.from_arrays(
                    [part["doc"], part["version"], pa.array(sizes, pa.int32()), pa.array(nodes, pa.int64()),
                     pa.array(sketches, _SKETCHES)], ["doc", "version", "n_shingles", "node", "sketches"])
    return run


def _name_rows(length: int, percent: int):
    bands = _bands(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, to in slices(batch["text"]):
                rows = [(set_name(s), b, spare_blocks(len(s), b, percent, bands), block_names(s, b, bands[b][1]))
                        for s in shingle_sets(batch["text"].slice(row, to - row), length) if len(s)
                        for b in own_bands(len(s), percent, bands)]
                nodes, own, spare, names = zip(*rows) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes, pa.int64()), pa.array(own, pa.int32()), pa.array(spare, pa.int32()),
                     pa.array(names, pa.list_(pa.int64()))], ["node", "band", "spare", "names"])
    return run


def _similar(length: int, percent: int):
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for row, to in slices(left):
            pairs = zip(shingle_sets(left.slice(row, to - row), length), shingle_sets(right.slice(row, to - row), length))
            for a, b in pairs:
                both = len(np.intersect1d(a, b, assume_unique=True))
                found.append(100 * both >= percent * (len(a) + len(b) - both))
        return pa.array(found, pa.bool_())
    return similar


def _with_partner(pairs: DataFrame) -> Callable[[Column], Column]:
    """Condition that holds for every hashed text of a pair, and for few others (a Bloom filter of one hash)."""
    keys = F.explode(F.array(*(F.xxhash64(f"doc_{k}", f"version_{k}") for k in "ab")))
    bit = pairs.select(keys.alias("key")).select((F.pmod("key", F.lit(FILTER_BITS)) + 1).alias("bit"))
    parts = bit.groupBy(F.bitmap_bucket_number("bit").alias("part")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    found = np.zeros(FILTER_BITS + (1 << 15), bool)
    for r in parts:
        begin = (r["part"] - 1) << 15
        found[begin:begin + (1 << 15)] = np.unpackbits(np.frombuffer(r["bits"], np.uint8), bitorder="little")
    found = np.packbits(found)

    def test(keys: pa.Array) -> pa.Array:
        at = keys.to_numpy() % FILTER_BITS
        return pa.array((found[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool))

    return F.arrow_udf(test, "boolean")


def _near_sizes_and_bits(left: str, right: str, differ: Column, percent: int) -> Column:
    """Whether two sets may be similar, by their sizes and a lower bound of their difference."""
    a, b = F.col(f"n_shingles_{left}"), F.col(f"n_shingles_{right}")
    return (F.least(a, b) * 100 >= F.greatest(a, b) * percent) & (differ * (100 + percent) <= (a + b) * (100 - percent))


def _verified(spark: SparkSession, pairs: DataFrame, sets: DataFrame, texts: DataFrame, length: int,
              percent: int) -> DataFrame:
    """Pairs (a, b) of sets that are similar: first by size and sketch, then by text."""
    one = sets.select("node", "doc", "version", "n_shingles", F.explode("sketches").alias("s")) \
        .select("node", "doc", "version", "n_shingles", F.col("s.band").alias("band"), F.col("s.sketch").alias("sketch"))
    side = {k: one.select([F.col(c).alias(c if c == "band" else f"{c}_{k}" if c != "node" else k) for c in one.columns])
            for k in "ab"}
    far = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0),
                      lambda total, x: total + x)
    near = pairs.join(side["a"], ["a", "band"]).join(side["b"], ["b", "band"]) \
        .filter(_near_sizes_and_bits("a", "b", far, percent))
    near = cut_lineage(spark, near.select("a", "b", "doc_a", "version_a", "doc_b", "version_b").distinct(), "near-pairs")
    texts = texts.filter(_with_partner(near)(F.xxhash64("doc", "version")))
    for k in "ab":
        near = near.join(texts.select(*(F.col(c).alias(f"{c}_{k}") for c in texts.columns)), [f"doc_{k}", f"version_{k}"])
    same = F.arrow_udf(_similar(length, percent), "boolean")("text_a", "text_b")
    return cut_lineage(spark, near.withColumn("same", same).filter("same").select("a", "b"), "similar-pairs")


def _blocks(spark: SparkSession, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """Sets by the block names they share with others: columns node, band, name, weight, hub.

    A set agrees with each partner in more blocks than its spare ones. It can thus leave that
    many of its most common names and still meets every partner at another one, as long as
    all sets rank the names alike.
    ``weight`` tells how widely a set's names are shared; the hub of a name is its heaviest
    set, in a group of edited copies the one nearest to their common origin.
    """
    same, own = Window.partitionBy("band", "name"), Window.partitionBy("node", "band")
    rows = texts.select("text").mapInArrow(_name_rows(length, percent), _NAMES) \
        .select("node", "band", "spare", F.posexplode("names").alias("block", "name")) \
        .select("node", "band", "spare", F.col("name").bitwiseXOR(F.col("block")).alias("name")) \
        .withColumns({"n": F.count("*").over(same), "low": F.min("node").over(same), "high": F.max("node").over(same)})
    rows = cut_lineage(spark, rows.filter("low < high").drop("low", "high").distinct(), "shared-blocks")
    return rows.withColumns({"rank": F.row_number().over(own.orderBy(F.desc("n"), "name")), "weight": F.sum("n").over(own)}) \
        .filter("rank > spare") \
        .withColumn("hub", F.max(F.struct("weight", "node")).over(same)["node"]) \
        .select("node", "band", "name", "weight", "hub")


def _apart(blocks: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a block, may be similar, and are neither linked nor hub and member.

    Of two sets with different roots, at least one has another root than their hub; only
    such sets are compared with the rest of the block. Sketches folded to a few words travel
    with the rows (folding never adds to a distance), so most pairs end inside the join.
    """
    same = Window.partitionBy("band", "name")
    folds = [F.aggregate(F.filter("s.sketch", lambda _, i: i % FOLDED == k), F.lit(0).cast("long"),
                         lambda x, y: x.bitwiseXOR(y)).alias(f"f{k}") for k in range(FOLDED)]
    folded = sets.select("node", "n_shingles", F.explode("sketches").alias("s")) \
        .select("node", "n_shingles", F.col("s.band").alias("band"), *folds)
    rooted = blocks.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")) \
        .withColumns({"main": F.max(F.struct("weight", "node", "root")).over(same)["root"],
                      "r0": F.min("root").over(same), "r1": F.max("root").over(same)}) \
        .filter("r0 < r1 and node != hub").join(folded, ["node", "band"])
    side = {k: rows.select("band", "name", *(F.col(c).alias(f"{c}_{k}") for c in ("node", "root", *folded.columns[1:])
                                             if c != "band"))
            for k, rows in (("x", rooted.filter("root != main")), ("y", rooted))}
    differ = sum((F.bit_count(F.col(f"f{k}_x").bitwiseXOR(F.col(f"f{k}_y"))) for k in range(FOLDED)), F.lit(0))
    return side["x"].join(side["y"], ["band", "name"]) \
        .filter((F.col("root_x") != F.col("root_y")) & _near_sizes_and_bits("x", "y", differ, percent)) \
        .select(F.least("node_x", "node_y").alias("a"), F.greatest("node_x", "node_y").alias("b"), "band").distinct()


def text_hash(text: Column) -> Column:
    """Tells texts with the same ``doc_id`` apart."""
    return F.hash(text)


def near_duplicates(spark: SparkSession, docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` per cent.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. One row returns per
    input row: ``doc_id``, ``n_shingles`` (distinct n-grams of ``length`` words, A-Z in lower
    case) and ``component_id``, the smallest ``doc_id`` reachable over links. ``text_hash`` tells
    rows apart that share a ``doc_id``, and ``is_first`` marks the one document of each group to
    keep; rows that repeat both are one document. Texts without words, and null texts, have no
    n-grams and stay alone, as do rows without a ``doc_id``.

    Each shared block first links its sets to its hub. Only sets that are still apart are
    then compared with the others, so a large group of copies costs about one comparison a copy.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), text_hash(F.col("text")).alias("version"),
                        F.col("text").cast("binary").alias("text"))
    signed = cut_lineage(spark, texts.mapInArrow(_set_rows(length, percent), _SETS), "shingle-sets")
    sets = signed.filter("n_shingles > 0 and doc is not null").groupBy("node", "n_shingles") \
        .agg(F.min(F.struct("doc", "version")).alias("first"), F.first("sketches").alias("sketches")) \
        .select("node", "n_shingles", "first.*", "sketches")
    sets = cut_lineage(spark, sets, "distinct-sets")
    texts = texts.filter("doc is not null")
    blocks = _blocks(spark, texts, length, percent)
    stars = blocks.filter("node != hub") \
        .select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b"), "band").distinct()
    links = _verified(spark, stars, sets, texts, length, percent)
    roots = connected_components(spark, links)
    more = _verified(spark, _apart(blocks, roots, sets, percent), sets, texts, length, percent)
    roots = connected_components(spark, links.unionByName(more))

    classes = sets.select("node", "doc", "version").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    firsts = classes.groupBy("root").agg(F.min(F.struct("doc", "version")).alias("first"))
    classes = classes.join(firsts, "root").select("node", "first")
    own = F.coalesce("first", F.struct("doc", "version"))
    return signed.select("doc", "version", "n_shingles", "node").join(classes, "node", "left").select(
        F.col("doc").alias("doc_id"), F.col("n_shingles").cast("long").alias("n_shingles"),
        F.when(F.col("doc").isNotNull(), own["doc"]).alias("component_id"), F.col("version").alias("text_hash"),
        F.coalesce(own == F.struct("doc", "version"), F.lit(True)).alias("is_first"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of four words."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates(spark, docs, length=4, percent=85).select("doc_id", "n_shingles", "component_id")
