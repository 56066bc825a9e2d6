"""Order-independent fingerprints of documents: a homomorphic hash of their paragraphs.

Each paragraph hashes to a wide vector, and a text's fingerprint is the sum of its
paragraphs' vectors, each lane modulo a power of two. So equal sets of paragraphs have equal
fingerprints in any order, and inserting or deleting a paragraph adds or subtracts its
vector. The lanes are

* the number of word triples, and four sums of the paragraph's hash: they tell texts apart;
* 63 counts of set bits in the hashes of its word triples: they tell how alike texts are.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage
from tessera.sources.tables import read_table

#: Bits per packed count: three counts share one long while summing.
_PACKED = 21
_MASK = 1 | 1 << _PACKED | 1 << 2 * _PACKED
_LIKE = 3 * _PACKED
_FIRST = 5
#: Every lane is kept modulo 2 to this power.
POWERS = [32] * (_FIRST + _LIKE)
#: Characters beyond which a text's counts are summed in parts, so that no packed sum overflows.
_LONG_TEXT = 1 << 21


def fingerprint(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """Fingerprint of each text: the key columns and ``fingerprint``, an array of longs.

    ``keys`` must tell the rows apart. A null text counts as empty. Paragraphs are lines.
    """
    value = F.coalesce(text, F.lit(""))
    # Texts are measured, and lines hashed and split, below the step that takes them apart: once, not once for each part.
    texts = texts.select(*keys, value.alias("_text"), (F.length(value) > _LONG_TEXT).alias("_long"))
    lines = texts.select(*keys, "_long", F.posexplode(F.split("_text", "\n")).alias("_row", "_line"))
    words = lines.select(*keys, "_long", "_row", F.xxhash64("_line").alias("_a"), F.xxhash64("_line", F.lit(1)).alias("_b"),
                         F.split("_line", r"[\x20\x09-\x0D]+").alias("_words"))
    triples = F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))
    rows = words.select(*keys, "_long", "_row", "_a", "_b", F.posexplode(triples).alias("_at", "_h"))
    low = F.lit(0xFFFFFFFF)
    halves = [h for c in ("_a", "_b") for h in (F.col(c).bitwiseAND(low), F.shiftright(c, 32).bitwiseAND(low))]
    # A part of a long text has at most 1024 lines with 1024 words of each, which no packed sum overflows.
    parts = [F.when(F.col("_long"), F.shiftright(c, 10)).otherwise(F.lit(0)).alias(f"{c}s") for c in ("_row", "_at")]
    packed = rows.groupBy(*keys, *parts).agg(
        F.count("*").alias("_0"),
        *(F.sum(F.when(F.col("_at") == 0, h).otherwise(F.lit(0))).alias(f"_{k + 1}") for k, h in enumerate(halves)),
        *(F.sum(F.shiftright("_h", k).bitwiseAND(F.lit(_MASK))).alias(f"_p{k}") for k in range(_PACKED)))
    field = F.lit((1 << _PACKED) - 1)
    lanes = [F.col(f"_{k}") for k in range(_FIRST)] + [
        F.shiftright(f"_p{k}", _PACKED * third).bitwiseAND(field) for third in range(3) for k in range(_PACKED)]
    sums = [F.sum(lane).bitwiseAND(F.lit((1 << power) - 1)) for lane, power in zip(lanes, POWERS)]
    return packed.groupBy(*keys).agg(F.array(*sums).alias("fingerprint"))


def _combined(left: Column, right: Column, sign: int) -> Column:
    masks = F.array(*(F.lit((1 << power) - 1) for power in POWERS))
    moved = F.zip_with(left, right, lambda x, y: x + y * sign)
    return F.zip_with(moved, masks, lambda x, mask: x.bitwiseAND(mask))


def inserted(fingerprint: Column, paragraphs: Column) -> Column:
    """Fingerprint after paragraphs with the second fingerprint were added."""
    return _combined(fingerprint, paragraphs, 1)


def deleted(fingerprint: Column, paragraphs: Column) -> Column:
    """Fingerprint after paragraphs with the second fingerprint were taken out."""
    return _combined(fingerprint, paragraphs, -1)


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of word triples that two fingerprinted texts have in common, 0 to 1.

    A triple adds plus or minus one to each lane, so lanes of different triples cancel out and
    the cosine of two vectors estimates their overlap, within about 0.13. Equal vectors give 1.
    """
    half, full = 1 << 31, 1 << 32

    def signed(vector: Column) -> Column:
        lanes = F.slice(vector, _FIRST + 1, _LIKE)
        return F.transform(lanes, lambda x: F.pmod(x * 2 - F.element_at(vector, 1) + half, F.lit(full)) - half)

    def product(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda s, x: s + x)

    a, b = signed(left), signed(right)
    norm = F.sqrt(product(a, a) * product(b, b))
    cosine = F.when(norm > 0, product(a, b) / norm).otherwise(0.0)
    return F.when(left == right, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))


def as_text(fingerprint: Column) -> Column:
    """Fingerprint as a string of hexadecimal digits."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def successors(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The document after each one in ascending order of the key; the first follows the last.

    ``docs`` has ``doc``, ``version`` (orders rows that share a key) and ``n_chars``. Keys are
    sorted by ranges and written once; only the last key of each range crosses to the next.
    """
    keys = ["doc", "version"]
    ranged = docs.repartitionByRange(*keys).withColumn("part", F.spark_partition_id())
    ranged = cut_lineage(spark, ranged, "document-order")
    row = F.struct(*keys, "n_chars")
    edges = ranged.groupBy("part").agg(F.min(row).alias("first"))
    by_part = Window.orderBy("part")  # one row per range
    edges = edges.select("part", F.lead("first").over(by_part).alias("after"),
                         F.min("first").over(by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
                         .alias("start"))
    within = Window.partitionBy("part").orderBy(*keys)
    return ranged.withColumn("next", F.lead(row).over(within)).join(edges, "part").select(
        *keys, "n_chars", F.coalesce("next", "after", "start").alias("next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document beside that of an edited copy and of the next document.

    The edit replaces the last quarter of the characters by the beginning of the next document
    in order of ``doc_id``. Rows that repeat both ``doc_id`` and text are one document here,
    and return as often as they came.
    """
    text = F.coalesce("text", F.lit(""))
    none = F.lit(-(1 << 63))  # stands for a missing doc_id, which sorts first
    docs = read_table(spark, data_dir, "documents").select(
        F.coalesce("doc_id", none).alias("doc"), F.xxhash64(text).alias("version"), text.alias("text"))
    keys = ["doc", "version"]
    sizes = docs.groupBy(*keys, F.length("text").cast("long").alias("n_chars")).agg(F.count("*").alias("copies"))
    sizes = cut_lineage(spark, sizes, "document-sizes")
    order = cut_lineage(spark, successors(spark, sizes.drop("copies")), "document-successors")
    one = Window.partitionBy(*keys).orderBy(F.lit(0))
    docs = docs.withColumn("row", F.row_number().over(one)).filter("row = 1").drop("row")

    wanted = order.select(F.col("next.doc").alias("doc"), F.col("next.version").alias("version"),
                          F.struct(*keys).alias("reader"), F.floor(F.col("n_chars") / 4).cast("int").alias("quarter"))
    heads = docs.join(wanted, keys).select("reader.*", "quarter", F.expr("left(text, quarter)").alias("head"))
    edited = F.expr("concat(left(text, length(text) - quarter), head)")
    both = docs.join(heads, keys).withColumn("edited", edited)
    digest = F.sha2(F.col("edited").cast("binary"), 256)
    forms = both.select(*keys, F.explode(F.array(
        F.struct(F.lit("").alias("digest"), F.col("text").alias("text")),
        F.struct(digest.alias("digest"), F.col("edited").alias("text")))).alias("f"))
    prints = fingerprint(forms.select(*keys, "f.*"), [*keys, "digest"])
    prints = cut_lineage(spark, prints, "document-fingerprints")

    own = prints.filter("digest = ''").select(*keys, F.col("fingerprint").alias("own"))
    changed = prints.filter("digest != ''").select(*keys, F.col("digest").alias("edited_sha256"),
                                                   F.col("fingerprint").alias("edited"))
    following = own.select(F.struct(*keys).alias("next_key"), F.col("own").alias("following"))
    after = order.select(*keys, F.struct("next.doc", "next.version").alias("next_key"))
    return own.join(changed, keys).join(after, keys).join(following, "next_key").join(sizes, keys) \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))) \
        .select(F.nullif("doc", none).alias("doc_id"), "n_chars", "edited_sha256",
                as_text(F.col("own")).alias("fingerprint"), as_text(F.col("edited")).alias("edited_fingerprint"),
                likeness(F.col("own"), F.col("edited")).alias("near_edited"),
                likeness(F.col("own"), F.col("following")).alias("near_next"))
