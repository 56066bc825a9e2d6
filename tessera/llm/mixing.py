"""Interleave sources so that every stretch of the mix holds their target weights.

Each source is cut into blocks of equal size. Block i of a source with weight w may not start
before slot floor(i / w) and is due by slot ceil((i + 1) / w). Serving the due dates in order
keeps every source within one block of its share at all times (proportionate fairness).
The driver makes this schedule, with one number for each block.

When a source runs out, the others go on in their own proportions, counted from there. No
document is dropped or repeated.
"""

from __future__ import annotations

import heapq
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage
from tessera.sources.tables import read_table

#: Characters in a block.
BLOCK_CHARS = 100_000
#: Weights are whole parts of about this number, which makes the dates of all blocks exact.
PARTS = 1 << 60


def fair_slots(blocks: dict[str, int], weights: dict[str, float]) -> dict[str, array]:
    """Slot of every block of each source, by earliest deadline among the released."""
    left, slot = {s: n for s, n in blocks.items() if n > 0}, 0
    slots = {s: array("q") for s in left}
    while left:
        total, start = sum(weights[s] for s in left), slot
        parts = {s: max(1, round(weights[s] / total * PARTS)) for s in left}
        whole, served = sum(parts.values()), dict.fromkeys(left, 0)
        waiting, ready = [(0, s) for s in sorted(left)], []
        while len(served) == len(left):
            while waiting and waiting[0][0] <= slot - start:
                _, s = heapq.heappop(waiting)
                heapq.heappush(ready, (-(-(served[s] + 1) * whole // parts[s]), s))
            _, s = heapq.heappop(ready)
            slots[s].append(slot)
            slot += 1
            served[s] += 1
            heapq.heappush(waiting, (served[s] * whole // parts[s], s))
            if served[s] == left[s]:
                left = {s: n - served[s] for s, n in left.items() if n > served[s]}
    return slots


def in_blocks(spark: SparkSession, docs: DataFrame, block_chars: int) -> DataFrame:
    """Order the documents of each source by hash and cut them into blocks of ``block_chars``.

    ``docs`` has ``source``, ``place`` (a non-negative long hash) and ``size``. Running sums are
    taken in ranges of the hash, then over the ranges, so no task holds a whole source.
    """
    ranges = F.greatest(F.sum("size") / (64.0 * block_chars), F.lit(1.0)).cast("long")
    ranged = docs.join(docs.groupBy("source").agg(ranges.alias("ranges")), "source") \
        .withColumn("range", F.floor(F.col("place") / float(1 << 63) * F.col("ranges")).cast("long")).drop("ranges")
    ranged = cut_lineage(spark, ranged, "mix-ranges")
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("within")) \
        .withColumn("before", F.coalesce(F.sum("within").over(before), F.lit(0))).drop("within")
    ahead = Window.partitionBy("source", "range").orderBy("place", "doc", "version") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return ranged.withColumn("ahead", F.coalesce(F.sum("size").over(ahead), F.lit(0))).join(sums, ["source", "range"]) \
        .withColumn("offset", F.col("before") + F.col("ahead")) \
        .withColumn("block", F.floor(F.col("offset") / block_chars).cast("long")).drop("range", "before", "ahead")


def mix_sources(spark: SparkSession, docs: DataFrame, weights: dict[str | None, float] | None = None,
                smoothing: float = 0.5, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Give every document its place in a mix of sources with target weights.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. All rows and columns return, with
    ``mix_block`` (the block of its source), ``mix_slot`` (that block's slot in the mix) and
    ``mix_offset`` (characters of the source before it). Sorting by slot and offset gives the
    mix. Columns of these names are replaced.

    Without ``weights``, a source weighs its number of characters to the power ``smoothing``,
    which raises small sources. A source missing from ``weights`` gets their mean. A null source
    is a source of its own; null texts have size 0. Rows that repeat ``doc_id`` and text share a place.
    The driver keeps the size and weight of each source and the slot of each block.
    """
    docs = docs.drop("mix_block", "mix_slot", "mix_offset")
    named = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    version = F.xxhash64("text")
    rows = docs.select(doc.alias("doc"), version.alias("version"), named.alias("source"),
                       F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("size")) \
        .groupBy("doc", "version", "source").agg(F.sum("size").alias("size")) \
        .withColumn("place", F.xxhash64("doc", "version").bitwiseAND(F.lit((1 << 63) - 1)))
    placed = cut_lineage(spark, in_blocks(spark, rows, block_chars), "mix-blocks")
    sizes = placed.groupBy("source").agg((F.max("block") + 1).alias("blocks"), F.sum("size").alias("size")).collect()
    if weights is None:
        targets = {r["source"]: max(r["size"], 1) ** smoothing for r in sizes}
    else:
        given = {"" if s is None else f"={s}": w for s, w in weights.items() if w > 0}
        mean = sum(given.values()) / len(given) if given else 1.0
        targets = {r["source"]: given.get(r["source"], mean) for r in sizes}
    slots = fair_slots({r["source"]: r["blocks"] for r in sizes}, targets)
    blocks = spark.createDataFrame(pa.table({
        "source": pa.array([s for s, found in slots.items() for _ in found], pa.string()),
        "block": np.concatenate([np.zeros(0, int), *(np.arange(len(x)) for x in slots.values())]),
        "slot": np.concatenate([np.zeros(0, int), *(np.array(x, int) for x in slots.values())])}))
    found = placed.join(blocks, ["source", "block"]).select(
        F.col("doc").alias("_doc"), F.col("version").alias("_version"), F.col("source").alias("_source"),
        F.col("block").alias("mix_block"), F.col("slot").alias("mix_slot"), F.col("offset").alias("mix_offset"))
    same = (doc == F.col("_doc")) & (version == F.col("_version")) & (named == F.col("_source"))
    return docs.join(found, same).drop("_doc", "_version", "_source")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a mix that weighs sources by the root of their size."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(spark, docs).drop("text")
