"""Count the tokens of every document in flat token files that have no index.

A flat file is a run of fixed-width token ids in which one id ends each document. Blocks of a
file are searched for that id all at once. A document may begin in one block and end in a
later one, so a running scan over the blocks (one short row each) carries the position of the
last end and the number of documents so far into every block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

#: Tokens searched at a time.
BLOCK = 1 << 20


def _find_ends(width: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block, content in zip(batch["file"], batch["block"], batch["content"]):
                tokens = np.frombuffer(content.as_buffer(), f"<u{width}")
                ends = np.flatnonzero(tokens == end_id) + block.as_py() * BLOCK
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file.as_py()]), pa.array([block.as_py()]), pa.array([len(tokens)]),
                     pa.array([ends], pa.list_(pa.int64()))], ["file", "block", "tokens", "ends"])
    return run


def count_document_tokens(spark: SparkSession, path: str, end_id: int, width: int = 2) -> DataFrame:
    """Tokens of every document in the ``.bin`` and ``.txt`` files below ``path``.

    ``width`` is the number of bytes of an id (2 or 4, little-endian). Returns ``file``,
    ``document`` (its number in the file, from 0), ``start`` (its first token in the file),
    ``n_tokens`` without the end id, and ``ended``: false for tokens after the last end id.
    Empty files have no documents; two end ids in a row enclose a document of 0 tokens. A file
    whose size is not a whole number of ids raises an error. A file is read by one task, so
    write files of some hundred megabytes at most.
    """
    if width not in (2, 4):
        raise ValueError("width must be 2 or 4 bytes")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    whole = F.when(F.col("length") % width == 0, F.col("length")).otherwise(
        F.raise_error(F.concat(F.lit("not a whole number of tokens: "), "path")))
    step = BLOCK * width
    blocks = files.filter("length > 0").select(
        F.col("path").alias("file"), "content",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((whole - 1) / step))).alias("block")) \
        .select("file", "block", F.expr(f"substring(content, int(block * {step}) + 1, {step})").alias("content"))
    found = cut_lineage(spark, blocks.mapInArrow(
        _find_ends(width, end_id), "file string, block long, tokens long, ends array<long>"), "document-ends")

    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    scanned = found.withColumns({
        "carried": F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)),
        "earlier": F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0))})
    ended = scanned.select("file", "carried", "earlier", "ends", F.posexplode("ends").alias("i", "end"))
    last = F.when(F.col("i") > 0, F.get("ends", F.col("i") - 1)).otherwise(F.col("carried"))
    ended = ended.select("file", (F.col("earlier") + F.col("i")).alias("document"), (last + 1).alias("start"),
                         (F.col("end") - last - 1).alias("n_tokens"), F.lit(True).alias("ended"))
    totals = found.groupBy("file").agg(F.sum("tokens").alias("tokens"), F.sum(F.size("ends")).alias("document"),
                                       (F.coalesce(F.max(F.array_max("ends")), F.lit(-1)) + 1).alias("start"))
    rest = totals.filter("start < tokens").select("file", "document", "start", (F.col("tokens") - F.col("start")).alias("n_tokens"),
                                                  F.lit(False).alias("ended"))
    return ended.unionByName(rest)
