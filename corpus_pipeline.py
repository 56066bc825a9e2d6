"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents its predecessor kept and the folder of tables, and
returns documents. ``run`` writes every stage's result as Parquet below the shared checkpoint
folder, so a lost executor repeats one stage at most. The last stage returns token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.languages import UNDETERMINED, identify_languages, learn_languages
from tessera.llm.mixing import mix_sources
from tessera.llm.near_duplicates import near_duplicates, text_hash
from tessera.llm.packing import pack_documents
from tessera.llm.passages import remove_repeated_passages
from tessera.session import cut_lineage
from tessera.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and those that are mostly in no known language."""
    found = identify_languages(docs, learn_languages(docs))
    return found.filter((F.col("lang_pred") != UNDETERMINED) & (F.col("known") >= 0.5)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates."""
    # Both steps use the same plain keys, so the texts are shuffled and sorted once.
    known = {"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), "_known": F.col("doc_id").isNotNull()}
    key = [*known, "_hash"]
    first = near_duplicates(spark, docs).filter("is_first").withColumns(known).withColumnRenamed("text_hash", "_hash").select(key)
    hashed = docs.withColumns({**known, "_hash": text_hash(F.col("text"))})
    return hashed.join(first, key, "left_semi").dropDuplicates(key).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; texts of which nothing is left go."""
    cut = remove_repeated_passages(docs).filter("n_words > n_removed")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents in an order that holds the sources' target weights throughout."""
    mixed = mix_sources(spark, docs)
    return mixed.repartitionByRange("mix_slot", "mix_offset").sortWithinPartitions("mix_slot", "mix_offset") \
        .select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences whose ids rise with the mix.

    The mix is the order of the rows in the files of the stage before, which readers do not keep.
    """
    placed = docs.select("doc_id", "text", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return pack_documents(spark, placed, order=["file", "row"])


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(spark, stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
