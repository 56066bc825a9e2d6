"""File sources: headered CSV exports and labelled file trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None, sep: str = ",",
             drop_index: bool = True) -> DataFrame:
    """Read headered CSV with a declared schema (or inferred types when none is given).
    A leading unnamed column - a saved row index - is dropped."""
    reader = spark.read.option("header", True).option("sep", sep)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    first = df.columns[0] if df.columns else None
    if drop_index and first is not None and (first.startswith("_c") or first in ("", "Unnamed: 0")):
        df = df.drop(first)
    return df


def read_labelled_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """List files below ``root`` whose name matches ``glob``: ``path``, ``label`` (the
    parent folder's name), ``label_id`` (rank of the label among the sorted label names)
    and the file ``content``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True)
             .load(root))
    files = files.withColumn("label", F.element_at(F.split("path", "/"), -2))
    # The label list is one row per class folder.
    names = files.select("label").distinct().withColumn(
        "label_id", (F.dense_rank().over(Window.partitionBy(F.lit(0)).orderBy("label")) - 1).cast("int"))
    return files.join(names, "label").select("path", "label", "label_id", "length", "content")
