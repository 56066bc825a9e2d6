"""Streaming quote ingestion: fetched pages arriving as files feed the bar store.

Each micro-batch is parsed and merged with insert-or-ignore semantics inside
``foreachBatch``. Progress lives in the checkpoint folder, so a restart resumes after
the last committed batch; if a batch is replayed after a failure, the anti-join against
the stored keys makes it add nothing. There is deliberately no watermark: the crawler
walks back through history, so old quote days must still be accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.ingest import ARRIVAL, BAR_KEYS, STORE_COLUMNS, quarantined
from tessera.session import scratch_path
from tessera.sources.pages import quote_candidates
from tessera.sources.store import append_new
from tessera.sources.tables import SCHEMAS, table_path


def merge_batch(batch: DataFrame, store: str, quarantine: str) -> None:
    spark = batch.sparkSession
    cand = quote_candidates(batch).persist()
    good = cand.where(F.col("reason").isNull()).select(*STORE_COLUMNS, "fetched_at")
    append_new(spark, good, store, BAR_KEYS, ARRIVAL, drop=["fetched_at"], month_of="day")
    append_new(spark, quarantined(cand), quarantine, ["page_id", "row_no"], ["page_id"])
    cand.unpersist()


def start_quote_stream(spark: SparkSession, pages_dir: str, store: str, quarantine: str,
                       checkpoint: str, files_per_batch: int | None = None,
                       available_now: bool = True, file_glob: str | None = None) -> StreamingQuery:
    """Start the stream over the Parquet page files arriving in folder ``pages_dir``
    (optionally only those matching ``file_glob``)."""
    reader = spark.readStream.schema(SCHEMAS["quote_pages"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    pages = reader.parquet(pages_dir)
    writer = pages.writeStream.foreachBatch(lambda df, _id: merge_batch(df, store, quarantine)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def quote_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over ``quote_pages`` until it has consumed everything available and
    return the resulting bar store. Store, quarantine and checkpoint go to a fresh
    folder under the shared checkpoint root. The table may be one file or a folder of files."""
    root = scratch_path(spark, "quote-stream")
    q = start_quote_stream(spark, f"{table_path(data_dir, 'quote_pages')}*", f"{root}/bars", f"{root}/quarantine", f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/bars").select(*STORE_COLUMNS)
