"""Closes that a later scrape or page has corrected.

The bar store keeps the first scrape of a day and ignores what comes later. This report shows where that
matters; it changes nothing in the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import parse_day
from tessera.plans.ingest import PAGE_CELLS_SQL
from tessera.sources.pages import QUOTE_CELLS, quote_candidates
from tessera.sources.tables import read_table

TOLERANCE = 0.000001


def scraped_closes(quotes: DataFrame, pages: DataFrame) -> DataFrame:
    """Every usable close with its time and origin: ``ticker, day, close, at, id, stored``, where ``stored``
    tells quote rows from table rows of pages."""
    rows = quotes.select("ticker", parse_day("day").alias("day"), "close", F.col("scraped_at").alias("at"),
                         F.col("quote_id").alias("id"), F.lit(True).alias("stored"))
    cells = quote_candidates(pages).where(F.size("cells") == QUOTE_CELLS).select(
        "ticker", "day", "close", F.col("fetched_at").alias("at"), F.col("page_id").alias("id"), F.lit(False).alias("stored"))
    return rows.unionByName(cells).where(F.col("day").isNotNull() & (F.col("close") != 0) & ~F.isnan("close"))


def quote_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per share and day whose latest scrape has another close than the stored one: both closes, the
    difference in percent and the time of the latest scrape. Of scrapes at the same time, quote rows come
    before pages, then the greatest id counts, then the greatest close."""
    closes = scraped_closes(read_table(spark, data_dir, "quotes"), read_table(spark, data_dir, "quote_pages"))
    both = closes.groupBy("ticker", "day").agg(
        F.min(F.when(F.col("stored"), F.struct("id", "close"))).alias("first"),
        F.max(F.struct("at", "stored", "id", "close")).alias("last"))
    both = both.select("ticker", "day", F.col("first.close").alias("stored_close"), F.col("last.close").alias("latest_close"),
                       F.col("last.at").alias("latest_at"))
    gap = F.col("latest_close") - F.col("stored_close")
    return both.where(F.abs(gap) > TOLERANCE).select(
        "ticker", "day", "stored_close", "latest_close", (100 * gap / F.col("stored_close")).alias("diff_pct"), "latest_at")


QUOTE_CORRECTIONS_SQL = f"""
WITH {PAGE_CELLS_SQL},
s AS (SELECT ticker, try_strptime(day, '%d-%m-%Y')::DATE AS day, close, scraped_at AS seen, quote_id AS id, 1 AS stored FROM quotes
      UNION ALL
      SELECT ticker, try_strptime(cells[1], '%d.%m.%Y')::DATE, TRY_CAST(cells[5] AS DOUBLE), fetched_at, page_id, 0 FROM c
      WHERE len(cells) = 7),
ok AS (SELECT * FROM s WHERE day IS NOT NULL AND close IS NOT NULL AND close <> 0),
f AS (SELECT ticker, day, close AS stored_close FROM ok WHERE stored = 1
      QUALIFY row_number() OVER (PARTITION BY ticker, day ORDER BY id) = 1),
l AS (SELECT ticker, day, close AS latest_close, seen AS latest_at FROM ok
      QUALIFY row_number() OVER (PARTITION BY ticker, day ORDER BY seen DESC, stored DESC, id DESC, close DESC) = 1)
SELECT ticker, day, stored_close, latest_close, 100 * (latest_close - stored_close) / stored_close AS diff_pct, latest_at
FROM f JOIN l USING (ticker, day) WHERE abs(latest_close - stored_close) > 0.000001
"""
