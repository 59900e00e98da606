"""Loading landed responses and documents into bronze, and the cleaned
(silver) tables built from landed records."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators import clean
from ledgerlake.plans.storage import lake_dir, written_partitions
from ledgerlake.sources import pages as page_parser
from ledgerlake.sources import tables
from ledgerlake.sources.global_feed import global_market_history as daily_global, ingest_global

log = logging.getLogger(__name__)

BRONZE_PARTITIONS = ("source", "ingestion_date")
SILVER_PARTITIONS = ("date",)


class Layer(NamedTuple):
    """How one feed's pages become bronze and cleaned rows, and where these lie in a lake."""

    bronze: str
    parse: Callable[[DataFrame], DataFrame]
    silver: str
    clean: Callable[[DataFrame], DataFrame]


LAYERS = {
    page_parser.MARKETS_FEED: Layer("bronze/coingecko_markets", page_parser.market_rows,
                                    "silver/crypto_prices", clean.clean_markets),
    page_parser.TICKERS_FEED: Layer("bronze/binance_ticker", page_parser.ticker_rows,
                                    "silver/binance_tickers", clean.clean_tickers),
}
AUDIT_PATH = "audit/page_loads"


def load_pages(pages: DataFrame, feed: str, path: str) -> dict[str, int]:
    """Load the pages of ``feed`` into the bronze table at ``path``, replacing the
    (source, day) partitions that they cover.  Each page is parsed once: the unusable ones
    are counted while the others are written.  Returns and logs both counts."""
    skipped = Observation("skipped pages")
    parsed = page_parser.read_pages(pages.where(F.col("feed") == feed)).observe(
        skipped, F.count_if(F.col("reason").isNotNull()).alias("pages"))
    counts = {"rows_written": tables.write_partitions(LAYERS[feed].parse(parsed), path, BRONZE_PARTITIONS),
              "pages_skipped": skipped.get.get("pages", 0)}
    log.info("%s: %d rows written, %d pages skipped", path, *counts.values())
    return counts


def audited_load(spark: SparkSession, pages: DataFrame, lake: str) -> dict[str, int]:
    """Load pages through bronze into the cleaned tables and keep an account of each feed
    and day: pages, skipped pages, records in the others, and the rows that either layer
    then holds.

    The pages are parsed once for all of it.  Loading a day again replaces its rows in all
    five tables.  Returns and logs the rows written to each.
    """
    parsed = page_parser.read_pages(pages.where(F.col("feed").isin(list(LAYERS)))).withColumn(
        "date", F.to_date("ingestion_timestamp")).persist()
    try:
        days = [row.date for row in parsed.select("date").distinct().collect()]
        written, layers = {}, []
        for feed, layer in LAYERS.items():
            rows = layer.parse(parsed)
            written[layer.bronze] = tables.write_partitions(rows, f"{lake}/{layer.bronze}", BRONZE_PARTITIONS)
            bronze = tables.read_table(spark, f"{lake}/{layer.bronze}", rows.schema).where(
                F.col("ingestion_date").isin([str(day) for day in days]))
            cleaned = layer.clean(bronze)
            written[layer.silver] = tables.write_partitions(cleaned, f"{lake}/{layer.silver}", SILVER_PARTITIONS)
            silver = tables.read_table(spark, f"{lake}/{layer.silver}", cleaned.schema)
            layers += [df.groupBy(F.lit(feed).alias("feed"), F.col(day).cast("date").alias("date")).agg(
                           (F.count(F.lit(1)) * is_bronze).alias("bronze_rows"),
                           (F.count(F.lit(1)) * (1 - is_bronze)).alias("cleaned_rows"))
                       for df, day, is_bronze in ((bronze, "ingestion_date", 1), (silver, "date", 0))]
        held = reduce(DataFrame.unionByName, layers).groupBy("feed", "date").agg(
            F.sum("bronze_rows").alias("bronze_rows"), F.sum("cleaned_rows").alias("cleaned_rows"))
        audit = parsed.groupBy("feed", "date").agg(
            F.count(F.lit(1)).alias("pages"), F.count("reason").alias("skipped_pages"),
            F.sum(F.when(F.col("reason").isNull(), F.size("objects")).otherwise(0)).alias("records"))
        rows = audit.join(held, ["feed", "date"], "left").fillna(0, ["bronze_rows", "cleaned_rows"])
        written[AUDIT_PATH] = tables.write_partitions(rows, f"{lake}/{AUDIT_PATH}", ("feed", "date"))
    finally:
        parsed.unpersist()
    log.info("rows written: %s", written)
    return written


# Jobs over a landing directory.  Each writes its table into a fresh lake
# folder and returns the table as stored.

def ingest_markets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    pages = tables.feed_pages(spark, data_dir)
    path = f"{lake_dir(spark, 'ingest_markets', out_dir)}/bronze/coingecko_markets"
    load_pages(pages, page_parser.MARKETS_FEED, path)
    return tables.read_table(spark, path, schemas.BRONZE_MARKETS).select(*schemas.BRONZE_MARKETS.fieldNames())


def ingest_tickers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    pages = tables.feed_pages(spark, data_dir)
    path = f"{lake_dir(spark, 'ingest_tickers', out_dir)}/bronze/binance_ticker"
    load_pages(pages, page_parser.TICKERS_FEED, path)
    return tables.read_table(spark, path, schemas.BRONZE_TICKERS).select(*schemas.BRONZE_TICKERS.fieldNames())


def load_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load all landed pages and return the account of every feed and day."""
    lake = lake_dir(spark, "load_audit", out_dir)
    audited_load(spark, tables.feed_pages(spark, data_dir), lake)
    return tables.read_table(spark, f"{lake}/{AUDIT_PATH}").select(
        "feed", "date", "pages", "skipped_pages", "records", "bronze_rows", "cleaned_rows")


def ingest_global_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    rows = ingest_global(tables.global_payloads(spark, data_dir))
    path = f"{lake_dir(spark, 'ingest_global', out_dir)}/bronze/global_market"
    return written_partitions(spark, rows, path, ("ingestion_date",), schemas.BRONZE_GLOBAL)


def global_market_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_global(ingest_global(tables.global_payloads(spark, data_dir)))


def clean_markets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All landed market records cleaned into the date-partitioned price table."""
    rows = clean.clean_markets(tables.market_records(spark, data_dir))
    path = f"{lake_dir(spark, 'clean_markets', out_dir)}/silver/crypto_prices"
    return written_partitions(spark, rows, path, SILVER_PARTITIONS)


def clean_tickers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All landed tickers cleaned into the date-partitioned ticker table."""
    rows = clean.clean_tickers(tables.ticker_records(spark, data_dir))
    path = f"{lake_dir(spark, 'clean_tickers', out_dir)}/silver/binance_tickers"
    return written_partitions(spark, rows, path, SILVER_PARTITIONS)


def bad_pages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_parser.bad_pages(tables.feed_pages(spark, data_dir))


def dedupe_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_parser.dedupe_pages(tables.feed_pages(spark, data_dir))


def schema_drift_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_parser.schema_drift_fields(tables.feed_pages(spark, data_dir))


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_parser.flatten_pages(tables.feed_pages(spark, data_dir))
