"""Streaming jobs over a landing directory.

A landed table streams from everything named ``<table>*.parquet`` in the
folder, be it a file or a folder of part files, so new landings arrive as new
files next to or inside the first one.

Each job reads one or two landed tables as streams, runs until everything
landed so far is processed, and returns its result table as stored.  Calling a
job again with the same ``out_dir`` resumes from its checkpoints: rows already
committed are neither lost nor written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerlake import schemas
from ledgerlake.plans.bronze import BRONZE_PARTITIONS
from ledgerlake.plans.storage import lake_dir
from ledgerlake.sources import keyed, pages as page_parser, tables
from ledgerlake.sources.global_feed import ingest_global
from ledgerlake.streaming import jobs

# Parameters of the alerting stream.
ALERT_WINDOW_MINUTES = 10
ALERT_THRESHOLD_PCT = 5.0

#: What each landed page gave bronze.
PAGE_LEDGER = StructType([StructField("page_id", LongType()), StructField("feed", StringType()),
                          StructField("ingestion_date", StringType()), StructField("records", LongType())])


def _landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return jobs.read_stream(spark, f"{data_dir.rstrip('/')}/{name}*.parquet", schemas.LANDED_TABLES[name])


def _read(spark: SparkSession, path: str, schema=None) -> DataFrame:
    return tables.read_table(spark, path, schema)


def stream_ingest_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed pages to bronze market and ticker rows plus a per-page ledger of
    the records each page contributed.

    A micro-batch is parsed once and written to partitions of its own in all three
    tables, so a batch that comes again after a stop replaces what it had written.
    """
    lake = lake_dir(spark, "stream_ingest_pages", out_dir)

    def write(batch: DataFrame, number: int) -> None:
        parsed = batch.persist()
        try:
            for name, rows, by in (("coingecko_markets", page_parser.market_rows(parsed), BRONZE_PARTITIONS),
                                   ("binance_ticker", page_parser.ticker_rows(parsed), BRONZE_PARTITIONS),
                                   ("page_ledger", page_parser.page_record_counts(parsed), ())):
                tables.write_partitions(rows.withColumn("batch", F.lit(number)), f"{lake}/bronze/{name}", (*by, "batch"))
        finally:
            parsed.unpersist()

    jobs.run_to_tables(page_parser.read_pages(_landed(spark, data_dir, "feed_pages")), write, f"{lake}/_checkpoints/pages")
    return _read(spark, f"{lake}/bronze/page_ledger", PAGE_LEDGER).select(*PAGE_LEDGER.fieldNames())


def resume_bronze_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Market pages to bronze with the page id of every row.  The checkpoint is
    the durable record of pages loaded; the job is started twice here to show
    that a restart adds nothing that was already committed."""
    lake = lake_dir(spark, "resume_bronze_load", out_dir)
    for _ in range(2):
        pages = _landed(spark, data_dir, "feed_pages")
        jobs.run_to_files(page_parser.ingest_markets(pages, with_page_id=True),
                          f"{lake}/bronze/coingecko_markets", f"{lake}/_checkpoints/markets",
                          ("source", "ingestion_date"))
    schema = StructType([StructField("page_id", LongType()), *schemas.BRONZE_MARKETS.fields])
    return _read(spark, f"{lake}/bronze/coingecko_markets", schema).select(*schema.fieldNames())


def stream_ingest_global(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    lake = lake_dir(spark, "stream_ingest_global", out_dir)
    jobs.run_to_files(ingest_global(_landed(spark, data_dir, "global_payloads")),
                      f"{lake}/bronze/global_market", f"{lake}/_checkpoints/global",
                      ("ingestion_date",))
    return _read(spark, f"{lake}/bronze/global_market", schemas.BRONZE_GLOBAL).select(
        *schemas.BRONZE_GLOBAL.fieldNames())


def stream_market_dedupe(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    lake = lake_dir(spark, "stream_market_dedupe", out_dir)
    jobs.use_disk_state(spark)
    jobs.run_to_files(jobs.dedupe_markets_stream(_landed(spark, data_dir, "market_records")),
                      f"{lake}/bronze/market_records", f"{lake}/_checkpoints/dedupe")
    return _read(spark, f"{lake}/bronze/market_records").select(
        *schemas.MARKET_RECORDS.fieldNames())


def stream_clean_tickers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    from ledgerlake.operators.clean import CLEAN_TICKER_COLUMNS, clean_tickers
    lake = lake_dir(spark, "stream_clean_tickers", out_dir)
    jobs.use_disk_state(spark)
    cleaned = clean_tickers(jobs.dedupe_tickers_stream(_landed(spark, data_dir, "ticker_records")))
    jobs.run_to_files(cleaned, f"{lake}/silver/binance_tickers", f"{lake}/_checkpoints/clean",
                      ("date",))
    return _read(spark, f"{lake}/silver/binance_tickers").select(*CLEAN_TICKER_COLUMNS)


def stream_latest_quote_upsert(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """The newest ticker of every pair, merged into a table with one row per pair.  The
    table itself decides what is newest, so the stream keeps no state."""
    table = f"{lake_dir(spark, 'stream_latest_quote_upsert', out_dir)}/silver/latest_quotes"
    newest = F.struct("closeTime", "ingestion_timestamp")
    jobs.run_to_tables(_landed(spark, data_dir, "ticker_records"),
                       lambda rows, number: keyed.merge_rows(rows, table, ["symbol"], newest),
                       f"{table}_checkpoint")
    return keyed.read_rows(spark, table, schemas.TICKER_RECORDS)


def stream_pair_minute_bars(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    lake = lake_dir(spark, "stream_pair_minute_bars", out_dir)
    jobs.use_disk_state(spark)
    bars = jobs.minute_bars(_landed(spark, data_dir, "ticker_records"))
    jobs.run_to_changelog(bars, f"{lake}/gold/pair_minute_bars", f"{lake}/_checkpoints/bars",
                          "window_start")
    return jobs.read_changelog(_read(spark, f"{lake}/gold/pair_minute_bars"),
                               ["symbol", "window_start"], bars.columns)


def stream_sentiment_windows(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    lake = lake_dir(spark, "stream_sentiment_windows", out_dir)
    jobs.use_disk_state(spark)
    hourly = jobs.hourly_sentiment(_landed(spark, data_dir, "market_records"))
    jobs.run_to_changelog(hourly, f"{lake}/gold/hourly_sentiment", f"{lake}/_checkpoints/hourly",
                          "window_start")
    return jobs.read_changelog(_read(spark, f"{lake}/gold/hourly_sentiment"),
                               ["window_start"], hourly.columns)


def stream_price_gap_alerts(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Alerts for prices more than 5 % apart, landed within 10 minutes."""
    lake = lake_dir(spark, "stream_price_gap_alerts", out_dir)
    jobs.use_disk_state(spark)
    alerts = jobs.price_gap_alerts(_landed(spark, data_dir, "market_records"),
                                   _landed(spark, data_dir, "ticker_records"),
                                   ALERT_WINDOW_MINUTES, ALERT_THRESHOLD_PCT)
    jobs.run_to_files(alerts, f"{lake}/gold/price_gap_alerts", f"{lake}/_checkpoints/alerts")
    return _read(spark, f"{lake}/gold/price_gap_alerts")
