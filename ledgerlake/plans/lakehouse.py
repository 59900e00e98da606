"""The daily run from landed responses to all nine lake tables, and the
incremental loads that keep the cleaned and current-state tables fresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions.columns import utc_day_text
from ledgerlake.operators import clean, metrics, reconcile
from ledgerlake.plans.bronze import BRONZE_PARTITIONS, SILVER_PARTITIONS
from ledgerlake.plans.storage import lake_dir
from ledgerlake.session import work_root
from ledgerlake.sources import keyed, pages as page_parser, tables
from ledgerlake.sources.global_feed import ingest_global

TABLE_PATHS = {
    "bronze_markets": "bronze/coingecko_markets",
    "bronze_tickers": "bronze/binance_ticker",
    "bronze_global": "bronze/global_market",
    "crypto_prices": "silver/crypto_prices",
    "binance_tickers": "silver/binance_tickers",
    "crypto_unified": "silver/crypto_unified",
    "top_coins": "gold/top_coins",
    "market_sentiment": "gold/market_sentiment",
    "volatility_ranking": "gold/volatility_ranking",
}


class QualityGateError(ValueError):
    """Raised when a gated table is empty; the gold tables are left untouched."""


def quality_report(top: DataFrame) -> DataFrame:
    """One row: the top-assets table, its row count and whether it has rows."""
    return top.agg(F.lit("top_coins").alias("table_name"),
                   F.count(F.lit(1)).alias("row_count")).select(
        "table_name", "row_count", (F.col("row_count") > 0).alias("passed"))


def enforce_quality(top: DataFrame) -> DataFrame:
    """Run the gate; raise ``QualityGateError`` when top_coins is empty."""
    report = quality_report(top)
    row = report.first()
    if not row["passed"]:
        raise QualityGateError("top_coins is empty; gold tables were not replaced")
    return report


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def run_daily(spark: SparkSession, pages: DataFrame, payloads: DataFrame, lake: str,
              as_of: dt.datetime | None = None, fmt: str = "parquet") -> DataFrame:
    """Landed pages and global documents to the nine lake tables under ``lake``.

    Bronze and silver replace only the days in the batch, and only those are
    cleaned; the unified table is
    replaced; the quality gate runs on the new top-assets rows before any gold
    table is touched; one ``as_of`` stamp (UTC) serves the whole run.  Each
    layer is read back from storage, which also cuts the lineage between
    layers.  Returns one row per table with its row count after the run.
    """
    as_of = as_of or utc_now()
    path = {name: f"{lake.rstrip('/')}/{rel}" for name, rel in TABLE_PATHS.items()}
    stored_schema = {}

    def put(name: str, df: DataFrame, partition_by=None) -> None:
        stored_schema[name] = df.schema
        if partition_by:
            tables.write_partitions(df, path[name], partition_by, fmt)
        else:
            tables.replace_table(df, path[name], fmt)

    def get(name: str) -> DataFrame:
        schema = stored_schema[name]
        return tables.read_table(spark, path[name], schema, fmt).select(*schema.fieldNames())

    put("bronze_markets", page_parser.ingest_markets(pages), BRONZE_PARTITIONS)
    put("bronze_tickers", page_parser.ingest_tickers(pages), BRONZE_PARTITIONS)
    put("bronze_global", ingest_global(payloads), ("ingestion_date",))

    days = [row[0] for row in pages.select(utc_day_text("ingestion_timestamp")).distinct().collect()]
    in_batch = F.col("ingestion_date").isin(days)  # the partitions that were just written
    put("crypto_prices", clean.clean_markets(get("bronze_markets").where(in_batch)), SILVER_PARTITIONS)
    put("binance_tickers", clean.clean_tickers(get("bronze_tickers").where(in_batch)), SILVER_PARTITIONS)

    put("crypto_unified", reconcile.unify_sources(get("crypto_prices"), get("binance_tickers"), partitioned=True))
    unified = get("crypto_unified")

    work_root(spark)
    top = metrics.top_coins(unified).checkpoint()
    enforce_quality(top)
    put("top_coins", top)
    put("market_sentiment", metrics.market_sentiment(unified, as_of))
    put("volatility_ranking", metrics.volatility_ranking(unified))

    counts = None
    for name in TABLE_PATHS:
        one = get(name).agg(F.lit(name).alias("table_name"),
                            F.count(F.lit(1)).alias("row_count"))
        counts = one if counts is None else counts.unionByName(one)
    return counts.select("table_name", "row_count",
                         ((F.col("table_name") != "top_coins") | (F.col("row_count") > 0))
                         .alias("passed"))


def refresh_cleaned_days(records: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Clean one delivery of market records (whole ingestion days, any order)
    and replace exactly the days it holds.  Re-delivering a day is idempotent;
    an empty delivery changes nothing.  Returns the rows written."""
    return tables.write_partitions(clean.clean_markets(records), path, SILVER_PARTITIONS, fmt)


CURRENT_PRICE_COLUMNS = [c for c in clean.CLEAN_MARKET_COLUMNS if c not in
                         ("ingestion_timestamp", "date")] + ["last_updated",
                                                             "ingestion_timestamp", "date"]


def upsert_current_prices(landing: DataFrame, table: str) -> int:
    """Merge market landings into the current-price table at ``table``, which has one row
    per asset: the greatest last_updated (NULL earliest), then the greatest landing.  A
    repeated landing changes nothing, a late one never hides a fresher record.  Returns
    the rows written."""
    rows = clean.clean_markets(landing, keep_last_updated=True).select(*CURRENT_PRICE_COLUMNS)
    newest = F.struct(F.col("last_updated").isNotNull(), F.col("last_updated"), F.col("ingestion_timestamp"))
    return keyed.merge_rows(rows, table, ["coin_id"], newest)


def read_current_prices(spark: SparkSession, table: str) -> DataFrame:
    """The current record of every asset."""
    return keyed.read_rows(spark, table, clean_schema_with_updates(spark))


def clean_schema_with_updates(spark: SparkSession):
    empty = spark.createDataFrame([], schemas.MARKET_RECORDS)
    return clean.clean_markets(empty, keep_last_updated=True).select(*CURRENT_PRICE_COLUMNS).schema


# Jobs over a landing directory.

def daily_lakehouse_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        as_of: dt.datetime | None = None) -> DataFrame:
    """One daily run from the landed responses and global documents."""
    lake = lake_dir(spark, "daily_lakehouse_run", out_dir)
    return run_daily(spark, tables.feed_pages(spark, data_dir),
                     tables.global_payloads(spark, data_dir), lake, as_of)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gate's report over the top-assets rows of the current snapshot; the
    run fails when it does not pass."""
    from ledgerlake.plans.snapshot import top_coins
    return enforce_quality(top_coins(spark, data_dir))


def incremental_silver_load(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Deliver all market records in several runs (out of order, one day twice,
    one empty run) and return the cleaned table they leave behind, which
    equals a full rebuild."""
    path = f"{lake_dir(spark, 'incremental_silver_load', out_dir)}/silver/crypto_prices"
    records = tables.market_records(spark, data_dir)
    landed = F.col("ingestion_timestamp")
    midnight = records.select(F.to_date(F.max(landed)).cast("timestamp_ntz")).scalar()
    refresh_cleaned_days(records.where(landed >= midnight), path)
    refresh_cleaned_days(records.where(landed < midnight), path)
    refresh_cleaned_days(records.where(landed >= midnight), path)
    refresh_cleaned_days(records.where(F.lit(False)), path)
    return tables.read_table(spark, path).select(*clean.CLEAN_MARKET_COLUMNS)


def merge_current_prices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge every market landing into the table of current prices (newer landings
    first, then older ones, then the newer ones again) and return its state."""
    table = f"{lake_dir(spark, 'merge_current_prices', out_dir)}/silver/current_prices"
    records = tables.market_records(spark, data_dir)
    day = F.to_date("ingestion_timestamp")
    middle = records.select(F.date_add(
        F.min(day), (F.datediff(F.max(day), F.min(day)) / 2).cast("int"))).scalar()
    newer, older = records.where(day > middle), records.where(day <= middle)
    for landings in (newer, older, newer):
        upsert_current_prices(landings, table)
    return read_current_prices(spark, table)


def sentiment_history_table(spark: SparkSession, records: DataFrame, path: str) -> int:
    """Add (or redo) the summary rows of the dates in ``records`` to the
    sentiment history at ``path``; other dates keep their rows."""
    daily = metrics.sentiment_history(clean.clean_markets(records))
    return tables.write_partitions(daily, path, ("date",))


def sentiment_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backfill the day-by-day market summary over all cleaned market records."""
    path = f"{lake_dir(spark, 'sentiment_history', out_dir)}/gold/sentiment_history"
    sentiment_history_table(spark, tables.market_records(spark, data_dir), path)
    schema = metrics.sentiment_history(clean.clean_markets(tables.market_records(spark, data_dir))).schema
    return tables.read_table(spark, path, schema).select("date", *metrics.SENTIMENT_METRICS)


def latest_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market summary of the newest day; no row when there are no records."""
    from ledgerlake.operators.reports import latest_sentiment as newest
    today = reconcile.latest_snapshot(clean.clean_markets(tables.market_records(spark, data_dir)))
    daily = metrics.sentiment_history(today)
    return newest(daily.select("date", *metrics.SENTIMENT_METRICS))
