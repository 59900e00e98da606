"""Jobs that expose one building block of the lake over the landed tables:
a single aggregate, projection, filter or column function, for inspecting
what each step does to the data and for reuse by other jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.columns import (change_direction as direction, is_valid_price,
                                          normalize_symbol as upper, range_pct,
                                          strip_quote_suffix as strip, utc_date, utc_day_text)
from ledgerlake.operators import clean, metrics, reconcile
from ledgerlake.plans import snapshot
from ledgerlake.plans.bronze import SILVER_PARTITIONS
from ledgerlake.plans.storage import lake_dir
from ledgerlake.sources import tables


def market_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets tracked (rows with a coin id, repeats counted), total cap and volume."""
    return snapshot.unified(spark, data_dir).agg(*metrics.summary_aggregates()[:3])


def change_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean, greatest and least 24h change of the unified snapshot."""
    return snapshot.unified(spark, data_dir).agg(
        metrics.summary_aggregates()[3], *metrics.summary_aggregates()[5:])


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of tracked assets whose 24h change is above zero, in percent."""
    return snapshot.unified(spark, data_dir).agg(metrics.summary_aggregates()[4])


def row_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write both cleaned tables and report the rows each write produced,
    counted on the write itself rather than by a second pass."""
    lake = lake_dir(spark, "row_counts", out_dir)
    prices = tables.write_partitions(snapshot.cleaned_markets(spark, data_dir),
                                     f"{lake}/silver/crypto_prices", SILVER_PARTITIONS)
    tickers = tables.write_partitions(snapshot.cleaned_tickers(spark, data_dir),
                                      f"{lake}/silver/binance_tickers", SILVER_PARTITIONS)
    return spark.createDataFrame([("crypto_prices", prices), ("binance_tickers", tickers)],
                                 "table_name string, rows_written bigint")


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned market rows of the newest landing day."""
    return reconcile.latest_snapshot(snapshot.cleaned_markets(spark, data_dir))


def enrich_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest market day left-joined with the newest ticker day on symbol."""
    return snapshot.unified(spark, data_dir).drop("price_diff_pct")


def type_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed market record typed and renamed, before any filtering."""
    return clean.type_markets(tables.market_records(spark, data_dir))


def type_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every USDT ticker typed and renamed, before the price filter."""
    records = clean.filter_quote_pairs(tables.ticker_records(spark, data_dir))
    return clean.type_tickers(records)


def filter_valid_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed market records with a usable price (not NULL, NaN, zero or below)."""
    records = tables.market_records(spark, data_dir)
    return records.where(is_valid_price("current_price"))


def impute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed market records with missing percentage changes set to 0.0."""
    return clean.impute_changes(type_markets(spark, data_dir))


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified rows that carry both a 24h high and a 24h low."""
    return clean.require_columns(snapshot.unified(spark, data_dir), ["high_24h", "low_24h"])


def normalize_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct landed market symbol and its upper-cased form."""
    return (tables.market_records(spark, data_dir).select("symbol").distinct()
            .select("symbol", upper("symbol").alias("normalized_symbol")))


def strip_quote_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct USDT pair symbol and the base symbol it joins on."""
    pairs = clean.filter_quote_pairs(tables.ticker_records(spark, data_dir))
    return (pairs.select("symbol").distinct()
            .select("symbol", upper(strip("symbol")).alias("base_symbol")))


def snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market landing with its UTC day, as a date and as partition text."""
    return (tables.market_records(spark, data_dir).select("ingestion_timestamp").distinct()
            .select("ingestion_timestamp", utc_date("ingestion_timestamp").alias("date"),
                    utc_day_text("ingestion_timestamp").alias("ingestion_date")))


def price_diff_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unified row, the aggregator price, the exchange price and their gap."""
    return snapshot.unified(spark, data_dir).select(
        "coin_id", "symbol", "price_usd", "binance_price_usd", "price_diff_pct")


def volatility_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unified row with a high and a low, the range relative to the low."""
    rows = clean.require_columns(snapshot.unified(spark, data_dir), ["high_24h", "low_24h"])
    return rows.select("coin_id", "symbol", "high_24h", "low_24h",
                       F.round(range_pct("high_24h", "low_24h"), 2).alias("volatility_pct"))


def change_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unified row, the 24h and 7d changes with their direction labels."""
    return snapshot.unified(spark, data_dir).select(
        "coin_id", "symbol", "price_change_24h_pct",
        direction("price_change_24h_pct").alias("direction_24h"),
        "price_change_7d_pct", direction("price_change_7d_pct").alias("direction_7d"))
