"""Jobs that replace a whole lake table and return it as stored: the unified
snapshot, the three gold tables and the two quarantine tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions.columns import utc_day_text
from ledgerlake.operators import clean, reports
from ledgerlake.plans import snapshot
from ledgerlake.plans.storage import lake_dir, written_partitions, written_table
from ledgerlake.sources import tables


def unify_sources(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the unified table with today's symbol join of the two sources."""
    path = f"{lake_dir(spark, 'unify_sources', out_dir)}/silver/crypto_unified"
    return written_table(spark, snapshot.unified(spark, data_dir), path)


def top_coins(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the top-assets table with the twenty largest assets, ties included."""
    path = f"{lake_dir(spark, 'top_coins', out_dir)}/gold/top_coins"
    return written_table(spark, snapshot.top_coins(spark, data_dir), path)


def market_sentiment(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     as_of: dt.datetime | None = None) -> DataFrame:
    """Replace the sentiment table with the one-row summary of today's snapshot, stamped
    ``as_of`` (UTC) or, without it, with the snapshot's newest landing time."""
    path = f"{lake_dir(spark, 'market_sentiment', out_dir)}/gold/market_sentiment"
    return written_table(spark, snapshot.market_sentiment(spark, data_dir, as_of), path)


def volatility_ranking(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the volatility table; the stored rows are read back in ranking order."""
    path = f"{lake_dir(spark, 'volatility_ranking', out_dir)}/gold/volatility_ranking"
    stored = written_table(spark, snapshot.volatility_ranking(spark, data_dir), path)
    return stored.orderBy(*reports.volatility_order())


def quarantine_markets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the market rows cleaning rejects, with reasons, by landing day."""
    rows = clean.quarantine_markets(tables.market_records(spark, data_dir))
    path = f"{lake_dir(spark, 'quarantine_markets', out_dir)}/quarantine/market_records"
    dated = rows.withColumn("ingestion_date", utc_day_text("ingestion_timestamp"))
    return written_partitions(spark, dated, path, ("ingestion_date",)).select(*rows.columns)


def quarantine_tickers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ticker rows cleaning rejects, with the first reason, by landing day."""
    rows = clean.quarantine_tickers(tables.ticker_records(spark, data_dir))
    path = f"{lake_dir(spark, 'quarantine_tickers', out_dir)}/quarantine/ticker_records"
    dated = rows.withColumn("ingestion_date", utc_day_text("ingestion_timestamp"))
    return written_partitions(spark, dated, path, ("ingestion_date",)).select(*rows.columns)
