"""Jobs over the latest cleaned snapshot: cleaning, the symbol join, the gold
tables and the dashboard datasets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import clean, metrics, reconcile, reports
from ledgerlake.sources import tables

# Parameters of the scheduled jobs.
DISCREPANCY_THRESHOLD_PCT = 5.0
TOP_N = 20
PERFORMERS_K = 5


def cleaned_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed market records, typed and validated."""
    return clean.clean_markets(tables.market_records(spark, data_dir))


def cleaned_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed USDT tickers, typed and validated."""
    return clean.clean_tickers(tables.ticker_records(spark, data_dir))


def unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest market day joined with the newest ticker day."""
    return reconcile.unify_sources(cleaned_markets(spark, data_dir),
                                   cleaned_tickers(spark, data_dir))


def snapshot_time():
    """The stamp of a summary: the newest landing among the summarised rows,
    computed in the summary's own aggregation."""
    return F.max("ingestion_timestamp")


def top_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty largest assets of the unified snapshot, ties included."""
    return metrics.top_coins(unified(spark, data_dir), TOP_N)


def rank_by_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.rank_by_market_cap(unified(spark, data_dir))


def market_sentiment(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """One summary row, stamped ``as_of`` (UTC) or with the snapshot's newest landing time."""
    return metrics.market_sentiment(unified(spark, data_dir), snapshot_time() if as_of is None else as_of)


def volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.volatility_ranking(unified(spark, data_dir))


def price_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified assets whose exchange price is more than 5 % off the aggregator's."""
    return reconcile.price_discrepancies(unified(spark, data_dir), DISCREPANCY_THRESHOLD_PCT)


def best_worst_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.best_worst_performers(unified(spark, data_dir), PERFORMERS_K)


def unmatched_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.unmatched_markets(cleaned_markets(spark, data_dir),
                                       cleaned_tickers(spark, data_dir))


def unmatched_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.unmatched_tickers(cleaned_markets(spark, data_dir),
                                       cleaned_tickers(spark, data_dir))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.source_freshness(cleaned_markets(spark, data_dir),
                                      cleaned_tickers(spark, data_dir))


def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.market_kpis(market_sentiment(spark, data_dir))


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.leaderboard(top_coins(spark, data_dir))


def market_cap_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.market_cap_share(top_coins(spark, data_dir))


def top_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_volatility(volatility_ranking(spark, data_dir))


def most_volatile_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.most_volatile_coin(volatility_ranking(spark, data_dir))


def volume_vs_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.volume_vs_change(top_coins(spark, data_dir))
