"""Jobs over the assets' whole history: daily closes, risk, the market index, listings,
trading routes and the rebuilt gold tables of past days."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import assets, clean, listings, metrics, reconcile
from ledgerlake.plans.bronze import SILVER_PARTITIONS
from ledgerlake.plans.storage import lake_dir, written_table
from ledgerlake.sources import tables

# Parameters of the scheduled jobs.
LISTING_MAX_GAP_PCT = 5.0
ARBITRAGE_THRESHOLD_PCT = 1.0
STABLE_BAND_USD = (0.995, 1.005)
TOP_N = 20

#: Tables by date that ``backfill_gold`` keeps, with their folders in the lake.
DATED_TABLES = {
    "unified": "silver/crypto_unified_history",
    "top_coins": "gold/top_coins_history",
    "market_sentiment": "gold/market_sentiment_history",
    "volatility_ranking": "gold/volatility_ranking_history",
}


def daily_close_series(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the table of daily closing prices, which has no gaps, and return it."""
    path = f"{lake_dir(spark, 'daily_close_series', out_dir)}/gold/daily_closes"
    cleaned = clean.clean_markets(tables.market_records(spark, data_dir), keep_last_updated=True)
    return written_table(spark, assets.daily_close_series(cleaned), path)


def asset_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility, deepest fall and sensitivity to bitcoin of every asset."""
    return assets.asset_risk_profile(daily_close_series(spark, data_dir))


def leading_assets_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily index of the twenty largest assets, starting at 100."""
    return assets.leading_assets_index(daily_close_series(spark, data_dir))


def coin_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily market summary of wrapped, bridged and native assets."""
    return assets.family_summary(clean.clean_markets(tables.market_records(spark, data_dir)))


def match_listings_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which asset of each symbol the exchange lists: the one whose prices agree, within 5 percent."""
    markets = clean.clean_markets(tables.market_records(spark, data_dir), keep_last_updated=True)
    tickers = clean.clean_tickers(tables.ticker_records(spark, data_dir), keep_close_time=True)
    return listings.match_listings_by_price(
        markets.select("coin_id", "symbol", "price_usd", "last_updated", "ingestion_timestamp").distinct(),
        tickers.select("symbol", "binance_price_usd", "closeTime", "ingestion_timestamp").distinct(),
        LISTING_MAX_GAP_PCT)


def triangular_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs more than 1 percent off the route through USDT."""
    tickers = tables.ticker_records(spark, data_dir).select("symbol", "lastPrice", "closeTime", "ingestion_timestamp")
    return listings.triangular_arbitrage(tickers.distinct(), ARBITRAGE_THRESHOLD_PCT)


def stable_pair_depeg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a stable coin traded outside 0.995 to 1.005 USDT."""
    return listings.stable_pair_depeg(tables.stable_tickers(spark, data_dir).distinct(), *STABLE_BAND_USD)


def backfill_gold(spark: SparkSession, markets: DataFrame, tickers: DataFrame, lake: str,
                  dates: Iterable | None = None) -> dict[str, int]:
    """Rebuild the unified table and the three gold tables of past days from the cleaned tables.

    Each table is kept by date, and only the dates rebuilt are replaced: all market dates,
    or those in ``dates``.  Every date is built as its own run would have: from its own
    landings and the newest tickers up to then.  Returns the rows written per table.
    """
    rebuilt = reconcile.unify_history(markets, tickers)
    if dates is not None:
        rebuilt = rebuilt.where(F.col("date").isin(list(dates)))
    path = {name: f"{lake}/{folder}" for name, folder in DATED_TABLES.items()}
    written = {"unified": tables.write_partitions(rebuilt, path["unified"], SILVER_PARTITIONS)}
    days = tables.read_table(spark, path["unified"], rebuilt.schema)
    if dates is not None:
        days = days.where(F.col("date").isin(list(dates)))
    summary = days.groupBy("date").agg(*metrics.summary_aggregates(),
                                       F.max("ingestion_timestamp").alias("snapshot_timestamp"))
    volatility = metrics.asset_volatility(days).select("date", *metrics.VOLATILITY_COLUMNS)
    for name, rows in (("top_coins", metrics.top_coins(days, TOP_N, ("date", "ticker_date"))),
                       ("market_sentiment", summary), ("volatility_ranking", volatility)):
        written[name] = tables.write_partitions(rows, path[name], SILVER_PARTITIONS)
    return written


def backfill_gold_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the gold tables of every past day and return the dated top-assets table."""
    lake = lake_dir(spark, "backfill_gold_history", out_dir)
    backfill_gold(spark, clean.clean_markets(tables.market_records(spark, data_dir)),
                  clean.clean_tickers(tables.ticker_records(spark, data_dir)), lake)
    return tables.read_table(spark, f"{lake}/{DATED_TABLES['top_coins']}").select(
        "date", "ticker_date", *metrics.TOP_COINS_COLUMNS)
