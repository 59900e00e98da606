"""Jobs over the whole landing history of the market and exchange feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import clean, exchange, history, metrics
from ledgerlake.sources import tables
from ledgerlake.sources.global_feed import global_cap_candidates

# Parameters of the scheduled jobs.
CAP_SUPPLY_THRESHOLD_PCT = 5.0
LATE_LANDING_THRESHOLD_SECONDS = 6 * 3600
ASOF_MAX_LAG_MINUTES = 60
FREQUENT_PAIR_SUPPORT = 0.01


def _markets(spark, data_dir):
    return tables.market_records(spark, data_dir)


def _tickers(spark, data_dir):
    return tables.ticker_records(spark, data_dir)


def distinct_cleaned_markets(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Cleaned market rows with exact repeats removed, reduced to ``columns``.

    Landed rows equal in (coin_id, ingestion_timestamp) are copies, so any
    projection that keeps those two columns has exactly one row per distinct
    record; projecting before de-duplicating keeps the shuffle to the columns
    the job needs.
    """
    cleaned = clean.clean_markets(_markets(spark, data_dir))
    if columns:
        keep = list(dict.fromkeys(["coin_id", "ingestion_timestamp", *columns]))
        cleaned = cleaned.select(*keep)
    return clean.drop_exact_repeats(cleaned)


def distinct_cleaned_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned ticker rows with exact repeats removed."""
    return clean.drop_exact_repeats(clean.clean_tickers(_tickers(spark, data_dir)))


def sentiment_per_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.sentiment_per_landing(distinct_cleaned_markets(
        spark, data_dir, "market_cap_usd", "volume_24h_usd", "price_change_24h_pct"))


def top_coins_per_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.top_coins_per_landing(distinct_cleaned_markets(
        spark, data_dir, "symbol", "name", "price_usd", "market_cap_usd"))


def rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.rank_moves(distinct_cleaned_markets(spark, data_dir, "market_cap_usd"))


def median_change_per_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.median_change_per_landing(distinct_cleaned_markets(
        spark, data_dir, "price_change_24h_pct"))


def coin_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.coin_lifecycle(_markets(spark, data_dir))


def landing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = clean.clean_markets(_markets(spark, data_dir), keep_last_updated=True)
    return history.landing_returns(cleaned)


def price_change_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = clean.clean_markets(_markets(spark, data_dir), keep_last_updated=True)
    return history.price_change_consistency(cleaned)


def price_gap_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every market record against the exchange price current within the last hour."""
    tickers = clean.clean_tickers(_tickers(spark, data_dir)).select(
        "symbol", "ingestion_timestamp", "binance_price_usd")
    return history.price_gap_asof(
        distinct_cleaned_markets(spark, data_dir, "symbol", "price_usd"),
        clean.drop_exact_repeats(tickers), ASOF_MAX_LAG_MINUTES)


def price_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.price_gap_quantiles(price_gap_asof(spark, data_dir))


def late_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landings stamped more than six hours after the data they carry."""
    return history.late_landings(_markets(spark, data_dir), _tickers(spark, data_dir),
                                 LATE_LANDING_THRESHOLD_SECONDS)


def tracked_vs_global_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    caps = global_cap_candidates(tables.global_payloads(spark, data_dir))
    return history.tracked_vs_global_cap(
        distinct_cleaned_markets(spark, data_dir, "market_cap_usd"), caps)


def cap_supply_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose cap is more than 5 % off price times circulating supply."""
    return history.cap_supply_consistency(_markets(spark, data_dir), CAP_SUPPLY_THRESHOLD_PCT)


def approx_distinct_coins_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.approx_distinct_coins_per_day(_markets(spark, data_dir))


def dedupe_market_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.drop_exact_repeats(_markets(spark, data_dir))


def dedupe_ticker_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.drop_exact_repeats(_tickers(spark, data_dir))


def filter_quote_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.filter_quote_pairs(_tickers(spark, data_dir))


def symbol_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlake.operators.reconcile import symbol_collisions as collisions
    return collisions(_markets(spark, data_dir))


def select_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlake.operators.universe import select_universe as universe
    return universe(clean.drop_exact_repeats(_markets(spark, data_dir)))


def exchange_quote_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return exchange.exchange_quote_summary(_tickers(spark, data_dir))


def pair_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return exchange.pair_hourly_bars(clean.clean_tickers(_tickers(spark, data_dir)))


def daily_volatility_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return exchange.daily_volatility_by_symbol(clean.clean_tickers(_tickers(spark, data_dir)))


def ticker_sanity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return exchange.ticker_sanity_violations(_tickers(spark, data_dir))


def frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return exchange.frequent_pairs(_tickers(spark, data_dir), FREQUENT_PAIR_SUPPORT)


def usd_prices_via_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return exchange.usd_prices_via_cross_rates(_tickers(spark, data_dir))


def cap_weighted_change_per_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.cap_weighted_change_per_landing(distinct_cleaned_markets(
        spark, data_dir, "market_cap_usd", "price_change_24h_pct"))


def top_pairs_by_quote_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return exchange.top_pairs_by_quote_volume(clean.drop_exact_repeats(_tickers(spark, data_dir)))
