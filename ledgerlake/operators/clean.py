"""Typing, validation and standardisation of landed records (bronze -> silver).

Cleaning is a pure projection and filter: it never shuffles, so it runs at
scan speed and its filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import (ends_with_quote, is_valid_price, nan_to_null,
                                          normalize_symbol, parse_decimal, strip_quote_suffix,
                                          utc_date, whole_number, zero_if_missing)

CLEAN_MARKET_COLUMNS = [
    "coin_id", "symbol", "name", "price_usd", "market_cap_usd", "volume_24h_usd",
    "price_change_24h_pct", "price_change_1h_pct", "price_change_7d_pct",
    "circulating_supply", "all_time_high_usd", "ingestion_timestamp", "date",
]

CLEAN_TICKER_COLUMNS = [
    "symbol", "binance_price_usd", "binance_volume_24h", "binance_change_24h_pct",
    "high_24h", "low_24h", "num_trades_24h", "ingestion_timestamp", "date",
]

TICKER_MEASURES = CLEAN_TICKER_COLUMNS[1:7]


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """One row per set of rows equal in every column (NULL equals NULL and NaN
    equals NaN).  Planned as a hash aggregate with a map-side partial step, so
    copies collapse before the shuffle."""
    return df.dropDuplicates()


def filter_quote_pairs(tickers: DataFrame, quote: str = "USDT") -> DataFrame:
    """Keep pairs whose symbol ends with ``quote`` (literal, case-sensitive)."""
    return tickers.where(ends_with_quote("symbol", quote))


CHANGE_COLUMNS = ["price_change_24h_pct", "price_change_1h_pct", "price_change_7d_pct"]


def type_markets(records: DataFrame, keep_last_updated: bool = False) -> DataFrame:
    """Select, cast and rename the market fields the lake keeps.

    Caps and volumes are truncated to bigint (NULL or NaN gives NULL), NaN
    supply and all-time high become NULL; prices and changes pass unchanged.
    Bronze records name the asset ``id``; landed records call it ``coin_id``.
    """
    id_col = "coin_id" if "coin_id" in records.columns else "id"
    extra = [F.col("last_updated")] if keep_last_updated else []
    return records.select(
        F.col(id_col).alias("coin_id"),
        F.col("symbol"),
        F.col("name"),
        F.col("current_price").alias("price_usd"),
        whole_number("market_cap").alias("market_cap_usd"),
        whole_number("total_volume").alias("volume_24h_usd"),
        F.col("price_change_percentage_24h").alias("price_change_24h_pct"),
        F.col("price_change_percentage_1h_in_currency").alias("price_change_1h_pct"),
        F.col("price_change_percentage_7d_in_currency").alias("price_change_7d_pct"),
        nan_to_null("circulating_supply").alias("circulating_supply"),
        nan_to_null("ath").alias("all_time_high_usd"),
        *extra,
        F.col("ingestion_timestamp"),
    )


def filter_valid_price(df: DataFrame, price: str = "price_usd") -> DataFrame:
    """Drop rows whose price is NULL, NaN, zero or negative."""
    return df.where(is_valid_price(price))


def impute_changes(df: DataFrame, columns: list[str] = CHANGE_COLUMNS) -> DataFrame:
    """Missing (NULL or NaN) percentage changes become 0.0."""
    return df.withColumns({c: zero_if_missing(c) for c in columns})


def require_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep rows where every column in ``columns`` is non-NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def clean_markets(records: DataFrame, keep_last_updated: bool = False) -> DataFrame:
    """Aggregator records to the cleaned price table.

    Types the fields, drops rows whose price is NULL, NaN, zero or negative
    (repeats stay), sets missing changes to 0.0, upper-cases the symbol
    without trimming and adds ``date``, the UTC landing day.  Spark collapses
    the steps into one projection and filter over the scan.
    """
    typed = filter_valid_price(type_markets(records, keep_last_updated))
    return (impute_changes(typed)
            .withColumn("symbol", normalize_symbol("symbol"))
            .withColumn("date", utc_date("ingestion_timestamp")))


def type_tickers(records: DataFrame, quote: str = "USDT", keep_close_time: bool = False) -> DataFrame:
    """Select, cast and rename the ticker fields: base symbol, decimal text
    read as numbers (unreadable text gives NULL), trade count and landing day."""
    extra = [F.col("closeTime")] if keep_close_time else []
    return records.select(
        normalize_symbol(strip_quote_suffix("symbol", quote)).alias("symbol"),
        parse_decimal("lastPrice").alias("binance_price_usd"),
        parse_decimal("volume").alias("binance_volume_24h"),
        parse_decimal("priceChangePercent").alias("binance_change_24h_pct"),
        parse_decimal("highPrice").alias("high_24h"),
        parse_decimal("lowPrice").alias("low_24h"),
        F.col("count").alias("num_trades_24h"),
        *extra,
        F.col("ingestion_timestamp"),
        utc_date("ingestion_timestamp").alias("date"),
    )


def clean_tickers(records: DataFrame, quote: str = "USDT", keep_close_time: bool = False) -> DataFrame:
    """Exchange tickers to the cleaned ticker table keyed by base symbol.

    Keeps pairs quoted in ``quote``, strips one trailing quote and upper-cases
    the rest, reads the decimal text fields (unreadable text gives NULL) and
    drops rows without a positive price.  Repeats stay.
    """
    typed = type_tickers(filter_quote_pairs(records, quote), quote, keep_close_time)
    return typed.where(F.col("binance_price_usd") > 0)


def market_reject_reason(price: Column | str = "current_price") -> Column:
    """Why cleaning drops a market row, or NULL when it keeps it."""
    p = F.col(price) if isinstance(price, str) else price
    return (F.when(p.isNull(), F.lit("null_price"))
            .when(F.isnan(p), F.lit("nan_price"))
            .when(p <= 0, F.lit("non_positive_price")))


def quarantine_markets(records: DataFrame) -> DataFrame:
    """The market rows ``clean_markets`` drops, each with its reason."""
    reason = market_reject_reason("current_price")
    return (records.where(~is_valid_price("current_price"))
            .select(reason.alias("reason"), *records.columns))


def ticker_reject_reason(quote: str = "USDT") -> Column:
    """First reason cleaning drops a ticker row, or NULL when it keeps it."""
    price = parse_decimal("lastPrice")
    return (F.when(~F.coalesce(ends_with_quote("symbol", quote), F.lit(False)), F.lit("other_quote"))
            .when(price.isNull(), F.lit("unreadable_price"))
            .when(price <= 0, F.lit("non_positive_price")))


def quarantine_tickers(records: DataFrame, quote: str = "USDT") -> DataFrame:
    """The ticker rows ``clean_tickers`` drops, each with the first reason."""
    reason = ticker_reject_reason(quote)
    return (records.select(reason.alias("reason"), *records.columns)
            .where(F.col("reason").isNotNull()))
