"""Declared schemas of the landed tables and of the bronze records.

Schemas are declared, never inferred: inference can pick bigint one day and
double the next, which later makes the history unreadable.
"""

from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType,
                               VariantType)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, L, I, TS = StringType(), DoubleType(), LongType(), IntegerType(), TimestampNTZType()

# Aggregator asset list, already flattened: one row per asset per landing.
MARKET_RECORDS = _struct(
    ("coin_id", S), ("symbol", S), ("name", S), ("current_price", D), ("market_cap", D),
    ("total_volume", D), ("price_change_percentage_24h", D),
    ("price_change_percentage_1h_in_currency", D), ("price_change_percentage_7d_in_currency", D),
    ("circulating_supply", D), ("ath", D), ("last_updated", TS), ("ingestion_timestamp", TS),
    ("source", S))

# Exchange 24-hour tickers, flattened; numbers arrive as text.
TICKER_RECORDS = _struct(
    ("symbol", S), ("lastPrice", S), ("volume", S), ("quoteVolume", S),
    ("priceChangePercent", S), ("highPrice", S), ("lowPrice", S), ("count", L),
    ("openTime", TS), ("closeTime", TS), ("ingestion_timestamp", TS), ("source", S))

# One landed global-market JSON document per row.
GLOBAL_PAYLOADS = _struct(("ingestion_timestamp", TS), ("payload", S))

# Raw HTTP responses as landed, before any parsing.
FEED_PAGES = _struct(
    ("page_id", L), ("feed", S), ("page", I), ("http_status", I), ("requested_at", TS),
    ("ingestion_timestamp", TS), ("payload", S))

# Hourly polls of stable coins' last prices, one row per pair and poll.
STABLE_TICKERS = _struct(("symbol", S), ("lastPrice", S), ("closeTime", TS), ("ingestion_timestamp", TS),
                         ("source", S))

LANDED_TABLES = {
    "market_records": MARKET_RECORDS,
    "ticker_records": TICKER_RECORDS,
    "global_payloads": GLOBAL_PAYLOADS,
    "feed_pages": FEED_PAGES,
    "stable_tickers": STABLE_TICKERS,
}

# Fields read from one asset object of a market page.
MARKET_ELEMENT = _struct(
    ("id", VariantType()), ("symbol", VariantType()), ("name", VariantType()),
    ("current_price", D), ("market_cap", D),
    ("total_volume", D), ("price_change_percentage_24h", D),
    ("price_change_percentage_1h_in_currency", D), ("price_change_percentage_7d_in_currency", D),
    ("circulating_supply", D), ("ath", D), ("last_updated", S))

# Fields read from one pair object of a ticker list.
TICKER_ELEMENT = _struct(
    ("symbol", S), ("lastPrice", S), ("volume", S), ("quoteVolume", S),
    ("priceChangePercent", S), ("highPrice", S), ("lowPrice", S), ("count", L),
    ("openTime", L), ("closeTime", L))

# The parts of a global document that bronze keeps.
GLOBAL_DOCUMENT = StructType([StructField("data", StructType([
    StructField("active_cryptocurrencies", L),
    StructField("total_market_cap", StructType([StructField("usd", D)])),
    StructField("total_volume", StructType([StructField("usd", D)])),
    StructField("market_cap_percentage", StructType([
        StructField("btc", D), StructField("eth", D)])),
]))])

ELEMENTS = ArrayType(StringType())

BRONZE_MARKETS = _struct(
    ("id", S), ("symbol", S), ("name", S), ("current_price", D), ("market_cap", D),
    ("total_volume", D), ("price_change_percentage_24h", D),
    ("price_change_percentage_1h_in_currency", D), ("price_change_percentage_7d_in_currency", D),
    ("circulating_supply", D), ("ath", D), ("raw_json", S), ("ingestion_timestamp", TS),
    ("source", S), ("ingestion_date", S))

BRONZE_TICKERS = _struct(
    ("symbol", S), ("lastPrice", S), ("volume", S), ("priceChangePercent", S),
    ("highPrice", S), ("lowPrice", S), ("count", L), ("raw_json", S),
    ("ingestion_timestamp", TS), ("source", S), ("ingestion_date", S))

BRONZE_GLOBAL = _struct(
    ("active_cryptocurrencies", L), ("btc_dominance", D), ("eth_dominance", D),
    ("raw_json", S), ("total_market_cap_usd", D), ("total_volume_usd", D),
    ("ingestion_timestamp", TS), ("source", S), ("ingestion_date", S))

QUALITY_REPORT = StructType([
    StructField("table_name", S, False), StructField("row_count", L, False),
    StructField("passed", BooleanType(), False)])
