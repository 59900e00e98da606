"""Small hand-built landed rows (made up for the tests) with the awkward
cases the jobs must handle: stale days, tied caps, shared symbols, missing
and NaN prices, other quotes, zero lows and unreadable numbers."""

from __future__ import annotations

import datetime as dt

from ledgerlake import schemas

NAN = float("nan")


def ts(day: int, hour: int = 6, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, minute)


def market(coin, symbol, price, cap, vol=None, ch24=None, day=2, **extra):
    row = {f: None for f in schemas.MARKET_RECORDS.fieldNames()}
    row.update(coin_id=coin, symbol=symbol, name=coin, current_price=price, market_cap=cap,
               total_volume=vol, price_change_percentage_24h=ch24,
               ingestion_timestamp=ts(day), source="markets", last_updated=ts(day, 5))
    row.update(extra)
    return tuple(row[f] for f in schemas.MARKET_RECORDS.fieldNames())


def ticker(symbol, last, high, low, day=1, **extra):
    row = {f: None for f in schemas.TICKER_RECORDS.fieldNames()}
    row.update(symbol=symbol, lastPrice=last, volume="1", quoteVolume="1",
               priceChangePercent="0", highPrice=high, lowPrice=low, count=10,
               openTime=ts(day - 1 if day > 1 else day, 0), closeTime=ts(day, 0),
               ingestion_timestamp=ts(day), source="ticker_24h")
    row.update(extra)
    return tuple(row[f] for f in schemas.TICKER_RECORDS.fieldNames())


GOLDEN_MARKETS = [
    market("alpha", "alp", 90.0, 900.0, 90.0, 1.0, day=1),
    market("alpha", "alp", 100.0, 1000.0, 100.0, 2.0),
    market("beta", "bet", 50.0, 500.0, 50.0, -4.0),
    market("beta-wrapped", "bet", 40.0, 500.0, 10.0, None),
    market("gamma", "gam", 2.0, 200.0, None, 7.0),
    market("epsilon", "eps", 8.0, None, 5.0, 0.0),
    market("zero", "zer", 0.0, 9000.0, 1.0, 9.0),
    market("noprice", "nop", None, 9000.0, 1.0, 9.0),
    market("nanprice", "nan", NAN, 9000.0, 1.0, 9.0),
]

GOLDEN_TICKERS = [
    ticker("ALPUSDT", "80", "81", "79", day=0 + 1, ingestion_timestamp=dt.datetime(2023, 12, 31, 6)),
    ticker("ALPUSDT", "99", "110", "88"),
    ticker("BETUSDT", "51", "60", "45"),
    ticker("EPSUSDT", "8", "9", "0"),
    ticker("GAMBTC", "1", "2", "1"),
    ticker("GAMUSDT", "0.00000000", "0", "0"),
    ticker("OMGUSDT", "3", "4", "2"),
    ticker("BADUSDT", "n/a", "4", "2"),
    ticker("EMPUSDT", "", "4", "2"),
]


def frames(spark):
    m = spark.createDataFrame(GOLDEN_MARKETS, schemas.MARKET_RECORDS)
    t = spark.createDataFrame(GOLDEN_TICKERS, schemas.TICKER_RECORDS)
    return m, t
