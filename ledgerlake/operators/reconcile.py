"""Cross-source reconciliation: latest snapshots, the symbol join and its gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import price_gap_pct
from ledgerlake.operators.clean import CLEAN_MARKET_COLUMNS, TICKER_MEASURES
from ledgerlake.operators.ordering import asof_backward

# Leading or trailing white space (space, tab, line breaks, form feed, vertical tab).
EDGE_WHITESPACE = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"

UNIFIED_COLUMNS = (["symbol"] + [c for c in CLEAN_MARKET_COLUMNS if c != "symbol"]
                   + TICKER_MEASURES + ["price_diff_pct"])


def latest_snapshot(df: DataFrame, date_col: str = "date", partitioned: bool = False) -> DataFrame:
    """Rows on the table's greatest ``date_col``.

    The greatest date is a scalar subquery, so the plan stays lazy.  When the
    date is the UTC day of ``ingestion_timestamp`` the filter is stated as a
    range on that timestamp: its lower bound reaches the Parquet reader, which
    skips row groups of older landings.  For a table stored in partitions by
    ``date_col``, ``partitioned`` compares the date itself, which prunes them.
    """
    if not partitioned and date_col == "date" and "ingestion_timestamp" in df.columns:
        # No row lies beyond the newest day, so "on the newest day" is
        # "landed at or after its midnight".
        start = df.select(F.max(date_col).cast("timestamp_ntz")).scalar()
        return df.where(F.col("ingestion_timestamp") >= start)
    newest = df.select(F.max(date_col)).scalar()
    return df.where(F.col(date_col) == newest)


def unify_sources(markets: DataFrame, tickers: DataFrame, partitioned: bool = False) -> DataFrame:
    """Left join of the newest cleaned market day with the newest cleaned
    ticker day on the exact symbol.

    Each side picks its own newest day.  Unmatched assets keep NULL ticker
    columns, ticker-only symbols drop out and repeats on either side multiply.
    ``price_diff_pct`` is (price - exchange price) / price * 100 to 4 decimals.
    The join strategy is left to Spark: adaptive execution broadcasts the
    ticker side only when its measured size is under the broadcast threshold,
    and splits a skewed symbol otherwise.  ``partitioned`` says that both tables
    are stored in partitions by ``date``.
    """
    m = latest_snapshot(markets, partitioned=partitioned)
    t = latest_snapshot(tickers, partitioned=partitioned).select("symbol", *TICKER_MEASURES)
    return m.join(t, on="symbol", how="left").select(*UNIFIED_COLUMNS[:-1], rounded_gap())


def rounded_gap() -> Column:
    """(price - exchange price) / price * 100 to 4 decimals, as ``price_diff_pct``."""
    return F.round(price_gap_pct("price_usd", "binance_price_usd"), 4).alias("price_diff_pct")


def unify_history(markets: DataFrame, tickers: DataFrame) -> DataFrame:
    """What ``unify_sources`` would have given on every market date, from the cleaned
    tables; ``ticker_date`` is the newest ticker date up to then, NULL if none.

    A date takes each asset's last landed row and each symbol's last landed ticker (the
    highest price of several), so repeats and extra polls never multiply rows, and later
    dates never change an earlier one.
    """
    def last_landed(df: DataFrame, key: str, *then: str) -> DataFrame:
        rest = [c for c in df.columns if c not in (key, "date", *then)]
        newest = F.max(F.struct("ingestion_timestamp", *then, *[c for c in rest if c != "ingestion_timestamp"]))
        return df.groupBy(key, "date").agg(newest.alias("r")).select(key, "date", "r.*")

    m = last_landed(markets, "coin_id")
    t = last_landed(tickers.select("symbol", "date", "ingestion_timestamp", *TICKER_MEASURES), "symbol",
                    "binance_price_usd").drop("ingestion_timestamp").withColumnRenamed("date", "ticker_date")
    # One row per date: the ticker date that each market date reads.
    days = asof_backward(markets.select("date").distinct(), tickers.select(F.col("date").alias("ticker_date")).distinct(),
                         [], "date", "ticker_date", [], slice_of=F.year)
    dated = m.join(days.select("date", F.col("match.ticker_date").alias("ticker_date")), "date")
    return dated.join(t, ["symbol", "ticker_date"], "left").select(
        "ticker_date", *UNIFIED_COLUMNS[:-1], rounded_gap())


def price_discrepancies(unified: DataFrame, threshold: float) -> DataFrame:
    """Unified rows whose absolute price gap is strictly above ``threshold`` %."""
    if threshold is None or threshold < 0:
        raise ValueError("threshold must be a non-negative percentage")
    return (unified.where(F.abs("price_diff_pct") > F.lit(float(threshold)))
            .select("coin_id", "symbol", "name", "price_usd", "binance_price_usd",
                    "price_diff_pct"))


def unmatched_markets(markets: DataFrame, tickers: DataFrame) -> DataFrame:
    """Assets of the newest market day whose symbol has no newest-day ticker."""
    m = latest_snapshot(markets)
    t = latest_snapshot(tickers).select("symbol")
    return (m.join(t, on="symbol", how="left_anti")
            .groupBy("coin_id", "symbol").agg(F.count(F.lit(1)).alias("market_rows")))


def unmatched_tickers(markets: DataFrame, tickers: DataFrame) -> DataFrame:
    """Ticker symbols of the newest ticker day that no newest market row carries."""
    m = latest_snapshot(markets).select("symbol")
    t = latest_snapshot(tickers)
    return (t.join(m, on="symbol", how="left_anti")
            .groupBy("symbol").agg(F.count(F.lit(1)).alias("ticker_rows")))


def symbol_collisions(records: DataFrame) -> DataFrame:
    """Trimmed, upper-cased symbols that several distinct assets share.

    The distinct (symbol, asset) pairs are formed first, so the per-symbol list
    holds distinct assets only; its size is bounded by the number of assets,
    not by the number of records.
    """
    pairs = (records.where(F.col("symbol").isNotNull())
             .select(F.upper(F.regexp_replace("symbol", EDGE_WHITESPACE, "")).alias("norm_symbol"),
                     "coin_id")
             .distinct())
    return (pairs.groupBy("norm_symbol")
            .agg(F.count(F.lit(1)).alias("n_coins"),
                 F.sort_array(F.collect_list("coin_id")).alias("coin_ids"))
            .where(F.col("n_coins") >= 2))


def source_freshness(markets: DataFrame, tickers: DataFrame) -> DataFrame:
    """Newest day, newest landing and newest-day row count of each cleaned
    source, and how many days each lags the fresher one.

    Each source is scanned once: a per-day count (partial aggregation keeps
    the shuffle at one row per day and task) is reduced to its newest day.
    """
    def summary(df: DataFrame, feed: str) -> DataFrame:
        per_day = df.groupBy("date").agg(F.count(F.lit(1)).alias("rows"),
                                         F.max("ingestion_timestamp").alias("newest"))
        return per_day.agg(
            F.lit(feed).alias("feed"),
            F.max("date").alias("latest_date"),
            F.max("newest").alias("latest_ingestion_timestamp"),
            F.max_by("rows", "date").alias("latest_date_rows"))

    both = summary(markets, "markets").unionByName(summary(tickers, "tickers"))
    freshest = F.max("latest_date").over(Window.partitionBy())
    return both.select(
        "feed", "latest_date", "latest_ingestion_timestamp", "latest_date_rows",
        F.datediff(freshest, F.col("latest_date")).cast("int").alias("days_behind"))
