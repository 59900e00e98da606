"""Exchange-feed analytics: quote mix, hourly bars, daily ranges, sanity
checks, dominant pairs and USD prices through cross rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import work_root
from ledgerlake.functions.columns import (QUOTE_CURRENCIES, base_of, parse_decimal, quote_of,
                                          range_pct, utc_date, utc_hour)


def exchange_quote_summary(tickers: DataFrame) -> DataFrame:
    """Per UTC day and quote currency: distinct pairs, rows, trades and quote
    volume, over all quotes (repeats removed first)."""
    rows = tickers.dropDuplicates().select(
        utc_date("ingestion_timestamp").alias("date"),
        quote_of("symbol", other="other").alias("quote"), "symbol", "count",
        parse_decimal("quoteVolume").alias("qv"))
    # Two plain aggregation levels (per pair, then per quote) instead of a
    # distinct count, which Spark would plan by duplicating every row.
    per_pair = rows.groupBy("date", "quote", "symbol").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("count").alias("trades"),
        F.sum("qv").alias("qv"))
    return per_pair.groupBy("date", "quote").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("rows").alias("rows"),
        F.sum("trades").alias("total_trades"),
        F.sum("qv").alias("quote_volume"))


def pair_hourly_bars(cleaned_tickers: DataFrame) -> DataFrame:
    """Hourly open, high, low and close per pair from the cleaned tickers
    (repeats removed); open/close ties go to the lower/higher price."""
    rows = cleaned_tickers.dropDuplicates().select(
        "symbol", utc_hour("ingestion_timestamp").alias("hour_start"),
        F.struct("ingestion_timestamp", "binance_price_usd").alias("tp"), "binance_price_usd")
    return (rows.groupBy("symbol", "hour_start").agg(
        F.min("tp").alias("first"), F.max("binance_price_usd").alias("high"),
        F.min("binance_price_usd").alias("low"), F.max("tp").alias("last"),
        F.count(F.lit(1)).alias("rows"))
        .select("symbol", "hour_start", F.col("first.binance_price_usd").alias("open"),
                "high", "low", F.col("last.binance_price_usd").alias("close"), "rows"))


def daily_volatility_by_symbol(cleaned_tickers: DataFrame) -> DataFrame:
    """Per pair and day, the largest and mean intraday range relative to the low."""
    rows = (cleaned_tickers.dropDuplicates()
            .where(F.col("high_24h").isNotNull() & (F.col("low_24h") > 0))
            .select("symbol", "date", range_pct("high_24h", "low_24h").alias("r")))
    return rows.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("rows"), F.max("r").alias("max_range_pct"),
        F.avg("r").alias("avg_range_pct"))


def ticker_sanity_violations(tickers: DataFrame) -> DataFrame:
    """One row per contradiction between last price, high and low."""
    last, high, low = (parse_decimal("lastPrice"), parse_decimal("highPrice"),
                       parse_decimal("lowPrice"))
    checks = F.array_compact(F.array(
        F.when(low > high, F.lit("low_above_high")),
        F.when(low == 0, F.lit("zero_low")),
        F.when((last < low) | (last > high), F.lit("price_outside_range"))))
    return (tickers.dropDuplicates()
            .select("symbol", "ingestion_timestamp", F.explode(checks).alias("violation"),
                    "lastPrice", "highPrice", "lowPrice"))


def frequent_pairs(tickers: DataFrame, support: float = 0.01) -> DataFrame:
    """Symbols holding at least ``support`` of all ticker rows.

    Counts are exact: a per-symbol count combines map-side, so even a symbol
    with a third of the rows costs one partial count per task.
    """
    total = tickers.select(F.count(F.lit(1))).scalar()
    counts = tickers.groupBy("symbol").agg(F.count(F.lit(1)).cast("double").alias("rows_estimate"))
    return (counts.where(F.col("rows_estimate") >= F.lit(float(support)) * total)
            .select("symbol", "rows_estimate", (F.col("rows_estimate") / total).alias("share")))


def latest_pair_prices(tickers: DataFrame, quotes=QUOTE_CURRENCIES) -> DataFrame:
    """Per pair symbol with a listed quote: base, quote and the newest positive price."""
    rows = (tickers.select("symbol", "ingestion_timestamp",
                           parse_decimal("lastPrice").alias("price"))
            .where(F.col("price") > 0))
    newest = rows.groupBy("symbol").agg(F.max_by("price", "ingestion_timestamp").alias("price"))
    q = quote_of("symbol", quotes)
    return (newest.withColumn("quote", q).where(F.col("quote").isNotNull())
            .select("symbol", base_of("symbol", F.col("quote")).alias("base"), "quote", "price"))


def usd_prices_via_cross_rates(tickers: DataFrame, anchor: str = "USDT",
                               max_hops: int | None = None) -> DataFrame:
    """USD price of every asset linked to ``anchor`` through chains of pairs.

    Breadth-first search over the pair graph, one join per hop: each asset
    gets its fewest hops to the anchor, the number of shortest paths and the
    mean price implied along them (sums and counts carried layer by layer, so
    paths are never listed one by one).  Each layer is checkpointed to cut
    the lineage.
    """
    pairs = latest_pair_prices(tickers)
    # A pair base/quote at price p is a link both ways: 1 base = p quote.
    links = (pairs.select(F.col("quote").alias("src"), F.col("base").alias("dst"),
                          F.col("price").alias("factor"))
             .unionByName(pairs.select(F.col("base").alias("src"), F.col("quote").alias("dst"),
                                       (F.lit(1.0) / F.col("price")).alias("factor")))
             .where(F.col("src") != F.col("dst")))
    spark = tickers.sparkSession
    work_root(spark)
    links = links.checkpoint()
    frontier = spark.createDataFrame(
        [(anchor, 0, 1.0, 1)], "asset string, hops int, price_sum double, n_paths bigint")
    reached = frontier
    hop = 0
    while max_hops is None or hop < max_hops:
        hop += 1
        # One dst unit is worth ``factor`` src units: price(dst) = price(src) * factor.
        step = (frontier.join(links, frontier.asset == links.src)
                .select(F.col("dst").alias("asset"),
                        (F.col("price_sum") * F.col("factor")).alias("price_sum"),
                        F.col("n_paths")))
        layer = (step.join(reached.select("asset"), "asset", "left_anti")
                 .groupBy("asset").agg(F.sum("price_sum").alias("price_sum"),
                                       F.sum("n_paths").alias("n_paths"))
                 .select("asset", F.lit(hop).alias("hops"), "price_sum", "n_paths")
                 .checkpoint())
        if layer.isEmpty():
            break
        reached = reached.unionByName(layer)
        frontier = layer
    return reached.select("asset", "hops", (F.col("price_sum") / F.col("n_paths"))
                          .alias("usd_price"), "n_paths")


def top_pairs_by_quote_volume(tickers: DataFrame, n: int = 10, quote: str = "USDT") -> DataFrame:
    """Per UTC day, the ``n`` pairs quoted in ``quote`` with the largest 24h
    quote volume in their last landing of the day (ties share a rank, so a
    day can list more than ``n``).  The rank filter is planned as a per-task
    ``WindowGroupLimit`` before the shuffle by day."""
    from pyspark.sql import Window
    rows = (tickers.where(F.col("symbol").endswith(F.lit(quote)))
            .select("symbol", utc_date("ingestion_timestamp").alias("date"), "ingestion_timestamp",
                    parse_decimal("quoteVolume").alias("qv")))
    last = (rows.groupBy("date", "symbol")
            .agg(F.max_by(F.struct("ingestion_timestamp", "qv"), "ingestion_timestamp").alias("r"))
            .select("date", "symbol", F.col("r.qv").alias("quote_volume"))
            .where(F.col("quote_volume").isNotNull()))
    ranked = last.withColumn("rank", F.rank().over(
        Window.partitionBy("date").orderBy(F.col("quote_volume").desc())))
    return ranked.where(F.col("rank") <= n).select("date", "rank", "symbol", "quote_volume")
