"""Gold metrics: market-cap ranking, the market summary and the volatility
ranking, plus their per-landing and per-day histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import range_pct, utc_timestamp_lit
from ledgerlake.operators.ordering import bucketed_rank, previous_in_order

TOP_COINS_COLUMNS = [
    "rank", "coin_id", "symbol", "name", "price_usd", "market_cap_usd", "volume_24h_usd",
    "price_change_1h_pct", "price_change_24h_pct", "price_change_7d_pct",
    "binance_volume_24h", "num_trades_24h", "all_time_high_usd",
]

SENTIMENT_METRICS = [
    "total_coins_tracked", "total_market_cap_usd", "total_volume_24h_usd",
    "avg_change_24h_pct", "pct_coins_up_24h", "best_performer_24h_pct",
    "worst_performer_24h_pct",
]

VOLATILITY_COLUMNS = ["symbol", "name", "price_usd", "volatility_pct", "high_24h", "low_24h",
                      "num_trades_24h"]


def cap_rank(partition_by: list[str] | None = None) -> Column:
    """Rank by market cap, largest first; ties share a rank and leave gaps."""
    w = Window.orderBy(F.col("market_cap_usd").desc())
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(F.col("market_cap_usd").desc())
    return F.rank().over(w)


def rank_by_market_cap(unified: DataFrame) -> DataFrame:
    """Every asset with a cap, ranked by cap with shared ranks, no cut-off.

    Without a cut-off Spark's window would rank the whole snapshot in one
    task; the bucketed rank spreads it over value ranges and stays exact.
    """
    rows = unified.where(F.col("market_cap_usd").isNotNull()).select(
        "coin_id", "symbol", "name", "price_usd", "market_cap_usd")
    return bucketed_rank(rows, "market_cap_usd").select(
        "rank", "coin_id", "symbol", "name", "price_usd", "market_cap_usd")


def top_coins(unified: DataFrame, n: int = 20, per: tuple[str, ...] = ()) -> DataFrame:
    """The ``n`` largest assets by cap, ties included (so possibly more rows), of the
    whole table or of each value of the columns ``per``, which then lead the result.

    The filter sits right on the rank, so Spark plans a per-task
    ``WindowGroupLimit`` before the single-partition exchange: at most about
    ``n`` rows per task (plus ties) ever reach the final ranking task.
    """
    ranked = (unified.where(F.col("market_cap_usd").isNotNull())
              .withColumn("rank", cap_rank(list(per))))
    return ranked.where(F.col("rank") <= n).select(*per, *TOP_COINS_COLUMNS)


def summary_aggregates(count_col: Column | None = None) -> list[Column]:
    """The market-summary aggregates over a set of rows.

    All of them are algebraic (count, sum, avg, max, min, count_if), so Spark
    combines them map-side: a hot group costs no more than any other.
    """
    n = F.count("coin_id") if count_col is None else count_col
    change = F.col("price_change_24h_pct")
    return [
        n.alias("total_coins_tracked"),
        F.sum("market_cap_usd").alias("total_market_cap_usd"),
        F.sum("volume_24h_usd").alias("total_volume_24h_usd"),
        F.avg(change).alias("avg_change_24h_pct"),
        (F.try_divide(F.count_if(change > 0), n) * F.lit(100.0)).alias("pct_coins_up_24h"),
        F.max(change).alias("best_performer_24h_pct"),
        F.min(change).alias("worst_performer_24h_pct"),
    ]


def market_sentiment(unified: DataFrame, as_of) -> DataFrame:
    """One summary row over the unified snapshot, stamped ``as_of``.

    ``as_of`` is a timestamp value or an aggregate Column (evaluated in the
    same pass, e.g. the newest landing time); one global aggregate, so an
    empty input still gives exactly one row (count 0, other metrics NULL).
    """
    return unified.agg(*summary_aggregates(),
                       utc_timestamp_lit(as_of).alias("snapshot_timestamp")).select(
        *SENTIMENT_METRICS, "snapshot_timestamp")


def asset_volatility(unified: DataFrame) -> DataFrame:
    """Add ``volatility_pct``, the daily range relative to the low (2 decimals, NULL for
    a zero low), to the assets with a high and a low."""
    vol = F.round(range_pct("high_24h", "low_24h"), 2)
    return unified.where(F.col("high_24h").isNotNull() & F.col("low_24h").isNotNull()).withColumn(
        "volatility_pct", vol)


def volatility_ranking(unified: DataFrame) -> DataFrame:
    """Assets with a high and a low, ordered by daily range relative to the low.

    A NULL range sorts last, then symbol and name break ties.
    """
    return (asset_volatility(unified).select(*VOLATILITY_COLUMNS)
            .orderBy(F.col("volatility_pct").desc_nulls_last(), F.col("symbol").asc(),
                     F.col("name").asc()))


def sentiment_history(cleaned_markets: DataFrame) -> DataFrame:
    """The market summary for every date of the cleaned price table."""
    return (cleaned_markets.groupBy("date").agg(*summary_aggregates())
            .select("date", *SENTIMENT_METRICS))


def sentiment_per_landing(cleaned_markets: DataFrame) -> DataFrame:
    """The market summary for every landing (distinct ingestion_timestamp)."""
    return (cleaned_markets.groupBy("ingestion_timestamp")
            .agg(*summary_aggregates(F.count(F.lit(1))))
            .select("ingestion_timestamp", *SENTIMENT_METRICS))


def top_coins_per_landing(cleaned_markets: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest assets of every landing, ties included."""
    ranked = (cleaned_markets.where(F.col("market_cap_usd").isNotNull())
              .withColumn("rank", cap_rank(["ingestion_timestamp"])))
    return (ranked.where(F.col("rank") <= n)
            .select("ingestion_timestamp", "rank", "coin_id", "symbol", "name", "price_usd",
                    "market_cap_usd"))


def rank_moves(cleaned_markets: DataFrame) -> DataFrame:
    """Each asset's cap rank per landing and its change since its previous landing.

    Ranks are bucketed per landing and the previous landing is found per asset
    and day, so neither a large landing nor a long-lived asset lands in one task.
    """
    rows = (cleaned_markets.where(F.col("market_cap_usd").isNotNull())
            .select("coin_id", "ingestion_timestamp", "market_cap_usd"))
    ranked = bucketed_rank(rows, "market_cap_usd", ["ingestion_timestamp"])
    moved = previous_in_order(ranked, ["coin_id"], "ingestion_timestamp", ["rank"],
                              F.to_date("ingestion_timestamp"))
    return moved.select("coin_id", "ingestion_timestamp", "rank",
                        F.col("prev_rank").alias("previous_rank"),
                        (F.col("prev_rank") - F.col("rank")).alias("rank_change"))


def best_worst_performers(unified: DataFrame, k: int = 5) -> DataFrame:
    """The assets behind the best and worst 24h changes, top ``k`` each, ties kept."""
    combos = unified.select("coin_id", "symbol", "name", "price_change_24h_pct").distinct()
    change = F.col("price_change_24h_pct")
    best = combos.select(F.lit("best").alias("side"),
                         F.rank().over(Window.orderBy(change.desc_nulls_last())).alias("rank"),
                         "coin_id", "symbol", "name", "price_change_24h_pct")
    worst = combos.select(F.lit("worst").alias("side"),
                          F.rank().over(Window.orderBy(change.asc_nulls_last())).alias("rank"),
                          "coin_id", "symbol", "name", "price_change_24h_pct")
    return (best.where(F.col("rank") <= k)
            .unionByName(worst.where(F.col("rank") <= k)))


def median_change_per_landing(cleaned_markets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median 24h change of every landing (a mergeable sketch,
    relative rank error 1 / ``accuracy``)."""
    return (cleaned_markets.groupBy("ingestion_timestamp")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("price_change_24h_pct", 0.5, accuracy)
                 .alias("median_change_24h_pct")))


def cap_weighted_change_per_landing(cleaned_markets: DataFrame) -> DataFrame:
    """Per landing, the 24h change weighted by market cap, next to the plain
    mean: large assets move the weighted figure, small ones the plain one.
    Rows without a cap carry no weight; a landing whose rows all lack a cap
    gets a NULL weighted change."""
    cap, change = F.col("market_cap_usd"), F.col("price_change_24h_pct")
    return cleaned_markets.groupBy("ingestion_timestamp").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(cap).alias("total_market_cap_usd"),
        F.avg(change).alias("avg_change_24h_pct"),
        F.try_divide(F.sum(F.when(cap.isNotNull(), cap.cast("double") * change)),
                     F.sum(cap.cast("double"))).alias("cap_weighted_change_24h_pct"))
