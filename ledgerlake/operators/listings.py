"""Which assets the exchange really lists, judged by prices close in time; exact medians
of large groups; price differences between trading routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import (QUOTE_CURRENCIES, base_of, parse_decimal, price_gap_pct, quote_of,
                                          utc_date)
from ledgerlake.operators.history import MICROS_PER_MINUTE, epoch_micros, time_bucket

#: Prices further apart in time than this are not compared.
MAX_MINUTES_APART = 60

#: Share of a group, on each side of its middle, within which the median is searched exactly.
MEDIAN_MARGIN = 0.01


def nearest_in_time(left: DataFrame, right: DataFrame, keys: list[str], left_time: str, right_time: str,
                    columns: list[str], max_minutes: int = MAX_MINUTES_APART) -> DataFrame:
    """Add ``match``: the ``right`` row of equal keys nearest in time, the earlier of two
    equally near ones, NULL if none lies within ``max_minutes``.  Right times must be
    unique per key.

    Both sides are merged in time order within slices as long as that limit, so no rows are
    paired.  A slice also gets the last right row of the one before and the first of the
    one after, beyond which nothing is near enough.
    """
    limit = max_minutes * MICROS_PER_MINUTE
    row = F.struct(right_time, *columns)
    own = right.select(*keys, time_bucket(right_time, max(limit, 1)).alias("_slice"), row.alias("_r"))
    ends = own.groupBy(*keys, "_slice").agg(F.max("_r").alias("last"), F.min("_r").alias("first"))
    rights = (own.unionByName(ends.select(*keys, (F.col("_slice") + 1).alias("_slice"), F.col("last").alias("_r")))
              .unionByName(ends.select(*keys, (F.col("_slice") - 1).alias("_slice"), F.col("first").alias("_r"))))
    lefts = left.select(*keys, time_bucket(left_time, max(limit, 1)).alias("_slice"), F.col(left_time).alias("_t"),
                        F.struct(*left.columns).alias("_l"))
    events = lefts.unionByName(rights.withColumn("_t", F.col(f"_r.{right_time}")), allowMissingColumns=True)
    # At equal times right rows come first in both directions.
    before, after = (F.last("_r", ignorenulls=True).over(
        Window.partitionBy(*keys, "_slice").orderBy(t, F.col("_l").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)) for t in (F.col("_t").asc(), F.col("_t").desc()))
    both = events.select("_l", before.alias("before"), after.alias("after")).where(F.col("_l").isNotNull())
    waited = epoch_micros(f"_l.{left_time}") - epoch_micros(f"before.{right_time}")
    ahead = epoch_micros(f"after.{right_time}") - epoch_micros(f"_l.{left_time}")
    is_before = (waited <= limit) & (F.col("after").isNull() | (waited <= ahead))
    match = F.when(is_before, F.col("before")).when(ahead <= limit, F.col("after"))
    return both.select("_l.*", match.alias("match"))


def exact_median(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group: ``n``, the count of non-NULL values, and ``median``, the mean of the
    middle two for an even count.

    A mergeable sketch first brackets the middle of each group.  Values below the bracket
    are only counted; those inside, about a fiftieth of a large group, are put in order.
    The sketch's error is a tenth of the bracket's width, so the median is exact.
    """
    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("v"))
    bounds = F.percentile_approx("v", [0.5 - MEDIAN_MARGIN, 0.5 + MEDIAN_MARGIN], int(10 / MEDIAN_MARGIN))
    groups = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), bounds.alias("bounds"))
    low, high = F.col("bounds")[0], F.col("bounds")[1]
    # Everything below the bracket becomes one entry, so each group keeps few.
    entries = (rows.join(groups, keys).where(F.col("v") <= high)
               .groupBy(*keys, "n", F.when(F.col("v") >= low, F.col("v")).alias("v"))
               .agg(F.count(F.lit(1)).alias("times")))
    upto = F.sum("times").over(Window.partitionBy(*keys).orderBy(F.col("v").asc_nulls_first()))
    placed = entries.select(*keys, "n", "v", "times", upto.alias("upto"))

    def holds(place):
        return (F.col("upto") >= place) & (F.col("upto") - F.col("times") < place)

    lower = F.max(F.when(holds(F.floor((F.col("n") + 1) / 2)), F.col("v")))
    upper = F.max(F.when(holds(F.floor(F.col("n") / 2) + 1), F.col("v")))
    return placed.groupBy(*keys, "n").agg(((lower + upper) / 2).alias("median"))


def match_listings_by_price(markets: DataFrame, tickers: DataFrame, max_gap_pct: float = 5.0) -> DataFrame:
    """Per symbol and asset with a comparison: how many there are, the exact median gap of
    its price to the exchange's, and whether the asset is the one that the exchange lists.

    ``markets`` has coin_id, symbol, price_usd and last_updated, ``tickers`` symbol,
    binance_price_usd, closeTime and ingestion_timestamp; both without exact repeats.
    The listed asset has the smallest median gap (then more comparisons, then the smaller
    id), if that is at most ``max_gap_pct``.
    """
    landed_last = F.max_by("binance_price_usd", F.struct("ingestion_timestamp", -F.col("binance_price_usd")))
    quotes = tickers.groupBy("symbol", "closeTime").agg(landed_last.alias("binance_price_usd"))
    timed = markets.where(F.col("symbol").isNotNull() & F.col("last_updated").isNotNull())
    compared = nearest_in_time(timed, quotes, ["symbol"], "last_updated", "closeTime", ["binance_price_usd"])
    gaps = compared.where(F.col("match").isNotNull()).select(
        "symbol", "coin_id", F.abs(price_gap_pct("price_usd", "match.binance_price_usd")).alias("gap"))
    medians = exact_median(gaps, ["symbol", "coin_id"], "gap")
    best = Window.partitionBy("symbol").orderBy("median", F.col("n").desc(), "coin_id")
    matched = (F.row_number().over(best) == 1) & (F.col("median") <= F.lit(float(max_gap_pct)))
    return medians.select("symbol", "coin_id", F.col("n").alias("comparisons"),
                          F.col("median").alias("median_gap_pct"), matched.alias("matched"))


def triangular_arbitrage(tickers: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Pairs quoted in another currency than USDT whose price is more than ``threshold``
    percent off the route through USDT.

    ``tickers`` are landed rows without exact repeats.  The base's own USDT price comes
    from the same landing, the quote's from the row whose closeTime is nearest.
    """
    quote = quote_of("symbol")
    priced = tickers.select("symbol", "ingestion_timestamp", "closeTime", base_of("symbol", quote).alias("base"),
                            quote.alias("quote"), parse_decimal("lastPrice").alias("price")).where(
        F.col("quote").isNotNull() & (F.col("price") > 0))
    in_usdt = priced.where(F.col("quote") == "USDT")
    direct = in_usdt.select("base", "ingestion_timestamp", F.col("price").alias("direct_price"))
    landed_last = F.max_by("price", F.struct("ingestion_timestamp", "price"))
    bridges = in_usdt.where(F.col("base").isin(*QUOTE_CURRENCIES)).groupBy(  # other bases price no quote
        F.col("base").alias("quote"), "closeTime").agg(landed_last.alias("bridge_price"))
    crossed = priced.where(F.col("quote") != "USDT").join(direct, ["base", "ingestion_timestamp"])
    routed = nearest_in_time(crossed.withColumnRenamed("closeTime", "closed"), bridges, ["quote"], "closed",
                             "closeTime", ["bridge_price"])
    gap = (F.col("price") * F.col("match.bridge_price") / F.col("direct_price") - 1) * 100
    return routed.select(
        "symbol", "ingestion_timestamp", "base", "quote", F.col("price").alias("cross_price"), "direct_price",
        F.col("match.bridge_price").alias("bridge_price"), gap.alias("gap_pct")).where(
        F.abs("gap_pct") > F.lit(float(threshold)))


def stable_pair_depeg(polls: DataFrame, low: float = 0.995, high: float = 1.005) -> DataFrame:
    """Days on which a stable coin's USDT price left the band from ``low`` to ``high``.

    ``polls`` are landed last prices without exact repeats.  A price counts for the day it
    was current, however late it landed; a price on a bound is inside."""
    price = F.col("price")
    priced = polls.where(F.col("symbol").endswith("USDT")).select(
        "symbol", "closeTime", parse_decimal("lastPrice").alias("price")).where(price > 0)
    outside = (price < F.lit(float(low))) | (price > F.lit(float(high)))
    return priced.groupBy("symbol", utc_date("closeTime").alias("date")).agg(
        F.count(F.lit(1)).alias("quotes"), F.count_if(outside).alias("quotes_outside"),
        F.min("price").alias("min_price_usd"), F.max("price").alias("max_price_usd"),
        F.min(F.when(outside, F.col("closeTime"))).alias("first_outside")).where(F.col("quotes_outside") > 0)
