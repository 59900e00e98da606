"""Analytics over the whole landing history: coverage, lateness, returns,
as-of reconciliation and consistency checks.

Time-range matches (as-of and "about 24 hours earlier") are equi-joins on the
key plus a time bucket, followed by an exact filter: each row meets only the
few rows of its own key that fall in one or two buckets, never all rows of
the key, so a key with a third of all rows still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import price_gap_pct, utc_date
from ledgerlake.operators.ordering import (asof_around, asof_backward, bucketed_rank,
                                           previous_in_order)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since the epoch of a zone-less UTC timestamp."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"),
                            c.cast("timestamp_ntz"))


def time_bucket(c: Column | str, width_micros: int) -> Column:
    return F.floor(epoch_micros(c) / F.lit(width_micros)).cast("bigint")


def bucket_range(lo: Column, hi: Column, width_micros: int) -> Column:
    """All bucket numbers covering [lo, hi] (micros), as an array to explode."""
    return F.sequence(F.floor(lo / F.lit(width_micros)).cast("bigint"),
                      F.floor(hi / F.lit(width_micros)).cast("bigint"))


def coin_lifecycle(records: DataFrame) -> DataFrame:
    """First and last landing of each asset, landings present and missed.

    Landings are numbered once (one row per landing, numbered per day plus
    the landings of earlier days), the per-asset landings are tagged with
    that number, and the gap count is the span of numbers minus the landings
    present.
    """
    presence = records.select("coin_id", "ingestion_timestamp").distinct()
    landings = presence.select("ingestion_timestamp").distinct()
    numbered = bucketed_rank(landings, "ingestion_timestamp", descending=False,
                             alias="landing_no", bucket=F.to_date("ingestion_timestamp"))
    tagged = presence.join(numbered, "ingestion_timestamp")
    per_coin = tagged.groupBy("coin_id").agg(
        F.min("ingestion_timestamp").alias("first_seen"),
        F.max("ingestion_timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("landings"),
        F.min("landing_no").alias("first_no"), F.max("landing_no").alias("last_no"))
    return per_coin.select(
        "coin_id", "first_seen", "last_seen", "landings",
        (F.col("last_no") - F.col("first_no") + 1 - F.col("landings")).cast("bigint")
        .alias("missed_landings"))


def freshest_per_update(cleaned_with_updates: DataFrame) -> DataFrame:
    """One row per asset and ``last_updated`` (NULL updates skipped): the one
    landed last.  Rows sharing asset and landing are identical copies."""
    rows = cleaned_with_updates.where(F.col("last_updated").isNotNull())
    return (rows.groupBy("coin_id", "last_updated")
            .agg(F.max_by(F.struct(*[c for c in rows.columns
                                     if c not in ("coin_id", "last_updated")]),
                          "ingestion_timestamp").alias("r"))
            .select("coin_id", "last_updated", "r.*"))


def landing_returns(cleaned_with_updates: DataFrame) -> DataFrame:
    """Price return of each asset between consecutive aggregator updates."""
    rows = freshest_per_update(cleaned_with_updates).select("coin_id", "last_updated",
                                                            "price_usd")
    paired = previous_in_order(rows, ["coin_id"], "last_updated", ["price_usd"],
                               F.to_date("last_updated"))
    return paired.select(
        "coin_id", "last_updated", "price_usd", "prev_last_updated", "prev_price_usd",
        ((F.col("price_usd") / F.col("prev_price_usd") - 1) * F.lit(100.0)).alias("return_pct"))


def price_change_consistency(cleaned_with_updates: DataFrame, lookback_hours: int = 24,
                             tolerance_hours: int = 2) -> DataFrame:
    """Reported 24h change against the change implied by the asset's own price
    about ``lookback_hours`` earlier (within ``tolerance_hours``; nearest wins,
    the earlier one on ties).

    The nearest earlier and the nearest later update around each target time
    come from one time-ordered merge (``asof_around``), so a frequently
    updated asset is never paired update by update.
    """
    rows = freshest_per_update(cleaned_with_updates).select(
        "coin_id", "last_updated", "price_usd", "price_change_24h_pct")
    refs = rows.select("coin_id", F.col("last_updated").alias("reference_time"),
                       F.col("price_usd").alias("reference_price"))
    target = F.col("last_updated") - F.expr(f"INTERVAL {int(lookback_hours)} HOURS")
    probes = rows.withColumn("_target", target)
    both = (asof_around(probes, refs, ["coin_id"], "_target", "reference_time",
                        ["reference_price"])
            .withColumnRenamed("before", "_before").withColumnRenamed("after", "_after"))
    tolerance = F.lit(tolerance_hours * MICROS_PER_HOUR)
    gap_before = epoch_micros("_target") - epoch_micros("_before.reference_time")
    gap_after = epoch_micros("_after.reference_time") - epoch_micros("_target")
    use_before = F.col("_before").isNotNull() & (gap_before <= tolerance) & (
        F.col("_after").isNull() | (gap_after > tolerance) | (gap_before <= gap_after))
    use_after = F.col("_after").isNotNull() & (gap_after <= tolerance)
    ref = (F.when(use_before, F.struct(F.col("_before.reference_time").alias("t"),
                                       F.col("_before.reference_price").alias("p")))
           .when(use_after, F.struct(F.col("_after.reference_time").alias("t"),
                                     F.col("_after.reference_price").alias("p"))))
    chosen = both.withColumn("_ref", ref).where(F.col("_ref").isNotNull())
    computed = (F.col("price_usd") / F.col("_ref.p") - 1) * F.lit(100.0)
    return chosen.select(
        "coin_id", "last_updated", "price_usd", F.col("_ref.t").alias("reference_time"),
        F.col("_ref.p").alias("reference_price"), computed.alias("computed_change_pct"),
        F.col("price_change_24h_pct").alias("reported_change_pct"),
        (F.col("price_change_24h_pct") - computed).alias("gap_pct"))


def price_gap_asof(markets: DataFrame, tickers: DataFrame, max_lag_minutes: int) -> DataFrame:
    """Each market row against its symbol's newest ticker landed at or before
    it and at most ``max_lag_minutes`` earlier (ties: the higher price).

    Both inputs are cleaned rows with exact repeats removed.  The match is a
    time-ordered merge per symbol and day (``asof_backward``), so a symbol
    polled far more often than the others is neither paired row by row nor
    sorted in one task.
    """
    m = markets.select("coin_id", "symbol", "ingestion_timestamp", "price_usd")
    t = tickers.select("symbol", F.col("ingestion_timestamp").alias("tts"), "binance_price_usd")
    joined = asof_backward(m, t, ["symbol"], "ingestion_timestamp", "tts", ["binance_price_usd"])
    lag = F.expr(f"INTERVAL {int(max_lag_minutes)} MINUTES")
    fresh = F.col("match.tts") >= F.col("ingestion_timestamp") - lag
    match = F.when(fresh, F.col("match"))
    return joined.select(
        "coin_id", "symbol", "ingestion_timestamp", "price_usd",
        match.getField("tts").alias("ticker_ingestion_timestamp"),
        match.getField("binance_price_usd").alias("binance_price_usd"),
        price_gap_pct("price_usd", match.getField("binance_price_usd")).alias("gap_pct"))


def price_gap_quantiles(asof: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Daily count and approximate 50th, 90th and 99th percentiles of the
    absolute as-of price gap (mergeable sketches, rank error 1 / accuracy)."""
    rows = asof.where(F.col("gap_pct").isNotNull()).select(
        utc_date("ingestion_timestamp").alias("date"), F.abs("gap_pct").alias("g"))
    q = F.percentile_approx("g", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("date").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("date", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def late_landings(markets: DataFrame, tickers: DataFrame, threshold_seconds: int) -> DataFrame:
    """Landings stamped more than ``threshold_seconds`` after the newest data
    time they carry (markets: last_updated; tickers: closeTime)."""
    def per_landing(df: DataFrame, feed: str, data_time: str) -> DataFrame:
        return df.groupBy("ingestion_timestamp").agg(
            F.lit(feed).alias("feed"), F.count(F.lit(1)).alias("row_count"),
            F.max(data_time).alias("snapshot_time"))

    both = per_landing(markets, "markets", "last_updated").unionByName(
        per_landing(tickers, "tickers", "closeTime"))
    delay = F.floor((epoch_micros("ingestion_timestamp") - epoch_micros("snapshot_time"))
                    / F.lit(MICROS_PER_SECOND)).cast("bigint")
    return (both.where(F.col("snapshot_time").isNotNull())
            .select("feed", "ingestion_timestamp", "row_count", "snapshot_time",
                    delay.alias("delay_seconds"))
            .where(F.col("delay_seconds") > F.lit(int(threshold_seconds))))


def tracked_vs_global_cap(cleaned_markets: DataFrame, global_caps: DataFrame) -> DataFrame:
    """Per market landing, tracked cap against the newest global cap figure
    landed at or before it.

    Markets are first reduced to one row per landing; the global figure is
    then found by the time-ordered merge of ``asof_backward`` (per day, with
    earlier days carried forward), so no step sees the whole series at once.
    """
    landings = cleaned_markets.groupBy("ingestion_timestamp").agg(
        F.sum("market_cap_usd").alias("tracked_cap_usd"))
    caps = global_caps.select(F.col("ingestion_timestamp").alias("global_ingestion_timestamp"),
                              "global_cap_usd")
    joined = asof_backward(landings, caps, [], "ingestion_timestamp",
                           "global_ingestion_timestamp", ["global_cap_usd"])
    return joined.select(
        "ingestion_timestamp", "tracked_cap_usd",
        F.col("match.global_ingestion_timestamp").alias("global_ingestion_timestamp"),
        F.col("match.global_cap_usd").alias("global_cap_usd"),
        (F.lit(100.0) * F.col("tracked_cap_usd") / F.col("match.global_cap_usd"))
        .alias("coverage_pct"))


def cap_supply_consistency(records: DataFrame, threshold_pct: float) -> DataFrame:
    """Records whose cap deviates from price x circulating supply by more than
    ``threshold_pct`` percent."""
    def positive(c):
        return F.col(c).isNotNull() & ~F.isnan(c) & (F.col(c) > 0)

    implied = F.col("current_price") * F.col("circulating_supply")
    rows = (records.dropDuplicates()
            .where(positive("current_price") & positive("market_cap")
                   & positive("circulating_supply"))
            .select("coin_id", "ingestion_timestamp", "market_cap", implied.alias("implied_cap")))
    deviation = (F.col("market_cap") - F.col("implied_cap")) / F.col("implied_cap") * 100
    return (rows.withColumn("deviation_pct", deviation)
            .where(F.abs("deviation_pct") > F.lit(float(threshold_pct))))


def approx_distinct_coins_per_day(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day, a HyperLogLog++ estimate of distinct assets and the exact
    row count; the sketches merge map-side, so no asset list is ever shuffled."""
    return (records.groupBy(utc_date("ingestion_timestamp").alias("date"))
            .agg(F.approx_count_distinct("coin_id", rsd).cast("double")
                 .alias("distinct_coins_estimate"),
                 F.count(F.lit(1)).alias("rows")))
