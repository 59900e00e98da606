"""Daily closing prices per asset, and the risk figures and the market index built on them.

One row per asset and day is the unit here, so the number of rows per asset is bounded
by the calendar; work on an asset's history is still cut by year (``one_year``), and the
years are joined through one carried row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.metrics import summary_aggregates
from ledgerlake.operators.ordering import previous_in_order

#: The asset whose returns the others are compared with.
BENCHMARK = "bitcoin"

#: Families told apart by how an asset's id starts; all others are native.
FAMILY_PREFIXES = {"wrapped": "wrapped-", "bridged": "bridged-"}


def one_year(date: Column | str) -> Column:
    """The slice of an asset's history that one task sorts."""
    return F.year(date)


def daily_close_series(cleaned: DataFrame) -> DataFrame:
    """One row per asset and calendar day (UTC), from its first update to its last.

    ``cleaned`` holds cleaned market rows with ``last_updated``; rows without it are
    skipped.  A day shows the newest update up to its end: of updates with equal times
    the one landed last.  Days without an update repeat the day before, and
    ``days_stale`` tells how old the price is.  The order of landings plays no part.
    """
    newest = F.max(F.struct("last_updated", "ingestion_timestamp", "price_usd", "market_cap_usd"))
    updated = (cleaned.where(F.col("last_updated").isNotNull())
               .groupBy("coin_id", F.to_date("last_updated").alias("day")).agg(newest.alias("close")))
    spans = previous_in_order(updated, ["coin_id"], "day", ["close"], one_year("day"))
    since = F.coalesce(F.date_add("prev_day", 1), "day")
    days = spans.select("*", F.explode(F.sequence(since, F.col("day"))).alias("date"))
    shown = F.when(F.col("date") == F.col("day"), F.col("close")).otherwise(F.col("prev_close"))
    return days.select("coin_id", "date", shown.alias("shown")).select(
        "coin_id", "date", F.col("shown.price_usd").alias("close_usd"),
        F.col("shown.market_cap_usd").alias("market_cap_usd"),
        F.col("shown.last_updated").alias("last_updated"),
        F.datediff("date", F.to_date("shown.last_updated")).alias("days_stale"))


def with_return_and_peak(closes: DataFrame) -> DataFrame:
    """Add ``day_return``, the change since the day before, and ``peak``, the highest
    close so far.  Each year is worked out by itself and takes the last close and the
    highest close of the earlier ones from a table with one row per asset and year."""
    rows = closes.select("coin_id", "date", "close_usd", one_year("date").alias("year"))
    inside = Window.partitionBy("coin_id", "year").orderBy("date")
    years = rows.groupBy("coin_id", "year").agg(F.max_by("close_usd", "date").alias("last"),
                                                F.max("close_usd").alias("highest"))
    earlier = Window.partitionBy("coin_id").orderBy("year")
    carried = years.select("coin_id", "year", F.lag("last").over(earlier).alias("carried_close"),
                           F.max("highest").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
                           .alias("carried_peak"))
    joined = rows.select("*", F.lag("close_usd").over(inside).alias("before"),
                         F.max("close_usd").over(inside).alias("highest")).join(carried, ["coin_id", "year"])
    before = F.coalesce("before", "carried_close")
    return joined.select("coin_id", "date", "close_usd", (F.col("close_usd") / before - 1).alias("day_return"),
                         F.greatest("highest", "carried_peak").alias("peak"))


def asset_risk_profile(closes: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Per asset: its number of daily returns, their standard deviation, the deepest fall
    from a peak (both in percent) and the sensitivity of its returns to the benchmark's.

    The deviation needs two returns.  ``beta`` needs two days on which both assets have a
    return, and a benchmark that moved on them; otherwise each is NULL.
    """
    days = with_return_and_peak(closes)
    index = with_return_and_peak(closes.where(F.col("coin_id") == benchmark)).select(
        "date", F.when(F.col("day_return").isNotNull(), F.col("day_return")).alias("index_return"))
    both = days.join(index, "date", "left")
    own, other = F.col("day_return"), F.col("index_return")
    shared = F.when(own.isNotNull(), other)
    return both.groupBy("coin_id").agg(
        F.count(own).alias("returns"),
        (F.stddev_samp(own) * 100).alias("volatility_pct"),
        F.max((1 - F.col("close_usd") / F.col("peak")) * 100).alias("max_drawdown_pct"),
        F.try_divide(F.covar_samp(own, other), F.var_samp(shared)).alias("beta"))


def leading_assets_index(closes: DataFrame, members: int = 20, base: float = 100.0) -> DataFrame:
    """A daily index of the ``members`` largest assets, weighted by market cap.

    The members of a date are the largest assets of the date before it (ties go to the
    smaller id) that still have a price; nothing takes the place of one that left.  The
    index starts at ``base`` and moves by the weighted mean of its members' price ratios;
    a date without members leaves it as it is.
    """
    # One row per date: the calendar bounds what these two windows sort.
    calendar = Window.orderBy("date")
    dates = closes.select("date").distinct()
    followed = dates.select("date", F.lead("date").over(calendar).alias("next_date"))
    largest = Window.partitionBy("date").orderBy(F.col("market_cap_usd").desc(), "coin_id")
    leading = (closes.where(F.col("market_cap_usd") > 0)
               .withColumn("place", F.row_number().over(largest)).where(F.col("place") <= members))
    held = leading.join(followed, "date").select(
        F.col("next_date").alias("date"), "coin_id", F.col("market_cap_usd").cast("double").alias("weight"),
        F.col("close_usd").alias("bought_at"))
    ratio = F.col("close_usd") / F.col("bought_at")
    moves = held.join(closes.select("date", "coin_id", "close_usd"), ["date", "coin_id"]).groupBy("date").agg(
        F.count(F.lit(1)).cast("int").alias("members"),
        (F.sum(F.col("weight") * ratio) / F.sum("weight")).alias("ratio"))
    first = F.row_number().over(calendar) == 1
    daily = dates.join(moves, "date", "left").select(
        "date", F.coalesce("members", F.lit(0)).alias("members"),
        F.when(~first, F.coalesce("ratio", F.lit(1.0))).alias("day_ratio"))
    level = F.product(F.coalesce("day_ratio", F.lit(1.0))).over(calendar) * F.lit(float(base))
    return daily.select("*", level.alias("index_level"))


def asset_family(coin_id: Column | str = "coin_id") -> Column:
    """'wrapped', 'bridged' or 'native', by how the asset's id starts."""
    coin_id = F.col(coin_id) if isinstance(coin_id, str) else coin_id
    family = F.lit("native")
    for name, prefix in FAMILY_PREFIXES.items():
        family = F.when(coin_id.startswith(prefix), F.lit(name)).otherwise(family)
    return family


def family_summary(cleaned: DataFrame) -> DataFrame:
    """The market summary per date and asset family, repeats counted."""
    return cleaned.groupBy("date", asset_family().alias("family")).agg(*summary_aggregates())
