"""Streaming ingest, de-duplication, cleaning and windowed aggregation.

Every query keeps its progress in a checkpoint folder.  Append-only results go
to Spark's file sink, whose commit log makes each micro-batch visible exactly
once; aggregations that must absorb arbitrarily late rows keep their state
without a watermark and write the groups that each micro-batch changed, so a
retried batch rewrites the same rows.
Streams here run with ``availableNow`` triggers: each start processes what has
landed since the last checkpoint, then stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.functions.columns import parse_decimal, price_gap_pct, utc_hour, utc_minute
from ledgerlake.operators import clean, metrics
from ledgerlake.operators.history import MICROS_PER_MINUTE, bucket_range, epoch_micros

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, snapshotted into the
    checkpoint) instead of the JVM heap, since de-duplication and unwatermarked
    aggregation state grows with the data."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "").endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def read_stream(spark: SparkSession, folder: str, schema: StructType,
                max_files_per_trigger: int | None = 1000) -> DataFrame:
    """A landed table as a stream of new files under ``folder``, which can be a
    pattern of files and folders.  A micro-batch takes at most
    ``max_files_per_trigger`` files, so a backlog is worked off in bounded
    batches instead of one batch the size of the whole history."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_to_files(df: DataFrame, path: str, checkpoint: str, partition_by=(),
                 fmt: str = "parquet") -> None:
    """Append a stream to a file table exactly once and wait for what has landed."""
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.start(path).awaitTermination()


def run_to_tables(df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand each micro-batch to ``write`` with its number, and wait for what has landed.
    After a stop the unfinished batch comes again with the same number and rows, so
    ``write`` must leave the same tables however often it is called."""
    (df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def run_to_changelog(df: DataFrame, path: str, checkpoint: str, day_of: str,
                     fmt: str = "parquet") -> None:
    """Run an aggregation in ``update`` mode and keep, per micro-batch, only the
    groups it changed, in partitions (``day``, ``batch_id``).

    A replayed micro-batch rewrites exactly its own partitions, so the log
    holds every batch once; the current value of a group is its row from the
    greatest batch (``read_changelog``).  Each batch writes only what changed,
    however long the history grows.
    """
    def append_changes(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("day", F.to_date(day_of)).withColumn("batch_id", F.lit(batch_id))
         .write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch_id").save(path))

    (df.writeStream.outputMode("update").foreachBatch(append_changes)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True)
     .start().awaitTermination())


def read_changelog(changes: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """The newest value of every group in a change log written by
    ``run_to_changelog``; a max-by per key, combined map-side."""
    values = [c for c in columns if c not in keys]
    return (changes.groupBy(*keys)
            .agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
            .select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
            .select(*columns))


# Stream transformations (pure: stream in, stream out).

def dedupe_markets_stream(records: DataFrame) -> DataFrame:
    """Drop repeated market records however late they arrive.  Rows equal in
    (coin_id, ingestion_timestamp) are identical copies, so that pair is the
    state key; without a watermark no row is ever dropped for lateness."""
    return records.dropDuplicates(["coin_id", "ingestion_timestamp"])


def dedupe_tickers_stream(records: DataFrame) -> DataFrame:
    """Drop repeated tickers; (symbol, ingestion_timestamp) identifies a copy."""
    return records.dropDuplicates(["symbol", "ingestion_timestamp"])


def minute_bars(tickers: DataFrame) -> DataFrame:
    """One-minute bars per pair by the exchange's window end time."""
    rows = (dedupe_tickers_stream(tickers)
            .select("symbol", "closeTime", "ingestion_timestamp",
                    parse_decimal("lastPrice").alias("price"))
            .where(F.col("price") > 0))
    bars = rows.groupBy("symbol", utc_minute("closeTime").alias("window_start")).agg(
        F.min(F.struct("closeTime", "ingestion_timestamp", "price")).alias("first"),
        F.max(F.struct("closeTime", "ingestion_timestamp", "price")).alias("last"),
        F.max("price").alias("high"), F.min("price").alias("low"),
        F.count(F.lit(1)).alias("ticks"))
    return bars.select("symbol", "window_start",
                       (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
                       F.col("first.price").alias("open"), "high", "low",
                       F.col("last.price").alias("close"), "ticks")


def hourly_sentiment(records: DataFrame) -> DataFrame:
    """The market summary per UTC hour of the aggregator's update time."""
    cleaned = (clean.clean_markets(dedupe_markets_stream(records), keep_last_updated=True)
               .where(F.col("last_updated").isNotNull()))
    return (cleaned.groupBy(utc_hour("last_updated").alias("window_start"))
            .agg(*metrics.summary_aggregates(F.count(F.lit(1))))
            .select("window_start", *metrics.SENTIMENT_METRICS))


def price_gap_alerts(markets: DataFrame, tickers: DataFrame, window_minutes: int,
                     threshold_pct: float) -> DataFrame:
    """Market and ticker rows of one symbol landed within ``window_minutes`` of
    each other whose prices differ by more than ``threshold_pct`` percent.

    The join key is (symbol, time bucket): a market row sits in the bucket of
    its landing time and a ticker row is offered to every bucket its window
    touches, so each pair meets exactly once and the join state for a key only
    holds rows of one window-sized slice of time, even for a symbol that is
    polled far more often than the others.
    """
    width = max(int(window_minutes), 1) * MICROS_PER_MINUTE
    span = int(window_minutes) * MICROS_PER_MINUTE
    m = (clean.clean_markets(dedupe_markets_stream(markets))
         .select("coin_id", "symbol", F.col("ingestion_timestamp").alias("mts"), "price_usd")
         .withColumn("m_bucket", F.floor(epoch_micros("mts") / F.lit(width)).cast("bigint")))
    t = (clean.clean_tickers(dedupe_tickers_stream(tickers))
         .select(F.col("symbol").alias("tsym"), F.col("ingestion_timestamp").alias("tts"),
                 "binance_price_usd"))
    t = t.withColumn("t_bucket", F.explode(bucket_range(
        epoch_micros("tts") - F.lit(span), epoch_micros("tts") + F.lit(span), width)))
    within = F.expr(f"INTERVAL {int(window_minutes)} MINUTES")
    joined = m.join(t, (m.symbol == t.tsym) & (m.m_bucket == t.t_bucket)
                    & (t.tts >= m.mts - within) & (t.tts <= m.mts + within))
    gap = price_gap_pct("price_usd", "binance_price_usd")
    return (joined.select("coin_id", "symbol", F.col("mts").alias("market_ingestion_timestamp"),
                          F.col("tts").alias("ticker_ingestion_timestamp"), "price_usd",
                          "binance_price_usd", gap.alias("gap_pct"))
            .where(F.abs("gap_pct") > F.lit(float(threshold_pct))))
