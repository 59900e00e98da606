"""Training shards that each hold the corpus' mixture of sources.

Rows are shuffled within their source; a row's place there, as a fraction of the source,
is its place in the whole.  Sorting by that fraction interleaves the sources evenly, so
any stretch of the order, and with it every shard, has each source's share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import corpus_table
from ledgerlake.session import new_run_dir

SHARDS = 8
SEED = 17
#: Rows that one window sorts, on average.
SLICE_ROWS = 20_000
#: Shards are written once and read for many epochs.
FORMAT = {"compression": "zstd", "parquet.compression.codec.zstd.level": "6"}


def numbered(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Add ``place``, each row's number from 0 within its ``keys`` group, and ``of``, the
    group's size.  ``part`` cuts the order into stretches: each is sorted by itself and
    starts after the rows of those before it, so no group is sorted as a whole."""
    by, group = [*keys, "part"], Window.partitionBy(*keys)
    before = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"))
    offsets = parts.select(*by, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"),
                           F.sum("rows").over(group).alias("of"))
    inside = F.row_number().over(Window.partitionBy(*by).orderBy(*order)) - 1
    return rows.withColumn("inside", inside).join(offsets, by).withColumn(
        "place", F.col("start") + F.col("inside")).drop("start", "inside", "part")


def interleaved(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``docs`` as struct ``row``, with ``shard`` and ``slot``, the row's place in it from 0.

    Shards differ by one row at most, and hold each source to within a row or two of its
    share.  The seed and the rows alone decide the order.  Rows without a source form one
    of their own; NULL and empty texts, repeated rows and rows without an id are placed
    like all others.  An empty table gives no rows.
    """
    slices = F.lit(docs.count() // SLICE_ROWS + 1)
    rows = docs.select(F.struct("*").alias("row")).select(
        "row", F.coalesce(F.concat(F.lit("="), F.col("row.source").cast("string")), F.lit("")).alias("stratum"),
        F.xxhash64(F.lit(seed), "row.doc_id", "row.text").alias("draw"))
    # the draw is uniform, so cutting its range cuts every source evenly
    drawn = rows.withColumn("part", F.floor((F.col("draw") / F.lit(2.0**64) + 0.5) * slices))
    shuffled = numbered(drawn, ["stratum"], ["draw"])
    at = (2 * F.col("place") + 1) / (2 * F.col("of"))
    spread = shuffled.select("row", "draw", at.alias("at"), F.floor(at * slices).alias("part"))
    ordered = numbered(spread, [], ["at", "draw"])
    shard = F.floor(F.col("place") * shards / F.col("of")).cast("int")
    return ordered.withColumn("shard", shard).select(
        "row", "shard", (F.col("place") - F.ceil(F.col("shard") * F.col("of") / shards)).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED) -> None:
    """Write ``docs`` as Parquet, a folder per shard with its rows in the order of ``slot``."""
    placed = interleaved(docs, shards, seed)
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").options(**FORMAT).parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard, place, size in bytes and checksum of every document, read from its shard."""
    path = f"{new_run_dir(spark, 'corpus')}/shards"
    write_shards(corpus_table(spark, data_dir, "documents").select("doc_id", "source", "text"), path)
    text = F.coalesce("row.text", F.lit(""))
    return spark.read.parquet(path).select(
        "row.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "row.source")
