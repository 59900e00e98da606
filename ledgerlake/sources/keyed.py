"""Tables that hold the current row of each key.

Rows are dealt into buckets by their key, one partition each.  A merge reads and rewrites
only the buckets that its rows fall into, so its cost does not grow with the number of
merges before it, and a key has one row on disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgerlake.sources import tables

#: Partitions of a keyed table.  A table keeps the number that it was first written with.
BUCKETS = 16


def newest_per_key(rows: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """The row with the greatest ``order`` of every key, combined before the shuffle."""
    row = F.struct(*rows.columns)
    return rows.groupBy(*[F.col(k).alias(f"key_{k}") for k in keys]).agg(F.max_by(row, order).alias("r")).select("r.*")


def merge_rows(rows: DataFrame, path: str, keys: list[str], order: Column, buckets: int = BUCKETS) -> int:
    """Merge ``rows`` into the table at ``path``; each key keeps its row with the greatest
    ``order``.  Merging rows again, or in another order, leaves the same table.  Returns
    the rows written."""
    changes = newest_per_key(rows, keys, order).withColumn(
        "bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")).persist()
    try:
        touched = [r.bucket for r in changes.select("bucket").distinct().collect()]  # at most ``buckets`` numbers
        if not touched:
            return 0
        held = tables.read_table(rows.sparkSession, path, changes.schema).where(F.col("bucket").isin(touched))
        merged = newest_per_key(held.select(*changes.columns).unionByName(changes), keys, order)
        return tables.write_partitions(merged.repartition("bucket"), path, ("bucket",))
    finally:
        changes.unpersist()


def read_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The current row of every key; no rows where nothing was merged yet."""
    stored = StructType([*schema.fields, StructField("bucket", IntegerType())])
    return tables.read_table(spark, path, stored).select(*schema.fieldNames())
