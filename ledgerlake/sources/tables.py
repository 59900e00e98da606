"""Reading landed tables and writing lake tables.

A landing directory holds one Parquet table per feed, ``<dir>/<name>.parquet``.
Lake tables are Parquet by default; pass ``fmt`` to use another file format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(schemas.LANDED_TABLES[name]).parquet(table_path(data_dir, name))


def market_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "market_records")


def ticker_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "ticker_records")


def global_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "global_payloads")


def feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "feed_pages")


def stable_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "stable_tickers")


def read_table(spark: SparkSession, path: str, schema: StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read a lake table; with a schema, an empty or missing table still reads."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
        try:
            return reader.load(path)
        except Exception as exc:  # a table that was never written is empty
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return spark.createDataFrame([], schema)
            raise
    return reader.load(path)


def _observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_partitions(df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...],
                     fmt: str = "parquet") -> int:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions
    present in ``df``; every other partition stays.  An empty ``df`` deletes
    nothing.  Returns the number of rows written, counted on the write itself."""
    observed, obs = _observed(df, "write_partitions")
    (observed.write.format(fmt).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).save(path))
    return int(obs.get.get("rows", 0))


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Overwrite a whole table; returns the number of rows written."""
    observed, obs = _observed(df, "replace_table")
    observed.write.format(fmt).mode("overwrite").save(path)
    return int(obs.get.get("rows", 0))


def scan_partitioned(spark: SparkSession, path: str, schema: StructType,
                     fmt: str = "parquet") -> DataFrame:
    """Every partition of a day-partitioned table, read with its declared schema."""
    return read_table(spark, path, schema, fmt)


def scan_table(spark: SparkSession, path: str, schema: StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    """The current contents of a whole-replaced table."""
    return read_table(spark, path, schema, fmt)


def write_bronze_snapshot(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Bronze write: replace the (source, ingestion_date) partitions in ``df``."""
    partition_by = ["source", "ingestion_date"] if "source" in df.columns else ["ingestion_date"]
    return write_partitions(df, path, partition_by, fmt)


def write_silver_snapshot(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Cleaned-table write: replace the ``date`` partitions in ``df``."""
    return write_partitions(df, path, ["date"], fmt)
