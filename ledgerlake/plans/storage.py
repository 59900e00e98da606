"""Where jobs write when the caller gives no lake folder, and read-back helpers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake.session import new_run_dir
from ledgerlake.sources import tables

log = logging.getLogger(__name__)


def lake_dir(spark: SparkSession, job: str, given: str | None = None) -> str:
    """``given`` when set, else a fresh folder for this run under the work root."""
    return given.rstrip("/") if given else new_run_dir(spark, job)


def written_partitions(spark: SparkSession, df: DataFrame, path: str, partition_by,
                       schema: StructType | None = None) -> DataFrame:
    """Write ``df`` with partition replacement and return the stored table."""
    log.info("%s: %d rows written", path, tables.write_partitions(df, path, list(partition_by)))
    stored = tables.read_table(spark, path, schema or df.schema)
    return stored.select(*df.columns)


def written_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored table."""
    log.info("%s: %d rows written", path, tables.replace_table(df, path))
    return tables.read_table(spark, path, df.schema).select(*df.columns)
