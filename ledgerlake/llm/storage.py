"""Tables that several steps of one job read: written once to shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import new_run_dir
from ledgerlake.sources.tables import table_path


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


_recording: list[list[str]] = []


@contextmanager
def recorded(made: list[str]) -> Iterator[None]:
    """Add the folder of every table that is ``stored`` meanwhile to ``made``."""
    _recording.append(made)
    try:
        yield
    finally:
        _recording.remove(made)


def without_unread(spark: SparkSession, made: list[str], docs: DataFrame) -> list[str]:
    """Delete those of the ``recorded`` tables that ``docs`` does not read; returns the others."""
    read = docs.inputFiles() if made else []
    kept = [path for path in made if any(f"{path.split(':', 1)[-1]}/" in file for file in read)]
    for path in set(made) - set(kept):
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return kept


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the job's shared folder and read back.

    The stored copy is computed once, has a short lineage and outlives the
    executors that made it.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, 'corpus')}/{name}"
    df.write.parquet(path)
    for made in _recording:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)
