"""The aggregator's first page: the N largest assets of each landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import nan_to_null


def select_universe(records: DataFrame, n: int = 100) -> DataFrame:
    """Within each landing, the ``n`` assets with the largest cap (NULL or NaN
    caps last, then coin_id), numbered from 1.

    The filter on ``row_number`` lets Spark plan a partial
    ``WindowGroupLimit``: each task keeps at most ``n`` rows per landing before
    the shuffle, so even one huge landing moves only ``n`` rows per task.
    """
    order = Window.partitionBy("ingestion_timestamp").orderBy(
        nan_to_null("market_cap").desc_nulls_last(), F.col("coin_id").asc())
    ranked = records.withColumn("universe_rank", F.row_number().over(order))
    return (ranked.where(F.col("universe_rank") <= n)
            .select("universe_rank", *[c for c in records.columns]))
