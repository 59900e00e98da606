"""The aggregator's global-market documents: bronze rows and a daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions.columns import utc_date, utc_day_text
from ledgerlake.sources.pages import one_document

GLOBAL_SOURCE = "coingecko_global"


def ingest_global(payloads: DataFrame) -> DataFrame:
    """One bronze row per landed document: five headline figures and the raw text.

    A figure that is missing or NULL at any level, a document without
    ``data`` (``{}``, an error object) or unparsable text gives 0, never NULL.
    """
    doc = one_document("payload", schemas.GLOBAL_DOCUMENT)
    parsed = payloads.select("payload", "ingestion_timestamp", doc.alias("doc"))

    def figure(path: str, dtype: str):
        return F.coalesce(F.col(f"doc.data.{path}"), F.lit(0)).cast(dtype)

    return parsed.select(
        figure("active_cryptocurrencies", "bigint").alias("active_cryptocurrencies"),
        figure("market_cap_percentage.btc", "double").alias("btc_dominance"),
        figure("market_cap_percentage.eth", "double").alias("eth_dominance"),
        F.col("payload").alias("raw_json"),
        figure("total_market_cap.usd", "double").alias("total_market_cap_usd"),
        figure("total_volume.usd", "double").alias("total_volume_usd"),
        F.col("ingestion_timestamp"),
        F.lit(GLOBAL_SOURCE).alias("source"),
        utc_day_text("ingestion_timestamp").alias("ingestion_date"))


def has_data_object(payload_col: str = "payload"):
    """True when the text is a JSON object whose ``data`` member is an object."""
    data = one_document(payload_col, "struct<data:string>").getField("data")
    return F.coalesce(F.ltrim(data).startswith("{"), F.lit(False))


def global_market_history(bronze_global: DataFrame) -> DataFrame:
    """One row per UTC day from that day's newest document that carries data."""
    rows = bronze_global.where(has_data_object("raw_json")).select(
        utc_date("ingestion_timestamp").alias("date"),
        F.struct("ingestion_timestamp", "total_market_cap_usd", "total_volume_usd",
                 "btc_dominance", "eth_dominance", "active_cryptocurrencies").alias("row"))
    newest = rows.groupBy("date").agg(F.max_by("row", "row.ingestion_timestamp").alias("row"))
    return newest.select("date", "row.*")


def global_cap_candidates(payloads: DataFrame) -> DataFrame:
    """Documents whose ``data.total_market_cap.usd`` is a number above 0."""
    doc = one_document("payload", schemas.GLOBAL_DOCUMENT)
    cap = doc.getField("data").getField("total_market_cap").getField("usd")
    return (payloads.select("ingestion_timestamp", cap.alias("global_cap_usd"))
            .where(F.col("global_cap_usd") > 0))
