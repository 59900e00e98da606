"""Landed bodies that need strict parsing, and tables stored as folders."""

from __future__ import annotations

import datetime as dt
import os

from ledgerlake.functions.columns import parse_decimal
from ledgerlake.sources import global_feed
from ledgerlake.streaming import runs
from tests.conftest import data_root

NOW = dt.datetime(2026, 3, 1, 12)


def landed_pages(spark, bodies):
    rows = [(i, "markets", 1, 200, NOW, NOW, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "page_id long, feed string, page int, http_status int, requested_at "
                                       "timestamp_ntz, ingestion_timestamp timestamp_ntz, payload string")


# Bodies made up for these tests, some of them broken on purpose.
BODIES = ['[{"id": "a", "symbol": "x"}]\n', '[{"id": "b"}] junk]', '["{text", {"id": 7, "name": "n"}]',
          '{"error": 1} trailing', '{"error": 1}', "[]", '[{"id": "c"',
          '[{"id": "d", "id": "e", "roi": {"x": 1, "x": 2}}, {"id": "f"}]', '[{"id": "g"}]] junk', "null",
          '[{"id": "h"}], "end": 1, "v": [1', '["a\\\\", {"id": "i\\"", "ID": "k"}, "{\\"id\\": 1}"]', '{"a": 1, "a": 2}', " "]


def test_global_document_with_trailing_text_has_no_figures(spark):
    body = '{"data": {"active_cryptocurrencies": 5}}'
    rows = spark.createDataFrame([(NOW, body + rest) for rest in ("", " trailing", "] x", "} x", ', {"data": {}}')],
                                 "ingestion_timestamp timestamp_ntz, payload string")
    assert [r.active_cryptocurrencies for r in global_feed.ingest_global(rows).collect()] == [5, 0, 0, 0, 0]


def test_only_decimal_text_is_a_number(spark):
    texts = ["12", "-0.5", "1e3", " 7 ", "12d", "0x1p3", "NaN", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_decimal("t").alias("n")).collect()
    assert [r.n for r in rows] == [12.0, -0.5, 1000.0, 7.0, None, None, None, None, None]


def test_streams_read_files_and_folders_alike(spark, scratch_dir):
    source = os.path.join(data_root(), "sf0.001")
    for name in ("global_payloads", "feed_pages"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (runs.stream_ingest_global, runs.resume_bronze_load):
        one, parts = (sorted(map(str, job(spark, d).collect())) for d in (source, scratch_dir))
        assert one and one == parts
