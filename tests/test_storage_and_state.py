"""Writes, incremental loads, merges and stream restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window, functions as F

from ledgerlake import schemas
from ledgerlake.operators import clean
from ledgerlake.plans import bronze, gold, lakehouse
from ledgerlake.sources import tables
from ledgerlake.streaming import jobs, runs
from tests.compare import same_multiset
from tests.conftest import data_root
from tests.fixtures import market


def _markets(spark, rows):
    return spark.createDataFrame(rows, schemas.MARKET_RECORDS)


def test_partition_replacement_keeps_other_days(spark, scratch_dir):
    path = os.path.join(scratch_dir, "prices")
    day1 = [market("a", "a", 1.0, 10.0, day=1), market("b", "b", 2.0, 20.0, day=1)]
    day2 = [market("a", "a", 3.0, 30.0, day=2)]
    assert lakehouse.refresh_cleaned_days(_markets(spark, day1 + day2), path) == 3
    rerun = [market("a", "a", 4.0, 40.0, day=2), market("c", "c", 5.0, 50.0, day=2)]
    assert lakehouse.refresh_cleaned_days(_markets(spark, rerun), path) == 2
    assert lakehouse.refresh_cleaned_days(_markets(spark, []), path) == 0
    stored = tables.read_table(spark, path).collect()
    got = sorted((r["coin_id"], r["date"], r["price_usd"]) for r in stored)
    assert got == [("a", dt.date(2024, 1, 1), 1.0), ("a", dt.date(2024, 1, 2), 4.0),
                   ("b", dt.date(2024, 1, 1), 2.0), ("c", dt.date(2024, 1, 2), 5.0)]


def test_incremental_days_equal_full_rebuild(spark, scratch_dir):
    data_dir = os.path.join(data_root(), "odd")
    got = lakehouse.incremental_silver_load(spark, data_dir, scratch_dir).collect()
    full = clean.clean_markets(tables.market_records(spark, data_dir)).collect()
    ok, why = same_multiset(got, full)
    assert ok, why


def test_current_prices_merge_is_order_free_and_idempotent(spark, scratch_dir):
    late = market("a", "a", 1.0, 1.0, day=5, last_updated=dt.datetime(2024, 1, 1))
    fresh = market("a", "a", 2.0, 2.0, day=3, last_updated=dt.datetime(2024, 1, 3))
    no_time = market("b", "b", 3.0, 3.0, day=4, last_updated=None)
    timed = market("b", "b", 4.0, 4.0, day=2, last_updated=dt.datetime(2024, 1, 2))
    batches = [[late, no_time], [fresh, timed]]
    results = []
    for order in (batches, batches[::-1], batches + batches):
        table = os.path.join(scratch_dir, f"current{len(results)}")
        for rows in order:
            assert lakehouse.upsert_current_prices(_markets(spark, rows), table) == len(rows)
        current = lakehouse.read_current_prices(spark, table)
        results.append(sorted((r["coin_id"], r["price_usd"]) for r in current.collect()))
    assert results[0] == results[1] == results[2] == [("a", 2.0), ("b", 4.0)]


def test_stream_restart_neither_loses_nor_repeats(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "lake")
    os.makedirs(landing)
    source = os.path.join(data_root(), "odd", "market_records.parquet")
    shutil.copy(source, os.path.join(landing, "market_records.parquet"))
    first = runs.stream_market_dedupe(spark, landing, out).count()
    again = runs.stream_market_dedupe(spark, landing, out).count()
    assert first == again
    # A later landing that repeats every row adds nothing.
    later = os.path.join(landing, "later")
    tables.market_records(spark, landing).write.parquet(later)
    for name in os.listdir(later):
        if name.endswith(".parquet"):
            shutil.move(os.path.join(later, name),
                        os.path.join(landing, "market_records-later-" + name))
    after = runs.stream_market_dedupe(spark, landing, out)
    assert after.count() == first
    exact = tables.market_records(spark, landing).dropDuplicates().count()
    assert first == exact


def test_daily_run_reports_all_tables_and_keeps_gold_on_failure(spark, scratch_dir):
    data_dir = os.path.join(data_root(), "sf0.001")
    stamp = dt.datetime(2026, 4, 1)
    report = {r["table_name"]: (r["row_count"], r["passed"]) for r in
              lakehouse.daily_lakehouse_run(spark, data_dir, scratch_dir, stamp).collect()}
    assert set(report) == set(lakehouse.TABLE_PATHS)
    assert report["top_coins"][0] > 0 and all(p for _, p in report.values())
    sentiment = tables.read_table(spark, f"{scratch_dir}/gold/market_sentiment").first()
    assert sentiment["snapshot_timestamp"] == stamp
    # A run whose pages carry no usable market rows must fail and leave gold as it was.
    pages = tables.feed_pages(spark, data_dir).where(F.col("feed") != "markets")
    empty_lake = os.path.join(scratch_dir, "second")
    try:
        lakehouse.run_daily(spark, pages, tables.global_payloads(spark, data_dir), empty_lake)
        raised = False
    except lakehouse.QualityGateError:
        raised = True
    assert raised
    assert not os.path.exists(os.path.join(empty_lake, "gold", "top_coins"))


def test_sentiment_carries_the_given_stamp_also_without_rows(spark, scratch_dir):
    stamp = dt.datetime(2026, 4, 1, 12, 30)
    rows = gold.market_sentiment(spark, os.path.join(data_root(), "sf0.001"), scratch_dir, stamp).collect()
    assert [r.snapshot_timestamp for r in rows] == [stamp] and rows[0].total_coins_tracked > 0
    for name in ("market_records", "ticker_records"):
        spark.createDataFrame([], schemas.LANDED_TABLES[name]).write.parquet(f"{scratch_dir}/none/{name}.parquet")
    rows = gold.market_sentiment(spark, f"{scratch_dir}/none", scratch_dir, stamp).collect()
    assert [(r.snapshot_timestamp, r.total_coins_tracked) for r in rows] == [(stamp, 0)]


def _files(folder):
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_daily_run_touches_only_the_days_of_its_batch(spark, scratch_dir):
    data_dir = os.path.join(data_root(), "sf0.001")
    pages, payloads = tables.feed_pages(spark, data_dir), tables.global_payloads(spark, data_dir)
    lakehouse.run_daily(spark, pages, payloads, scratch_dir)
    silver, gold = (os.path.join(scratch_dir, name) for name in ("silver/crypto_prices", "gold"))
    before, shown = _files(silver), _files(gold)
    # made up for the test: a later page whose only asset has no market cap, so that no asset ranks
    later = pages.where("feed = 'markets' and http_status = 200").limit(1).withColumns({
        "ingestion_timestamp": F.lit("2030-01-01 00:00:00").cast("timestamp_ntz"),
        "payload": F.lit('[{"id": "x", "symbol": "x", "name": "X", "current_price": 1.0}]')})
    with pytest.raises(lakehouse.QualityGateError):
        lakehouse.run_daily(spark, later, payloads, scratch_dir)
    assert before < _files(silver)
    assert all("date=2030-01-01" in name for name in _files(silver) - before)
    assert _files(gold) == shown


def test_jobs_log_rows_written_and_pages_skipped(spark, scratch_dir, caplog):
    data_dir = os.path.join(data_root(), "sf0.001")
    with caplog.at_level("INFO", logger="ledgerlake"):
        for job in (bronze.ingest_markets, bronze.ingest_tickers, bronze.clean_markets, bronze.clean_tickers,
                    gold.unify_sources, gold.top_coins, gold.volatility_ranking):
            caplog.clear()
            rows = job(spark, data_dir, scratch_dir).count()
            assert f"{rows} rows written" in caplog.text
            if job is bronze.ingest_markets:
                bad = bronze.bad_pages_report(spark, data_dir).where("feed = 'markets'").count()
                assert f"{bad} pages skipped" in caplog.text


def test_latest_quotes_keep_the_newest_row_over_restarts(spark, scratch_dir):
    landing, out = (os.path.join(scratch_dir, name) for name in ("landing", "lake"))
    records = tables.ticker_records(spark, os.path.join(data_root(), "odd"))
    for turn, part in enumerate(("pmod(hash(symbol, closeTime), 2) = 0", "pmod(hash(symbol, closeTime), 2) = 1")):
        records.where(part).write.parquet(os.path.join(landing, f"ticker_records-{turn}.parquet"))
        got = runs.stream_latest_quote_upsert(spark, landing, out)
    newest = Window.partitionBy("symbol").orderBy(F.desc("closeTime"), F.desc("ingestion_timestamp"))
    want = records.withColumn("n", F.row_number().over(newest)).where("n = 1").drop("n")
    ok, why = same_multiset(got.collect(), want.collect())
    assert ok, why
    stored = spark.read.parquet(f"{out}/silver/latest_quotes")  # one row per key on disk, not only when read
    assert stored.count() == records.select("symbol").distinct().count()


@pytest.mark.parametrize("job, shown", [(runs.stream_ingest_pages, "bronze/coingecko_markets"),
                                        (runs.stream_latest_quote_upsert, "silver/latest_quotes")])
def test_stop_between_two_writes_neither_loses_nor_repeats(spark, scratch_dir, monkeypatch, job, shown):
    data_dir = os.path.join(data_root(), "odd")
    whole, halted = (os.path.join(scratch_dir, name) for name in ("whole", "halted"))
    want = job(spark, data_dir, whole).collect()
    write, calls = tables.write_partitions, []

    def write_once(df, path, by, *rest):
        if calls and job is runs.stream_ingest_pages:
            raise OSError("stopped for the test")
        calls.append(write(df, path, by, *rest))
        if job is runs.stream_latest_quote_upsert:
            raise OSError("stopped for the test")
        return calls[-1]

    monkeypatch.setattr(tables, "write_partitions", write_once)
    with pytest.raises(StreamingQueryException):
        job(spark, data_dir, halted)
    monkeypatch.undo()
    assert calls
    ok, why = same_multiset(job(spark, data_dir, halted).collect(), want)
    assert ok, why
    one, other = (spark.read.parquet(f"{lake}/{shown}").collect() for lake in (whole, halted))
    ok, why = same_multiset(other, one)
    assert ok, why


def test_loading_a_day_again_replaces_its_audit(spark, scratch_dir):
    pages = tables.feed_pages(spark, os.path.join(data_root(), "odd"))
    bronze.audited_load(spark, pages, scratch_dir)

    def audit():
        return {(r.feed, r.date): (r.pages, r.records, r.bronze_rows, r.cleaned_rows)
                for r in spark.read.parquet(f"{scratch_dir}/{bronze.AUDIT_PATH}").collect()}

    before = audit()
    feed, day = min(before)
    again = pages.where((F.col("feed") == feed) & (F.to_date("ingestion_timestamp") == day))
    twice = again.unionByName(again)
    bronze.audited_load(spark, twice, scratch_dir)
    after = audit()
    assert after.pop((feed, day)) == tuple(2 * n for n in before.pop((feed, day)))
    assert after == before


def test_minute_bars_change_log_survives_restart_with_late_rows(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "lake")
    os.makedirs(landing)
    shutil.copy(os.path.join(data_root(), "odd", "ticker_records.parquet"),
                os.path.join(landing, "ticker_records.parquet"))
    runs.stream_pair_minute_bars(spark, landing, out).count()
    # Late rows for windows already emitted: same pairs and close times, new
    # landings and prices (made up for the test).
    late_dir = os.path.join(scratch_dir, "late")
    late = (tables.ticker_records(spark, landing).limit(500)
            .withColumn("ingestion_timestamp", F.col("ingestion_timestamp") + F.expr("INTERVAL 3 DAYS"))
            .withColumn("lastPrice", (F.col("lastPrice").try_cast("double") * 1.5).cast("string")))
    late.write.parquet(late_dir)
    for name in os.listdir(late_dir):
        if name.endswith(".parquet"):
            shutil.move(os.path.join(late_dir, name), os.path.join(landing, "ticker_records-late-" + name))
    landed = spark.read.schema(schemas.TICKER_RECORDS).parquet(landing)
    got = runs.stream_pair_minute_bars(spark, landing, out).collect()
    want = jobs.minute_bars(landed).collect()
    ok, why = same_multiset(got, want)
    assert ok, why
