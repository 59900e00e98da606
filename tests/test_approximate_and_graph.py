"""Sketch-based queries against exact answers, the cross-rate search against a
brute-force path enumeration, and page ingest against a round trip."""

from __future__ import annotations

import datetime
import json
import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators import exchange, history, metrics
from ledgerlake.plans import history as history_jobs
from ledgerlake.sources import tables
from tests.conftest import data_root
from tests.fixtures import ticker

SCALE = os.path.join(data_root(), "sf0.01")


def _rank_ok(values, answer, q, slack):
    values = sorted(values)
    n = len(values)
    positions = [i + 1 for i, v in enumerate(values) if v == answer]
    return any(abs(p - q * n) <= slack * n + 1 for p in positions)


def test_median_change_within_rank_tolerance(spark):
    cleaned = history_jobs.distinct_cleaned_markets(spark, SCALE)
    approx = {r["ingestion_timestamp"]: (r["n"], r["median_change_24h_pct"])
              for r in metrics.median_change_per_landing(cleaned).collect()}
    groups = defaultdict(list)
    for r in cleaned.select("ingestion_timestamp", "price_change_24h_pct").collect():
        groups[r[0]].append(r[1])
    for landing, values in groups.items():
        n, median = approx[landing]
        assert n == len(values)
        assert _rank_ok(values, median, 0.5, 0.01)


def test_gap_quantiles_within_rank_tolerance(spark):
    asof = history_jobs.price_gap_asof(spark, SCALE)
    got = {r["date"]: r for r in history.price_gap_quantiles(asof).collect()}
    groups = defaultdict(list)
    for r in asof.where(F.col("gap_pct").isNotNull()).select(
            F.to_date("ingestion_timestamp").alias("d"), F.abs("gap_pct").alias("g")).collect():
        groups[r["d"]].append(r["g"])
    assert set(got) == set(groups)
    for day, values in groups.items():
        assert got[day]["n"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, got[day][col], q, 0.01)


def test_distinct_coin_estimate_within_five_percent(spark):
    records = tables.market_records(spark, SCALE)
    got = {r["date"]: r for r in history.approx_distinct_coins_per_day(records).collect()}
    exact = (records.groupBy(F.to_date("ingestion_timestamp").alias("date"))
             .agg(F.countDistinct("coin_id").alias("d"), F.count(F.lit(1)).alias("n")).collect())
    for r in exact:
        assert got[r["date"]]["rows"] == r["n"]
        assert abs(got[r["date"]]["distinct_coins_estimate"] - r["d"]) <= 0.05 * r["d"]


def test_frequent_pairs_finds_every_heavy_symbol(spark):
    t = tables.ticker_records(spark, SCALE)
    n = t.count()
    heavy = {r["symbol"] for r in t.groupBy("symbol").count().collect()
             if r["count"] >= 0.01 * n}
    got = {r["symbol"]: r for r in exchange.frequent_pairs(t, 0.01).collect()}
    assert heavy <= set(got)
    for sym, r in got.items():
        assert r["rows_estimate"] >= 0.009 * n and math.isclose(r["share"], r["rows_estimate"] / n)


def _brute_force_prices(pairs, anchor="USDT"):
    links = defaultdict(list)
    for base, quote, price in pairs:
        links[quote].append((base, price))
        links[base].append((quote, 1.0 / price))
    best = {anchor: (0, [1.0])}
    assets = set(links) | {anchor}
    for target in assets - {anchor}:
        found = None
        for length in range(1, len(assets)):
            prices = []

            def walk(node, value, seen, steps):
                if steps == length:
                    if node == target:
                        prices.append(value)
                    return
                for nxt, factor in links[node]:
                    if nxt not in seen:
                        walk(nxt, value * factor, seen | {nxt}, steps + 1)

            walk(anchor, 1.0, {anchor}, 0)
            if prices:
                found = (length, prices)
                break
        if found:
            best[target] = found
    return {a: (h, sum(p) / len(p), len(p)) for a, (h, p) in best.items()}


def test_cross_rates_match_path_enumeration(spark):
    rows = [ticker("BTCUSDT", "100", "1", "1"), ticker("ETHUSDT", "10", "1", "1"),
            ticker("ETHBTC", "0.2", "1", "1"), ticker("AAABTC", "0.5", "1", "1"),
            ticker("AAAETH", "4", "1", "1"), ticker("BBBAAA", "3", "1", "1"), ticker("BBBETH", "3", "1", "1"),
            ticker("ZZZEUR", "7", "1", "1"), ticker("CCCTRY", "0", "1", "1"),
            ticker("DDDUSDT", "n/a", "1", "1"), ticker("USDT", "1", "1", "1")]
    # An older, different price for BTCUSDT must lose to the newest one.
    rows.append(ticker("BTCUSDT", "90", "1", "1", day=1,
                       ingestion_timestamp=datetime.datetime(2023, 12, 1)))
    df = spark.createDataFrame(rows, schemas.TICKER_RECORDS)
    got = {r["asset"]: (r["hops"], r["usd_price"], r["n_paths"])
           for r in exchange.usd_prices_via_cross_rates(df).collect()}
    pairs = [("BTC", "USDT", 100.0), ("ETH", "USDT", 10.0), ("ETH", "BTC", 0.2),
             ("AAA", "BTC", 0.5), ("AAA", "ETH", 4.0), ("BBB", "ETH", 3.0)]
    want = _brute_force_prices(pairs)
    assert set(got) == set(want)
    for asset, (h, p, n) in want.items():
        assert got[asset][0] == h and got[asset][2] == n
        assert math.isclose(got[asset][1], p, rel_tol=1e-12)


def test_no_python_udfs_and_key_plan_shapes(spark):
    from ledgerlake.plans import snapshot
    top_plan = snapshot.top_coins(spark, SCALE)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in top_plan or "AdaptiveSparkPlan" in top_plan
    opt = snapshot.top_coins(spark, SCALE)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in opt
    clean_plan = snapshot.cleaned_tickers(spark, SCALE)._jdf.queryExecution().executedPlan().toString()
    assert "StringEndsWith(symbol,USDT)" in clean_plan
    unified_plan = snapshot.unified(spark, SCALE)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ingestion_timestamp,ScalarSubquery" in unified_plan
    for job in (snapshot.unified, history_jobs.price_gap_asof, history_jobs.rank_moves):
        plan = job(spark, SCALE)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
