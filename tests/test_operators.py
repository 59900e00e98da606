"""Operators on small hand-built rows with known answers."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators import clean, metrics, reconcile
from ledgerlake.plans.lakehouse import QualityGateError, enforce_quality
from tests.fixtures import GOLDEN_MARKETS, frames, market, ticker


def by_coin(rows, field):
    return {r["coin_id"]: r[field] for r in rows}


def test_clean_markets_drops_unusable_prices_and_imputes(spark):
    m, _ = frames(spark)
    rows = clean.clean_markets(m).collect()
    assert {r["coin_id"] for r in rows} == {"alpha", "beta", "beta-wrapped", "gamma", "epsilon"}
    assert len(rows) == 6
    wrapped = [r for r in rows if r["coin_id"] == "beta-wrapped"][0]
    assert wrapped["price_change_24h_pct"] == 0.0 and wrapped["symbol"] == "BET"
    assert wrapped["date"] == dt.date(2024, 1, 2)


def test_clean_markets_truncates_caps_and_nulls_nan(spark):
    rows = [market("a", " ab ", 1.0, 1.9, -2.5, float("nan"), circulating_supply=float("nan"),
                   ath=float("nan"))]
    out = clean.clean_markets(spark.createDataFrame(rows, schemas.MARKET_RECORDS)).first()
    assert out["market_cap_usd"] == 1 and out["volume_24h_usd"] == -2
    assert out["price_change_24h_pct"] == 0.0
    assert out["circulating_supply"] is None and out["all_time_high_usd"] is None
    assert out["symbol"] == " AB "


def test_clean_tickers_quote_suffix_and_unreadable_prices(spark):
    rows = [ticker("USDTUSDT", "1", "1", "1"), ticker("USDT", "1", "1", "1"),
            ticker("btcusdt", "1", "1", "1"), ticker("ABCUSDT", "abc", "1", "1"),
            ticker("XYZUSDT", "2.5", None, "1")]
    out = clean.clean_tickers(spark.createDataFrame(rows, schemas.TICKER_RECORDS)).collect()
    assert sorted(r["symbol"] for r in out) == ["", "USDT", "XYZ"]
    assert [r["high_24h"] for r in out if r["symbol"] == "XYZ"] == [None]


def test_quarantine_accounts_for_every_row(spark):
    m, t = frames(spark)
    q = clean.quarantine_markets(m).collect()
    assert sorted(r["reason"] for r in q) == ["nan_price", "non_positive_price", "null_price"]
    assert len(q) + clean.clean_markets(m).count() == m.count()
    qt = clean.quarantine_tickers(t).collect()
    reasons = {r["symbol"]: r["reason"] for r in qt}
    assert reasons == {"GAMBTC": "other_quote", "GAMUSDT": "non_positive_price",
                       "BADUSDT": "unreadable_price", "EMPUSDT": "unreadable_price"}
    assert len(qt) + clean.clean_tickers(t).count() == t.count()


def golden_unified(spark):
    m, t = frames(spark)
    return reconcile.unify_sources(clean.clean_markets(m), clean.clean_tickers(t))


def test_unify_sources_golden(spark):
    rows = golden_unified(spark).collect()
    diff = by_coin(rows, "price_diff_pct")
    assert diff == {"alpha": 1.0, "beta": -2.0, "beta-wrapped": -27.5, "gamma": None,
                    "epsilon": 0.0}
    assert all(r["date"] == dt.date(2024, 1, 2) for r in rows)


def test_top_coins_ties_and_cut(spark):
    u = golden_unified(spark)
    ranks = by_coin(metrics.top_coins(u).collect(), "rank")
    assert ranks == {"alpha": 1, "beta": 2, "beta-wrapped": 2, "gamma": 4}
    assert metrics.top_coins(u, 2).count() == 3


def test_volatility_ranking_golden(spark):
    rows = metrics.volatility_ranking(golden_unified(spark)).collect()
    assert [(r["symbol"], r["volatility_pct"]) for r in rows] == [
        ("BET", 33.33), ("BET", 33.33), ("ALP", 25.0), ("EPS", None)]


def test_market_sentiment_golden(spark):
    stamp = dt.datetime(2024, 1, 2, 7)
    row = metrics.market_sentiment(golden_unified(spark), stamp).first()
    assert row["total_coins_tracked"] == 5
    assert row["total_market_cap_usd"] == 2200 and row["total_volume_24h_usd"] == 165
    assert row["avg_change_24h_pct"] == 1.0 and row["pct_coins_up_24h"] == 40.0
    assert row["best_performer_24h_pct"] == 7.0 and row["worst_performer_24h_pct"] == -4.0
    assert row["snapshot_timestamp"] == stamp


def test_sentiment_of_nothing_is_one_row_and_gate_fails(spark):
    empty = golden_unified(spark).where(F.lit(False))
    row = metrics.market_sentiment(empty, dt.datetime(2024, 1, 1)).collect()
    assert len(row) == 1 and row[0]["total_coins_tracked"] == 0
    assert row[0]["pct_coins_up_24h"] is None and row[0]["total_market_cap_usd"] is None
    with pytest.raises(QualityGateError):
        enforce_quality(metrics.top_coins(empty))


def test_unmatched_and_discrepancies(spark):
    m, t = frames(spark)
    cm, ct = clean.clean_markets(m), clean.clean_tickers(t)
    assert {(r["coin_id"], r["market_rows"]) for r in reconcile.unmatched_markets(cm, ct).collect()} \
        == {("gamma", 1)}
    assert {r["symbol"] for r in reconcile.unmatched_tickers(cm, ct).collect()} == {"OMG"}
    flagged = reconcile.price_discrepancies(golden_unified(spark), 1.5).collect()
    assert sorted(r["coin_id"] for r in flagged) == ["beta", "beta-wrapped"]


def test_symbol_collisions_trim_and_case(spark):
    rows = [market("a", " abc\t", 1.0, 1.0), market("b", "ABC", 1.0, 1.0),
            market("c", "Abc", 1.0, 1.0), market("c", "abc", 1.0, 1.0, day=3),
            market("d", "xyz", 1.0, 1.0), market("e", None, 1.0, 1.0)]
    out = reconcile.symbol_collisions(spark.createDataFrame(rows, schemas.MARKET_RECORDS)).collect()
    assert [(r["norm_symbol"], r["n_coins"], r["coin_ids"]) for r in out] == [
        ("ABC", 3, ["a", "b", "c"])]


def test_dedupe_treats_nan_and_null_as_equal(spark):
    rows = GOLDEN_MARKETS + GOLDEN_MARKETS[-2:]
    df = spark.createDataFrame(rows, schemas.MARKET_RECORDS)
    assert clean.drop_exact_repeats(df).count() == len(GOLDEN_MARKETS)


def test_two_pairs_normalising_to_one_symbol_double_the_asset(spark):
    m = spark.createDataFrame([market("x", "xyz", 10.0, 5.0)], schemas.MARKET_RECORDS)
    t = spark.createDataFrame([ticker("XYZUSDT", "10", "11", "9", day=2),
                               ticker("xyzUSDT", "10.5", "11", "9", day=2)], schemas.TICKER_RECORDS)
    rows = reconcile.unify_sources(clean.clean_markets(m), clean.clean_tickers(t)).collect()
    assert sorted(r["binance_price_usd"] for r in rows) == [10.0, 10.5]


def test_global_documents_default_missing_figures_to_zero(spark):
    from ledgerlake.sources.global_feed import global_market_history, ingest_global
    # Made-up documents: a full one without eth, an empty object, an error
    # object, broken text and one with integer amounts.
    docs = [(dt.datetime(2024, 1, 1, 1), '{"data":{"active_cryptocurrencies":5,'
             '"total_market_cap":{"usd":100.5},"total_volume":{"usd":7},'
             '"market_cap_percentage":{"btc":50.0}}}'),
            (dt.datetime(2024, 1, 1, 2), "{}"),
            (dt.datetime(2024, 1, 1, 3), '{"status":{"error_code":429}}'),
            (dt.datetime(2024, 1, 2, 1), '{"data":{"total_market_cap":{"usd":'),
            (dt.datetime(2024, 1, 2, 2), '{"data":{"active_cryptocurrencies":null,'
             '"total_market_cap":{"usd":200},"market_cap_percentage":{"eth":10}}}')]
    df = spark.createDataFrame(docs, schemas.GLOBAL_PAYLOADS)
    rows = ingest_global(df).orderBy("ingestion_timestamp").collect()
    assert [(r["active_cryptocurrencies"], r["total_market_cap_usd"], r["total_volume_usd"],
             r["btc_dominance"], r["eth_dominance"]) for r in rows] == [
        (5, 100.5, 7.0, 50.0, 0.0), (0, 0.0, 0.0, 0.0, 0.0), (0, 0.0, 0.0, 0.0, 0.0),
        (0, 0.0, 0.0, 0.0, 0.0), (0, 200.0, 0.0, 0.0, 10.0)]
    assert all(r["source"] == "coingecko_global" for r in rows)
    assert rows[0]["ingestion_date"] == "2024-01-01" and rows[1]["raw_json"] == "{}"
    daily = {r["date"]: r["ingestion_timestamp"] for r in global_market_history(ingest_global(df)).collect()}
    assert daily == {dt.date(2024, 1, 1): dt.datetime(2024, 1, 1, 1),
                     dt.date(2024, 1, 2): dt.datetime(2024, 1, 2, 2)}
