"""Every job with an SQL specification gives the same rows as the SQL run by DuckDB,
on the regular test scale and on the table copy with nulls and repeats."""

from __future__ import annotations

import os

import pytest

from ledgerlake.plans import bronze, gold, history, lakehouse, parts, snapshot
from ledgerlake.plans.sql_specs import BY_QUERY
from ledgerlake.streaming import runs
from tests.compare import duckdb_rows, normalize, same_multiset
from tests.conftest import data_root

JOBS = {
    "load_audit": bronze.load_audit,
    "merge_current_prices": lakehouse.merge_current_prices,
    "daily_lakehouse_run": lakehouse.daily_lakehouse_run,
    "market_totals": parts.market_totals,
    "change_stats": parts.change_stats,
    "market_breadth": parts.market_breadth,
    "row_counts": parts.row_counts,
    "latest_snapshot": parts.latest_snapshot,
    "enrich_by_symbol": parts.enrich_by_symbol,
    "type_markets": parts.type_markets,
    "type_tickers": parts.type_tickers,
    "filter_valid_price": parts.filter_valid_price,
    "impute_changes": parts.impute_changes,
    "require_columns": parts.require_columns,
    "normalize_symbol": parts.normalize_symbol,
    "strip_quote_suffix": parts.strip_quote_suffix,
    "snapshot_date": parts.snapshot_date,
    "price_diff_pct": parts.price_diff_pct,
    "volatility_pct": parts.volatility_pct,
    "change_direction": parts.change_direction,
    "check_non_empty": lakehouse.quality_gate,
    "top_n_with_ties": snapshot.top_coins,
    "cap_weighted_change_per_landing": history.cap_weighted_change_per_landing,
    "top_pairs_by_quote_volume": history.top_pairs_by_quote_volume,
    "clean_markets": bronze.clean_markets,
    "clean_tickers": bronze.clean_tickers,
    "incremental_silver_load": lakehouse.incremental_silver_load,
    "unify_sources": gold.unify_sources,
    "top_coins": gold.top_coins,
    "rank_by_market_cap": snapshot.rank_by_market_cap,
    "market_sentiment": gold.market_sentiment,
    "volatility_ranking": gold.volatility_ranking,
    "quality_gate": lakehouse.quality_gate,
    "price_discrepancies": snapshot.price_discrepancies,
    "best_worst_performers": snapshot.best_worst_performers,
    "unmatched_markets": snapshot.unmatched_markets,
    "unmatched_tickers": snapshot.unmatched_tickers,
    "source_freshness": snapshot.source_freshness,
    "market_kpis": snapshot.market_kpis,
    "leaderboard": snapshot.leaderboard,
    "market_cap_share": snapshot.market_cap_share,
    "top_volatility": snapshot.top_volatility,
    "most_volatile_coin": snapshot.most_volatile_coin,
    "volume_vs_change": snapshot.volume_vs_change,
    "sentiment_history": lakehouse.sentiment_history,
    "latest_sentiment": lakehouse.latest_sentiment,
    "sentiment_per_landing": history.sentiment_per_landing,
    "top_coins_per_landing": history.top_coins_per_landing,
    "rank_moves": history.rank_moves,
    "coin_lifecycle": history.coin_lifecycle,
    "landing_returns": history.landing_returns,
    "price_change_consistency": history.price_change_consistency,
    "price_gap_asof": history.price_gap_asof,
    "late_landings": history.late_landings,
    "tracked_vs_global_cap": history.tracked_vs_global_cap,
    "cap_supply_consistency": history.cap_supply_consistency,
    "dedupe_market_records": history.dedupe_market_records,
    "dedupe_ticker_records": history.dedupe_ticker_records,
    "filter_quote_pairs": history.filter_quote_pairs,
    "quarantine_markets": gold.quarantine_markets,
    "quarantine_tickers": gold.quarantine_tickers,
    "symbol_collisions": history.symbol_collisions,
    "select_universe": history.select_universe,
    "exchange_quote_summary": history.exchange_quote_summary,
    "pair_hourly_bars": history.pair_hourly_bars,
    "daily_volatility_by_symbol": history.daily_volatility_by_symbol,
    "ticker_sanity_violations": history.ticker_sanity_violations,
    "frequent_pairs": history.frequent_pairs,
    "ingest_global": bronze.ingest_global_job,
    "stream_ingest_global": runs.stream_ingest_global,
    "global_market_history": bronze.global_market_history,
    "bad_pages_report": bronze.bad_pages_report,
    "dedupe_pages": bronze.dedupe_pages,
    "schema_drift_fields": bronze.schema_drift_fields,
    "stream_ingest_pages": runs.stream_ingest_pages,
    "stream_market_dedupe": runs.stream_market_dedupe,
    "stream_clean_tickers": runs.stream_clean_tickers,
    "stream_latest_quote_upsert": runs.stream_latest_quote_upsert,
    "stream_pair_minute_bars": runs.stream_pair_minute_bars,
    "stream_sentiment_windows": runs.stream_sentiment_windows,
    "stream_price_gap_alerts": runs.stream_price_gap_alerts,
}

# Results whose row order is part of the result: the leading sort columns.
ORDERED = {"leaderboard": ["rank", "coin_id"],
           "volatility_ranking": ["volatility_pct", "symbol", "name"],
           "top_volatility": ["volatility_pct", "symbol", "name"]}

SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_root(), s))]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql_specs(spark, name, scale):
    data_dir = os.path.join(data_root(), scale)
    df = JOBS[name](spark, data_dir)
    spark_rows = df.collect()
    cols, sql_rows = duckdb_rows(data_dir, BY_QUERY[name])
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns]
    ok, why = same_multiset(spark_rows, sql_rows)
    assert ok, why
    if name in ORDERED:
        idx = [df.columns.index(c) for c in ORDERED[name]]
        left = [tuple(r[i] for i in idx) for r in normalize(spark_rows)]
        right = [tuple(r[i] for i in idx) for r in normalize(sql_rows)]
        assert left == right


@pytest.mark.parametrize("name", ["pair_hourly_bars", "stream_pair_minute_bars", "late_landings",
                                  "price_change_consistency", "market_sentiment",
                                  "global_market_history", "snapshot_date"])
def test_results_do_not_depend_on_session_time_zone(spark, name):
    data_dir = os.path.join(data_root(), "sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = JOBS[name](spark, data_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    _, want = duckdb_rows(data_dir, BY_QUERY[name])
    ok, why = same_multiset(rows, want)
    assert ok, why
