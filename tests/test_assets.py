"""Daily closes, risk, the market index, listings and rebuilt gold tables: against SQL on the
test tables, and against plain Python on made-up histories."""

from __future__ import annotations

import datetime as dt
import os
import random
import statistics

import pytest

from ledgerlake.operators import assets, clean, listings
from ledgerlake.plans import asset_sql, assets as jobs
from ledgerlake.sources import tables
from tests.compare import duckdb_rows, same_multiset
from tests.conftest import data_root
from tests.test_sql_specs import SCALES

JOBS = {
    jobs.daily_close_series: asset_sql.DAILY_CLOSE_SERIES,
    jobs.asset_risk_profile: asset_sql.ASSET_RISK_PROFILE,
    jobs.leading_assets_index: asset_sql.LEADING_ASSETS_INDEX,
    jobs.coin_category_rollup: asset_sql.COIN_CATEGORY_ROLLUP,
    jobs.match_listings_by_price: asset_sql.MATCH_LISTINGS_BY_PRICE,
    jobs.triangular_arbitrage: asset_sql.TRIANGULAR_ARBITRAGE,
    jobs.stable_pair_depeg: asset_sql.STABLE_PAIR_DEPEG,
    jobs.backfill_gold_history: asset_sql.BACKFILL_GOLD_HISTORY,
}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, job, scale):
    data_dir = os.path.join(data_root(), scale)
    found = job(spark, data_dir)
    columns, wanted = duckdb_rows(data_dir, JOBS[job])
    assert found.columns == columns
    ok, why = same_multiset(found.collect(), wanted)
    assert ok, why


START = dt.date(2015, 12, 20)


@pytest.fixture(scope="module")
def closes(spark):
    """Five years of one busy asset, its benchmark, and assets that come late or never move."""
    draw = random.Random(5)
    rows, price = [], {"bitcoin": 100.0, "busy": 10.0, "late": 5.0, "still": 1.0}
    for day in range(1900):
        for coin in price:
            if coin == "late" and day < 1899:
                continue
            if coin != "still":
                price[coin] *= 1 + draw.uniform(-0.05, 0.05)
            rows.append((coin, START + dt.timedelta(day), price[coin], 10))
    return rows, spark.createDataFrame(rows, "coin_id string, date date, close_usd double, market_cap_usd long")


def test_risk_over_many_years_equals_a_plain_version(closes):
    rows, frame = closes
    series = {}
    for coin, day, price, _ in rows:
        series.setdefault(coin, {})[day] = price
    moves = {coin: {d: p / days[d - dt.timedelta(1)] - 1 for d, p in days.items() if d - dt.timedelta(1) in days}
             for coin, days in series.items()}
    for found in assets.asset_risk_profile(frame).collect():
        days, own = series[found.coin_id], moves[found.coin_id]
        peak, fall = 0.0, 0.0
        for day in sorted(days):
            peak = max(peak, days[day])
            fall = max(fall, 100 * (1 - days[day] / peak))
        assert found.returns == len(own)
        assert found.max_drawdown_pct == pytest.approx(fall)
        if len(own) < 2:
            assert found.volatility_pct is None and found.beta is None
            continue
        other = [moves["bitcoin"][d] for d in own]
        assert found.volatility_pct == pytest.approx(100 * statistics.stdev(own.values()))
        assert found.beta == pytest.approx(statistics.covariance(own.values(), other) / statistics.variance(other))


def test_index_follows_assets_that_leave_and_tie(spark):
    day = [START + dt.timedelta(n) for n in (0, 1, 2, 4)]
    rows = [("a", day[0], 10.0, 100), ("b", day[0], 10.0, 50), ("c", day[0], 10.0, 50), ("d", day[0], 1.0, None),
            ("a", day[1], 20.0, 0), ("b", day[1], 5.0, -3), ("c", day[1], 99.0, None),  # a doubles, b halves, c is no member
            ("a", day[2], 40.0, 7), ("c", day[3], 1.0, 7)]  # nobody led the day before; then the only member has left
    frame = spark.createDataFrame(rows, "coin_id string, date date, close_usd double, market_cap_usd long")
    found = assets.leading_assets_index(frame, members=2).orderBy("date").collect()
    assert [tuple(r) for r in found] == [
        (day[0], 0, None, 100.0), (day[1], 2, 1.5, 150.0), (day[2], 0, 1.0, 150.0), (day[3], 0, 1.0, 150.0)]


def test_closes_do_not_depend_on_the_order_of_landings(spark):
    """Updates a year apart, two at the same time, one without time; no day is missing."""
    at = dt.datetime(2023, 6, 1, 12)
    rows = [("x", at, at, 1.0, 5), ("x", at, at + dt.timedelta(1), 2.0, None), ("x", None, at, 9.0, 1),
            ("x", at + dt.timedelta(400), at, 3.0, 6), ("x", at + dt.timedelta(hours=2), at, 4.0, 7)]
    kind = "coin_id string, last_updated timestamp_ntz, ingestion_timestamp timestamp_ntz, price_usd double, market_cap_usd long"
    one, other = (assets.daily_close_series(spark.createDataFrame(r, kind)).orderBy("date").collect()
                  for r in (rows, rows[::-1]))
    assert one == other and len(one) == 401
    assert [(r.close_usd, r.days_stale) for r in one] == [(4.0, n) for n in range(400)] + [(3.0, 0)]


def test_exact_median_of_large_tied_and_small_groups(spark):
    draw = random.Random(9)
    groups = {"large": [draw.gauss(0, 1) for _ in range(20_001)], "even": [draw.random() for _ in range(5_000)],
              "tied": [3.0] * 3000 + [1.0] * 2000 + [7.0] * 900, "two": [1.0, 4.0], "one": [2.0], "three": [5.0, 1.0, 1.0]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("two", None), ("none", None)]
    found = listings.exact_median(spark.createDataFrame(rows, "g string, v double"), ["g"], "v").collect()
    assert {r.g: (r.n, r.median) for r in found} == {g: (len(v), statistics.median(v)) for g, v in groups.items()}


def test_rebuilding_one_date_leaves_the_others(spark, scratch_dir):
    data_dir = os.path.join(data_root(), "sf0.001")
    markets = clean.clean_markets(tables.market_records(spark, data_dir)).cache()
    tickers = clean.clean_tickers(tables.ticker_records(spark, data_dir)).cache()
    jobs.backfill_gold(spark, markets, tickers, scratch_dir)

    def stored():
        return {name: sorted(map(str, tables.read_table(spark, f"{scratch_dir}/{folder}").collect()))
                for name, folder in jobs.DATED_TABLES.items()}

    before, day = stored(), markets.selectExpr("min(date) + 3").first()[0]
    jobs.backfill_gold(spark, markets.where("coin_id <> 'bitcoin'"), tickers, scratch_dir, [day])
    after = stored()
    marked = f"datetime.date({day.year}, {day.month}, {day.day})"
    for name in jobs.DATED_TABLES:
        kept = [r for r in before[name] if f" date={marked}" not in r and f"(date={marked}" not in r]
        assert before[name] != after[name] and set(kept) <= set(after[name])


def test_nearest_in_time_equals_comparing_all_rows(spark):
    draw, start = random.Random(4), dt.datetime(2026, 1, 1)
    # quarter hours make equal times, ties and rows exactly an hour apart; some hours stay empty
    quarters = {key: sorted(draw.sample([q for q in range(96) if q // 12 % 2 or q % 7 == 0], 20)) for key in "ab"}
    right = [(key, start + dt.timedelta(minutes=15 * q), q) for key in "ab" for q in quarters[key]]
    left = [(draw.choice("abc"), start + dt.timedelta(minutes=7.5 * draw.randrange(-10, 200)), i) for i in range(400)]
    found = listings.nearest_in_time(
        spark.createDataFrame(left, "k string, t timestamp_ntz, i int"),
        spark.createDataFrame(right, "k string, at timestamp_ntz, q int"), ["k"], "t", "at", ["q"])
    expected = {}
    for key, t, i in left:
        near = [(abs(at - t), at, q) for k, at, q in right if k == key and abs(at - t) <= dt.timedelta(hours=1)]
        expected[i] = min(near)[2] if near else None
    assert {r.i: r.match and r.match.q for r in found.collect()} == expected
    assert None in expected.values()
    # a frame that reaches to the end is computed anew for every row of a busy hour
    assert "unboundedfollowing" not in found._jdf.queryExecution().optimizedPlan().toString().lower()
