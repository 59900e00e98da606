"""The distributed rank and previous-row operators against Spark's own
single-task window functions, on made-up rows with heavy ties, NULLs and one
dominant key."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.operators.ordering import bucketed_rank, previous_in_order


def _rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(600):
        key = "hot" if i % 3 else f"k{i % 17}"
        value = None if i % 41 == 0 else float(rnd.choice(
            [1, 2, 2, 3, 5, 5, 5, 8, 0, -3, -0.5, 1e9, rnd.random(), -rnd.random() * 1e4]))
        t = dt.datetime(2024, 1, 1) + dt.timedelta(hours=7 * i + rnd.randint(0, 5))
        rows.append((key, i, value, t))
    return rows


def test_bucketed_rank_equals_window_rank(spark):
    df = spark.createDataFrame(_rows(), "key string, id int, v double, t timestamp_ntz")
    for desc in (True, False):
        for keys in ([], ["key"]):
            order = F.col("v").desc() if desc else F.col("v").asc()
            w = Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)
            want = {r["id"]: r["r"] for r in df.where(F.col("v").isNotNull())
                    .select("id", F.rank().over(w).alias("r")).collect()}
            got = {r["id"]: r["rank"] for r in
                   bucketed_rank(df, "v", keys, descending=desc, per_decade=2).collect()}
            assert {k: v for k, v in got.items() if v is not None} == want
            assert all(got[r[1]] is None for r in _rows() if r[2] is None)


def test_previous_in_order_equals_lag(spark):
    df = spark.createDataFrame(_rows(), "key string, id int, v double, t timestamp_ntz")
    w = Window.partitionBy("key").orderBy("t")
    want = {r["id"]: (r["pt"], r["pv"]) for r in
            df.select("id", F.lag("t").over(w).alias("pt"), F.lag("v").over(w).alias("pv")).collect()}
    got = {r["id"]: (r["prev_t"], r["prev_v"]) for r in
           previous_in_order(df, ["key"], "t", ["v"], F.to_date("t")).collect()}
    assert got == want


def test_gap_alert_buckets_find_every_pair_once(spark):
    """Boundary offsets (exactly the window, one microsecond beyond) against a
    brute-force pairing, on made-up rows."""
    from ledgerlake import schemas
    from ledgerlake.streaming.jobs import price_gap_alerts
    from tests.fixtures import market, ticker

    base = dt.datetime(2024, 1, 2, 6, 0)
    offsets = [dt.timedelta(minutes=m) for m in (-10, -9, 0, 3, 10)] + [
        dt.timedelta(minutes=10, microseconds=1), dt.timedelta(minutes=-10, microseconds=-1)]
    markets = [market(f"c{i}", "hot", 100.0, 1.0, day=2, ingestion_timestamp=base + dt.timedelta(minutes=7 * i))
               for i in range(6)]
    tickers = [ticker("HOTUSDT", str(90.0 + j), "1", "1", ingestion_timestamp=base + off)
               for j, off in enumerate(offsets)]
    m = spark.createDataFrame(markets, schemas.MARKET_RECORDS)
    t = spark.createDataFrame(tickers, schemas.TICKER_RECORDS)
    got = sorted((r["coin_id"], r["ticker_ingestion_timestamp"])
                 for r in price_gap_alerts(m, t, 10, 5.0).collect())
    want = sorted((mk[0], tk[10]) for mk in markets for tk in tickers
                  if abs(mk[12] - tk[10]) <= dt.timedelta(minutes=10)
                  and abs((100.0 - float(tk[1])) / 100.0 * 100) > 5.0)
    assert got == want and len(want) > 5


def test_asof_backward_matches_brute_force(spark):
    """Made-up left and right rows: one dominant key, equal times on both
    sides, ties among right rows, gaps of several days and a NULL key."""
    from ledgerlake.operators.ordering import asof_backward

    rnd = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    left = [(rnd.choice(["hot", "hot", "hot", "a", "b", None]), i,
             start + dt.timedelta(hours=rnd.randint(0, 24 * 9))) for i in range(300)]
    right = [(rnd.choice(["hot", "hot", "a", "c"]),
              start + dt.timedelta(hours=rnd.randint(0, 24 * 9)), float(rnd.randint(1, 5)))
             for _ in range(200)]
    right += [(k, t, p + 10) for k, t, p in right[:20]]
    right += [(k, t, 0.5) for k, _, t in left[:10] if k is not None]
    ldf = spark.createDataFrame(left, "k string, id int, t timestamp_ntz")
    rdf = spark.createDataFrame(right, "k string, rt timestamp_ntz, p double")
    got = {r["id"]: (r["match"]["rt"], r["match"]["p"]) if r["match"] else None
           for r in asof_backward(ldf, rdf, ["k"], "t", "rt", ["p"]).collect()}
    want = {}
    for k, i, t in left:
        cands = [(rt, p) for rk, rt, p in right if rk == k and k is not None and rt <= t]
        want[i] = max(cands) if cands else None
    assert got == want


def test_nearest_day_earlier_reference_matches_brute_force(spark):
    """Made-up update times around the 24-hours-earlier target: exactly at
    the tolerance on either side, equidistant pairs and a long gap."""
    from ledgerlake import schemas
    from ledgerlake.operators import clean
    from ledgerlake.operators.history import price_change_consistency
    from tests.fixtures import market

    base = dt.datetime(2024, 1, 3, 12)
    offsets_h = [0, -24, -26, -22, -21.5, -47, -48, -49.999, -70, -73, 5, -19]
    rows = [market("hot", "h", 100.0 + i, 1.0, ch24=1.0, day=10,
                   ingestion_timestamp=dt.datetime(2024, 1, 10),
                   last_updated=base + dt.timedelta(hours=h)) for i, h in enumerate(offsets_h)]
    rows += [market("eq", "e", 10.0, 1.0, ch24=0.0, day=10, ingestion_timestamp=dt.datetime(2024, 1, 10),
                    last_updated=base + dt.timedelta(hours=h)) for h in (0, -23, -25)]
    df = clean.clean_markets(spark.createDataFrame(rows, schemas.MARKET_RECORDS), keep_last_updated=True)
    got = {(r["coin_id"], r["last_updated"]): r["reference_time"]
           for r in price_change_consistency(df).collect()}
    pts = {}
    for r in rows:
        pts.setdefault(r[0], []).append(r[11])
    want = {}
    for coin, times in pts.items():
        for t in times:
            target = t - dt.timedelta(hours=24)
            cands = [(abs(u - target), u) for u in times if abs(u - target) <= dt.timedelta(hours=2)]
            if cands:
                want[(coin, t)] = min(cands)[1]
    assert got == want and len(want) >= 5


def test_asof_around_finds_both_neighbours(spark):
    """Made-up rows: left times between, on and beyond right times, several
    days apart, for a dominant key and a key without right rows."""
    from ledgerlake.operators.ordering import asof_around

    rnd = random.Random(11)
    start = dt.datetime(2024, 1, 1)
    rights = sorted({(k, start + dt.timedelta(hours=rnd.randint(0, 24 * 12)))
                     for k in ["hot"] * 60 + ["a"] * 5})
    right = [(k, t, float(i)) for i, (k, t) in enumerate(rights)]
    left = [(rnd.choice(["hot", "hot", "a", "z"]), i,
             start + dt.timedelta(hours=rnd.randint(-30, 24 * 13))) for i in range(200)]
    left += [(k, 1000 + i, t) for i, (k, t, _) in enumerate(right[:10])]
    ldf = spark.createDataFrame(left, "k string, id int, t timestamp_ntz")
    rdf = spark.createDataFrame(right, "k string, rt timestamp_ntz, p double")
    got = {r["id"]: (r["before"]["rt"] if r["before"] else None,
                     r["after"]["rt"] if r["after"] else None)
           for r in asof_around(ldf, rdf, ["k"], "t", "rt", ["p"]).collect()}
    want = {}
    for k, i, t in left:
        times = [rt for rk, rt, _ in right if rk == k]
        before = [x for x in times if x <= t]
        after = [x for x in times if x >= t]
        want[i] = (max(before) if before else None, min(after) if after else None)
    assert got == want


def test_asof_around_never_looks_ahead_to_the_end_of_a_slice(spark):
    """Such a window frame is computed anew for every row, which takes hours for busy slices."""
    from ledgerlake.operators.ordering import asof_around
    rows = spark.sql("SELECT 'k' AS k, TIMESTAMP_NTZ'2026-01-01 00:00:00' AS t, 1 AS p")
    plan = asof_around(rows.drop("p"), rows.withColumnRenamed("t", "rt"), ["k"], "t", "rt", ["p"])
    text = plan._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "unboundedpreceding" in text and "unboundedfollowing" not in text
