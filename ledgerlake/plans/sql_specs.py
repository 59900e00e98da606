"""SQL specifications (DuckDB dialect) stating what the jobs compute.

Each constant is one self-contained query over the landed tables registered as
views under their names (``market_records``, ``ticker_records``,
``global_payloads``, ``feed_pages``).  The test suite runs them with DuckDB and
compares the results with the Spark jobs; they are specifications, not an
execution path.  Parameters match the jobs' defaults.

Spark rounds half away from zero on the shortest decimal text of a double, so
the SQL rounds through VARCHAR and DECIMAL the same way.
"""

CLEANED_MARKETS = """
SELECT coin_id, upper(symbol) AS symbol, name, current_price AS price_usd,
       CAST(trunc(CASE WHEN NOT isnan(market_cap) THEN market_cap END) AS BIGINT) AS market_cap_usd,
       CAST(trunc(CASE WHEN NOT isnan(total_volume) THEN total_volume END) AS BIGINT)
         AS volume_24h_usd,
       CASE WHEN isnan(price_change_percentage_24h) IS NOT FALSE THEN 0.0
            ELSE price_change_percentage_24h END AS price_change_24h_pct,
       CASE WHEN isnan(price_change_percentage_1h_in_currency) IS NOT FALSE THEN 0.0
            ELSE price_change_percentage_1h_in_currency END AS price_change_1h_pct,
       CASE WHEN isnan(price_change_percentage_7d_in_currency) IS NOT FALSE THEN 0.0
            ELSE price_change_percentage_7d_in_currency END AS price_change_7d_pct,
       CASE WHEN NOT isnan(circulating_supply) THEN circulating_supply END AS circulating_supply,
       CASE WHEN NOT isnan(ath) THEN ath END AS all_time_high_usd,
       last_updated, ingestion_timestamp, CAST(ingestion_timestamp AS DATE) AS date
FROM market_records
WHERE current_price > 0 AND NOT isnan(current_price)
"""

CLEANED_TICKERS = """
SELECT upper(left(symbol, length(symbol) - 4)) AS symbol,
       TRY_CAST(lastPrice AS DOUBLE) AS binance_price_usd,
       TRY_CAST(volume AS DOUBLE) AS binance_volume_24h,
       TRY_CAST(priceChangePercent AS DOUBLE) AS binance_change_24h_pct,
       TRY_CAST(highPrice AS DOUBLE) AS high_24h,
       TRY_CAST(lowPrice AS DOUBLE) AS low_24h,
       count AS num_trades_24h, ingestion_timestamp, CAST(ingestion_timestamp AS DATE) AS date
FROM ticker_records
WHERE ends_with(symbol, 'USDT') AND TRY_CAST(lastPrice AS DOUBLE) > 0
"""

MARKET_COLUMNS = ("coin_id, symbol, name, price_usd, market_cap_usd, volume_24h_usd, "
                  "price_change_24h_pct, price_change_1h_pct, price_change_7d_pct, "
                  "circulating_supply, all_time_high_usd, ingestion_timestamp, date")

UNIFIED_CTE = f"""
cm AS ({CLEANED_MARKETS}),
ct AS ({CLEANED_TICKERS}),
m AS (SELECT * FROM cm WHERE date = (SELECT max(date) FROM cm)),
t AS (SELECT * FROM ct WHERE date = (SELECT max(date) FROM ct)),
unified AS (
  SELECT m.symbol, m.coin_id, m.name, m.price_usd, m.market_cap_usd, m.volume_24h_usd,
         m.price_change_24h_pct, m.price_change_1h_pct, m.price_change_7d_pct,
         m.circulating_supply, m.all_time_high_usd, m.ingestion_timestamp, m.date,
         t.binance_price_usd, t.binance_volume_24h, t.binance_change_24h_pct, t.high_24h,
         t.low_24h, t.num_trades_24h,
         round(CAST(CAST((m.price_usd - t.binance_price_usd) / m.price_usd * 100 AS VARCHAR)
                    AS DECIMAL(38, 18)), 4)::DOUBLE AS price_diff_pct
  FROM m LEFT JOIN t ON m.symbol = t.symbol)
"""

CLEAN_MARKETS = f"SELECT {MARKET_COLUMNS} FROM ({CLEANED_MARKETS})"

CLEAN_TICKERS = CLEANED_TICKERS

UNIFY_SOURCES = f"WITH {UNIFIED_CTE} SELECT * FROM unified"

TOP_COINS_CTE = UNIFIED_CTE + """,
top AS (
  SELECT * FROM (
    SELECT CAST(rank() OVER (ORDER BY market_cap_usd DESC) AS INTEGER) AS rank, *
    FROM unified WHERE market_cap_usd IS NOT NULL)
  WHERE rank <= 20)
"""

TOP_COINS = f"""WITH {TOP_COINS_CTE}
SELECT rank, coin_id, symbol, name, price_usd, market_cap_usd, volume_24h_usd,
       price_change_1h_pct, price_change_24h_pct, price_change_7d_pct, binance_volume_24h,
       num_trades_24h, all_time_high_usd
FROM top"""

RANK_BY_MARKET_CAP = f"""WITH {UNIFIED_CTE}
SELECT CAST(rank() OVER (ORDER BY market_cap_usd DESC) AS INTEGER) AS rank,
       coin_id, symbol, name, price_usd, market_cap_usd
FROM unified WHERE market_cap_usd IS NOT NULL"""

SENTIMENT_OVER = """
  count(coin_id) AS total_coins_tracked,
  CAST(sum(market_cap_usd) AS BIGINT) AS total_market_cap_usd,
  CAST(sum(volume_24h_usd) AS BIGINT) AS total_volume_24h_usd,
  avg(price_change_24h_pct) AS avg_change_24h_pct,
  count_if(price_change_24h_pct > 0) / NULLIF(count(coin_id), 0) * 100 AS pct_coins_up_24h,
  max(price_change_24h_pct) AS best_performer_24h_pct,
  min(price_change_24h_pct) AS worst_performer_24h_pct"""

MARKET_SENTIMENT_CTE = UNIFIED_CTE + f""",
sentiment AS (
  SELECT {SENTIMENT_OVER},
         max(ingestion_timestamp) AS snapshot_timestamp
  FROM unified)
"""

MARKET_SENTIMENT = f"WITH {MARKET_SENTIMENT_CTE} SELECT * FROM sentiment"

VOLATILITY_CTE = UNIFIED_CTE + """,
vol AS (
  SELECT symbol, name, price_usd,
         round(CAST(CAST((high_24h - low_24h) / NULLIF(low_24h, 0) * 100 AS VARCHAR)
                    AS DECIMAL(38, 18)), 2)::DOUBLE AS volatility_pct,
         high_24h, low_24h, num_trades_24h
  FROM unified WHERE high_24h IS NOT NULL AND low_24h IS NOT NULL)
"""

VOLATILITY_RANKING = f"""WITH {VOLATILITY_CTE}
SELECT * FROM vol ORDER BY volatility_pct DESC NULLS LAST, symbol, name"""

PRICE_DISCREPANCIES = f"""WITH {UNIFIED_CTE}
SELECT coin_id, symbol, name, price_usd, binance_price_usd, price_diff_pct
FROM unified WHERE abs(price_diff_pct) > 5.0"""

BEST_WORST_PERFORMERS = f"""WITH {UNIFIED_CTE},
combos AS (SELECT DISTINCT coin_id, symbol, name, price_change_24h_pct FROM unified)
SELECT * FROM (
  SELECT 'best' AS side,
         CAST(rank() OVER (ORDER BY price_change_24h_pct DESC) AS INTEGER) AS rank, *
  FROM combos) WHERE rank <= 5
UNION ALL
SELECT * FROM (
  SELECT 'worst' AS side,
         CAST(rank() OVER (ORDER BY price_change_24h_pct ASC) AS INTEGER) AS rank, *
  FROM combos) WHERE rank <= 5"""

UNMATCHED_MARKETS = f"""WITH {UNIFIED_CTE}
SELECT coin_id, symbol, count(*) AS market_rows FROM m
WHERE symbol IS NULL OR symbol NOT IN (SELECT symbol FROM t) GROUP BY coin_id, symbol"""

UNMATCHED_TICKERS = f"""WITH {UNIFIED_CTE}
SELECT symbol, count(*) AS ticker_rows FROM t
WHERE symbol NOT IN (SELECT symbol FROM m WHERE symbol IS NOT NULL) GROUP BY symbol"""

SOURCE_FRESHNESS = f"""WITH {UNIFIED_CTE},
s AS (
  SELECT 'markets' AS feed, max(date) AS latest_date,
         max(ingestion_timestamp) AS latest_ingestion_timestamp,
         count_if(date = (SELECT max(date) FROM cm)) AS latest_date_rows FROM cm
  UNION ALL
  SELECT 'tickers', max(date), max(ingestion_timestamp),
         count_if(date = (SELECT max(date) FROM ct)) FROM ct)
SELECT feed, latest_date, latest_ingestion_timestamp,
       CASE WHEN latest_date IS NOT NULL THEN latest_date_rows END AS latest_date_rows,
       CAST(date_diff('day', latest_date, max(latest_date) OVER ()) AS INTEGER) AS days_behind
FROM s"""

MARKET_KPIS = f"""WITH {MARKET_SENTIMENT_CTE}
SELECT '$' || printf('%.2f', total_market_cap_usd / 1e12) || 'T' AS market_cap_text,
       '$' || printf('%.1f', total_volume_24h_usd / 1e9) || 'B' AS volume_text,
       printf('%.1f', pct_coins_up_24h) || '%' AS pct_up_text,
       printf('%.2f', avg_change_24h_pct) || '%' AS avg_change_text
FROM sentiment"""

LEADERBOARD = f"""WITH {TOP_COINS_CTE}
SELECT rank, coin_id, name, symbol,
       '$' || format('{{:,.4f}}', price_usd) AS price_text,
       '$' || format('{{:,}}', market_cap_usd) AS market_cap_text,
       price_change_24h_pct,
       CASE WHEN price_change_24h_pct > 0 THEN 'up' WHEN price_change_24h_pct < 0 THEN 'down'
            ELSE 'flat' END AS direction_24h,
       price_change_7d_pct,
       CASE WHEN price_change_7d_pct > 0 THEN 'up' WHEN price_change_7d_pct < 0 THEN 'down'
            ELSE 'flat' END AS direction_7d
FROM top ORDER BY rank, coin_id"""

MARKET_CAP_SHARE = f"""WITH {TOP_COINS_CTE},
lead AS (SELECT * FROM top ORDER BY rank, coin_id LIMIT 10),
g AS (SELECT name, CAST(sum(market_cap_usd) AS BIGINT) AS market_cap_usd FROM lead GROUP BY name)
SELECT name, market_cap_usd, 100.0 * market_cap_usd / sum(market_cap_usd) OVER () AS share_pct
FROM g"""

TOP_VOLATILITY = f"""WITH {VOLATILITY_CTE}
SELECT symbol, name, volatility_pct FROM vol
ORDER BY volatility_pct DESC NULLS LAST, symbol, name LIMIT 15"""

MOST_VOLATILE_COIN = f"""WITH {VOLATILITY_CTE}
SELECT symbol, name, price_usd, volatility_pct FROM vol
ORDER BY volatility_pct DESC NULLS LAST, symbol, name LIMIT 1"""

VOLUME_VS_CHANGE = f"""WITH {TOP_COINS_CTE}
SELECT name, symbol, volume_24h_usd, price_change_24h_pct, market_cap_usd FROM top"""

QUALITY_GATE = f"""WITH {TOP_COINS_CTE}
SELECT 'top_coins' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM top"""

SENTIMENT_HISTORY = f"""WITH cm AS ({CLEANED_MARKETS})
SELECT date, {SENTIMENT_OVER} FROM cm GROUP BY date"""

LATEST_SENTIMENT = f"""{SENTIMENT_HISTORY} ORDER BY date DESC LIMIT 1"""

DISTINCT_CLEANED_MARKETS = f"SELECT DISTINCT {MARKET_COLUMNS} FROM ({CLEANED_MARKETS})"

SENTIMENT_PER_LANDING = f"""WITH d AS ({DISTINCT_CLEANED_MARKETS})
SELECT ingestion_timestamp, {SENTIMENT_OVER.replace('count(coin_id)', 'count(*)')}
FROM d GROUP BY ingestion_timestamp"""

TOP_COINS_PER_LANDING = f"""WITH d AS ({DISTINCT_CLEANED_MARKETS})
SELECT * FROM (
  SELECT ingestion_timestamp,
         CAST(rank() OVER (PARTITION BY ingestion_timestamp ORDER BY market_cap_usd DESC)
              AS INTEGER) AS rank,
         coin_id, symbol, name, price_usd, market_cap_usd
  FROM d WHERE market_cap_usd IS NOT NULL) WHERE rank <= 20"""

RANK_MOVES = f"""WITH d AS ({DISTINCT_CLEANED_MARKETS}),
r AS (SELECT coin_id, ingestion_timestamp,
             CAST(rank() OVER (PARTITION BY ingestion_timestamp ORDER BY market_cap_usd DESC)
                  AS INTEGER) AS rank
      FROM d WHERE market_cap_usd IS NOT NULL)
SELECT coin_id, ingestion_timestamp, rank,
       lag(rank) OVER (PARTITION BY coin_id ORDER BY ingestion_timestamp) AS previous_rank,
       lag(rank) OVER (PARTITION BY coin_id ORDER BY ingestion_timestamp) - rank AS rank_change
FROM r"""

COIN_LIFECYCLE = """
WITH l AS (SELECT DISTINCT ingestion_timestamp FROM market_records),
p AS (SELECT DISTINCT coin_id, ingestion_timestamp FROM market_records),
c AS (SELECT coin_id, min(ingestion_timestamp) AS first_seen, max(ingestion_timestamp) AS last_seen,
             count(*) AS landings FROM p GROUP BY coin_id)
SELECT coin_id, first_seen, last_seen, landings,
       (SELECT count(*) FROM l WHERE l.ingestion_timestamp BETWEEN c.first_seen AND c.last_seen)
         - landings AS missed_landings
FROM c"""

FRESHEST_PER_UPDATE = f"""
SELECT coin_id, last_updated, arg_max(price_usd, ingestion_timestamp) AS price_usd,
       arg_max(price_change_24h_pct, ingestion_timestamp) AS price_change_24h_pct
FROM ({CLEANED_MARKETS}) WHERE last_updated IS NOT NULL GROUP BY coin_id, last_updated"""

LANDING_RETURNS = f"""WITH f AS ({FRESHEST_PER_UPDATE})
SELECT coin_id, last_updated, price_usd,
       lag(last_updated) OVER w AS prev_last_updated, lag(price_usd) OVER w AS prev_price_usd,
       (price_usd / lag(price_usd) OVER w - 1) * 100 AS return_pct
FROM f WINDOW w AS (PARTITION BY coin_id ORDER BY last_updated)"""

PRICE_CHANGE_CONSISTENCY = f"""WITH f AS ({FRESHEST_PER_UPDATE}),
c AS (
  SELECT a.coin_id, a.last_updated, a.price_usd, a.price_change_24h_pct,
         arg_min(b.last_updated, (abs(epoch_us(b.last_updated)
                  - epoch_us(a.last_updated - INTERVAL 24 HOUR)), epoch_us(b.last_updated)))
           AS reference_time,
         arg_min(b.price_usd, (abs(epoch_us(b.last_updated)
                  - epoch_us(a.last_updated - INTERVAL 24 HOUR)), epoch_us(b.last_updated)))
           AS reference_price
  FROM f a JOIN f b ON a.coin_id = b.coin_id
   AND b.last_updated BETWEEN a.last_updated - INTERVAL 26 HOUR AND a.last_updated - INTERVAL 22 HOUR
  GROUP BY ALL)
SELECT coin_id, last_updated, price_usd, reference_time, reference_price,
       (price_usd / reference_price - 1) * 100 AS computed_change_pct,
       price_change_24h_pct AS reported_change_pct,
       price_change_24h_pct - (price_usd / reference_price - 1) * 100 AS gap_pct
FROM c"""

DISTINCT_CLEANED_TICKERS = f"SELECT DISTINCT * FROM ({CLEANED_TICKERS})"

PRICE_GAP_ASOF = f"""WITH m AS ({DISTINCT_CLEANED_MARKETS}), t AS ({DISTINCT_CLEANED_TICKERS}),
j AS (
  SELECT m.coin_id, m.symbol, m.ingestion_timestamp, m.price_usd,
         max((t.ingestion_timestamp, t.binance_price_usd)) AS best
  FROM m LEFT JOIN t ON m.symbol = t.symbol
   AND t.ingestion_timestamp <= m.ingestion_timestamp
   AND t.ingestion_timestamp >= m.ingestion_timestamp - INTERVAL 60 MINUTE
  GROUP BY ALL)
SELECT coin_id, symbol, ingestion_timestamp, price_usd,
       best[1] AS ticker_ingestion_timestamp, best[2] AS binance_price_usd,
       (price_usd - best[2]) / price_usd * 100 AS gap_pct
FROM j"""

LATE_LANDINGS = """
WITH l AS (
  SELECT 'markets' AS feed, ingestion_timestamp, count(*) AS row_count,
         max(last_updated) AS snapshot_time FROM market_records GROUP BY ingestion_timestamp
  UNION ALL
  SELECT 'tickers', ingestion_timestamp, count(*), max(closeTime)
  FROM ticker_records GROUP BY ingestion_timestamp)
SELECT feed, ingestion_timestamp, row_count, snapshot_time,
       CAST(floor((epoch_us(ingestion_timestamp) - epoch_us(snapshot_time)) / 1000000) AS BIGINT)
         AS delay_seconds
FROM l WHERE snapshot_time IS NOT NULL
  AND floor((epoch_us(ingestion_timestamp) - epoch_us(snapshot_time)) / 1000000) > 21600"""

TRACKED_VS_GLOBAL_CAP = f"""WITH d AS ({DISTINCT_CLEANED_MARKETS}),
l AS (SELECT ingestion_timestamp, CAST(sum(market_cap_usd) AS BIGINT) AS tracked_cap_usd
      FROM d GROUP BY ingestion_timestamp),
g AS (SELECT ingestion_timestamp,
             TRY_CAST(json_extract(payload, '$.data.total_market_cap.usd') AS DOUBLE) AS cap
      FROM global_payloads
      WHERE json_valid(payload)
        AND json_type(json_extract(payload, '$.data.total_market_cap.usd')) IN ('DOUBLE', 'UBIGINT', 'BIGINT')),
gp AS (SELECT * FROM g WHERE cap > 0),
j AS (SELECT l.*, max((gp.ingestion_timestamp, gp.cap)) AS best
      FROM l LEFT JOIN gp ON gp.ingestion_timestamp <= l.ingestion_timestamp GROUP BY ALL)
SELECT ingestion_timestamp, tracked_cap_usd, best[1] AS global_ingestion_timestamp,
       best[2] AS global_cap_usd, 100 * tracked_cap_usd / best[2] AS coverage_pct
FROM j"""

CAP_SUPPLY_CONSISTENCY = """
WITH d AS (SELECT DISTINCT * FROM market_records
           WHERE current_price > 0 AND NOT isnan(current_price) AND market_cap > 0
             AND NOT isnan(market_cap) AND circulating_supply > 0 AND NOT isnan(circulating_supply))
SELECT coin_id, ingestion_timestamp, market_cap, current_price * circulating_supply AS implied_cap,
       (market_cap - current_price * circulating_supply) / (current_price * circulating_supply) * 100
         AS deviation_pct
FROM d
WHERE abs((market_cap - current_price * circulating_supply)
          / (current_price * circulating_supply) * 100) > 5.0"""

DEDUPE_MARKET_RECORDS = "SELECT DISTINCT * FROM market_records"

DEDUPE_TICKER_RECORDS = "SELECT DISTINCT * FROM ticker_records"

FILTER_QUOTE_PAIRS = "SELECT * FROM ticker_records WHERE ends_with(symbol, 'USDT')"

QUARANTINE_MARKETS = """
SELECT CASE WHEN current_price IS NULL THEN 'null_price' WHEN isnan(current_price) THEN 'nan_price'
            ELSE 'non_positive_price' END AS reason, *
FROM market_records
WHERE current_price IS NULL OR isnan(current_price) OR current_price <= 0"""

QUARANTINE_TICKERS = """
SELECT * FROM (
  SELECT CASE WHEN NOT coalesce(ends_with(symbol, 'USDT'), false) THEN 'other_quote'
              WHEN TRY_CAST(lastPrice AS DOUBLE) IS NULL THEN 'unreadable_price'
              WHEN TRY_CAST(lastPrice AS DOUBLE) <= 0 THEN 'non_positive_price' END AS reason, *
  FROM ticker_records) WHERE reason IS NOT NULL"""

SYMBOL_COLLISIONS = """
SELECT upper(regexp_replace(symbol, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'))
         AS norm_symbol, count(DISTINCT coin_id) AS n_coins,
       list_sort(list(DISTINCT coin_id)) AS coin_ids
FROM market_records WHERE symbol IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT coin_id) >= 2"""

SELECT_UNIVERSE = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (PARTITION BY ingestion_timestamp
              ORDER BY CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END DESC NULLS LAST,
                       coin_id) AS INTEGER) AS universe_rank, *
  FROM (SELECT DISTINCT * FROM market_records)) WHERE universe_rank <= 100"""

EXCHANGE_QUOTE_SUMMARY = """
WITH d AS (SELECT DISTINCT * FROM ticker_records),
q AS (SELECT *, CAST(ingestion_timestamp AS DATE) AS date,
        CASE WHEN ends_with(symbol, 'FDUSD') AND length(symbol) > 5 THEN 'FDUSD'
             WHEN ends_with(symbol, 'USDT') AND length(symbol) > 4 THEN 'USDT'
             WHEN ends_with(symbol, 'BTC') AND length(symbol) > 3 THEN 'BTC'
             WHEN ends_with(symbol, 'ETH') AND length(symbol) > 3 THEN 'ETH'
             WHEN ends_with(symbol, 'TRY') AND length(symbol) > 3 THEN 'TRY'
             WHEN ends_with(symbol, 'EUR') AND length(symbol) > 3 THEN 'EUR'
             ELSE 'other' END AS quote
      FROM d)
SELECT date, quote, count(DISTINCT symbol) AS pairs, count(*) AS rows,
       CAST(sum(count) AS BIGINT) AS total_trades, sum(TRY_CAST(quoteVolume AS DOUBLE)) AS quote_volume
FROM q GROUP BY date, quote"""

PAIR_HOURLY_BARS = f"""WITH d AS ({DISTINCT_CLEANED_TICKERS})
SELECT symbol, date_trunc('hour', ingestion_timestamp) AS hour_start,
       min((ingestion_timestamp, binance_price_usd))[2] AS open,
       max(binance_price_usd) AS high, min(binance_price_usd) AS low,
       max((ingestion_timestamp, binance_price_usd))[2] AS close, count(*) AS rows
FROM d GROUP BY ALL"""

DAILY_VOLATILITY_BY_SYMBOL = f"""WITH d AS ({DISTINCT_CLEANED_TICKERS})
SELECT symbol, date, count(*) AS rows, max((high_24h - low_24h) / low_24h * 100) AS max_range_pct,
       avg((high_24h - low_24h) / low_24h * 100) AS avg_range_pct
FROM d WHERE high_24h IS NOT NULL AND low_24h > 0 GROUP BY symbol, date"""

TICKER_SANITY_VIOLATIONS = """
WITH d AS (SELECT DISTINCT symbol, ingestion_timestamp, lastPrice, highPrice, lowPrice,
                  TRY_CAST(lastPrice AS DOUBLE) AS l, TRY_CAST(highPrice AS DOUBLE) AS h,
                  TRY_CAST(lowPrice AS DOUBLE) AS lo FROM ticker_records)
SELECT symbol, ingestion_timestamp, 'low_above_high' AS violation, lastPrice, highPrice, lowPrice
FROM d WHERE lo > h
UNION ALL
SELECT symbol, ingestion_timestamp, 'zero_low', lastPrice, highPrice, lowPrice FROM d WHERE lo = 0
UNION ALL
SELECT symbol, ingestion_timestamp, 'price_outside_range', lastPrice, highPrice, lowPrice
FROM d WHERE l < lo OR l > h"""

FREQUENT_PAIRS = """
SELECT symbol, CAST(count(*) AS DOUBLE) AS rows_estimate,
       count(*) / (SELECT count(*) FROM ticker_records) AS share
FROM ticker_records GROUP BY symbol
HAVING count(*) >= 0.01 * (SELECT count(*) FROM ticker_records)"""

INGEST_GLOBAL = """
SELECT coalesce(TRY_CAST(json_extract(p, '$.data.active_cryptocurrencies') AS BIGINT), 0)
         AS active_cryptocurrencies,
       coalesce(TRY_CAST(json_extract(p, '$.data.market_cap_percentage.btc') AS DOUBLE), 0)
         AS btc_dominance,
       coalesce(TRY_CAST(json_extract(p, '$.data.market_cap_percentage.eth') AS DOUBLE), 0)
         AS eth_dominance,
       payload AS raw_json,
       coalesce(TRY_CAST(json_extract(p, '$.data.total_market_cap.usd') AS DOUBLE), 0)
         AS total_market_cap_usd,
       coalesce(TRY_CAST(json_extract(p, '$.data.total_volume.usd') AS DOUBLE), 0)
         AS total_volume_usd,
       ingestion_timestamp, 'coingecko_global' AS source,
       strftime(ingestion_timestamp, '%Y-%m-%d') AS ingestion_date
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS p FROM global_payloads)"""

GLOBAL_MARKET_HISTORY = f"""
WITH g AS ({INGEST_GLOBAL}),
k AS (SELECT *, CAST(ingestion_timestamp AS DATE) AS date FROM g
      WHERE json_valid(raw_json) AND json_type(raw_json::JSON) = 'OBJECT'
        AND json_type(json_extract(raw_json, '$.data')) = 'OBJECT')
SELECT date, max(ingestion_timestamp) AS ingestion_timestamp,
       arg_max(total_market_cap_usd, ingestion_timestamp) AS total_market_cap_usd,
       arg_max(total_volume_usd, ingestion_timestamp) AS total_volume_usd,
       arg_max(btc_dominance, ingestion_timestamp) AS btc_dominance,
       arg_max(eth_dominance, ingestion_timestamp) AS eth_dominance,
       arg_max(active_cryptocurrencies, ingestion_timestamp) AS active_cryptocurrencies
FROM k GROUP BY date"""

BAD_PAGES_REPORT = """
SELECT page_id, feed, page, http_status, requested_at,
       CASE WHEN http_status <> 200 THEN 'http_error'
            WHEN NOT json_valid(payload) THEN 'invalid_json'
            WHEN json_type(payload::JSON) <> 'ARRAY' THEN 'not_array'
            ELSE 'empty' END AS reason
FROM feed_pages
WHERE http_status <> 200 OR NOT json_valid(payload) OR json_type(payload::JSON) <> 'ARRAY'
   OR json_array_length(payload::JSON) = 0"""

DEDUPE_PAGES = """
SELECT min((requested_at, page_id, page, ingestion_timestamp))[2] AS page_id, feed,
       min((requested_at, page_id, page, ingestion_timestamp))[3] AS page,
       min((requested_at, page_id, page, ingestion_timestamp))[1] AS requested_at,
       min((requested_at, page_id, page, ingestion_timestamp))[4] AS ingestion_timestamp,
       count(*) AS copies
FROM feed_pages WHERE http_status = 200 GROUP BY feed, payload"""

USABLE_ELEMENTS = """
SELECT page_id, feed, ingestion_timestamp, e.value AS element
FROM (SELECT * FROM feed_pages WHERE http_status = 200 AND json_valid(payload)
        AND json_type(payload::JSON) = 'ARRAY') p, json_each(p.payload::JSON) e
WHERE json_type(e.value) = 'OBJECT'"""

INGEST_TICKERS_COUNT = f"""
SELECT count(*) AS n FROM ({USABLE_ELEMENTS})
WHERE feed = 'ticker_24h' AND ends_with(element ->> 'symbol', 'USDT')"""

SCHEMA_DRIFT_FIELDS = f"""
WITH f AS (SELECT feed, ingestion_timestamp, k.key AS field, json_type(k.value) AS t
           FROM ({USABLE_ELEMENTS}) u, json_each(u.element) k)
SELECT feed, field,
       CASE WHEN t = 'VARCHAR' THEN 'string' WHEN t IN ('UBIGINT', 'BIGINT', 'HUGEINT') THEN 'integer'
            WHEN t = 'DOUBLE' THEN 'number' WHEN t = 'BOOLEAN' THEN 'boolean'
            WHEN t = 'NULL' THEN 'null' WHEN t = 'OBJECT' THEN 'object' ELSE 'array' END
         AS json_type,
       count(*) AS elements, min(ingestion_timestamp) AS first_seen,
       max(ingestion_timestamp) AS last_seen
FROM f GROUP BY ALL"""

STREAM_INGEST_PAGES = f"""
SELECT page_id, feed, strftime(ingestion_timestamp, '%Y-%m-%d') AS ingestion_date,
       count(element) FILTER (WHERE feed = 'markets'
                              OR ends_with(element ->> 'symbol', 'USDT')) AS records
FROM (SELECT p.*, u.element FROM (SELECT * FROM feed_pages WHERE http_status = 200
        AND json_valid(payload) AND json_type(payload::JSON) = 'ARRAY') p
      LEFT JOIN ({USABLE_ELEMENTS}) u USING (page_id))
GROUP BY page_id, feed, ingestion_timestamp"""

STREAM_CLEAN_TICKERS = f"""
SELECT upper(left(symbol, length(symbol) - 4)) AS symbol,
       TRY_CAST(lastPrice AS DOUBLE) AS binance_price_usd,
       TRY_CAST(volume AS DOUBLE) AS binance_volume_24h,
       TRY_CAST(priceChangePercent AS DOUBLE) AS binance_change_24h_pct,
       TRY_CAST(highPrice AS DOUBLE) AS high_24h, TRY_CAST(lowPrice AS DOUBLE) AS low_24h,
       count AS num_trades_24h, ingestion_timestamp, CAST(ingestion_timestamp AS DATE) AS date
FROM (SELECT DISTINCT * FROM ticker_records)
WHERE ends_with(symbol, 'USDT') AND TRY_CAST(lastPrice AS DOUBLE) > 0"""

STREAM_LATEST_QUOTE_UPSERT = """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY symbol
                 ORDER BY closeTime DESC, ingestion_timestamp DESC) AS rn FROM ticker_records)
WHERE rn = 1"""

STREAM_PAIR_MINUTE_BARS = """
WITH d AS (SELECT DISTINCT symbol, closeTime, ingestion_timestamp,
                  TRY_CAST(lastPrice AS DOUBLE) AS price FROM ticker_records)
SELECT symbol, date_trunc('minute', closeTime) AS window_start,
       date_trunc('minute', closeTime) + INTERVAL 1 MINUTE AS window_end,
       min((closeTime, ingestion_timestamp, price))[3] AS open, max(price) AS high,
       min(price) AS low, max((closeTime, ingestion_timestamp, price))[3] AS close,
       count(*) AS ticks
FROM d WHERE price > 0 GROUP BY ALL"""

STREAM_SENTIMENT_WINDOWS = f"""WITH d AS (SELECT DISTINCT * FROM ({CLEANED_MARKETS})
                                   WHERE last_updated IS NOT NULL)
SELECT date_trunc('hour', last_updated) AS window_start,
       {SENTIMENT_OVER.replace('count(coin_id)', 'count(*)')}
FROM d GROUP BY 1"""

STREAM_PRICE_GAP_ALERTS = f"""WITH m AS ({DISTINCT_CLEANED_MARKETS}), t AS ({DISTINCT_CLEANED_TICKERS})
SELECT m.coin_id, m.symbol, m.ingestion_timestamp AS market_ingestion_timestamp,
       t.ingestion_timestamp AS ticker_ingestion_timestamp, m.price_usd, t.binance_price_usd,
       (m.price_usd - t.binance_price_usd) / m.price_usd * 100 AS gap_pct
FROM m JOIN t ON m.symbol = t.symbol
 AND t.ingestion_timestamp BETWEEN m.ingestion_timestamp - INTERVAL 10 MINUTE
                               AND m.ingestion_timestamp + INTERVAL 10 MINUTE
WHERE abs((m.price_usd - t.binance_price_usd) / m.price_usd * 100) > 5.0"""

CAP_WEIGHTED_CHANGE_PER_LANDING = f"""WITH d AS ({DISTINCT_CLEANED_MARKETS})
SELECT ingestion_timestamp, count(*) AS rows, CAST(sum(market_cap_usd) AS BIGINT) AS total_market_cap_usd,
       avg(price_change_24h_pct) AS avg_change_24h_pct,
       sum(CASE WHEN market_cap_usd IS NOT NULL THEN market_cap_usd * price_change_24h_pct END)
         / NULLIF(sum(CAST(market_cap_usd AS DOUBLE)), 0) AS cap_weighted_change_24h_pct
FROM d GROUP BY ingestion_timestamp"""

TOP_PAIRS_BY_QUOTE_VOLUME = """
WITH d AS (SELECT DISTINCT * FROM ticker_records WHERE ends_with(symbol, 'USDT')),
l AS (SELECT CAST(ingestion_timestamp AS DATE) AS date, symbol,
             arg_max(TRY_CAST(quoteVolume AS DOUBLE), ingestion_timestamp) AS quote_volume
      FROM d GROUP BY ALL),
r AS (SELECT date, CAST(rank() OVER (PARTITION BY date ORDER BY quote_volume DESC) AS INTEGER) AS rank,
             symbol, quote_volume FROM l WHERE quote_volume IS NOT NULL)
SELECT * FROM r WHERE rank <= 10"""

TYPED_MARKETS = """
SELECT coin_id, symbol, name, current_price AS price_usd,
       CAST(trunc(CASE WHEN NOT isnan(market_cap) THEN market_cap END) AS BIGINT) AS market_cap_usd,
       CAST(trunc(CASE WHEN NOT isnan(total_volume) THEN total_volume END) AS BIGINT)
         AS volume_24h_usd,
       price_change_percentage_24h AS price_change_24h_pct,
       price_change_percentage_1h_in_currency AS price_change_1h_pct,
       price_change_percentage_7d_in_currency AS price_change_7d_pct,
       CASE WHEN NOT isnan(circulating_supply) THEN circulating_supply END AS circulating_supply,
       CASE WHEN NOT isnan(ath) THEN ath END AS all_time_high_usd,
       ingestion_timestamp
FROM market_records"""

MARKET_TOTALS = f"""WITH {UNIFIED_CTE}
SELECT count(coin_id) AS total_coins_tracked,
       CAST(sum(market_cap_usd) AS BIGINT) AS total_market_cap_usd,
       CAST(sum(volume_24h_usd) AS BIGINT) AS total_volume_24h_usd FROM unified"""

CHANGE_STATS = f"""WITH {UNIFIED_CTE}
SELECT avg(price_change_24h_pct) AS avg_change_24h_pct,
       max(price_change_24h_pct) AS best_performer_24h_pct,
       min(price_change_24h_pct) AS worst_performer_24h_pct FROM unified"""

MARKET_BREADTH = f"""WITH {UNIFIED_CTE}
SELECT count_if(price_change_24h_pct > 0) / NULLIF(count(coin_id), 0) * 100 AS pct_coins_up_24h
FROM unified"""

ROW_COUNTS = f"""
SELECT 'crypto_prices' AS table_name, count(*) AS rows_written FROM ({CLEANED_MARKETS})
UNION ALL
SELECT 'binance_tickers', count(*) FROM ({CLEANED_TICKERS})"""

LATEST_SNAPSHOT = f"WITH {UNIFIED_CTE} SELECT {MARKET_COLUMNS} FROM m"

ENRICH_BY_SYMBOL = f"WITH {UNIFIED_CTE} SELECT * EXCLUDE (price_diff_pct) FROM unified"

TYPE_MARKETS = TYPED_MARKETS

TYPE_TICKERS = """
SELECT upper(left(symbol, length(symbol) - 4)) AS symbol,
       TRY_CAST(lastPrice AS DOUBLE) AS binance_price_usd,
       TRY_CAST(volume AS DOUBLE) AS binance_volume_24h,
       TRY_CAST(priceChangePercent AS DOUBLE) AS binance_change_24h_pct,
       TRY_CAST(highPrice AS DOUBLE) AS high_24h, TRY_CAST(lowPrice AS DOUBLE) AS low_24h,
       count AS num_trades_24h, ingestion_timestamp, CAST(ingestion_timestamp AS DATE) AS date
FROM ticker_records WHERE ends_with(symbol, 'USDT')"""

FILTER_VALID_PRICE = """
SELECT * FROM market_records WHERE current_price > 0 AND NOT isnan(current_price)"""

IMPUTE_CHANGES = f"""
SELECT * REPLACE (
  CASE WHEN isnan(price_change_24h_pct) IS NOT FALSE THEN 0.0 ELSE price_change_24h_pct END
    AS price_change_24h_pct,
  CASE WHEN isnan(price_change_1h_pct) IS NOT FALSE THEN 0.0 ELSE price_change_1h_pct END
    AS price_change_1h_pct,
  CASE WHEN isnan(price_change_7d_pct) IS NOT FALSE THEN 0.0 ELSE price_change_7d_pct END
    AS price_change_7d_pct)
FROM ({TYPED_MARKETS})"""

REQUIRE_COLUMNS = f"""WITH {UNIFIED_CTE}
SELECT * FROM unified WHERE high_24h IS NOT NULL AND low_24h IS NOT NULL"""

NORMALIZE_SYMBOL = """
SELECT symbol, upper(symbol) AS normalized_symbol FROM (SELECT DISTINCT symbol FROM market_records)"""

STRIP_QUOTE_SUFFIX = """
SELECT symbol, upper(left(symbol, length(symbol) - 4)) AS base_symbol
FROM (SELECT DISTINCT symbol FROM ticker_records WHERE ends_with(symbol, 'USDT'))"""

SNAPSHOT_DATE = """
SELECT ingestion_timestamp, CAST(ingestion_timestamp AS DATE) AS date,
       strftime(ingestion_timestamp, '%Y-%m-%d') AS ingestion_date
FROM (SELECT DISTINCT ingestion_timestamp FROM market_records)"""

PRICE_DIFF_PCT = f"""WITH {UNIFIED_CTE}
SELECT coin_id, symbol, price_usd, binance_price_usd, price_diff_pct FROM unified"""

VOLATILITY_PCT = f"""WITH {VOLATILITY_CTE}
SELECT u.coin_id, u.symbol, u.high_24h, u.low_24h,
       round(CAST(CAST((u.high_24h - u.low_24h) / NULLIF(u.low_24h, 0) * 100 AS VARCHAR)
                  AS DECIMAL(38, 18)), 2)::DOUBLE AS volatility_pct
FROM unified u WHERE u.high_24h IS NOT NULL AND u.low_24h IS NOT NULL"""

CHANGE_DIRECTION = f"""WITH {UNIFIED_CTE}
SELECT coin_id, symbol, price_change_24h_pct,
       CASE WHEN price_change_24h_pct > 0 THEN 'up' WHEN price_change_24h_pct < 0 THEN 'down'
            ELSE 'flat' END AS direction_24h,
       price_change_7d_pct,
       CASE WHEN price_change_7d_pct > 0 THEN 'up' WHEN price_change_7d_pct < 0 THEN 'down'
            ELSE 'flat' END AS direction_7d
FROM unified"""

MERGE_CURRENT_PRICES = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT coin_id, symbol, name, price_usd, market_cap_usd, volume_24h_usd, price_change_24h_pct,
         price_change_1h_pct, price_change_7d_pct, circulating_supply, all_time_high_usd,
         last_updated, ingestion_timestamp, date,
         row_number() OVER (PARTITION BY coin_id
                            ORDER BY last_updated DESC NULLS LAST, ingestion_timestamp DESC) AS rn
  FROM ({CLEANED_MARKETS}))
WHERE rn = 1"""


def _json_number(field: str) -> str:
    return (f"CASE WHEN json_type(element -> '{field}') IN ('DOUBLE', 'UBIGINT', 'BIGINT') "
            f"THEN CAST(element ->> '{field}' AS DOUBLE) END AS {field}")


BRONZE_CTE = f"""
els AS ({USABLE_ELEMENTS}),
bm AS (SELECT element ->> 'id' AS coin_id, element ->> 'symbol' AS symbol,
              element ->> 'name' AS name,
              {', '.join(_json_number(f) for f in ('current_price', 'market_cap', 'total_volume',
                         'price_change_percentage_24h', 'price_change_percentage_1h_in_currency',
                         'price_change_percentage_7d_in_currency', 'circulating_supply', 'ath'))},
              CAST(NULL AS TIMESTAMP) AS last_updated, ingestion_timestamp
       FROM els WHERE feed = 'markets'),
bt AS (SELECT element ->> 'symbol' AS symbol, element ->> 'lastPrice' AS lastPrice,
              element ->> 'volume' AS volume, element ->> 'priceChangePercent' AS priceChangePercent,
              element ->> 'highPrice' AS highPrice, element ->> 'lowPrice' AS lowPrice,
              TRY_CAST(element ->> 'count' AS BIGINT) AS count, ingestion_timestamp
       FROM els WHERE feed = 'ticker_24h' AND ends_with(element ->> 'symbol', 'USDT'))"""

RUN_UNIFIED_CTE = (UNIFIED_CTE.replace("FROM market_records", "FROM bm")
                   .replace("FROM ticker_records", "FROM bt"))

DAILY_LAKEHOUSE_RUN = f"""WITH {BRONZE_CTE}, {RUN_UNIFIED_CTE},
top AS (SELECT * FROM (SELECT rank() OVER (ORDER BY market_cap_usd DESC) AS rank FROM unified
                       WHERE market_cap_usd IS NOT NULL) WHERE rank <= 20),
counts AS (
  SELECT 'bronze_markets' AS table_name, (SELECT count(*) FROM bm) AS row_count
  UNION ALL SELECT 'bronze_tickers', (SELECT count(*) FROM bt)
  UNION ALL SELECT 'bronze_global', (SELECT count(*) FROM global_payloads)
  UNION ALL SELECT 'crypto_prices', (SELECT count(*) FROM cm)
  UNION ALL SELECT 'binance_tickers', (SELECT count(*) FROM ct)
  UNION ALL SELECT 'crypto_unified', (SELECT count(*) FROM unified)
  UNION ALL SELECT 'top_coins', (SELECT count(*) FROM top)
  UNION ALL SELECT 'market_sentiment', 1
  UNION ALL SELECT 'volatility_ranking',
    (SELECT count(*) FROM unified WHERE high_24h IS NOT NULL AND low_24h IS NOT NULL))
SELECT table_name, row_count, table_name <> 'top_coins' OR row_count > 0 AS passed FROM counts"""

LOAD_AUDIT = f"""WITH {BRONZE_CTE}, {RUN_UNIFIED_CTE},
pages AS (
  SELECT feed, CAST(ingestion_timestamp AS DATE) AS date, count(*) AS pages,
         count(*) FILTER (page_id IN (SELECT page_id FROM ({BAD_PAGES_REPORT}))) AS skipped_pages
  FROM feed_pages GROUP BY ALL),
counts AS (
  SELECT feed, CAST(ingestion_timestamp AS DATE) AS date, count(*) AS records, 0 AS loaded, 0 AS cleaned FROM els GROUP BY ALL
  UNION ALL SELECT 'markets', CAST(ingestion_timestamp AS DATE), 0, count(*), 0 FROM bm GROUP BY ALL
  UNION ALL SELECT 'ticker_24h', CAST(ingestion_timestamp AS DATE), 0, count(*), 0 FROM bt GROUP BY ALL
  UNION ALL SELECT 'markets', date, 0, 0, count(*) FROM cm GROUP BY ALL
  UNION ALL SELECT 'ticker_24h', date, 0, 0, count(*) FROM ct GROUP BY ALL)
SELECT feed, date, pages, skipped_pages, CAST(coalesce(sum(records), 0) AS BIGINT) AS records,
       CAST(coalesce(sum(loaded), 0) AS BIGINT) AS bronze_rows, CAST(coalesce(sum(cleaned), 0) AS BIGINT) AS cleaned_rows
FROM pages LEFT JOIN counts USING (feed, date) GROUP BY ALL"""

BY_QUERY = {
    "load_audit": LOAD_AUDIT,
    "merge_current_prices": MERGE_CURRENT_PRICES,
    "daily_lakehouse_run": DAILY_LAKEHOUSE_RUN,
    "market_totals": MARKET_TOTALS,
    "change_stats": CHANGE_STATS,
    "market_breadth": MARKET_BREADTH,
    "row_counts": ROW_COUNTS,
    "check_non_empty": QUALITY_GATE,
    "latest_snapshot": LATEST_SNAPSHOT,
    "enrich_by_symbol": ENRICH_BY_SYMBOL,
    "top_n_with_ties": TOP_COINS,
    "type_markets": TYPE_MARKETS,
    "type_tickers": TYPE_TICKERS,
    "filter_valid_price": FILTER_VALID_PRICE,
    "impute_changes": IMPUTE_CHANGES,
    "require_columns": REQUIRE_COLUMNS,
    "normalize_symbol": NORMALIZE_SYMBOL,
    "strip_quote_suffix": STRIP_QUOTE_SUFFIX,
    "snapshot_date": SNAPSHOT_DATE,
    "price_diff_pct": PRICE_DIFF_PCT,
    "volatility_pct": VOLATILITY_PCT,
    "change_direction": CHANGE_DIRECTION,
    "cap_weighted_change_per_landing": CAP_WEIGHTED_CHANGE_PER_LANDING,
    "top_pairs_by_quote_volume": TOP_PAIRS_BY_QUOTE_VOLUME,
    "clean_markets": CLEAN_MARKETS,
    "clean_tickers": CLEAN_TICKERS,
    "incremental_silver_load": CLEAN_MARKETS,
    "unify_sources": UNIFY_SOURCES,
    "top_coins": TOP_COINS,
    "rank_by_market_cap": RANK_BY_MARKET_CAP,
    "market_sentiment": MARKET_SENTIMENT,
    "volatility_ranking": VOLATILITY_RANKING,
    "quality_gate": QUALITY_GATE,
    "price_discrepancies": PRICE_DISCREPANCIES,
    "best_worst_performers": BEST_WORST_PERFORMERS,
    "unmatched_markets": UNMATCHED_MARKETS,
    "unmatched_tickers": UNMATCHED_TICKERS,
    "source_freshness": SOURCE_FRESHNESS,
    "market_kpis": MARKET_KPIS,
    "leaderboard": LEADERBOARD,
    "market_cap_share": MARKET_CAP_SHARE,
    "top_volatility": TOP_VOLATILITY,
    "most_volatile_coin": MOST_VOLATILE_COIN,
    "volume_vs_change": VOLUME_VS_CHANGE,
    "sentiment_history": SENTIMENT_HISTORY,
    "latest_sentiment": LATEST_SENTIMENT,
    "sentiment_per_landing": SENTIMENT_PER_LANDING,
    "top_coins_per_landing": TOP_COINS_PER_LANDING,
    "rank_moves": RANK_MOVES,
    "coin_lifecycle": COIN_LIFECYCLE,
    "landing_returns": LANDING_RETURNS,
    "price_change_consistency": PRICE_CHANGE_CONSISTENCY,
    "price_gap_asof": PRICE_GAP_ASOF,
    "late_landings": LATE_LANDINGS,
    "tracked_vs_global_cap": TRACKED_VS_GLOBAL_CAP,
    "cap_supply_consistency": CAP_SUPPLY_CONSISTENCY,
    "dedupe_market_records": DEDUPE_MARKET_RECORDS,
    "dedupe_ticker_records": DEDUPE_TICKER_RECORDS,
    "filter_quote_pairs": FILTER_QUOTE_PAIRS,
    "quarantine_markets": QUARANTINE_MARKETS,
    "quarantine_tickers": QUARANTINE_TICKERS,
    "symbol_collisions": SYMBOL_COLLISIONS,
    "select_universe": SELECT_UNIVERSE,
    "exchange_quote_summary": EXCHANGE_QUOTE_SUMMARY,
    "pair_hourly_bars": PAIR_HOURLY_BARS,
    "daily_volatility_by_symbol": DAILY_VOLATILITY_BY_SYMBOL,
    "ticker_sanity_violations": TICKER_SANITY_VIOLATIONS,
    "frequent_pairs": FREQUENT_PAIRS,
    "ingest_global": INGEST_GLOBAL,
    "stream_ingest_global": INGEST_GLOBAL,
    "global_market_history": GLOBAL_MARKET_HISTORY,
    "bad_pages_report": BAD_PAGES_REPORT,
    "dedupe_pages": DEDUPE_PAGES,
    "schema_drift_fields": SCHEMA_DRIFT_FIELDS,
    "stream_ingest_pages": STREAM_INGEST_PAGES,
    "stream_market_dedupe": DEDUPE_MARKET_RECORDS,
    "stream_clean_tickers": STREAM_CLEAN_TICKERS,
    "stream_latest_quote_upsert": STREAM_LATEST_QUOTE_UPSERT,
    "stream_pair_minute_bars": STREAM_PAIR_MINUTE_BARS,
    "stream_sentiment_windows": STREAM_SENTIMENT_WINDOWS,
    "stream_price_gap_alerts": STREAM_PRICE_GAP_ALERTS,
}
