"""SQL (DuckDB) that states what the jobs of ``assets`` compute over the landed tables."""

from ledgerlake.plans.sql_specs import CLEANED_MARKETS, CLEANED_TICKERS

CLOSES_CTE = f"""
updates AS (
  SELECT * FROM ({CLEANED_MARKETS}) WHERE last_updated IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coin_id, last_updated ORDER BY ingestion_timestamp DESC) = 1),
days AS (
  SELECT coin_id, CAST(unnest(generate_series(min(CAST(last_updated AS DATE)),
                                              max(CAST(last_updated AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM updates GROUP BY coin_id),
closes AS (
  SELECT d.coin_id, d.day AS date, u.price_usd AS close_usd, u.market_cap_usd, u.last_updated,
         CAST(date_diff('day', CAST(u.last_updated AS DATE), d.day) AS INTEGER) AS days_stale
  FROM days d JOIN updates u ON u.coin_id = d.coin_id AND u.last_updated < d.day + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY d.coin_id, d.day ORDER BY u.last_updated DESC) = 1)
"""

DAILY_CLOSE_SERIES = f"WITH {CLOSES_CTE} SELECT * FROM closes"

ASSET_RISK_PROFILE = f"""WITH {CLOSES_CTE},
returns AS (
  SELECT *, close_usd / lag(close_usd) OVER w - 1 AS ret, max(close_usd) OVER w AS peak
  FROM closes WINDOW w AS (PARTITION BY coin_id ORDER BY date)),
paired AS (
  SELECT r.*, CASE WHEN r.ret IS NOT NULL THEN b.ret END AS other
  FROM returns r LEFT JOIN (SELECT date, ret FROM returns WHERE coin_id = 'bitcoin') b USING (date))
SELECT coin_id, count(ret) AS returns, stddev_samp(ret) * 100 AS volatility_pct,
       max(100 * (1 - close_usd / peak)) AS max_drawdown_pct,
       CASE WHEN var_samp(other) <> 0 THEN covar_samp(ret, other) / var_samp(other) END AS beta
FROM paired GROUP BY coin_id"""

LEADING_ASSETS_INDEX = f"""WITH {CLOSES_CTE},
calendar AS (SELECT date, lag(date) OVER (ORDER BY date) AS before FROM (SELECT DISTINCT date FROM closes)),
largest AS (
  SELECT * FROM closes WHERE market_cap_usd > 0
  QUALIFY row_number() OVER (PARTITION BY date ORDER BY market_cap_usd DESC, coin_id) <= 20),
ratios AS (
  SELECT c.date, CAST(count(*) AS INTEGER) AS members,
         sum(l.market_cap_usd::DOUBLE * (n.close_usd / l.close_usd)) / sum(l.market_cap_usd::DOUBLE) AS ratio
  FROM calendar c JOIN largest l ON l.date = c.before
  JOIN closes n ON n.date = c.date AND n.coin_id = l.coin_id GROUP BY c.date),
daily AS (
  SELECT date, coalesce(members, 0) AS members,
         CASE WHEN before IS NOT NULL THEN coalesce(ratio, 1.0) END AS day_ratio
  FROM calendar LEFT JOIN ratios USING (date))
SELECT date, members, day_ratio, 100 * product(coalesce(day_ratio, 1.0)) OVER (ORDER BY date) AS index_level
FROM daily"""

COIN_CATEGORY_ROLLUP = f"""
SELECT date, CASE WHEN starts_with(coin_id, 'wrapped-') THEN 'wrapped'
                  WHEN starts_with(coin_id, 'bridged-') THEN 'bridged' ELSE 'native' END AS family,
       count(*) AS total_coins_tracked, CAST(sum(market_cap_usd) AS BIGINT) AS total_market_cap_usd,
       CAST(sum(volume_24h_usd) AS BIGINT) AS total_volume_24h_usd, avg(price_change_24h_pct) AS avg_change_24h_pct,
       100.0 * count(*) FILTER (price_change_24h_pct > 0) / count(*) AS pct_coins_up_24h,
       max(price_change_24h_pct) AS best_performer_24h_pct, min(price_change_24h_pct) AS worst_performer_24h_pct
FROM ({CLEANED_MARKETS}) GROUP BY ALL"""

WITH_CLOSE_TIME = CLEANED_TICKERS.replace("SELECT upper", "SELECT closeTime, upper", 1)

MATCH_LISTINGS_BY_PRICE = f"""WITH
m AS (SELECT DISTINCT coin_id, symbol, price_usd, last_updated, ingestion_timestamp FROM ({CLEANED_MARKETS})
      WHERE last_updated IS NOT NULL),
t AS (SELECT DISTINCT symbol, binance_price_usd, closeTime, ingestion_timestamp FROM ({WITH_CLOSE_TIME})),
nearest AS (
  SELECT m.symbol, m.coin_id, abs(m.price_usd - t.binance_price_usd) / m.price_usd * 100 AS gap
  FROM m JOIN t ON m.symbol = t.symbol AND t.closeTime BETWEEN m.last_updated - INTERVAL 1 HOUR
                                                           AND m.last_updated + INTERVAL 1 HOUR
  QUALIFY row_number() OVER (
    PARTITION BY m.coin_id, m.ingestion_timestamp
    ORDER BY abs(epoch_us(t.closeTime) - epoch_us(m.last_updated)), t.closeTime,
             t.ingestion_timestamp DESC, t.binance_price_usd) = 1),
medians AS (SELECT symbol, coin_id, count(*) AS comparisons, median(gap) AS median_gap_pct
            FROM nearest GROUP BY ALL)
SELECT *, median_gap_pct <= 5 AND row_number() OVER (
         PARTITION BY symbol ORDER BY median_gap_pct, comparisons DESC, coin_id) = 1 AS matched
FROM medians"""

TRIANGULAR_ARBITRAGE = """WITH
rows AS (
  SELECT DISTINCT symbol, ingestion_timestamp, closeTime, TRY_CAST(lastPrice AS DOUBLE) AS price,
         regexp_extract(symbol, '^(.+?)(FDUSD|USDT|BTC|ETH|TRY|EUR)$', ['base', 'quote']) AS parts
  FROM ticker_records WHERE TRY_CAST(lastPrice AS DOUBLE) > 0),
priced AS (SELECT symbol, ingestion_timestamp, closeTime, price, parts.base AS base, parts.quote AS quote
           FROM rows WHERE parts.quote <> ''),
usdt AS (SELECT * FROM priced WHERE quote = 'USDT'),
routes AS (
  SELECT c.symbol, c.ingestion_timestamp, c.base, c.quote, c.price AS cross_price, d.price AS direct_price,
         b.price AS bridge_price
  FROM priced c JOIN usdt d ON d.base = c.base AND d.ingestion_timestamp = c.ingestion_timestamp
  JOIN usdt b ON b.base = c.quote AND b.closeTime BETWEEN c.closeTime - INTERVAL 1 HOUR AND c.closeTime + INTERVAL 1 HOUR
  WHERE c.quote <> 'USDT'
  QUALIFY row_number() OVER (
    PARTITION BY c.symbol, c.ingestion_timestamp
    ORDER BY abs(epoch_us(b.closeTime) - epoch_us(c.closeTime)), b.closeTime, b.ingestion_timestamp DESC) = 1)
SELECT *, (cross_price * bridge_price / direct_price - 1) * 100 AS gap_pct FROM routes
WHERE abs((cross_price * bridge_price / direct_price - 1) * 100) > 1"""

STABLE_PAIR_DEPEG = """
SELECT symbol, CAST(closeTime AS DATE) AS date, count(*) AS quotes,
       count(*) FILTER (price < 0.995 OR price > 1.005) AS quotes_outside,
       min(price) AS min_price_usd, max(price) AS max_price_usd,
       min(closeTime) FILTER (price < 0.995 OR price > 1.005) AS first_outside
FROM (SELECT symbol, closeTime, TRY_CAST(lastPrice AS DOUBLE) AS price
      FROM (SELECT DISTINCT * FROM stable_tickers) WHERE ends_with(symbol, 'USDT'))
WHERE price > 0 GROUP BY ALL HAVING quotes_outside > 0"""

BACKFILL_GOLD_HISTORY = f"""WITH
m AS (SELECT * FROM ({CLEANED_MARKETS})
      QUALIFY row_number() OVER (PARTITION BY coin_id, date ORDER BY ingestion_timestamp DESC) = 1),
t AS (SELECT * FROM ({CLEANED_TICKERS})
      QUALIFY row_number() OVER (PARTITION BY symbol, date
                                 ORDER BY ingestion_timestamp DESC, binance_price_usd DESC) = 1),
dates AS (SELECT d.date, max(t.date) AS ticker_date
          FROM (SELECT DISTINCT date FROM m) d LEFT JOIN (SELECT DISTINCT date FROM t) t ON t.date <= d.date
          GROUP BY d.date)
SELECT m.date, ticker_date, CAST(rank() OVER (PARTITION BY m.date ORDER BY market_cap_usd DESC) AS INTEGER) AS rank,
       coin_id, m.symbol, name, price_usd, market_cap_usd, volume_24h_usd, price_change_1h_pct,
       price_change_24h_pct, price_change_7d_pct, binance_volume_24h, num_trades_24h, all_time_high_usd
FROM m JOIN dates ON dates.date = m.date LEFT JOIN t ON t.symbol = m.symbol AND t.date = dates.ticker_date
WHERE market_cap_usd IS NOT NULL
QUALIFY rank <= 20"""
