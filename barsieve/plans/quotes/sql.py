"""DuckDB reference queries for the spot quote jobs."""

from barsieve.plans.sql import (
    COIN_BAND,
    COIN_PRICES,
    QUOTES,
    last_quotes,
    with_ema_and_rsi,
)

QUOTE_BAR_AGGREGATES = """
first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
last(price ORDER BY ts, seq) AS close, count(*) AS n_quotes
"""

LATEST_QUOTE_SQL = f"""
SELECT symbol, quote, exchange, seq, ts, price,
       seq IN (SELECT seq FROM ({last_quotes(QUOTES, "symbol, quote")})) AS is_pair_latest
FROM ({last_quotes(QUOTES, "symbol, quote, exchange")})
"""

QUOTE_BARS_SQL = f"""
SELECT symbol, quote, exchange, timeframe, date_trunc(timeframe, ts) AS bar_ts, {QUOTE_BAR_AGGREGATES}
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS timeframe FROM ({QUOTES}))
GROUP BY ALL
"""

PRICE_CHART_POINTS_SQL = f"""
SELECT symbol, quote, ts, seq, price FROM (
    SELECT *, (t - min(t) OVER pair) * 1500 // (max(t) OVER pair - min(t) OVER pair + 1) AS pixel
    FROM (SELECT *, floor(epoch(ts))::BIGINT AS t FROM ({QUOTES}))
    WINDOW pair AS (PARTITION BY symbol, quote)
)
WINDOW w AS (PARTITION BY symbol, quote, pixel)
QUALIFY row_number() OVER (w ORDER BY ts, seq) IN (1, count(*) OVER w)
     OR row_number() OVER (w ORDER BY price, ts, seq) IN (1, count(*) OVER w)
"""

_HOURLY = (
    f"SELECT *, date_trunc('hour', ts) AS hour_ts FROM ({QUOTES}) WHERE exchange <> ''"
)

EXCHANGE_PRICE_SPREAD_SQL = f"""
SELECT symbol, quote, hour_ts, count(*) AS n_exchanges,
       first(exchange ORDER BY price, exchange) AS low_exchange, min(price) AS low_price,
       first(exchange ORDER BY price DESC, exchange) AS high_exchange, max(price) AS high_price,
       max(price) / min(price) - 1 AS spread
FROM ({last_quotes(_HOURLY, "symbol, quote, exchange, hour_ts")})
GROUP BY ALL HAVING n_exchanges >= 2
"""

TICK_INDICATORS_SQL = f"""
SELECT seq, symbol, quote, ts, price, if(bar_no >= 200, avg(price) OVER recent, NULL) AS sma_200,
       ema_50, ema_200, rsi
FROM ({with_ema_and_rsi(QUOTES, keys="symbol, quote", order="ts, seq")})
WINDOW recent AS (PARTITION BY symbol, quote ORDER BY bar_no ROWS 199 PRECEDING)
"""

QUOTES_AGAINST_DAILY_EMA_SQL = f"""
SELECT seq, tick.symbol, tick.ts, tick.price, bar.ts AS bar_ts, ema_50, ema_200,
       coalesce(ema_50 / tick.price {COIN_BAND}, false) AS near_50,
       coalesce(ema_200 / tick.price {COIN_BAND}, false) AS near_200
FROM ({QUOTES}) tick ASOF LEFT JOIN ({with_ema_and_rsi(COIN_PRICES)}) bar
  ON tick.symbol = bar.symbol AND tick.ts - INTERVAL 24 HOUR >= bar.ts
WHERE quote = 'USD' AND tick.symbol IN (SELECT symbol FROM coin_list)
"""

QUOTES_IN_USD_SQL = f"""
WITH ticks AS ({QUOTES})
SELECT tick.seq, tick.symbol, tick.quote, tick.ts, tick.price, rate.seq AS rate_seq,
       tick.price * rate.price AS usd_price
FROM (SELECT * FROM ticks WHERE quote <> 'USD') tick
LEFT JOIN (SELECT * FROM ticks WHERE quote = 'USD') rate
  ON rate.symbol = tick.quote AND rate.ts BETWEEN tick.ts - INTERVAL 1 HOUR AND tick.ts
QUALIFY row_number() OVER (PARTITION BY tick.seq ORDER BY rate.ts DESC, rate.seq DESC) = 1
"""

CROSS_RATE_ROUTES_SQL = f"""
WITH RECURSIVE steps AS MATERIALIZED ({last_quotes(QUOTES, "symbol, quote")}),
routes(symbol, hops, via, usd_price) USING KEY (symbol) AS (
    SELECT 'USD', 0, NULL::VARCHAR, 1::DOUBLE
    UNION ALL
    SELECT steps.symbol, min(hops) + 1, min(quote), arg_min(price * usd_price, quote)
    FROM routes JOIN steps ON steps.quote = routes.symbol
    WHERE steps.symbol NOT IN (SELECT symbol FROM recurring.routes)
    GROUP BY steps.symbol
)
SELECT * FROM (SELECT DISTINCT symbol FROM steps WHERE symbol <> 'USD')
LEFT JOIN routes USING (symbol)
"""

_BY_MINUTE = f"SELECT *, date_trunc('minute', ts) AS minute FROM ({QUOTES})"
_MINUTE_CLOSES = f"""
SELECT symbol, quote, minute AS ts, price FROM ({last_quotes(_BY_MINUTE, "symbol, quote, minute")})
"""

MINUTE_INDICATORS_SQL = f"""
SELECT symbol, quote, ts, price, bar_no, ema_50, ema_200, rsi
FROM ({with_ema_and_rsi(_MINUTE_CLOSES, keys="symbol, quote")})
"""
