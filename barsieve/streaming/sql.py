"""DuckDB reference queries for the streaming output tables after all input is processed.

The two streaming screens produce the same final rows as the batch screens.
"""

from barsieve.plans.quotes.sql import QUOTE_BAR_AGGREGATES
from barsieve.plans.sql import (
    COIN_BAND,
    COIN_PRICES,
    COIN_SIGNALS,
    DELIVERIES,
    HISTORY_RECORDS,
    QUOTES,
    START_DATE_FILTER,
    coin_snapshot,
    last_quotes,
    latest_n_rows,
    with_ema_and_rsi,
)

STREAM_DAILY_INDICATORS_SQL = f"""
WITH arrivals AS MATERIALIZED (
    SELECT DISTINCT symbol, ts, fetched_at, adj_close AS price FROM ({DELIVERIES})
    WHERE {START_DATE_FILTER}
), marked AS MATERIALIZED (
    SELECT *, EXISTS (
        SELECT 1 FROM arrivals other
        WHERE other.symbol = bar.symbol AND other.ts >= bar.ts AND other.fetched_at < bar.fetched_at
    ) AS late
    FROM arrivals bar
)
SELECT marked.*, ema_50, ema_200, rsi
FROM marked LEFT JOIN ({with_ema_and_rsi("SELECT * FROM marked WHERE NOT late")})
USING (symbol, ts, fetched_at)
"""

STREAM_LATEST_QUOTE_SQL = f"""
SELECT symbol, quote, exchange, seq, ts, price FROM ({last_quotes(QUOTES, "symbol, quote")})
"""

STREAM_QUOTE_BARS_SQL = f"""
SELECT symbol, quote, exchange, date_trunc('hour', ts) AS bar_ts, {QUOTE_BAR_AGGREGATES}
FROM ({QUOTES}) WHERE received_at <= bar_ts + INTERVAL 70 MINUTE GROUP BY ALL
"""

STREAM_BAND_ALERTS_SQL = f"""
SELECT seq, symbol, ts, price, ema_200 FROM (
    SELECT *, ema_200 / price {COIN_BAND} AS inside
    FROM ({QUOTES}) JOIN (SELECT symbol, ema_200 FROM ({coin_snapshot(COIN_PRICES)})) USING (symbol)
    WHERE quote = 'USD' QUALIFY ts = max(ts) OVER (PARTITION BY symbol ORDER BY seq)
)
QUALIFY inside AND NOT lag(inside, 1, false) OVER (PARTITION BY symbol ORDER BY seq)
"""

STREAM_FEED_SESSIONS_SQL = f"""
SELECT symbol, quote, exchange, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_quotes
FROM (
    SELECT *, sum(breaks) OVER (PARTITION BY symbol, quote, exchange ORDER BY ts, seq) AS stretch
    FROM (
        SELECT *, if(ts > lag(ts) OVER w + INTERVAL 30 MINUTE, 1, 0) AS breaks FROM ({QUOTES})
        WINDOW w AS (PARTITION BY symbol, quote, exchange ORDER BY ts, seq)
    )
)
GROUP BY symbol, quote, exchange, stretch
"""

_MARKET_KEY = "symbol, quote, exchange, timeframe"
_RUN_KEY = f"{_MARKET_KEY}, multiple, run_at"

# Point-in-time snapshot of a market's bars as of each fetch, both native and resampled.
_CLOSES_AT_EACH_FETCH = f"""
WITH records AS MATERIALIZED (
    SELECT * FROM ({HISTORY_RECORDS}) SEMI JOIN coin_list USING (symbol)
), known AS (
    SELECT * FROM records
    JOIN (SELECT DISTINCT {_MARKET_KEY}, fetched_at AS run_at FROM records) USING ({_MARKET_KEY})
    WHERE fetched_at <= run_at
    QUALIFY row_number() OVER (PARTITION BY {_MARKET_KEY}, run_at, ts
                               ORDER BY fetched_at DESC, request_id DESC, place DESC) = 1
)
SELECT {_MARKET_KEY}, 1 AS multiple, run_at, ts, close AS price FROM known
UNION ALL
SELECT {_RUN_KEY}, time_bucket(multiple * unit, ts, TIMESTAMP '1970-01-01'), arg_max(close, ts)
FROM known JOIN (
    VALUES ('minute', 15, INTERVAL 1 MINUTE), ('hour', 4, INTERVAL 1 HOUR),
           ('day', 3, INTERVAL 1 DAY)
) sizes(timeframe, multiple, unit) USING (timeframe)
GROUP BY ALL
"""

STREAM_COIN_SIGNAL_CHANGES_SQL = f"""
SELECT {_MARKET_KEY}, multiple, signal, make_timestamp(epoch_us(run_at)) AS fetched_at,
       if(holds, 'started', 'lapsed') AS change, ts
FROM (
    SELECT {_RUN_KEY}, ts, signal, list_contains({COIN_SIGNALS}, signal) AS holds
    FROM ({coin_snapshot(latest_n_rows(_CLOSES_AT_EACH_FETCH, 2000, _RUN_KEY), _RUN_KEY)}),
         unnest(['RSI', 'EMA_200', 'EMA_50', 'EMA_200_vicinity']) names(signal)
)
QUALIFY holds <> lag(holds, 1, false) OVER (
    PARTITION BY {_MARKET_KEY}, multiple, signal ORDER BY run_at
)
"""
