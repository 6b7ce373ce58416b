"""DuckDB reference queries for the data quality jobs."""

from barsieve.plans.sql import (
    BAR_COLUMNS,
    DELIVERIES,
    HISTORY_BARS,
    QUOTES,
    STOCK_PRICES,
    CURRENT_BARS,
    WATCHLIST,
    format_and_join,
    last_quotes,
)

EQUITY_BAR_QUALITY_SQL = f"""
WITH raw AS ({DELIVERIES})
SELECT * FROM (
    SELECT symbol, sum(n)::BIGINT AS n_rows, sum(n - fetches)::BIGINT AS n_repeats,
           count(*) AS n_bars, count(*) FILTER (fetches > 1) AS n_refetched
    FROM (SELECT symbol, ts, count(*) AS n, count(DISTINCT fetched_at) AS fetches
          FROM raw GROUP BY ALL)
    GROUP BY symbol
) JOIN (
    SELECT symbol,
           count(*) FILTER ({format_and_join("{0} IS NULL", BAR_COLUMNS, " OR ")}) AS n_incomplete,
           count(*) FILTER ({format_and_join("{0} <= 0", BAR_COLUMNS[:5], " OR ")}) AS n_nonpositive,
           count(*) FILTER (low > high OR open > high OR close > high OR open < low OR close < low)
               AS n_bad_range,
           count(*) FILTER (volume < 0) AS n_negative_volume
    FROM ({CURRENT_BARS}) GROUP BY symbol
) USING (symbol)
"""

BAR_REVISION_HISTORY_SQL = f"""
SELECT symbol, ts, (row_number() OVER w)::INT AS version, {format_and_join("{0}", BAR_COLUMNS)},
       fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM (
    SELECT * FROM (SELECT DISTINCT * FROM ({DELIVERIES}))
    WINDOW fetches AS (PARTITION BY symbol, ts ORDER BY fetched_at)
    QUALIFY row_number() OVER fetches = 1
         OR {format_and_join("{0} IS DISTINCT FROM lag({0}) OVER fetches", BAR_COLUMNS, " OR ")}
)
WINDOW w AS (PARTITION BY symbol, ts ORDER BY fetched_at)
"""

MISSING_SESSION_GAPS_SQL = f"""
WITH bars AS (SELECT DISTINCT symbol, ts, true AS present FROM ({DELIVERIES})),
spans AS (SELECT symbol, min(ts) AS since, max(ts) AS till FROM bars GROUP BY symbol),
attendance AS (
    SELECT symbol, ts, coalesce(present, false) AS present
    FROM spans JOIN (SELECT DISTINCT ts FROM bars) ON ts BETWEEN since AND till
    LEFT JOIN bars USING (symbol, ts)
    QUALIFY 2 * count(bars.present) OVER (PARTITION BY ts) >= count(*) OVER (PARTITION BY ts)
)
SELECT symbol, min(ts) AS first_missing, max(ts) AS last_missing, count(*) AS n_sessions
FROM (SELECT *, sum(present::INT) OVER (PARTITION BY symbol ORDER BY ts) AS run FROM attendance)
WHERE NOT present GROUP BY symbol, run
"""

ADJUSTMENT_EVENTS_SQL = f"""
SELECT *, if(jump > 1.15 OR jump < 0.85, 'split', 'dividend') AS kind FROM (
    SELECT symbol, ts, lag(ts) OVER w AS previous_ts, adj_close / close AS factor,
           factor / lag(adj_close / close) OVER w AS jump
    FROM ({CURRENT_BARS}) WHERE close > 0 AND adj_close > 0
    WINDOW w AS (PARTITION BY symbol ORDER BY ts)
)
WHERE jump > 1.005 OR jump < 0.995
"""

WATCHLIST_COVERAGE_SQL = f"""
SELECT *, CASE WHEN pos IS NULL THEN 'unlisted' WHEN last_priced_ts IS NULL THEN 'no_price'
               WHEN days_behind > 7 THEN 'stale' ELSE 'current' END AS status
FROM (
    SELECT symbol, pos, last_priced_ts,
           ((SELECT max(ts) FROM ({DELIVERIES}))::DATE - last_priced_ts::DATE)::INT AS days_behind
    FROM ({WATCHLIST}) FULL JOIN (
        SELECT symbol, max(ts) FILTER (price IS NOT NULL) AS last_priced_ts
        FROM ({STOCK_PRICES}) GROUP BY symbol
    ) USING (symbol)
)
"""

EQUITY_REFETCH_PLAN_SQL = f"""
SELECT symbol, min(greatest(since::DATE, DATE '2017-10-01')) AS fetch_from,
       string_agg(DISTINCT reason, ' ' ORDER BY reason) AS reasons, pos
FROM (
    SELECT symbol, status AS reason, last_priced_ts AS since FROM ({WATCHLIST_COVERAGE_SQL})
    WHERE status <> 'current'
    UNION ALL
    SELECT symbol, 'gap', first_missing FROM ({MISSING_SESSION_GAPS_SQL})
    WHERE last_missing >= '2017-10-01'
    UNION ALL
    SELECT symbol, 'unpriced_bar', ts FROM ({STOCK_PRICES}) WHERE price IS NULL
) JOIN ({WATCHLIST}) USING (symbol)
GROUP BY symbol, pos
"""

_DATED_QUOTES = f"SELECT *, ts::DATE AS quote_date FROM ({QUOTES})"

QUOTE_CLOSE_RECONCILIATION_SQL = f"""
SELECT symbol, quote, exchange, quote_date, price AS last_price, close AS bar_close,
       if(close > 0, price / close, NULL) AS ratio,
       CASE WHEN ratio IS NULL THEN 'no_close' WHEN ratio BETWEEN 0.99 AND 1.01 THEN 'match'
            ELSE 'mismatch' END AS status
FROM ({last_quotes(_DATED_QUOTES, "symbol, quote, exchange, quote_date")}) LEFT JOIN (
    SELECT symbol, quote, exchange, ts::DATE AS quote_date, close FROM ({HISTORY_BARS})
    WHERE timeframe = 'day' AND ts = date_trunc('day', ts)
) USING (symbol, quote, exchange, quote_date)
"""

QUOTE_SPIKES_SQL = f"""
SELECT seq, symbol, quote, ts, price, median(price) OVER w AS usual_price FROM ({QUOTES})
WINDOW w AS (PARTITION BY symbol, quote ORDER BY ts, seq ROWS BETWEEN 11 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 11 AND (price > 2 * usual_price OR price < usual_price / 2)
"""
