"""DuckDB reference queries for the screens and alert runs."""

from barsieve.plans.ingest.sql import EQUITY_BAR_UPSERT_SQL
from barsieve.plans.quality.sql import WATCHLIST_COVERAGE_SQL
from barsieve.plans.quotes.sql import LATEST_QUOTE_SQL, QUOTE_BARS_SQL
from barsieve.plans.sql import (
    COIN_BAND,
    COIN_HISTORY,
    COIN_LIST,
    COIN_PRICES,
    COIN_SIGNALS,
    DELIVERIES,
    HISTORY_BARS,
    STOCKS_WITH_RULE_FLAGS,
    STOCK_PRICES,
    STOCK_SIGNALS,
    WATCHLIST,
    adjusted_closes,
    coin_snapshot,
    judged,
    latest_versions,
    latest_n_rows,
    with_ema_and_rsi,
    stock_snapshot,
    weekly_stoch_rsi_query,
)


def _stock_screen_query(prices: str) -> str:
    snapshot = stock_snapshot(prices)
    return (
        f"SELECT unnest({STOCK_SIGNALS}) AS signal, symbol, pos, ts FROM ({snapshot})"
    )


def _digests_query(dated_hits: str, profile: str, subject: str) -> str:
    return f"""
    WITH hits AS MATERIALIZED ({dated_hits}), lists AS (
        SELECT as_of, signal, string_agg(symbol, ' ' ORDER BY pos) AS symbols FROM hits GROUP BY ALL
    )
    SELECT profile, as_of, '{subject}' AS subject, coalesce(string_agg(
        title || chr(10) || hint || chr(10) || caption || chr(10) || coalesce(symbols, '')
        || chr(10) || chr(10), '' ORDER BY section_no
    ), '') AS body
    FROM (SELECT DISTINCT '{profile}' AS profile, as_of FROM hits)
    LEFT JOIN digest_sections USING (profile) LEFT JOIN lists USING (as_of, signal)
    GROUP BY profile, as_of
    """


def _with_last_fetch_date(hits: str, table: str) -> str:
    as_of = f"SELECT make_timestamp(epoch_us(max(fetched_at)))::DATE FROM {table}"
    return f"SELECT *, ({as_of}) AS as_of FROM ({hits})"


def _signal_lists_query(hits: str, profile: str, n_signals: int) -> str:
    signal_names = f"['RSI', 'EMA_200', 'EMA_50', 'EMA_200_vicinity', 'weekly_stochRSI'][:{n_signals}]"
    return f"""
    SELECT '{profile}' AS profile, signal,
           coalesce(string_agg(symbol, ' ' ORDER BY pos), '') AS symbols,
           count(symbol) AS n_symbols, count(nullif(count(symbol), 0)) OVER () AS rules_hit
    FROM (SELECT unnest({signal_names}) AS signal) LEFT JOIN ({hits}) USING (signal) GROUP BY signal
    """


def _rejected(universe: str, prices: str, profile: str) -> str:
    return f"""
    SELECT '{profile}' AS profile, symbol, count(ts) AS n_bars,
           if(n_bars = 0, 'no_data', 'short_history') AS reason
    FROM ({universe}) LEFT JOIN ({prices}) USING (symbol) GROUP BY symbol HAVING n_bars < 5
    """


def _rsi_recovery_query(prices: str, profile: str) -> str:
    return f"""
    SELECT '{profile}' AS profile, symbol, ts, lag(rsi) OVER w AS previous_rsi, rsi,
           lead(ts) OVER w IS NULL AS is_latest
    FROM ({with_ema_and_rsi(prices)}) WINDOW w AS (PARTITION BY symbol ORDER BY ts)
    QUALIFY previous_rsi < 30 AND rsi >= 30
    """


EQUITY_SCREEN_SQL = _stock_screen_query(STOCK_PRICES)

CRYPTO_SCREEN_SQL = f"""
SELECT unnest({COIN_SIGNALS}) AS signal, symbol, pos, ts FROM ({coin_snapshot(COIN_PRICES)})
"""

_MARKET_KEY = "symbol, quote, exchange, timeframe"
_ALL_CLOSES = (
    f"SELECT *, close AS price FROM ({HISTORY_BARS}) JOIN ({COIN_LIST}) USING (symbol)"
)

CRYPTO_SCREEN_BY_MARKET_SQL = f"""
SELECT unnest({COIN_SIGNALS}) AS signal, symbol, pos, ts, quote, exchange, timeframe
FROM ({coin_snapshot(latest_n_rows(_ALL_CLOSES, 1000, _MARKET_KEY), _MARKET_KEY)})
"""

_DELIVERIES_AS_OF = (
    f"SELECT * FROM ({DELIVERIES}) WHERE greatest(ts, fetched_at) < '2019-01-21'"
)

EQUITY_SCREEN_AS_OF_SQL = _stock_screen_query(
    adjusted_closes(latest_versions(_DELIVERIES_AS_OF))
)

EQUITY_REFRESH_RUN_SQL = f"""
SELECT signal, symbol, pos,
       CASE WHEN earlier.ts IS NULL THEN 'new' WHEN later.ts IS NULL THEN 'dropped'
            ELSE 'kept' END AS status,
       earlier.ts AS old_ts, later.ts AS new_ts
FROM ({EQUITY_SCREEN_SQL}) earlier
FULL JOIN ({_stock_screen_query(adjusted_closes(EQUITY_BAR_UPSERT_SQL))}) later
USING (signal, symbol, pos)
"""

SIGNAL_LISTS_SQL = f"""
({_signal_lists_query(EQUITY_SCREEN_SQL, "equity", 5)}) UNION ALL ({_signal_lists_query(CRYPTO_SCREEN_SQL, "crypto", 4)})
"""

REJECTED_SYMBOLS_SQL = f"""
({_rejected(WATCHLIST, STOCK_PRICES, "equity")})
UNION ALL
({_rejected(COIN_LIST, COIN_PRICES, "crypto")})
"""

EQUITY_RULE_HISTORY_SQL = f"""
SELECT symbol, ts, rsi_oversold, ema_200_cross, near_ema_50, ema_200_support FROM ({STOCKS_WITH_RULE_FLAGS})
"""

CRYPTO_RULE_HISTORY_SQL = f"""
SELECT symbol, ts, rsi_oversold, ema_200_cross, near_ema_50, near_ema_200
FROM ({judged(COIN_PRICES, COIN_BAND)})
"""

WEEKLY_OVERSOLD_HISTORY_SQL = f"""
SELECT * EXCLUDE (rsi) FROM ({weekly_stoch_rsi_query(STOCK_PRICES)}) WHERE branch IS NOT NULL
"""

RSI_RECOVERY_EVENTS_SQL = f"""
({_rsi_recovery_query(STOCK_PRICES, "equity")}) UNION ALL ({_rsi_recovery_query(COIN_PRICES, "crypto")})
"""

# Self-join to give each bar its own point-in-time copy of the history.
_POINT_IN_TIME_STOCK_PRICES = f"""
WITH bars AS MATERIALIZED ({STOCK_PRICES})
SELECT past.*, bar.ts AS seen_on FROM bars bar JOIN bars past USING (symbol) WHERE past.ts <= bar.ts
"""
_POINT_IN_TIME_WEEKLY_STOCH_RSI = latest_n_rows(
    weekly_stoch_rsi_query(_POINT_IN_TIME_STOCK_PRICES, "symbol, seen_on"),
    1,
    "symbol, seen_on",
    "week_end DESC",
)

REPLAYED_STOCK_BARS = f"""
SELECT symbol, pos, ts, price, daily.rsi, {STOCK_SIGNALS} AS signals
FROM ({STOCKS_WITH_RULE_FLAGS}) daily
JOIN (SELECT symbol, seen_on AS ts, branch FROM ({_POINT_IN_TIME_WEEKLY_STOCH_RSI})) USING (symbol, ts)
JOIN ({WATCHLIST}) USING (symbol)
"""

EQUITY_SIGNAL_REPLAY_SQL = f"""
SELECT unnest(signals) AS signal, symbol, pos, ts FROM ({REPLAYED_STOCK_BARS})
"""

# The first 1000 bars share one window; each later bar gets its own.
_COIN_WINDOWS = f"""
WITH bars AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n FROM ({COIN_HISTORY})
)
SELECT * FROM (SELECT DISTINCT symbol, greatest(n - 999, 1) AS oldest FROM bars)
JOIN bars USING (symbol) WHERE n BETWEEN oldest AND oldest + 999
"""

CRYPTO_SIGNAL_REPLAY_SQL = f"""
SELECT unnest({COIN_SIGNALS}) AS signal, symbol, pos, ts
FROM ({judged(_COIN_WINDOWS, COIN_BAND, "symbol, oldest")}) WHERE oldest = 1 OR bar_no = 1000
"""

EQUITY_ALERT_RUN_SQL = _digests_query(
    _with_last_fetch_date(EQUITY_SCREEN_SQL, "equity_bars"), "equity", "stock event"
)

CRYPTO_ALERT_RUN_SQL = _digests_query(
    _with_last_fetch_date(CRYPTO_SCREEN_SQL, "crypto_payloads"),
    "crypto",
    "crypto event",
)

_HITS_BY_DATE = f"""
SELECT DISTINCT signal, symbol, pos, ts::DATE AS as_of FROM ({EQUITY_SIGNAL_REPLAY_SQL})
"""

OUTBOX_BACKFILL_SQL = _digests_query(_HITS_BY_DATE, "equity", "stock event")

_INTRADAY_PRICES = f"""
WITH bars AS MATERIALIZED (
    SELECT * FROM ({QUOTE_BARS_SQL}) JOIN ({COIN_LIST}) USING (symbol)
    WHERE quote = 'USD' AND exchange = '' AND timeframe <> 'day'
), periods AS (
    SELECT symbol, timeframe,
           unnest(generate_series(min(bar_ts), max(bar_ts), ('1 ' || timeframe)::INTERVAL)) AS ts
    FROM bars GROUP BY symbol, timeframe
)
SELECT period.*, pos, close AS price
FROM ({latest_n_rows("SELECT * FROM periods", 1000, "symbol, timeframe")}) period ASOF JOIN bars
  ON period.symbol = bars.symbol AND period.timeframe = bars.timeframe AND ts >= bar_ts
"""

INTRADAY_SCREEN_SQL = f"""
SELECT timeframe, unnest({COIN_SIGNALS}) AS signal, symbol, pos, ts
FROM ({coin_snapshot(_INTRADAY_PRICES, "symbol, timeframe")})
"""

_LIVE_PRICES = f"""
WITH closes AS MATERIALIZED ({COIN_PRICES}), live AS (
    SELECT symbol, date_trunc('day', ts)::TIMESTAMP AS day, pos, price
    FROM ({LATEST_QUOTE_SQL}) tick JOIN ({COIN_LIST}) USING (symbol)
    WHERE quote = 'USD' AND exchange = '' AND NOT EXISTS (
        SELECT 1 FROM closes
        WHERE closes.symbol = tick.symbol AND closes.ts > date_trunc('day', tick.ts)
    )
)
SELECT closes.*, false AS is_live
FROM closes ANTI JOIN live ON closes.symbol = live.symbol AND ts = day
UNION ALL
SELECT *, true FROM live
"""

LIVE_PRICE_SCREEN_SQL = f"""
SELECT unnest({COIN_SIGNALS}) AS signal, symbol, pos, ts, price, is_live
FROM ({coin_snapshot(latest_n_rows(_LIVE_PRICES, 1000))})
"""

_CLEAN_PRICES = f"""
SELECT * FROM ({STOCK_PRICES}) WHERE price > 0 WINDOW w AS (PARTITION BY symbol ORDER BY ts)
QUALIFY NOT coalesce(price > 3 * lag(price) OVER w AND price > 3 * lead(price) OVER w
                     OR 3 * price < lag(price) OVER w AND 3 * price < lead(price) OVER w, false)
"""

EQUITY_ALERT_VETTING_SQL = f"""
SELECT signal, symbol, pos, n_bad, clean.ts AS clean_ts,
       CASE WHEN status = 'stale' THEN 'stale' WHEN clean.ts IS NULL THEN 'bad_data'
            WHEN raw.ts IS NULL THEN 'uncovered' ELSE 'confirmed' END AS verdict
FROM ({EQUITY_SCREEN_SQL}) raw
FULL JOIN ({_stock_screen_query(_CLEAN_PRICES)}) clean USING (signal, symbol, pos)
JOIN (SELECT symbol, status FROM ({WATCHLIST_COVERAGE_SQL})) USING (symbol)
JOIN (
    SELECT symbol, count(*) - count(good.price) AS n_bad
    FROM ({STOCK_PRICES}) LEFT JOIN ({_CLEAN_PRICES}) good USING (symbol, ts) GROUP BY symbol
) USING (symbol)
"""
