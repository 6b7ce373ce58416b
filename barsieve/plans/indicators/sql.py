"""DuckDB reference queries for the indicator jobs."""

from barsieve.plans.ingest.sql import EQUITY_BAR_UPSERT_SQL
from barsieve.plans.sql import (
    COIN_PRICES,
    HISTORY_BARS,
    STOCKS_WITH_RULE_FLAGS,
    START_DATE_FILTER,
    STOCK_PRICES,
    CURRENT_BARS,
    WEEK_END,
    adjusted_closes,
    week_spine,
    coin_snapshot,
    format_and_join,
    indicator_panel_query,
    with_ema_and_rsi,
    with_stochastic,
    stock_snapshot,
    weekly_stoch_rsi_query,
)

DAILY_PRICE_CHANGE_SQL = f"""
SELECT symbol, ts, price, price - previous AS change, (abs(change) + change) / 2 AS gain,
       (abs(change) - change) / 2 AS loss,
       if(price > 0 AND previous > 0, price / previous - 1, NULL) AS ret
FROM (SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY ts) AS previous FROM ({STOCK_PRICES}))
"""

MOVING_AVERAGE_PANEL_SQL = (
    f"SELECT * EXCLUDE (rsi) FROM ({indicator_panel_query(STOCK_PRICES)})"
)

DAILY_RSI_SQL = f"SELECT symbol, ts, price, rsi FROM ({with_ema_and_rsi(STOCK_PRICES)})"

ADJUSTED_EXPONENTIAL_MEAN_SQL = f"""
WITH bars AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n FROM ({STOCK_PRICES})
)
SELECT bar.symbol, bar.ts, bar.price,
       if(count(past.price) >= 14,
          sum(past.price * pow(13 / 14, bar.n - past.n)) / sum(pow(13 / 14, bar.n - past.n)),
          NULL) AS smoothed
FROM bars bar LEFT JOIN bars past
  ON past.symbol = bar.symbol AND past.n <= bar.n AND past.price IS NOT NULL
GROUP BY ALL
"""

PRICE_STOCHASTIC_SQL = f"""
SELECT * EXCLUDE (price) FROM ({with_stochastic(STOCK_PRICES, "price", "symbol", "ts", 0)})
"""

SUPPORT_FORMING_SQL = f"""
SELECT symbol, ts, above, support_anchored, support_trailing FROM ({STOCKS_WITH_RULE_FLAGS})
"""

WEEKLY_BARS_SQL = f"""
WITH days AS (SELECT * FROM ({CURRENT_BARS}) WHERE {START_DATE_FILTER})
SELECT symbol, week_end, arg_min(open, ts) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, ts) AS close, arg_max(adj_close, ts) AS adj_close, avg(volume) AS volume,
       count(ts) AS n_bars
FROM ({week_spine("days")}) LEFT JOIN (SELECT *, {WEEK_END} AS week_end FROM days)
USING (symbol, week_end)
GROUP BY ALL
"""

WEEKLY_STOCH_RSI_SQL = (
    f"SELECT * EXCLUDE (branch) FROM ({weekly_stoch_rsi_query(STOCK_PRICES)})"
)

LATEST_INDICATOR_SNAPSHOT_SQL = f"""
SELECT symbol, pos, bar_no AS n_bars, ts, price, ema_50, ema_200, rsi, week_end, weekly_rsi, k, d
FROM ({stock_snapshot(STOCK_PRICES)})
"""

_BAND_EDGES = """({0} - 1) * ema_{0} / (1.02 * ({0} + 1) - 2) AS ema_{0}_from,
                 ({0} - 1) * ema_{0} / (0.98 * ({0} + 1) - 2) AS ema_{0}_to"""

NEXT_BAR_TRIGGER_PRICES_SQL = f"""
SELECT symbol, ts, price,
       CASE WHEN rsi > 30 THEN price - 13 / 14 * (up_14 * 7 / 3 - down_14)
            WHEN rsi <= 30 THEN price + 13 / 14 * (down_14 * 3 / 7 - up_14) END AS rsi_price,
       {format_and_join(_BAND_EDGES, (50, 200))}
FROM ({stock_snapshot(STOCK_PRICES)}) WHERE price > 0
"""

INDICATOR_TABLE_REFRESH_SQL = f"""
WITH merged AS MATERIALIZED ({adjusted_closes(EQUITY_BAR_UPSERT_SQL)}), touched AS (
    SELECT symbol, min(ts) AS since
    FROM (SELECT * FROM merged EXCEPT SELECT * FROM ({STOCK_PRICES})) GROUP BY symbol
)
SELECT * EXCLUDE (since) FROM ({indicator_panel_query("SELECT * FROM merged")}) JOIN touched USING (symbol)
WHERE ts >= since
"""

CRYPTO_DAILY_SERIES_SQL = f"""
SELECT symbol, ts, pos, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS bar_no, price
FROM ({COIN_PRICES})
"""

CRYPTO_INDICATOR_PANEL_SQL = indicator_panel_query(COIN_PRICES)

CRYPTO_INDICATOR_SNAPSHOT_SQL = f"""
SELECT symbol, pos, bar_no AS n_bars, ts, price, ema_50, ema_200, rsi
FROM ({coin_snapshot(COIN_PRICES)})
"""

CRYPTO_MULTI_PERIOD_BARS_SQL = f"""
SELECT symbol, quote, exchange, timeframe,
       time_bucket(width, ts, TIMESTAMP '1970-01-01') AS bucket_ts, multiple,
       arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
       sum(volume) AS volume, count(*) AS n_bars
FROM ({HISTORY_BARS}) JOIN (
    VALUES ('minute', 15, INTERVAL 15 MINUTE), ('hour', 4, INTERVAL 4 HOUR),
           ('day', 3, INTERVAL 3 DAY)
) sizes(timeframe, multiple, width) USING (timeframe)
GROUP BY ALL
"""
