"""Shared SQL fragments for the DuckDB reference queries used to test the jobs.

The queries implement the definitions directly, recursing bar by bar, and share no derived formulas
with the Spark operators. Inputs are views named after the input tables; output timestamps are UTC.
"""

from collections.abc import Sequence

BAR_COLUMNS = ("open", "high", "low", "close", "adj_close", "volume")
MOVING_AVERAGE_PERIODS = (50, 100, 150, 200)
START_DATE_FILTER = "ts >= TIMESTAMP '2017-10-01'"
WEEK_END = "CAST(date_trunc('week', ts) AS DATE) + 6"


def utc_column(column: str) -> str:
    return f"make_timestamp(epoch_us({column})) AS {column}"


def format_and_join(template: str, values: Sequence, separator: str = ", ") -> str:
    return separator.join(template.format(value) for value in values)


WATCHLIST = r"""
SELECT regexp_extract(line, '[^\pZ\t\n\v\f\r\x{85}]+') AS symbol,
       min(line_no) AS pos, count(*) AS n_lines
FROM watchlist_lines GROUP BY 1 HAVING symbol <> ''
"""

COIN_LIST = "SELECT symbol, min(pos) AS pos FROM coin_list GROUP BY symbol"

DELIVERIES = f"""
SELECT symbol, {utc_column("ts")}, {format_and_join("if(isfinite({0}), {0}, NULL) AS {0}", BAR_COLUMNS)},
       {utc_column("fetched_at")}
FROM equity_bars
"""

QUOTES = f"""
SELECT DISTINCT seq, symbol, quote, coalesce(exchange, '') AS exchange, {utc_column("ts")}, price,
       {utc_column("received_at")}
FROM spot_quotes WHERE ts IS NOT NULL AND isfinite(price) AND price > 0
"""

PAYLOAD_ARRAYS = r"""
SELECT *, CASE WHEN well_formed THEN json_extract(payload, '$.Data.Data[*]') END AS records
FROM (
    SELECT *, json_valid(payload) AND NOT regexp_matches(
        regexp_replace(payload, '"(\\.|[^"\\])*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]'
    ) AS well_formed
    FROM crypto_payloads
)
"""

_JSON_NUMBER = """CASE WHEN json_type(record, '$.{0}') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND isfinite(TRY_CAST(record ->> '{0}' AS DOUBLE))
    THEN CAST(record ->> '{0}' AS DOUBLE) END AS {0}"""

HISTORY_RECORDS = f"""
SELECT request_id, symbol, quote, coalesce(exchange, '') AS exchange, timeframe, fetched_at, place,
       make_timestamp(CAST(record ->> 'time' AS BIGINT) * 1000000) AS ts,
       {format_and_join(_JSON_NUMBER, ("open", "high", "low", "close", "volume"))}
FROM (
    SELECT * EXCLUDE (payload, records), unnest(records) AS record,
           generate_subscripts(records, 1) AS place
    FROM ({PAYLOAD_ARRAYS})
)
WHERE json_type(record, '$.time') = 'UBIGINT'
  AND TRY_CAST(record ->> 'time' AS BIGINT) <= 4102444800
"""

HISTORY_BARS = f"""
SELECT symbol, quote, exchange, timeframe, ts, open, high, low, close, volume, request_id
FROM ({HISTORY_RECORDS})
QUALIFY row_number() OVER (PARTITION BY symbol, quote, exchange, timeframe, ts
                           ORDER BY fetched_at DESC, request_id DESC, place DESC) = 1
"""


def latest_versions(raw_bars_sql: str) -> str:
    return f"""
    SELECT * FROM ({raw_bars_sql})
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC) = 1
    """


def adjusted_closes(bars_sql: str) -> str:
    return f"SELECT symbol, ts, adj_close AS price FROM ({bars_sql}) WHERE {START_DATE_FILTER}"


def latest_n_rows(
    source_sql: str, n: int, keys: str = "symbol", order: str = "ts DESC"
) -> str:
    rank = f"row_number() OVER (PARTITION BY {keys} ORDER BY {order})"
    return f"SELECT * FROM ({source_sql}) QUALIFY {rank} <= {n}"


def last_quotes(quotes_sql: str, keys: str) -> str:
    return latest_n_rows(quotes_sql, 1, keys, "ts DESC, seq DESC")


def with_ema_and_rsi(
    prices_sql: str,
    spans: Sequence[int] = (50, 200),
    periods: Sequence[int] = (14,),
    keys: str = "symbol",
    order: str = "ts",
) -> str:
    """Add `bar_no`, `ema_<span>`, `up_<period>`, `down_<period>`, `rsi_<period>` and `rsi`."""
    old_weight = "pow(1 - 2 / ({0} + 1), gap + 1)"
    new_weight = "(2 / ({0} + 1))"
    ema = f"""CASE WHEN price IS NULL OR price = ema_{{0}} THEN ema_{{0}}
                   WHEN ema_{{0}} IS NULL THEN price
                   ELSE ({old_weight} * ema_{{0}} + {new_weight} * price) / ({old_weight} + {new_weight}) END"""
    gains = "(up_{0} * (({0} - 1) / {0}) + greatest(change, 0))"
    losses = "(down_{0} * (({0} - 1) / {0}) + greatest(-change, 0))"
    # An unchanged price gives the same ratio mathematically, so reuse it to avoid rounding drift.
    rsi_update = f"""if(change IS NULL, up_{{0}}, {gains}), if(change IS NULL, down_{{0}}, {losses}),
               if(change <> 0, 100 * {gains} / ({gains} + {losses}), level_{{0}})"""
    rsi = "if(change IS NOT NULL AND n_changes >= {0}, level_{0}, NULL) AS rsi_{0}"
    rsi_init = "0::DOUBLE AS up_{0}, 0::DOUBLE AS down_{0}, NULL::DOUBLE AS level_{0}"
    return f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY {keys}) AS series_no, row_number() OVER w AS bar_no,
               price - lag(price) OVER w AS change
        FROM ({prices_sql}) WINDOW w AS (PARTITION BY {keys} ORDER BY {order})
    ), walk AS (
        SELECT DISTINCT series_no, 0::BIGINT AS bar_no, 0 AS gap, 0 AS n_changes,
               {format_and_join("NULL::DOUBLE AS ema_{0}", spans)}, {format_and_join(rsi_init, periods)}
        FROM numbered
        UNION ALL
        SELECT walk.series_no, numbered.bar_no, if(price IS NULL, gap + 1, 0),
               n_changes + if(change IS NULL, 0, 1), {format_and_join(ema, spans)}, {format_and_join(rsi_update, periods)}
        FROM walk JOIN numbered
          ON numbered.series_no = walk.series_no AND numbered.bar_no = walk.bar_no + 1
    )
    SELECT * EXCLUDE (series_no, gap, n_changes), {format_and_join(rsi, periods)}, rsi_14 AS rsi
    FROM numbered JOIN walk USING (series_no, bar_no)
    """


def indicator_panel_query(prices_sql: str) -> str:
    frame = "OVER (PARTITION BY symbol ORDER BY ts ROWS {0} - 1 PRECEDING)"
    sma = f"if(count(price) {frame} = {{0}}, avg(price) {frame}, NULL) AS sma_{{0}}"
    return f"""
    SELECT symbol, ts, price, {format_and_join(sma, MOVING_AVERAGE_PERIODS)}, {format_and_join("ema_{0}", MOVING_AVERAGE_PERIODS)}, rsi
    FROM ({with_ema_and_rsi(prices_sql, MOVING_AVERAGE_PERIODS)})
    """


def with_stochastic(
    source_sql: str, column: str, keys: str, order: str, tolerance: float
) -> str:
    def aggregate_full_window(aggregate: str, value: str, n: int) -> str:
        frame = f"OVER (PARTITION BY {keys} ORDER BY {order} ROWS {n - 1} PRECEDING)"
        return f"if(count({value}) {frame} = {n}, {aggregate}({value}) {frame}, NULL)"

    def smooth(value: str) -> str:
        return f"if({aggregate_full_window('avg', value, 3)} < {tolerance}, 0, {aggregate_full_window('avg', value, 3)})"

    rolling_bounds = f"{aggregate_full_window('min', column, 14)} AS min_14, {aggregate_full_window('max', column, 14)} AS max_14"
    raw_k = f"100 * ({column} - min_14) / nullif(max_14 - min_14, 0)"
    return f"""
    SELECT *, {smooth("k")} AS d FROM (
        SELECT *, {smooth("raw")} AS k FROM (
            SELECT *, if(max_14 - min_14 >= {tolerance}, {raw_k}, NULL) AS raw
            FROM (SELECT *, {rolling_bounds} FROM ({source_sql}))
        )
    )
    """


def week_spine(bars_table: str, keys: str = "symbol") -> str:
    return f"""
    SELECT {keys}, CAST(unnest(generate_series(min({WEEK_END}), max({WEEK_END}), INTERVAL 7 DAY))
                        AS DATE) AS week_end
    FROM {bars_table} GROUP BY {keys}
    """


def weekly_stoch_rsi_query(prices_sql: str, keys: str = "symbol") -> str:
    weekly_closes_sql = f"""
    WITH days AS MATERIALIZED ({prices_sql})
    SELECT * FROM ({week_spine("days", keys)}) LEFT JOIN (
        SELECT {keys}, {WEEK_END} AS week_end, arg_max(price, ts) AS price FROM days GROUP BY ALL
    ) USING ({keys}, week_end)
    """
    stochastic_sql = with_stochastic(
        with_ema_and_rsi(weekly_closes_sql, keys=keys, order="week_end"),
        "rsi",
        keys,
        "week_end",
        1e-9,
    )
    return f"""
    SELECT {keys}, week_end, rsi, k, d,
           CASE WHEN k <= 20 AND d <= 20 AND round(k / nullif(d, 0), 9) BETWEEN 0.8 AND 1.2
                THEN 'band' WHEN k = 0 OR d = 0 THEN 'zero' END AS branch
    FROM ({stochastic_sql})
    """


def judged(prices_sql: str, band: str, keys: str = "symbol") -> str:
    """Add the indicators, `above`, both support checks and all daily rule flags."""
    flags = {
        "rsi_oversold": "rsi <= 30",
        "ema_200_cross": "lag(ema_200 > price, 4) OVER w AND ema_200 < price",
        "near_ema_50": f"ema_50 / nullif(price, 0) {band}",
        "near_ema_200": f"ema_200 / nullif(price, 0) {band}",
    }
    flag_columns = ", ".join(
        f"coalesce(bar_no >= 5 AND {flags[name]}, false) AS {name}" for name in flags
    )
    return f"""
    SELECT *, near_ema_200 AND support_anchored AS ema_200_support FROM (
        SELECT *, {flag_columns},
               above AND bar_no >= 13 AND first(above::INT) OVER w
                   + sum(above::INT) OVER (w ROWS 12 PRECEDING) >= 10 AS support_anchored,
               above AND bar_no >= 14
                   AND sum(above::INT) OVER (w ROWS 13 PRECEDING) >= 10 AS support_trailing
        FROM (
            SELECT *, coalesce(price >= ema_200, false) AS above
            FROM ({with_ema_and_rsi(prices_sql, keys=keys)})
        )
        WINDOW w AS (PARTITION BY {keys} ORDER BY ts)
    )
    """


def signal_names(vicinity_condition: str, weekly_condition: str = "false") -> str:
    return f"""list_filter([
        if(rsi_oversold, 'RSI', NULL), if(ema_200_cross, 'EMA_200', NULL),
        if(near_ema_50, 'EMA_50', NULL), if({vicinity_condition}, 'EMA_200_vicinity', NULL),
        if({weekly_condition}, 'weekly_stochRSI', NULL)
    ], lambda name: name IS NOT NULL)"""


STOCK_BAND = "BETWEEN 0.98 AND 1.02"
COIN_BAND = "BETWEEN 0.97 AND 1.03"
STOCK_SIGNALS = signal_names("ema_200_support", "branch IS NOT NULL")
COIN_SIGNALS = signal_names("near_ema_200")

CURRENT_BARS = latest_versions(DELIVERIES)
STOCK_PRICES = adjusted_closes(CURRENT_BARS)
STOCKS_WITH_RULE_FLAGS = judged(STOCK_PRICES, STOCK_BAND)

COIN_HISTORY = f"""
SELECT symbol, ts, pos, close AS price FROM ({HISTORY_BARS}) JOIN ({COIN_LIST}) USING (symbol)
WHERE quote = 'USD' AND timeframe = 'day' AND exchange = ''
"""
COIN_PRICES = latest_n_rows(COIN_HISTORY, 1000)


def stock_snapshot(prices_sql: str) -> str:
    return f"""
    SELECT daily.*, pos, week_end, weekly.rsi AS weekly_rsi, k, d, branch
    FROM ({latest_n_rows(judged(prices_sql, STOCK_BAND), 1)}) daily
    JOIN ({latest_n_rows(weekly_stoch_rsi_query(prices_sql), 1, order="week_end DESC")}) weekly USING (symbol)
    JOIN ({WATCHLIST}) USING (symbol)
    """


def coin_snapshot(prices_sql: str, keys: str = "symbol") -> str:
    return latest_n_rows(judged(prices_sql, COIN_BAND, keys), 1, keys)
