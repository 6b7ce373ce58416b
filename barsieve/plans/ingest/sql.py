"""DuckDB SQL equivalents of the ingestion jobs."""

from barsieve.plans.sql import (
    BAR_COLUMNS,
    COIN_LIST,
    HISTORY_BARS,
    HISTORY_RECORDS,
    PAYLOAD_ARRAYS,
    QUOTES,
    CURRENT_BARS,
    WATCHLIST,
    format_and_join,
    utc_column,
)

_CSV_HEADERS = ("Open", "High", "Low", "Close", "Adj Close", "Volume")
_FIELD = "fields[list_position(header, '{0}')]"
_HEADER_APPEARS_ONCE = "len(list_filter(header, lambda title: title = '{0}')) = 1"
_IS_NUMBER = rf"regexp_full_match({_FIELD}, '|null|-?[0-9]+(\.[0-9]+)?')"
_NUMERIC_CASTS = ", ".join(
    f"TRY_CAST({_FIELD.format(header)} AS DOUBLE) AS {column}"
    for header, column in zip(_CSV_HEADERS, BAR_COLUMNS)
)

_CSV_LINES = rf"""
SELECT *, {_NUMERIC_CASTS}, TRY_CAST(day AS DATE)::TIMESTAMP AS ts,
       CASE WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN NOT ({format_and_join(_HEADER_APPEARS_ONCE, ("Date", *_CSV_HEADERS), " AND ")}) THEN 'bad_header'
            WHEN len(fields) <> len(header) THEN 'field_count'
            WHEN NOT regexp_full_match(day, '\d\d\d\d-\d\d-\d\d') OR day < '0001'
                 OR TRY_CAST(day AS DATE) IS NULL THEN 'bad_date'
            WHEN NOT ({format_and_join(_IS_NUMBER, _CSV_HEADERS, " AND ")}) THEN 'bad_number' END AS reason
FROM (
    SELECT *, string_split(line, ',') AS fields, {_FIELD.format("Date")} AS day
    FROM (
        SELECT download_id, symbol, {utc_column("fetched_at")}, left(body, 1) AS body,
               string_split(lines[1], ',') AS header, unnest(lines) AS line,
               generate_subscripts(lines, 1) AS line_no
        FROM (SELECT *, regexp_split_to_array(coalesce(body, ''), '\r?\n') AS lines
              FROM equity_downloads)
    )
)
"""

WATCHLIST_LOAD_SQL = WATCHLIST

EQUITY_BAR_STORE_SQL = CURRENT_BARS

EQUITY_CSV_INGEST_SQL = f"""
SELECT symbol, ts, {format_and_join("{0}", BAR_COLUMNS)}, fetched_at, download_id
FROM ({_CSV_LINES}) WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY symbol, ts
                           ORDER BY fetched_at DESC, download_id DESC, line_no DESC) = 1
"""

EQUITY_CSV_QUARANTINE_SQL = f"""
SELECT download_id, line_no, symbol, reason, if(reason = 'no_body', NULL, line) AS line
FROM ({_CSV_LINES})
WHERE if(reason IN ('no_body', 'bad_header'), line_no = 1, line_no > 1 AND line <> '')
  AND reason IS NOT NULL
"""

_DIFFERS = format_and_join(
    "incoming.{0} IS DISTINCT FROM kept.{0}", BAR_COLUMNS, " OR "
)

EQUITY_BAR_UPSERT_SQL = f"""
WITH kept AS ({CURRENT_BARS}), taken AS (
    SELECT incoming.* EXCLUDE (download_id),
           CASE WHEN kept.fetched_at IS NULL THEN 'inserted'
                WHEN {_DIFFERS} THEN 'updated' ELSE 'unchanged' END AS outcome
    FROM ({EQUITY_CSV_INGEST_SQL}) incoming LEFT JOIN kept USING (symbol, ts)
    WHERE kept.fetched_at IS NULL OR incoming.fetched_at > kept.fetched_at
)
SELECT * FROM taken
UNION ALL
SELECT *, 'unchanged' FROM kept ANTI JOIN taken USING (symbol, ts)
"""

COIN_LIST_LOAD_SQL = f"SELECT *, 'USD' AS quote FROM ({COIN_LIST})"

CRYPTO_HISTORY_INGEST_SQL = HISTORY_BARS

CRYPTO_PAYLOAD_AUDIT_SQL = f"""
SELECT request_id, symbol,
       CASE WHEN coalesce(payload, '') = '' THEN 'missing'
            WHEN NOT well_formed THEN 'malformed'
            WHEN n_times IS NULL THEN 'no_data'
            WHEN n_times < len(records) OR lacks_close THEN 'flawed' ELSE 'ok' END AS status,
       coalesce(len(records), 0) AS n_records, coalesce(n_times, 0) AS n_bars, first_ts, last_ts
FROM ({PAYLOAD_ARRAYS}) LEFT JOIN (
    SELECT request_id, count(DISTINCT ts) AS n_times, bool_or(close IS NULL) AS lacks_close,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM ({HISTORY_RECORDS}) GROUP BY request_id
) USING (request_id)
"""

QUOTE_INGEST_SQL = f"SELECT *, ts::DATE AS quote_date FROM ({QUOTES})"

QUOTE_QUARANTINE_SQL = f"""
SELECT DISTINCT seq, symbol, quote, exchange, {utc_column("ts")}, price, {utc_column("received_at")},
       if(ts IS NULL, 'no_time', 'bad_price') AS reason
FROM spot_quotes WHERE seq NOT IN (SELECT seq FROM ({QUOTES}))
"""
