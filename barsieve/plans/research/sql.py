"""DuckDB reference queries for the research jobs."""

from barsieve.plans.indicators.sql import MOVING_AVERAGE_PANEL_SQL, WEEKLY_BARS_SQL
from barsieve.plans.screens.sql import EQUITY_SCREEN_SQL, REPLAYED_STOCK_BARS
from barsieve.plans.sql import (
    MOVING_AVERAGE_PERIODS,
    COIN_PRICES,
    STOCKS_WITH_RULE_FLAGS,
    STOCK_PRICES,
    WATCHLIST,
    format_and_join,
    with_ema_and_rsi,
)

_RULES = ("rsi_oversold", "ema_200_cross", "near_ema_50", "ema_200_support")
_BARS = "(PARTITION BY symbol ORDER BY ts)"
_LATER = f"lead(price, {{0}}) OVER {_BARS}"
_RETURN = f"if(price > 0 AND {_LATER} > 0, {_LATER} / price - 1, NULL)"

RULE_FLAGS = f"""
SELECT symbol, ts, unnest([{format_and_join("'{0}'", _RULES)}]) AS rule_name,
       unnest([{format_and_join("{0}", _RULES)}]) AS hit
FROM ({STOCKS_WITH_RULE_FLAGS})
"""

SIGNAL_EPISODES_SQL = f"""
SELECT rule_name, symbol, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_bars,
       max(ts) = max(last_ts) AS is_open
FROM (
    SELECT *, max(ts) OVER (PARTITION BY symbol) AS last_ts,
           sum((NOT hit)::INT) OVER (PARTITION BY symbol, rule_name ORDER BY ts) AS misses
    FROM ({RULE_FLAGS})
)
WHERE hit GROUP BY rule_name, symbol, misses
"""

ALERT_COOLDOWN_SQL = f"""
WITH RECURSIVE hits AS MATERIALIZED (SELECT * FROM ({RULE_FLAGS}) WHERE hit), sent AS (
    SELECT rule_name, symbol, min(ts) AS sent_at FROM hits GROUP BY ALL
    UNION ALL
    SELECT rule_name, symbol, min(ts) FROM sent JOIN hits USING (rule_name, symbol)
    WHERE ts >= sent_at + INTERVAL 168 HOUR GROUP BY ALL
)
SELECT rule_name, symbol, sent_at AS ts, count(*) - 1 AS n_suppressed
FROM sent JOIN hits USING (rule_name, symbol)
WHERE hits.ts >= sent_at AND hits.ts < sent_at + INTERVAL 168 HOUR
GROUP BY rule_name, symbol, sent_at
"""

MOVING_AVERAGE_CROSSOVERS_SQL = f"""
SELECT kind, symbol, ts, if(fast > slow, 'up', 'down') AS direction, fast, slow FROM (
    SELECT symbol, ts, unnest(['sma', 'ema']) AS kind, unnest([sma_50, ema_50]) AS fast,
           unnest([sma_200, ema_200]) AS slow
    FROM ({MOVING_AVERAGE_PANEL_SQL})
)
WHERE abs(fast - slow) > 1e-9 * abs(slow)
QUALIFY (fast > slow) <> lag(fast > slow) OVER (PARTITION BY kind, symbol ORDER BY ts)
"""

OVERSOLD_THEN_CROSS_SQL = f"""
WITH bars AS MATERIALIZED ({STOCKS_WITH_RULE_FLAGS})
SELECT symbol, cross_ts, count(*) AS n_oversold, min(ts) AS first_oversold_ts,
       max(ts) AS last_oversold_ts
FROM (
    SELECT symbol, ts AS cross_ts FROM bars
    QUALIFY ema_200_cross AND NOT lag(ema_200_cross) OVER {_BARS}
) JOIN bars USING (symbol)
WHERE rsi_oversold AND ts < cross_ts AND ts >= cross_ts - INTERVAL 720 HOUR
GROUP BY ALL
"""

SUPPORT_OUTCOMES_SQL = f"""
WITH bars AS MATERIALIZED ({STOCKS_WITH_RULE_FLAGS})
SELECT test.symbol, test.ts AS start_ts, coalesce(outcome, 'open') AS outcome, ending.ts AS end_ts,
       ending.bar_no - test.bar_no AS n_bars
FROM (
    SELECT * FROM bars QUALIFY ema_200_support AND NOT lag(ema_200_support) OVER {_BARS}
) test ASOF LEFT JOIN (
    SELECT *, CASE WHEN price > 1.05 * ema_200 THEN 'bounced'
                   WHEN price < 0.98 * ema_200 THEN 'broke' END AS outcome
    FROM bars WHERE outcome IS NOT NULL
) ending ON test.symbol = ending.symbol AND test.ts < ending.ts
"""

MARKET_BREADTH_SQL = f"""
SELECT *, (sum(n_up - n_down) OVER (ORDER BY ts))::BIGINT AS advance_decline FROM (
    SELECT ts, count(price) AS n_priced, count(*) FILTER (change > 0) AS n_up,
           count(*) FILTER (change < 0) AS n_down, count(*) FILTER (rsi <= 30) AS n_oversold,
           count(*) FILTER (price >= ema_200) / nullif(count(price), 0) AS above_share
    FROM ({with_ema_and_rsi(STOCK_PRICES)}) GROUP BY ts
)
"""

DAILY_TOP_CANDIDATES_SQL = f"""
SELECT ts, (row_number() OVER best_first)::INT AS place, symbol, len(signals)::INT AS n_signals,
       array_to_string(signals, ' ') AS signals, rsi
FROM ({REPLAYED_STOCK_BARS}) bar WHERE len(bar.signals) > 0
WINDOW best_first AS (PARTITION BY ts ORDER BY len(bar.signals) DESC, round(rsi, 6) NULLS LAST, pos)
QUALIFY place <= 10
"""

RELATIVE_STRENGTH_RANKS_SQL = f"""
WITH weeks AS (SELECT * FROM ({WEEKLY_BARS_SQL}) WHERE adj_close > 0)
SELECT *, rank() OVER (PARTITION BY week_end ORDER BY strength DESC) AS place,
       (rank() OVER (PARTITION BY week_end ORDER BY strength) - 1)
           / count(*) OVER (PARTITION BY week_end) AS weaker_share
FROM (
    SELECT later.symbol, later.week_end, later.adj_close / earlier.adj_close AS strength
    FROM weeks later JOIN weeks earlier
      ON later.symbol = earlier.symbol AND later.week_end = earlier.week_end + 26 * 7
)
"""

SECTOR_SIGNAL_SUMMARY_SQL = f"""
WITH members AS (
    SELECT symbol, coalesce((
        SELECT sector FROM sector_names WHERE contains(line, sector)
        ORDER BY strpos(line, sector), length(sector) DESC LIMIT 1
    ), '') AS sector,
    unnest(['RSI', 'EMA_200', 'EMA_50', 'EMA_200_vicinity', 'weekly_stochRSI']) AS signal
    FROM ({WATCHLIST}) JOIN watchlist_lines ON line_no = pos
)
SELECT sector, signal, count(*) AS n_listed, count(ts) AS n_hits, n_hits / n_listed AS hit_share,
       sum(count(ts)) OVER w / sum(count(*)) OVER w AS overall_share
FROM members LEFT JOIN ({EQUITY_SCREEN_SQL}) USING (symbol, signal)
GROUP BY sector, signal WINDOW w AS (PARTITION BY signal)
"""

SIGNAL_COOCCURRENCE_SQL = f"""
WITH flags AS MATERIALIZED ({RULE_FLAGS})
SELECT a.rule_name AS rule_a, b.rule_name AS rule_b, count(*) FILTER (a.hit) AS n_a,
       count(*) FILTER (b.hit) AS n_b, count(*) FILTER (a.hit AND b.hit) AS n_both,
       n_both * count(*) / nullif(n_a * n_b, 0) AS lift
FROM flags a JOIN flags b USING (symbol, ts) WHERE a.rule_name < b.rule_name GROUP BY 1, 2
"""

SIGNAL_FORWARD_RETURNS_SQL = f"""
SELECT signal, horizon, count(*) AS n_measured, avg(ret) AS mean_return,
       median(ret) AS median_return, avg((ret > 0)::INT) AS win_rate
FROM (
    SELECT unnest(signals || ['ALL']) AS signal, horizon, ret FROM (
        SELECT signals, unnest([5, 20, 60]) AS horizon, unnest(returns) AS ret
        FROM (SELECT *, [{format_and_join(_RETURN, (5, 20, 60))}] AS returns FROM ({REPLAYED_STOCK_BARS}))
    )
)
WHERE ret IS NOT NULL GROUP BY ALL
"""

RSI_PARAMETER_SWEEP_SQL = f"""
SELECT period, threshold, count(*) FILTER (hit) AS n_hits,
       count(DISTINCT symbol) FILTER (hit) AS n_symbols, count(ret) FILTER (hit) AS n_measured,
       avg(ret) FILTER (hit) AS mean_return
FROM (
    SELECT *, reading <= threshold AS hit FROM (
        SELECT *, unnest([20, 25, 30, 35]) AS threshold FROM (
            SELECT symbol, {_RETURN.format(20)} AS ret, unnest([7, 14, 21, 28]) AS period,
                   unnest([rsi_7, rsi_14, rsi_21, rsi_28]) AS reading
            FROM ({with_ema_and_rsi(STOCK_PRICES, periods=(7, 14, 21, 28))})
        )
    )
)
GROUP BY ALL
"""


def _band_sweep_query(prices_sql: str, profile: str) -> str:
    hit_condition = (
        "bar_no >= 5 AND ratio BETWEEN 1 - band_pct / 100 AND 1 + band_pct / 100"
    )
    return f"""
    SELECT '{profile}' AS profile, span, band_pct, count(*) FILTER ({hit_condition}) AS n_hits,
           count(ret) FILTER ({hit_condition}) AS n_measured, avg(ret) FILTER ({hit_condition}) AS mean_return
    FROM (
        SELECT *, unnest([1, 2, 3, 5]) AS band_pct FROM (
            SELECT bar_no, {_RETURN.format(20)} AS ret, unnest({list(MOVING_AVERAGE_PERIODS)}) AS span,
                   unnest([{format_and_join("ema_{0} / nullif(price, 0)", MOVING_AVERAGE_PERIODS)}]) AS ratio
            FROM ({with_ema_and_rsi(prices_sql, MOVING_AVERAGE_PERIODS)})
        )
    )
    GROUP BY span, band_pct
    """


EMA_BAND_SWEEP_SQL = f"""
({_band_sweep_query(STOCK_PRICES, "equity")}) UNION ALL ({_band_sweep_query(COIN_PRICES, "crypto")})
"""

WALK_FORWARD_RSI_THRESHOLD_SQL = f"""
WITH bars AS MATERIALIZED (
    SELECT symbol, date_trunc('month', ts)::DATE AS month_start, rsi,
           {_LATER.format(20)} > price AS won, lead(ts, 20) OVER {_BARS} AS known_at
    FROM ({with_ema_and_rsi(STOCK_PRICES)})
), months AS (SELECT DISTINCT symbol, month_start FROM bars), best AS (
    SELECT symbol, trial.month_start, threshold, count(*) FILTER (won) / count(*) AS past_win_rate
    FROM (SELECT *, unnest([20, 25, 30, 35, 40]) AS threshold FROM months) trial
    JOIN bars USING (symbol)
    WHERE rsi <= threshold AND won IS NOT NULL AND known_at < trial.month_start
    GROUP BY symbol, trial.month_start, threshold HAVING count(*) >= 5
    QUALIFY row_number() OVER (PARTITION BY symbol, trial.month_start
                               ORDER BY past_win_rate DESC, threshold) = 1
)
SELECT symbol, month_start, coalesce(best.threshold, 30) AS threshold, past_win_rate,
       count(won) FILTER (rsi <= coalesce(best.threshold, 30)) AS n_hits,
       count(*) FILTER (won AND rsi <= coalesce(best.threshold, 30)) AS n_wins
FROM bars LEFT JOIN best USING (symbol, month_start) GROUP BY ALL
"""
