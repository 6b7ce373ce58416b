"""DuckDB SQL that computes exact co-movement groups by comparing all pairs of stocks."""

from barsieve.plans.indicators.sql import DAILY_PRICE_CHANGE_SQL

RETURN_ENTRIES = f"""
SELECT symbol, ts, greatest(-0.2, least(0.2, ret)) AS entry FROM ({DAILY_PRICE_CHANGE_SQL})
WHERE ret <> 0 QUALIFY count(*) OVER (PARTITION BY symbol) >= 60
"""

COMOVEMENT_GROUPS_SQL = f"""
WITH RECURSIVE units AS MATERIALIZED (
    SELECT symbol, ts, entry / sqrt(sum(entry * entry) OVER (PARTITION BY symbol)) AS part
    FROM ({RETURN_ENTRIES})
), links AS MATERIALIZED (
    SELECT a.symbol, b.symbol AS peer FROM units a JOIN units b USING (ts)
    WHERE a.symbol <> b.symbol GROUP BY ALL HAVING sum(a.part * b.part) >= 0.9
), reach AS (
    SELECT DISTINCT symbol AS origin, symbol FROM units
    UNION
    SELECT origin, peer FROM reach JOIN links USING (symbol)
)
SELECT origin AS symbol, min(reach.symbol) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.symbol = origin) AS n_links
FROM reach GROUP BY origin
"""
