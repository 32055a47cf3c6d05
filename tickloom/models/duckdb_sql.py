"""DuckDB reference queries that validate which rows the models score, and their known columns."""

from tickloom.features.duckdb_sql import MACRO_LEVELS, RSI, TREND, VOLATILITY
from tickloom.sources.duckdb_sql import CURRENT_BARS

DIRECTION_LABELS = f"""
SELECT symbol, date,
       (lead(open_price) OVER (PARTITION BY symbol ORDER BY date) > open_price)::INT AS label
FROM ({CURRENT_BARS}) QUALIFY label IS NOT NULL AND date >= DATE '2025-01-01'
"""

VOLATILITY_TARGETS = f"""
SELECT symbol, date, value AS current_volatility,
       lead(value, 20) OVER (PARTITION BY symbol ORDER BY date) AS target
FROM ({CURRENT_BARS})
LEFT JOIN (SELECT * FROM ({VOLATILITY}) WHERE horizon = 20) USING (symbol, date)
QUALIFY value + target IS NOT NULL AND date >= DATE '2025-01-01'
"""

HELD_OUT_OBSERVATIONS = f"""
SELECT series_id, date, value AS actual,
       lag(value) OVER (PARTITION BY series_id ORDER BY date) AS previous
FROM ({MACRO_LEVELS}) WHERE isfinite(value)
QUALIFY count(*) OVER (PARTITION BY series_id) >= 60
    AND row_number() OVER (PARTITION BY series_id ORDER BY date DESC) <= 12
"""


def _median_subquery(name: str, indicator_sql: str) -> str:
    return f"""(SELECT symbol, median(value) AS median_{name} FROM ({indicator_sql})
        WHERE horizon = 20 AND isfinite(value) GROUP BY symbol)"""


SYMBOL_PROFILES = f"""
SELECT * FROM {_median_subquery("volatility", VOLATILITY)}
JOIN {_median_subquery("trend", TREND)} USING (symbol)
JOIN {_median_subquery("rsi", RSI)} USING (symbol)
"""
