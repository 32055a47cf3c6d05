"""DuckDB SQL reference queries that validate the Spark features using standard window frames."""

from collections.abc import Sequence
from itertools import pairwise

from tickloom.sources.duckdb_sql import (
    BARS_AS_OF,
    LISTINGS,
    MACRO_OBSERVATIONS,
    MACRO_PAYLOAD_CHECKS,
    OBSERVATIONS_AS_OF,
    render_run_sql,
)

_HORIZONS = (2, 5, 20, 60, 250, 1000)
_CUTOFF = "CAST(DATE '$as_of' - INTERVAL 20 YEAR AS DATE)"
_SERIES = "PARTITION BY symbol ORDER BY date"
_INDICATOR_NAMES = (
    "moving_average price_to_mean trend volatility rsi stochastic_k stochastic_d obv macd_histogram"
).split()
_BAR_CODES = {
    "open_price": 10,
    "high_price": 11,
    "low_price": 12,
    "close_price": 13,
    "volume": 20,
}


def _divide_sql(numerator: str, denominator: str) -> str:
    return f"""CASE WHEN {denominator} <> 0 THEN ({numerator}) / ({denominator})
        WHEN {denominator} = 0 AND {numerator} <> 0 THEN sign({numerator}) * 'inf'::DOUBLE END"""


def _full_window_agg_sql(agg_func: str, column: str, horizon: int) -> str:
    is_full = f"count({column}) OVER frame = {horizon}"
    return f"CASE WHEN {is_full} THEN {agg_func}({column}) OVER frame END"


def _window_clause_sql(horizon: int) -> str:
    return f"WINDOW series AS ({_SERIES}), frame AS ({_SERIES} ROWS {horizon - 1} PRECEDING)"


def _price_changes_sql(price: str) -> str:
    """Build SQL adding each bar's row number, price changes, signed volume and null-gap length."""
    return f"""
    SELECT *, row_number() OVER series AS n, price - lag(price) OVER series AS move,
           filled / nullif(lag(filled) OVER series, 0) - 1 AS bar_return,
           CASE WHEN lead(price) OVER series > price THEN 1 ELSE -1 END * volume::HUGEINT AS signed,
           row_number() OVER (PARTITION BY symbol, n_known_before ORDER BY date) - 1 AS gap
    FROM (SELECT *, {price} AS price, last_value({price} IGNORE NULLS) OVER ({_SERIES}) AS filled,
                 count({price}) OVER ({_SERIES}) - ({price} IS NOT NULL)::INT AS n_known_before
          FROM ({BARS_AS_OF}))
    WINDOW series AS ({_SERIES})"""


def _windowed_indicator_sql(attribute_id: int, h: int) -> str:
    mean = _full_window_agg_sql("avg", "price", h)
    lagged_price = f"lag(price, {h}) OVER series"
    low = _full_window_agg_sql("min", "low_price", h)
    high = _full_window_agg_sql("max", "high_price", h)
    avg_gain = "coalesce(avg(move) FILTER (move >= 0) OVER frame, 0.01)"
    avg_loss = "coalesce(avg(-move) FILTER (move < 0) OVER frame, 0.01)"
    stochastic_k = _divide_sql(f"price - {low}", f"{high} - {low}")
    value_exprs = {
        1: mean,
        2: _divide_sql("price", mean),
        3: _divide_sql(f"price - {lagged_price}", lagged_price) + " * 100",
        4: _full_window_agg_sql("stddev_samp", "bar_return", h),
        5: f"100 - 100 / (1 + {avg_gain} / {avg_loss})",
        6: stochastic_k,
        7: "(k + lag(k) OVER series + lag(k, 2) OVER series) / 3",
        8: _full_window_agg_sql("sum", "signed", h),
    }
    sources = {
        7: f"""(SELECT *, CASE WHEN isfinite(raw) THEN raw END AS k
                FROM (SELECT symbol, date, {stochastic_k} AS raw FROM steps {_window_clause_sql(h)}))""",
        8: "steps WHERE volume IS NOT NULL",
    }
    return f"""
    SELECT symbol, date, {attribute_id} AS attribute_id, {h} AS horizon,
           CAST({value_exprs[attribute_id]} AS DOUBLE) AS value
    FROM {sources.get(attribute_id, "steps")} {_window_clause_sql(h)}"""


def _ema_update_sql(prev_ema: str, horizon: str) -> str:
    alpha = f"(1 / (1 + {horizon}))"
    decay = f"pow(1 - {alpha}, gap + 1)"
    return f"coalesce(({decay} * {prev_ema} + {alpha} * price) / ({decay} + {alpha}), {prev_ema})"


def _macd_sql(horizon_pairs: Sequence[tuple[int, int]]) -> str:
    """Build a recursive CTE for the fast EMA, slow EMA and signal line of each horizon pair."""
    fast_ema = _ema_update_sql("fast_mean", "fast")
    slow_ema = _ema_update_sql("slow_mean", "slow")
    return f"""
    WITH RECURSIVE walk AS (
        SELECT symbol, date, n, fast, slow, price AS fast_mean, price AS slow_mean,
               0::DOUBLE AS signal
        FROM (SELECT *, unnest({[p[0] for p in horizon_pairs]}) AS fast,
                     unnest({[p[1] for p in horizon_pairs]}) AS slow
              FROM steps WHERE price IS NOT NULL AND n_known_before = 0)
        UNION ALL
        SELECT steps.symbol, steps.date, steps.n, fast, slow, {fast_ema}, {slow_ema},
               0.9 * signal + 0.1 * ({fast_ema} - {slow_ema})
        FROM walk JOIN steps ON steps.symbol = walk.symbol AND steps.n = walk.n + 1)
    SELECT * FROM walk"""


def _union_indicators_sql(
    attribute_ids: Sequence[int], horizons: Sequence[int] = _HORIZONS
) -> str:
    queries = [
        _windowed_indicator_sql(code, h)
        for code in attribute_ids
        if code != 9
        for h in horizons
    ]
    if 9 in attribute_ids:
        queries.append(f"""
        SELECT symbol, date, 9 AS attribute_id, fast AS horizon,
               fast_mean - slow_mean - signal AS value
        FROM ({_macd_sql(list(pairwise(horizons)))})""")
    return f"SELECT * FROM ({' UNION ALL '.join(queries)}) WHERE value IS NOT NULL"


def _retention_filter_sql(statement: str, price: str = "open_price") -> str:
    return f"""
    WITH steps AS MATERIALIZED ({_price_changes_sql(price)})
    SELECT * FROM ({statement}) WHERE date >= {_CUTOFF}"""


def _indicator_query_sql(attribute_id: int) -> str:
    query = f"SELECT * EXCLUDE (attribute_id) FROM ({_union_indicators_sql([attribute_id])})"
    return render_run_sql(_retention_filter_sql(query))


def _price_channel_sql(h: int) -> str:
    return f"""
    SELECT symbol, date, {h} AS horizon, channel_low, channel_high,
           CASE WHEN price > lag(channel_high) OVER ({_SERIES}) THEN 1
                WHEN price < lag(channel_low) OVER ({_SERIES}) THEN -1 ELSE 0 END AS breakout
    FROM (SELECT *, {_full_window_agg_sql("min", "low_price", h)} AS channel_low,
                 {_full_window_agg_sql("max", "high_price", h)} AS channel_high FROM steps {_window_clause_sql(h)})
    QUALIFY coalesce(channel_low, channel_high) IS NOT NULL"""


def _levels_sql(observations: str, catalogue: str) -> str:
    return f"""
    SELECT series_id, date, attribute_id,
           CASE WHEN attribute_id = 15 THEN {_divide_sql("observed", "base")} ELSE observed END AS value
    FROM (SELECT series_id, date, value AS observed,
                 lag(value, 12) OVER (PARTITION BY series_id ORDER BY date) AS base,
                 CASE indicator_kind WHEN 'interest' THEN 14 WHEN 'inflation' THEN 15
                      WHEN 'unemployment' THEN 16 END AS attribute_id
          FROM ({observations}) JOIN {catalogue} USING (series_id))
    WHERE attribute_id IN (14, 16) OR (attribute_id = 15 AND value IS NOT NULL)"""


def _levels_and_changes_sql(levels_query: str) -> str:
    changes_query = " UNION ALL ".join(
        f"""SELECT series_id, date, attribute_id + 3, {h},
                   value - lag(value, {h}) OVER (PARTITION BY series_id ORDER BY date) AS change
            FROM levels QUALIFY NOT isnan(change)""" for h in (1, 3, 12, 48)
    )
    return f"""
    WITH levels AS MATERIALIZED ({levels_query})
    SELECT series_id, date, attribute_id, 0 AS horizon, value FROM levels UNION ALL {changes_query}"""


def _carry_forward_sql(levels_query: str) -> str:
    return f"""
    WITH every AS MATERIALIZED ({_levels_and_changes_sql(levels_query)})
    SELECT * FROM every WHERE date >= {_CUTOFF}
    UNION
    SELECT * FROM every WHERE date <= {_CUTOFF}
    QUALIFY row_number() OVER (
        PARTITION BY series_id, attribute_id ORDER BY horizon DESC, date DESC) = 1"""


_ALL_INDICATORS = _union_indicators_sql(range(1, 10))
_BAR_VALUES = " UNION ALL ".join(
    f"""SELECT symbol, date, {code} AS attribute_id, 0 AS horizon, {column}::DOUBLE AS value
        FROM steps"""
    for column, code in _BAR_CODES.items()
)
SYMBOL_FACTS_AS_OF = _retention_filter_sql(f"{_ALL_INDICATORS} UNION ALL {_BAR_VALUES}")

MOVING_AVERAGE = _indicator_query_sql(1)
PRICE_TO_MEAN = _indicator_query_sql(2)
TREND = _indicator_query_sql(3)
VOLATILITY = _indicator_query_sql(4)
RSI = _indicator_query_sql(5)
STOCHASTIC_K = _indicator_query_sql(6)
STOCHASTIC_D = _indicator_query_sql(7)
OBV = _indicator_query_sql(8)
MACD_HISTOGRAM = _indicator_query_sql(9)
BAR_FACTS = render_run_sql(_retention_filter_sql(_BAR_VALUES))
PRICE_CHANNEL = render_run_sql(
    _retention_filter_sql(" UNION ALL ".join(map(_price_channel_sql, _HORIZONS)))
)

DAILY_RETURNS = render_run_sql(
    _retention_filter_sql(
        "SELECT symbol, date, bar_return AS value FROM steps WHERE isfinite(bar_return)"
    )
)

EXPONENTIAL_AVERAGE = render_run_sql(_retention_filter_sql(f"""
    SELECT symbol, date, fast AS horizon, fast_mean AS value
    FROM ({_macd_sql([(h, h) for h in _HORIZONS])})"""))

CUSTOM_CLOSE_INDICATORS = render_run_sql(
    _retention_filter_sql(
        _union_indicators_sql(range(1, 10), (12, 26, 50, 200)), "close_price"
    )
)

FEATURES_KNOWN_AT_OPEN = render_run_sql(_retention_filter_sql(f"""
    SELECT symbol, CASE WHEN attribute_id IN (6, 7, 8) THEN next_date ELSE date END AS date,
           attribute_id, horizon, value
    FROM ({_ALL_INDICATORS})
    JOIN (SELECT symbol, date, lead(date) OVER ({_SERIES}) AS next_date FROM steps)
    USING (symbol, date)"""))

PRICE_FACTS_AS_OF = f"""
WITH offered AS MATERIALIZED (
    SELECT date, symbol_id, attribute_id, horizon, value
    FROM ({SYMBOL_FACTS_AS_OF}) JOIN ({LISTINGS}) USING (symbol))
SELECT * FROM offered WHERE NOT EXISTS (
    SELECT 1 FROM offered GROUP BY date, symbol_id, attribute_id, horizon HAVING count(*) > 1)
"""

SYMBOL_FACTS = render_run_sql(SYMBOL_FACTS_AS_OF)
PRICE_FACTS = render_run_sql(PRICE_FACTS_AS_OF)

_CELLS = {
    f"{name}_{h}": f"attribute_id = {code} AND horizon = {h}"
    for code, name in enumerate(_INDICATOR_NAMES, start=1)
    for h in (_HORIZONS[:-1] if code == 9 else _HORIZONS)
} | {column: f"attribute_id = {code}" for column, code in _BAR_CODES.items()}

FEATURE_MATRIX = f"""
SELECT symbol_id, date,
       {", ".join(f"max(value) FILTER ({predicate}) AS {name}" for name, predicate in _CELLS.items())}
FROM ({PRICE_FACTS}) GROUP BY symbol_id, date
"""

INDICATOR_MATRIX = f"""
SELECT * EXCLUDE ({", ".join(_BAR_CODES)}) FROM (
    SELECT symbol, date,
           {", ".join(f"max(value) FILTER ({predicate}) AS {name}" for name, predicate in _CELLS.items())}
    FROM ({SYMBOL_FACTS}) GROUP BY symbol, date)
"""

LATEST_FACTS = f"""
SELECT source, symbol_id, symbol, sector, newest.attribute_id, attribute_name, horizon, date, value
FROM (SELECT * FROM ({SYMBOL_FACTS})
      QUALIFY date = max(date) OVER (PARTITION BY symbol, attribute_id, horizon)) AS newest
JOIN ({LISTINGS}) USING (symbol)
LEFT JOIN (SELECT sector_id, description AS sector FROM sectors) USING (sector_id)
LEFT JOIN attribute_codes ON attribute_codes.attribute_id = newest.attribute_id
"""

_NATIONAL_CATALOGUE = """(
    VALUES ('FEDFUNDS', 'interest'), ('CPIAUCNS', 'inflation'), ('UNRATE', 'unemployment')
) AS national_series (series_id, indicator_kind)"""

MACRO_LEVELS = _levels_sql(MACRO_OBSERVATIONS, "macro_series")
MACRO_CHANGES = (
    f"SELECT * FROM ({_levels_and_changes_sql(MACRO_LEVELS)}) WHERE horizon > 0"
)
SERIES_FACTS = render_run_sql(_carry_forward_sql(MACRO_LEVELS))

MACRO_FACTS_AS_OF = f"""
SELECT * EXCLUDE (series_id)
FROM ({_carry_forward_sql(_levels_sql(OBSERVATIONS_AS_OF, _NATIONAL_CATALOGUE))})
WHERE 3 = (
    SELECT count(DISTINCT series_id)
    FROM macro_payloads JOIN {_NATIONAL_CATALOGUE} USING (series_id)
    WHERE $fetched
      AND payload_id IN (SELECT payload_id FROM ({MACRO_PAYLOAD_CHECKS}) WHERE status = 'ok'))
"""

MACRO_FACTS = render_run_sql(MACRO_FACTS_AS_OF)

MACRO_CARRY_IN_BY_HORIZON = render_run_sql(f"""
SELECT series_id, attribute_id, horizon, date, value, CAST({_CUTOFF} - date AS INT) AS age_days
FROM ({_levels_and_changes_sql(MACRO_LEVELS)}) WHERE date <= {_CUTOFF}
QUALIFY date = max(date) OVER (PARTITION BY series_id, attribute_id, horizon)
""")

_VINTAGES = f"""
SELECT DISTINCT series_id AS series, indicator_kind, greatest(observation_date, release_date) AS day
FROM macro_releases JOIN {_NATIONAL_CATALOGUE} USING (series_id)
"""

_PUBLISHED = f"""
SELECT {{'series': series, 'day': day}} AS series_id, observation_date AS date,
       CASE WHEN isfinite(value) THEN value END AS value
FROM ({_VINTAGES})
JOIN macro_releases AS r ON r.series_id = series AND observation_date <= day AND release_date <= day
QUALIFY row_number() OVER (
    PARTITION BY series, day, observation_date ORDER BY release_date DESC, release_id DESC) = 1
"""

_VINTAGE_KINDS = f"""(
    SELECT {{'series': series, 'day': day}} AS series_id, indicator_kind FROM ({_VINTAGES}))"""

# Point-in-time facts per series and release date. A vintage with no facts gets a null-filled row.
PUBLISHED_MACRO_FACTS = f"""
SELECT indicator_kind, series_id.day AS day, date, attribute_id, horizon, value
FROM {_VINTAGE_KINDS}
LEFT JOIN ({_levels_and_changes_sql(_levels_sql(_PUBLISHED, _VINTAGE_KINDS))}) USING (series_id)
"""
