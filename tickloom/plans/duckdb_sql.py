"""DuckDB reference queries that independently compute the expected output of the batch jobs."""

from tickloom.features.duckdb_sql import (
    MACRO_FACTS_AS_OF,
    PRICE_FACTS,
    PRICE_FACTS_AS_OF,
)
from tickloom.sources.duckdb_sql import (
    BARS_AS_OF,
    CURRENT_BARS,
    LISTINGS,
    render_run_sql,
)

ALL_FACTS_AS_OF = f"""
SELECT 'price_facts' AS table_name, * FROM ({PRICE_FACTS_AS_OF})
UNION ALL BY NAME
SELECT 'macro_facts' AS table_name, 0::BIGINT AS symbol_id, * FROM ({MACRO_FACTS_AS_OF})
"""

_BAR_VALUES = "row(open_price, high_price, low_price, close_price, volume)"

TABLE_INVENTORY = """
SELECT 'stocks' AS table_name, 'stock_id,symbol,description,sector_id' AS column_names,
       count(*) AS n_rows FROM stocks
UNION ALL SELECT 'markets', 'market_id,symbol,description', count(*) FROM markets
UNION ALL SELECT 'sectors', 'sector_id,symbol,description', count(*) FROM sectors
UNION ALL SELECT 'attribute_codes', 'attribute_id,attribute_name', count(*) FROM attribute_codes
UNION ALL SELECT 'price_facts', 'date,symbol_id,attribute_id,horizon,value', 0
UNION ALL SELECT 'macro_facts', 'date,attribute_id,horizon,value', 0
"""

NIGHTLY_SUMMARY = f"""
SELECT table_name, attribute_id, horizon, count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(*) FILTER (isinf(value)) AS n_infinite,
       min(date) AS first_date, max(date) AS last_date,
       avg(abs(value)) FILTER (isfinite(value)) AS mean_abs
FROM ({render_run_sql(ALL_FACTS_AS_OF)}) GROUP BY ALL
"""

NEXT_RUN_RESTATEMENT = f"""
SELECT table_name, attribute_id, horizon, count(was) AS n_before, count(stays) AS n_after,
       count(*) - count(was) AS n_added, count(*) - count(stays) AS n_removed,
       max(abs(new_value - old_value)) FILTER (isfinite(old_value) AND isfinite(new_value))
           AS max_shift
FROM (SELECT * RENAME (value AS old_value), true AS was FROM ({render_run_sql(ALL_FACTS_AS_OF)}))
FULL JOIN (SELECT * RENAME (value AS new_value), true AS stays
           FROM ({render_run_sql(ALL_FACTS_AS_OF, "2025-07-01")}))
USING (table_name, date, symbol_id, attribute_id, horizon)
GROUP BY ALL
"""

_KNOWN_AT_FILTER = "fetched_at <= TIMESTAMPTZ '2025-06-03 04:00:00+00'"

SERIES_AS_KNOWN = f"""
SELECT table_name, symbol_id, attribute_id, horizon, count(*) AS n_rows, max(date) AS last_date,
       last(value ORDER BY date) AS last_value
FROM ({render_run_sql(ALL_FACTS_AS_OF, "2025-06-02", _KNOWN_AT_FILTER)}) GROUP BY ALL
"""


def _render_with_fetch_cutoff(
    template: str, cutoff: str, as_of: str = "2025-06-27"
) -> str:
    return render_run_sql(
        template, as_of, f"fetched_at < TIMESTAMPTZ '{cutoff} 00:00:00+00'"
    )


def _bar_changes_sql(cutoff: str) -> str:
    return f"""
    SELECT * EXCLUDE (held, was),
           CASE WHEN was IS NULL THEN 'inserted'
                WHEN held IS DISTINCT FROM {_BAR_VALUES} THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM ({CURRENT_BARS})
    LEFT JOIN (SELECT symbol, date, {_BAR_VALUES} AS held, true AS was
               FROM ({_render_with_fetch_cutoff(BARS_AS_OF, cutoff)})) USING (symbol, date)"""


MERGED_BARS = _bar_changes_sql("2025-06-01")

FACTS_AFTER_CHANGES = f"""
WITH final AS MATERIALIZED ({PRICE_FACTS}),
flags AS (
    SELECT symbol, date, bool_or(action <> 'unchanged') OVER (PARTITION BY symbol) AS recomputed
    FROM ({_bar_changes_sql("2025-06-29")}))
SELECT final.*, recomputed
FROM final JOIN (flags JOIN ({LISTINGS}) USING (symbol)) USING (symbol_id, date)
UNION ALL
SELECT *, false FROM ({_render_with_fetch_cutoff(PRICE_FACTS_AS_OF, "2025-06-29")})
WHERE NOT EXISTS (SELECT 1 FROM final)
"""

_STAGES = " UNION ALL ".join(
    f"""SELECT {stage} AS loaded, table_name, symbol_id, count(*) AS n_rows,
               max(date) AS last_date, avg(abs(value)) FILTER (isfinite(value)) AS mean_abs
        FROM ({_render_with_fetch_cutoff(ALL_FACTS_AS_OF, cutoff, as_of)})
        GROUP BY table_name, symbol_id"""
    for stage, as_of, cutoff in [
        (1, "2025-05-30", "2025-06-01"),
        (2, "2025-05-30", "2025-06-28"),
        (3, "2025-06-27", "2025-06-29"),
        (4, "2025-06-27", "9999-01-01"),
    ]
)

TABLES_AFTER_EACH_STAGE = f"""
SELECT * EXCLUDE (loaded)
FROM (SELECT unnest([1, 2, 3, 4]) AS stage) JOIN ({_STAGES}) ON loaded <= stage
QUALIFY loaded = max(loaded) OVER (PARTITION BY stage, table_name)
"""


def _resume_dates_sql(old_cutoff: str, new_cutoff: str) -> str:
    """Build a query for each symbol's resume date, given two fetch cutoffs.

    This is the date of the bar preceding the first one that changed between the cutoffs.
    """
    return f"""
    SELECT symbol, min(coalesce(previous, date)) AS since
    FROM (SELECT *, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS previous
          FROM ({_render_with_fetch_cutoff(BARS_AS_OF, new_cutoff)}))
    LEFT JOIN (SELECT symbol, date, {_BAR_VALUES} AS held, true AS was
               FROM ({_render_with_fetch_cutoff(BARS_AS_OF, old_cutoff)})) USING (symbol, date)
    WHERE was IS NULL OR held IS DISTINCT FROM {_BAR_VALUES} GROUP BY symbol"""


_FETCH_CUTOFFS = ["2025-06-27", "2025-06-29", "9999-01-01"]
_RESUMED_LOADS = " UNION ALL ".join(
    f"SELECT {stage} AS loaded, * FROM ({_render_with_fetch_cutoff(PRICE_FACTS_AS_OF, cutoff)})"
    for stage, cutoff in enumerate(_FETCH_CUTOFFS, start=1)
)
_REWRITTEN_DAYS = " UNION ALL ".join(
    f"""SELECT {stage} AS writer, symbol_id, date FROM ({_render_with_fetch_cutoff(BARS_AS_OF, new_cutoff)})
        JOIN ({_resume_dates_sql(old_cutoff, new_cutoff)}) USING (symbol) JOIN ({LISTINGS}) USING (symbol)
        WHERE date >= since"""
    for stage, old_cutoff, new_cutoff in zip([2, 3], _FETCH_CUTOFFS, _FETCH_CUTOFFS[1:])
)

RESUMED_FACTS = f"""
SELECT date, symbol_id, attribute_id, horizon, value,
       coalesce(max(writer) FILTER (writer <= loaded), 1) AS stage
FROM (FROM ({_RESUMED_LOADS}) QUALIFY loaded = max(loaded) OVER ())
LEFT JOIN ({_REWRITTEN_DAYS}) USING (symbol_id, date)
GROUP BY 1, 2, 3, 4, 5
"""

_PERIODS = " UNION ALL ".join(
    f"""SELECT {stage} AS loaded, table_name, period, attribute_id, count(*) AS n_rows,
               max(date) AS last_date, avg(abs(value)) FILTER (isfinite(value)) AS mean_abs
        FROM (SELECT *, unnest([strftime(date, '%Y'), 'recent']) AS period
              FROM ({_render_with_fetch_cutoff(ALL_FACTS_AS_OF, cutoff)}))
        WHERE period <> 'recent' OR date > DATE '2024-06-27' GROUP BY 2, 3, 4"""
    for stage, cutoff in [(1, "2025-06-01"), (2, "9999-01-01")]
)

FACTS_BY_PERIOD = f"""
SELECT stage, table_name, period, periods.attribute_id, attribute_name, n_rows, last_date, mean_abs
FROM (SELECT unnest([1, 2]) AS stage) JOIN ({_PERIODS}) AS periods ON loaded <= stage
LEFT JOIN attribute_codes ON attribute_codes.attribute_id = periods.attribute_id
QUALIFY loaded = max(loaded) OVER (PARTITION BY stage, table_name)
"""
