"""DuckDB SQL reference queries for the cleaned inputs, used to cross-check the Spark code.

Like the reference queries in the other packages, they favour readability over performance. Each
input table must be registered as a view with the same name.
"""

LISTINGS = """
SELECT 'stocks' AS source, stock_id AS symbol_id, symbol, description, sector_id FROM stocks
UNION ALL
SELECT 'markets', market_id, symbol, description, NULL FROM markets
"""

SYMBOL_UNIVERSE = f"""
SELECT source, symbol_id, symbol, description,
       count(*) OVER (PARTITION BY symbol_id) > 1 AS id_shared,
       count(symbol) OVER (PARTITION BY symbol) AS n_listings
FROM ({LISTINGS})
"""

DELIVERIES = """
SELECT symbol,
       CASE WHEN regexp_matches(bar_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND bar_time >= '0001'
            THEN TRY_CAST(bar_time[:10] AS DATE) END AS date,
       CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
       CASE WHEN isfinite(high_price) THEN high_price END AS high_price,
       CASE WHEN isfinite(low_price) THEN low_price END AS low_price,
       CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
       volume, bar_id, fetched_at
FROM price_bars
"""

# Queries whose names end in AS_OF are templates for ``render_run_sql``.
BARS_AS_OF = f"""
SELECT * EXCLUDE (fetched_at) FROM ({DELIVERIES})
WHERE date BETWEEN DATE '$as_of' - INTERVAL 24 YEAR AND DATE '$as_of' AND $fetched
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, bar_id DESC) = 1
"""

RESPONSES = """
SELECT payload_id, series_id, fetched_at,
       coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false)
           AS is_object,
       CASE WHEN NOT is_object THEN NULL
            WHEN json_type(payload, '$.observations') = 'ARRAY'
            THEN json_extract(payload, '$.observations[*]') END AS elements
FROM (SELECT DISTINCT * FROM macro_payloads)
"""

ELEMENTS = rf"""
SELECT payload_id, series_id, fetched_at, slot, value_text,
       CASE WHEN regexp_full_match(date_text, '\d\d\d\d-\d\d-\d\d') AND date_text >= '0001'
            THEN TRY_CAST(date_text AS DATE) END AS date,
       CASE WHEN regexp_full_match(value_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(TRY_CAST(value_text AS DOUBLE))
            THEN TRY_CAST(value_text AS DOUBLE) END AS value
FROM (SELECT *, element ->> 'date' AS date_text, element ->> 'value' AS value_text
      FROM (SELECT payload_id, series_id, fetched_at, unnest(elements) AS element,
                   generate_subscripts(elements, 1) AS slot
            FROM ({RESPONSES})))
"""

MACRO_PAYLOAD_CHECKS = f"""
WITH findings AS (
    SELECT payload_id, count(*) AS n, count(date) AS n_dates, count(DISTINCT date) AS n_distinct,
           bool_or(value_text <> '' AND value IS NULL) AS has_bad_value
    FROM ({ELEMENTS}) GROUP BY payload_id)
SELECT payload_id, series_id,
       CASE WHEN NOT is_object THEN 'bad_json' WHEN n IS NULL THEN 'no_observations'
            WHEN n_dates < n THEN 'bad_date' WHEN has_bad_value THEN 'bad_value'
            WHEN n_distinct < n THEN 'repeated_date' ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN n END AS n_observations
FROM ({RESPONSES}) LEFT JOIN findings USING (payload_id)
"""

OBSERVATIONS_AS_OF = f"""
SELECT series_id, date, value, payload_id FROM ({ELEMENTS})
WHERE date <= DATE '$as_of' AND payload_id IN (
    SELECT last(payload_id ORDER BY fetched_at, payload_id) FROM macro_payloads
    WHERE $fetched
      AND payload_id IN (SELECT payload_id FROM ({MACRO_PAYLOAD_CHECKS}) WHERE status = 'ok')
    GROUP BY series_id)
"""


def render_run_sql(
    template: str, as_of: str = "2025-06-27", fetched: str = "true"
) -> str:
    """Render a SQL template with the run date and the delivery filter predicate."""
    return template.replace("$as_of", as_of).replace("$fetched", fetched)


CURRENT_BARS = render_run_sql(BARS_AS_OF)
MACRO_OBSERVATIONS = render_run_sql(OBSERVATIONS_AS_OF)

REFETCHED_SYMBOL_BARS = f"""
SELECT * FROM ({CURRENT_BARS}) WHERE symbol IN (
    SELECT symbol FROM price_bars WHERE fetched_at >= TIMESTAMPTZ '2025-06-29 00:00:00+00')
"""
