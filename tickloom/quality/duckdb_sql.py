"""DuckDB SQL versions of the quality reports, used to independently verify the Spark code."""

from tickloom.sources.duckdb_sql import (
    CURRENT_BARS,
    DELIVERIES,
    ELEMENTS,
    LISTINGS,
    MACRO_OBSERVATIONS,
    MACRO_PAYLOAD_CHECKS,
)

KEY_VIOLATIONS = f"""
SELECT *, count(*) AS n_rows FROM (
    SELECT 'symbol_id' AS check_name, symbol_id::VARCHAR AS key_text, false AS has_null
    FROM ({LISTINGS})
    UNION ALL SELECT 'symbol', coalesce(symbol, ''), symbol IS NULL FROM ({LISTINGS})
    UNION ALL SELECT 'bar', concat(symbol, '|', date), date IS NULL FROM ({DELIVERIES}))
GROUP BY check_name, key_text, has_null HAVING has_null OR count(*) > 1
"""

BAR_DEFECTS = f"""
SELECT * FROM (
    SELECT symbol, date, unnest([
        CASE WHEN open_price + high_price + low_price + close_price IS NULL
             THEN 'missing_price' END,
        CASE WHEN volume IS NULL THEN 'missing_volume' END,
        CASE WHEN least(open_price, high_price, low_price, close_price) <= 0
             THEN 'nonpositive_price' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END,
        CASE WHEN high_price < low_price THEN 'high_below_low' END,
        CASE WHEN open_price NOT BETWEEN low_price AND high_price THEN 'open_outside_range' END,
        CASE WHEN close_price NOT BETWEEN low_price AND high_price THEN 'close_outside_range' END
    ]) AS defect, bar_id
    FROM ({CURRENT_BARS}))
WHERE defect IS NOT NULL
"""

SYMBOL_COVERAGE = f"""
SELECT symbol, count(source) AS n_listings, count(landed) AS n_landed, count(date) AS n_bars,
       count(*) FILTER (date < DATE '2005-06-27') AS n_warmup,
       min(date) AS first_date, max(date) AS last_date,
       CASE WHEN n_listings = 0 THEN 'unlisted' WHEN n_bars = 0 THEN 'no_bars'
            WHEN last_date < DATE '2025-06-20' THEN 'stale' WHEN n_bars < 1002 THEN 'short'
            ELSE 'ok' END AS status
FROM (SELECT symbol, source FROM ({LISTINGS})
      UNION ALL BY NAME SELECT symbol, true AS landed FROM price_bars
      UNION ALL BY NAME SELECT symbol, date FROM ({CURRENT_BARS}))
WHERE symbol IS NOT NULL GROUP BY symbol
"""

BAR_GAPS = f"""
SELECT symbol, last_before, first_after, count(*)::INT AS missing_weekdays
FROM (SELECT *, unnest(range(last_before + 1, first_after, INTERVAL 1 DAY)) AS day
      FROM (SELECT symbol, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS last_before,
                   date AS first_after
            FROM ({CURRENT_BARS})))
WHERE isodow(day) <= 5 GROUP BY ALL HAVING count(*) >= 3
"""

MISSED_SESSIONS = f"""
WITH bars AS MATERIALIZED (SELECT symbol, date FROM ({CURRENT_BARS})),
days AS (
    SELECT symbol, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM bars GROUP BY symbol)
SELECT days.symbol, days.date, exchange_id, earlier.date AS last_before, later.date AS first_after
FROM days JOIN symbol_exchanges AS home ON home.symbol = days.symbol
ASOF JOIN bars AS earlier ON earlier.symbol = days.symbol AND earlier.date <= days.date
ASOF JOIN bars AS later ON later.symbol = days.symbol AND later.date >= days.date
WHERE earlier.date < later.date AND isodow(days.date) <= 5
  AND (SELECT bool_and(holiday_date <> days.date) FROM exchange_holidays
       WHERE exchange_id = home.exchange_id)
"""

FROZEN_PRICE_SPELLS = f"""
SELECT symbol, min(date) AS start_date, max(date) AS end_date, count(*) AS n_bars, open_price,
       count(*) FILTER (volume > 0) AS n_traded
FROM (SELECT *, row(open_price, high_price, low_price, close_price) AS prices,
             row_number() OVER (PARTITION BY symbol ORDER BY date)
             - row_number() OVER (PARTITION BY symbol, prices ORDER BY date) AS run
      FROM ({CURRENT_BARS}))
WHERE open_price IS NOT NULL GROUP BY symbol, prices, open_price, run HAVING count(*) >= 5
"""

SPLIT_RESTATEMENTS = f"""
WITH ratios AS MATERIALIZED (
    SELECT symbol, date,
           first(open_price ORDER BY fetched_at, bar_id) AS delivered,
           last(open_price ORDER BY fetched_at, bar_id) AS standing,
           delivered / nullif(standing, 0) AS ratio,
           0.02 + abs(0.005 / least(delivered, standing)) AS allowed,
           ln(CASE WHEN ratio > 0 THEN ratio END) AS shift
    FROM ({DELIVERIES}) WHERE date BETWEEN DATE '2001-06-27' AND DATE '2025-06-27'
    GROUP BY symbol, date),
restated AS (SELECT * FROM ratios WHERE abs(shift) > 0.02),
floors AS (
    SELECT DISTINCT symbol, shift AS lowest FROM restated AS own
    WHERE NOT EXISTS (SELECT 1 FROM restated WHERE symbol = own.symbol
                        AND shift < own.shift AND shift >= own.shift - 0.02))
SELECT *,
       (SELECT count(*) - n_bars FROM ratios
        WHERE symbol = stretches.symbol AND date BETWEEN first_date AND last_date) AS n_exceptions,
       (SELECT count(*) FROM ratios WHERE symbol = stretches.symbol
          AND date < first_date AND abs(shift) <= 0.02) AS n_stale_before
FROM (SELECT symbol, factor, min(date) AS first_date, max(date) AS last_date,
             count(*) FILTER (abs(shift - ln(factor)) <= allowed) AS n_bars
      FROM (SELECT restated.*, median(ratio) OVER (PARTITION BY restated.symbol, lowest) AS factor
            FROM restated ASOF JOIN floors ON floors.symbol = restated.symbol AND shift >= lowest)
      GROUP BY symbol, factor HAVING n_bars >= 20) AS stretches
"""

MACRO_SERIES_COVERAGE = f"""
SELECT series_id, indicator_kind, count(payload_id) AS n_responses,
       count(*) FILTER (verdict = 'ok') AS n_sound,
       last(newest ORDER BY fetched_at, payload_id) FILTER (verdict = 'ok') AS last_date,
       CASE WHEN series_id NOT IN (SELECT series_id FROM macro_series) THEN 'uncatalogued'
            WHEN coalesce(indicator_kind, '') NOT IN ('interest', 'inflation', 'unemployment')
                THEN 'unknown_kind'
            WHEN n_responses = 0 THEN 'no_response' WHEN n_sound = 0 THEN 'all_flawed'
            WHEN last(verdict ORDER BY fetched_at, payload_id) <> 'ok' THEN 'outdated'
            ELSE 'ok' END AS status
FROM (SELECT DISTINCT payload_id, series_id, fetched_at FROM macro_payloads)
JOIN (SELECT payload_id, status AS verdict FROM ({MACRO_PAYLOAD_CHECKS})) USING (payload_id)
LEFT JOIN (SELECT payload_id, max(date) AS newest FROM ({ELEMENTS}) GROUP BY ALL) USING (payload_id)
FULL JOIN macro_series USING (series_id)
GROUP BY series_id, indicator_kind
"""

MACRO_GAPS = f"""
SELECT series_id, horizon, count(*) AS n_compared, count(*) FILTER (span <> horizon) AS n_shifted,
       max(span)::INT AS max_months, min(date) FILTER (span <> horizon) AS first_shifted
FROM (SELECT *, month - lag(month, horizon) OVER (PARTITION BY series_id, horizon ORDER BY date)
                AS span
      FROM (SELECT *, year(date) * 12 + month(date) AS month, unnest([1, 3, 12, 48]) AS horizon
            FROM ({MACRO_OBSERVATIONS})))
WHERE span IS NOT NULL GROUP BY ALL
"""


def _versions(deliveries: str, entity_key: str, delivery_id: str, values: str) -> str:
    window = f"WINDOW history AS (PARTITION BY {entity_key}, date ORDER BY fetched_at, {delivery_id})"
    return f"""
    SELECT {entity_key}, date, (row_number() OVER history)::INT AS version, {values},
           fetched_at AS valid_from, lead(fetched_at) OVER history AS valid_to
    FROM (SELECT * FROM ({deliveries}) WHERE date IS NOT NULL {window}
          QUALIFY row({values}) IS DISTINCT FROM lag(row({values})) OVER history)
    {window}"""


_BAR_VERSIONS = _versions(
    f"SELECT DISTINCT * FROM ({DELIVERIES})",
    "symbol",
    "bar_id",
    "open_price, high_price, low_price, close_price, volume",
)

BAR_REVISIONS = f"""
SELECT * FROM ({_BAR_VERSIONS}) QUALIFY count(*) OVER (PARTITION BY symbol, date) > 1
"""

MACRO_VINTAGES = _versions(
    f"SELECT * FROM ({ELEMENTS}) QUALIFY slot = max(slot) OVER (PARTITION BY payload_id, date)",
    "series_id",
    "payload_id",
    "value",
)

EXACT_ACTIVITY = f"""
SELECT period, count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols,
       count(DISTINCT (symbol, date)) AS n_bars
FROM (SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period
      FROM ({DELIVERIES}) WHERE date IS NOT NULL)
GROUP BY period
"""
