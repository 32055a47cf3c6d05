"""Brute-force DuckDB SQL reference queries, used to validate the Spark analyses independently."""

from tickloom.features.duckdb_sql import (
    DAILY_RETURNS,
    FEATURES_KNOWN_AT_OPEN,
    MACRO_FACTS,
    MACRO_LEVELS,
    MOVING_AVERAGE,
    PRICE_FACTS,
    PRICE_TO_MEAN,
    PUBLISHED_MACRO_FACTS,
    RSI,
    TREND,
    VOLATILITY,
)
from tickloom.features.macro import FEATURES, LEVEL_ATTRIBUTES
from tickloom.sources.duckdb_sql import CURRENT_BARS, MACRO_OBSERVATIONS

_RETAINED_BARS = f"SELECT * FROM ({CURRENT_BARS}) WHERE date >= DATE '2005-06-27'"

_MEMBER_RETURNS = f"""
SELECT * FROM ({DAILY_RETURNS})
JOIN (SELECT DISTINCT sector_id, symbol FROM stocks WHERE sector_id IS NOT NULL) USING (symbol)
"""

NEXT_RETURNS = f"""
SELECT symbol, date, next_date, next_return
FROM (SELECT symbol, date, lead(date) OVER (PARTITION BY symbol ORDER BY date) AS next_date
      FROM ({CURRENT_BARS}))
JOIN (SELECT symbol, date AS next_date, value AS next_return FROM ({DAILY_RETURNS}))
USING (symbol, next_date)
"""

MONTHLY_BARS = f"""
WITH months AS (
    SELECT symbol, date_trunc('month', date)::DATE AS month_start,
           arg_min(open_price, date) AS open_price, max(high_price) AS high_price,
           min(low_price) AS low_price, arg_max(close_price, date) AS close_price,
           sum(volume)::DOUBLE AS volume, count(*) AS n_bars
    FROM ({_RETAINED_BARS}) GROUP BY ALL)
SELECT months.*, months.close_price / nullif(previous.close_price, 0) - 1 AS month_return
FROM months LEFT JOIN months AS previous
ON previous.symbol = months.symbol AND previous.month_start + INTERVAL 1 MONTH = months.month_start
"""

AVERAGE_CROSSOVERS = f"""
WITH averages AS ({MOVING_AVERAGE})
SELECT symbol, date, fast, slow, CASE WHEN f.value > s.value THEN 'up' ELSE 'down' END AS direction
FROM averages AS f JOIN averages AS s USING (symbol, date)
JOIN (VALUES (2, 5), (5, 20), (20, 60), (60, 250), (250, 1000)) AS pairs (fast, slow)
ON f.horizon = fast AND s.horizon = slow
WHERE abs(f.value - s.value) > 1e-9 * greatest(1, abs(s.value))
QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol, fast ORDER BY date)
"""

RSI_EPISODES = f"""
SELECT symbol, min(date) AS start_date, max(date) AS end_date, zone, count(*) AS n_bars,
       CASE zone WHEN 'overbought' THEN max(value) ELSE min(value) END AS extreme,
       max(date) = max(final_date) AS ongoing
FROM (SELECT *, max(date) OVER (PARTITION BY symbol) AS final_date,
             row_number() OVER (PARTITION BY symbol ORDER BY date)
             - row_number() OVER (PARTITION BY symbol, zone ORDER BY date) AS run
      FROM (SELECT *, CASE WHEN round(value, 6) > 70 THEN 'overbought'
                           WHEN round(value, 6) < 30 THEN 'oversold' END AS zone
            FROM ({RSI}) WHERE horizon = 20))
WHERE zone IS NOT NULL GROUP BY symbol, zone, run
"""

MAX_DRAWDOWNS = f"""
WITH priced AS (
    SELECT *, max(open_price) OVER (PARTITION BY symbol ORDER BY date) AS peak
    FROM ({_RETAINED_BARS}) WHERE open_price > 0),
troughs AS (
    SELECT symbol, 1 - open_price / peak AS max_drawdown, date AS trough_date, peak AS top
    FROM priced
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY round(max_drawdown, 9) DESC, date) = 1)
SELECT symbol, max_drawdown,
       max(date) FILTER (date <= trough_date AND open_price = top) AS peak_date, trough_date,
       min(date) FILTER (date > trough_date AND open_price >= top AND max_drawdown > 0)
           AS recovery_date
FROM troughs JOIN priced USING (symbol) GROUP BY symbol, max_drawdown, trough_date
"""

INDICATOR_PREDICTIVE_POWER = f"""
SELECT attribute_id, horizon, count(*) AS n_symbols, sum(n)::BIGINT AS n_pairs,
       avg(correlation) AS mean_correlation, stddev_samp(correlation) AS sd_correlation
FROM (SELECT attribute_id, horizon, count(*) AS n, corr(value, next_return) AS correlation
      FROM ({FEATURES_KNOWN_AT_OPEN}) JOIN ({NEXT_RETURNS}) USING (symbol, date)
      WHERE isfinite(value) GROUP BY symbol, attribute_id, horizon
      HAVING n >= 60 AND stddev_samp(value) > 1e-6 AND stddev_samp(next_return) > 1e-6)
GROUP BY ALL
"""

MARKET_BREADTH = f"""
SELECT date, count(*) AS n_symbols, count(*) FILTER (value > 0) AS n_up,
       count(*) FILTER (value < 0) AS n_down, count(ratio) AS n_rated,
       count(*) FILTER (ratio > 1.000000001) AS n_above,
       (sum(n_up - n_down) OVER (ORDER BY date))::BIGINT AS advance_line
FROM ({_RETAINED_BARS})
LEFT JOIN ({DAILY_RETURNS}) USING (symbol, date)
LEFT JOIN (SELECT symbol, date, value AS ratio FROM ({PRICE_TO_MEAN}) WHERE horizon = 250)
USING (symbol, date)
WHERE symbol IN (SELECT symbol FROM stocks) GROUP BY date
"""

INDICATOR_RANKS = f"""
SELECT symbol, date, attribute_id,
       percent_rank() OVER (PARTITION BY date, attribute_id ORDER BY round(value, 6)) AS percentile,
       CASE WHEN count(DISTINCT round(value, 6)) OVER peers > 1
            THEN (value - avg(value) OVER peers) / stddev_samp(value) OVER peers END AS z_score
FROM (SELECT 3 AS attribute_id, * FROM ({TREND})
      UNION ALL SELECT 4, * FROM ({VOLATILITY})
      UNION ALL SELECT 5, * FROM ({RSI}))
WHERE horizon = 60 AND isfinite(value)
WINDOW peers AS (PARTITION BY date, attribute_id)
"""

TOP_MOVERS = f"""
SELECT date, CASE WHEN value > 0 THEN 'gainers' ELSE 'losers' END AS side,
       (row_number() OVER (PARTITION BY date, side ORDER BY abs(round(value, 9)) DESC, symbol))::INT
           AS place,
       symbol, value
FROM ({TREND})
WHERE horizon = 5 AND isfinite(value) AND round(value, 9) <> 0
  AND symbol IN (SELECT symbol FROM stocks)
QUALIFY place <= 10
"""

ROLLING_BETA = f"""
WITH returns AS ({DAILY_RETURNS})
SELECT symbol, date, horizon,
       CASE WHEN min(market) OVER frame < max(market) OVER frame
            THEN regr_slope(value, market) OVER frame END AS beta,
       CASE WHEN beta IS NOT NULL AND min(value) OVER frame < max(value) OVER frame
            THEN corr(value, market) OVER frame END AS correlation
FROM (SELECT *, unnest([60, 250]) AS horizon FROM returns
      JOIN (SELECT date, value AS market FROM returns WHERE symbol = '^OMNIA') USING (date))
WINDOW frame AS (PARTITION BY symbol, horizon ORDER BY date ROWS horizon - 1 PRECEDING)
QUALIFY count(*) OVER frame = horizon
"""

SECTOR_RETURNS = f"""
SELECT sector_id, date, sector, count(*) AS n_symbols, avg(value) AS mean_return,
       median(value) AS median_return, stddev_samp(value) AS dispersion
FROM ({_MEMBER_RETURNS})
LEFT JOIN (SELECT sector_id, description AS sector FROM sectors) USING (sector_id)
GROUP BY ALL
"""

SECTOR_RETURNS_BY_RATE_MOVE = f"""
SELECT sector_id,
       CASE WHEN value > 0 THEN 'rising' WHEN value < 0 THEN 'falling' ELSE 'flat' END AS rate_move,
       sector, count(*) AS n_days, avg(days.mean_return) AS mean_return,
       stddev_samp(days.mean_return) AS sd_return
FROM ({SECTOR_RETURNS}) AS days
ASOF JOIN (SELECT date, value FROM ({MACRO_FACTS}) WHERE attribute_id = 17 AND horizon = 3)
USING (date)
GROUP BY ALL
"""

_LATEST_MACRO_VALUES = ", ".join(
    f"arg_max_null(value, facts.date) FILTER (attribute_id = {code} AND horizon = {h}) AS {name}"
    for name, (code, h) in FEATURES.items()
)

BARS_WITH_MACRO = f"""
WITH opens AS (SELECT symbol, date, open_price FROM ({_RETAINED_BARS}))
SELECT * FROM opens LEFT JOIN (
    SELECT days.date, {_LATEST_MACRO_VALUES}
    FROM (SELECT DISTINCT date FROM opens) AS days
    JOIN ({MACRO_FACTS}) AS facts ON facts.date <= days.date GROUP BY days.date) USING (date)
"""

REAL_PRICES = f"""
SELECT symbol, date, open_price, index_date, open_price * newest / value AS real_open
FROM ({_RETAINED_BARS})
ASOF LEFT JOIN (SELECT date AS index_date, value, arg_max(value, date) OVER () AS newest
                FROM ({MACRO_OBSERVATIONS}) WHERE series_id = 'CPIAUCNS' AND value > 0)
ON date >= index_date
"""

REAL_INTEREST_RATES = f"""
WITH located AS (
    SELECT * FROM ({MACRO_LEVELS}) JOIN macro_series USING (series_id) WHERE isfinite(value))
SELECT area, rates.series_id AS interest_series, prices.series_id AS inflation_series, date,
       rates.value AS nominal_rate, (prices.value - 1) * 100 AS inflation_percent,
       nominal_rate - inflation_percent AS real_rate
FROM located AS rates JOIN located AS prices USING (area, date)
WHERE rates.attribute_id = 14 AND prices.attribute_id = 15
"""

CORRELATED_PEERS = f"""
WITH returns AS ({_MEMBER_RETURNS})
SELECT sector_id, symbol,
       (row_number() OVER (
           PARTITION BY sector_id, symbol ORDER BY round(correlation, 9) DESC, peer))::INT AS place,
       peer, n_shared, correlation
FROM (SELECT sector_id, a.symbol, b.symbol AS peer, count(*) AS n_shared,
             corr(a.value, b.value) AS correlation
      FROM returns AS a JOIN returns AS b USING (sector_id, date)
      WHERE a.symbol <> b.symbol GROUP BY ALL
      HAVING n_shared >= 60 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value))
QUALIFY place <= 5
"""

CORRELATION_CLUSTERS = f"""
WITH RECURSIVE strong AS MATERIALIZED (
    SELECT symbol, peer FROM ({CORRELATED_PEERS}) WHERE round(correlation, 9) >= 0.5),
links AS (SELECT symbol AS here, peer AS there FROM strong UNION SELECT peer, symbol FROM strong),
reach AS (
    SELECT symbol, symbol AS here FROM stocks WHERE symbol IS NOT NULL
    UNION SELECT symbol, there FROM reach JOIN links USING (here))
SELECT symbol, min(here) AS cluster_symbol, count(*) AS cluster_size FROM reach GROUP BY symbol
"""

_NEWEST_FEATURES = ", ".join(
    f"arg_max_null(value, date) FILTER (attribute_id = {code} AND horizon = {horizon}) AS {name}"
    for name, (code, horizon) in FEATURES.items()
)
_LAST_VINTAGES = " ".join(
    f"""ASOF LEFT JOIN (FROM vintages WHERE indicator_kind = '{kind}') AS of_{kind}
        ON of_{kind}.day <= bars.date""" for kind in LEVEL_ATTRIBUTES
)

BARS_WITH_MACRO_AS_PUBLISHED = f"""
WITH vintages AS MATERIALIZED (
    SELECT indicator_kind, day, {_NEWEST_FEATURES} FROM ({PUBLISHED_MACRO_FACTS}) GROUP BY ALL)
SELECT symbol, date, open_price, {", ".join(f"of_{n.partition('_')[0]}.{n}" for n in FEATURES)}
FROM ({_RETAINED_BARS}) AS bars {_LAST_VINTAGES}
"""

MACRO_RELEASE_REACTIONS = f"""
WITH returns AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY sector_id, symbol ORDER BY date) AS n
    FROM ({_MEMBER_RETURNS})),
events AS (
    SELECT DISTINCT series_id, min(release_date) AS release_date FROM macro_releases
    WHERE series_id IN ('FEDFUNDS', 'CPIAUCNS', 'UNRATE') AND observation_date IS NOT NULL
    GROUP BY series_id, observation_date),
starts AS (
    SELECT series_id, release_date, sector_id, symbol, min(n) AS zero
    FROM events JOIN returns ON date > release_date AND date <= release_date + 7 GROUP BY ALL),
abnormal AS (
    SELECT series_id, release_date, sector_id, (n - zero)::INT AS bar_offset,
           value - avg(value) FILTER (n - zero <= -6) OVER member AS excess
    FROM starts JOIN returns USING (sector_id, symbol) WHERE n - zero BETWEEN -65 AND 5
    WINDOW member AS (PARTITION BY series_id, release_date, sector_id, symbol)
    QUALIFY count(*) OVER member = 71 AND bar_offset >= -5)
SELECT *, sum(mean_abnormal) OVER (
    PARTITION BY series_id, release_date, sector_id ORDER BY bar_offset) AS cumulative_abnormal
FROM (SELECT * EXCLUDE (excess), count(*) AS n_symbols, avg(excess) AS mean_abnormal,
             stddev_samp(excess) AS sd_abnormal FROM abnormal GROUP BY ALL)
"""

VALUE_AT_RISK = f"""
SELECT symbol, date, horizon, "percent", -tail[-1] AS value_at_risk,
       -list_avg(tail) AS expected_shortfall, -value AS loss, loss - value_at_risk > 1e-9 AS breach
FROM (SELECT *, list_sort(past[-horizon:])[:ceil(horizon * "percent" / 100)::INT] AS tail
      FROM (SELECT *, list(value) OVER (
                PARTITION BY symbol ORDER BY date
                ROWS BETWEEN 1000 PRECEDING AND 1 PRECEDING) AS past
            FROM ({DAILY_RETURNS})),
           (VALUES (250, 1), (250, 5), (1000, 1), (1000, 5)) AS settings (horizon, "percent")
      WHERE len(past) >= horizon)
"""

FEATURE_CORRELATIONS = f"""
WITH facts AS MATERIALIZED (FROM ({PRICE_FACTS}) WHERE isfinite(value))
SELECT a.attribute_id, a.horizon, b.attribute_id AS other_attribute_id, b.horizon AS other_horizon,
       count(*) AS n_pairs,
       CASE WHEN least(stddev_samp(a.value), stddev_samp(b.value)) > 1e-6
            THEN corr(a.value, b.value) END AS correlation
FROM facts AS a JOIN facts AS b USING (symbol_id, date)
WHERE a.attribute_id * 10000 + a.horizon < b.attribute_id * 10000 + b.horizon GROUP BY ALL
"""

INDICATOR_BACKTEST = f"""
WITH signals AS (
    SELECT symbol, attribute_id, horizon,
           (date_trunc('month', date) + INTERVAL 1 MONTH)::DATE AS month_start,
           round(arg_max(value, date), 6) AS signal
    FROM ({FEATURES_KNOWN_AT_OPEN})
    WHERE isfinite(value) AND date < DATE '2025-06-01' AND symbol IN (SELECT symbol FROM stocks)
    GROUP BY ALL),
holdings AS MATERIALIZED (
    SELECT *,
           1 / count(*) OVER (PARTITION BY attribute_id, horizon, quintile, month_start) AS weight
    FROM (SELECT *, (5 * (row_number() OVER (month ORDER BY signal, symbol) - 1)
                     // count(*) OVER month + 1)::INT AS quintile
          FROM signals WINDOW month AS (PARTITION BY attribute_id, horizon, month_start)))
SELECT *, product(1 + portfolio_return) OVER (
    PARTITION BY attribute_id, horizon, quintile ORDER BY month_start) AS wealth
FROM (SELECT attribute_id, horizon, quintile, month_start, count(weight) AS n_symbols,
             sum(weight * if(isfinite(month_return), month_return, 0)) AS portfolio_return,
             sum(abs(coalesce(weight, 0) - coalesce(was, 0))) / 2 AS turnover
      FROM holdings
      FULL JOIN (SELECT symbol, attribute_id, horizon, quintile, weight AS was,
                        (month_start + INTERVAL 1 MONTH)::DATE AS month_start FROM holdings)
      USING (symbol, attribute_id, horizon, quintile, month_start)
      LEFT JOIN ({MONTHLY_BARS}) USING (symbol, month_start)
      GROUP BY ALL HAVING n_symbols > 0)
"""

TRADE_EXITS = f"""
WITH opens AS MATERIALIZED (
    SELECT symbol, date, open_price, row_number() OVER (PARTITION BY symbol ORDER BY date) AS n
    FROM ({CURRENT_BARS}) WHERE open_price > 0),
entries AS MATERIALIZED (
    SELECT opens.*, value, unnest([5, 20, 60, 250]) AS h
    FROM opens JOIN ({VOLATILITY}) USING (symbol, date) WHERE horizon = 20 AND value > 1e-6),
exits AS (
    SELECT entries.symbol, entries.date, h, later.date AS exit_date,
           (later.n - entries.n)::INT AS bars_held, later.open_price / entries.open_price AS ratio,
           CASE WHEN ln(ratio) >= value * sqrt(h) THEN 'target'
                WHEN ln(ratio) <= -value * sqrt(h) THEN 'stop'
                WHEN bars_held = h THEN 'expired' END AS ending
    FROM entries JOIN opens AS later
    ON later.symbol = entries.symbol AND later.n > entries.n AND later.n <= entries.n + h
    WHERE ending IS NOT NULL
    QUALIFY bars_held = min(bars_held) OVER (PARTITION BY entries.symbol, entries.date, h))
SELECT symbol, date, h AS horizon, coalesce(ending, 'pending') AS outcome, exit_date, bars_held,
       ratio - 1 AS trade_return
FROM entries LEFT JOIN exits USING (symbol, date, h)
"""

SEASONALLY_ADJUSTED_INFLATION = f"""
WITH months AS MATERIALIZED (
    SELECT series_id, date_trunc('month', date)::DATE AS month_start, arg_max(value, date) AS value
    FROM ({MACRO_OBSERVATIONS}) JOIN macro_series USING (series_id)
    WHERE indicator_kind = 'inflation' AND value > 0 GROUP BY 1, 2),
trends AS MATERIALIZED (
    SELECT series_id, month_start, value,
           CASE WHEN count(*) = 13 THEN sum(if(apart = 6, 0.5, 1) * near) / 12 END AS trend
    FROM (SELECT own.*, other.value AS near,
                 abs(date_diff('month', own.month_start, other.month_start)) AS apart
          FROM months AS own JOIN months AS other USING (series_id))
    WHERE apart <= 6 GROUP BY 1, 2, 3),
factors AS (
    SELECT series_id, season,
           CASE WHEN count(lift) OVER whole = 12 THEN lift / avg(lift) OVER whole END
               AS seasonal_factor
    FROM (SELECT series_id, month(month_start) AS season, avg(value / trend) AS lift
          FROM trends GROUP BY 1, 2)
    WINDOW whole AS (PARTITION BY series_id)),
levels AS MATERIALIZED (
    SELECT trends.*, seasonal_factor, value / seasonal_factor AS adjusted
    FROM trends JOIN factors USING (series_id) WHERE season = month(month_start))
SELECT own.*, own.adjusted / previous.adjusted AS monthly_inflation
FROM levels AS own LEFT JOIN levels AS previous
ON previous.series_id = own.series_id AND previous.month_start + INTERVAL 1 MONTH = own.month_start
"""

EXACT_DRIFT = f"""
WITH counted AS (
    SELECT attribute_id, horizon, round(value, 6) AS threshold,
           (date_trunc('month', date) + to_months(ahead::INT))::DATE AS month_start,
           count(*) FILTER (ahead = 0) AS own, count(*) FILTER (ahead > 0) AS base
    FROM ({PRICE_FACTS}), range(13) AS months (ahead) WHERE isfinite(value) GROUP BY 1, 2, 3, 4)
SELECT attribute_id, horizon, month_start, sum(own)::BIGINT AS n_current,
       sum(base)::BIGINT AS n_baseline, max(abs(gap)) AS distance
FROM (SELECT *, sum(own) OVER below / sum(own) OVER whole
                - sum(base) OVER below / sum(base) OVER whole AS gap
      FROM counted
      WINDOW whole AS (PARTITION BY attribute_id, horizon, month_start),
             below AS (PARTITION BY attribute_id, horizon, month_start ORDER BY threshold))
GROUP BY 1, 2, 3 HAVING n_current > 0 AND n_baseline > 0
"""
