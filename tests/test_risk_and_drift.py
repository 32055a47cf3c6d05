"""Tests for simulations, barriers, seasonality and drift against exact or hand-calculated results."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.builders import (
    make_bars_df,
    make_df,
    make_price_history,
    make_random_walk,
    make_stock,
    make_weekdays,
)
from tests.comparison import assert_same_rows, run_sql
from tickloom.analytics import drift, queries, risk, scenarios, seasons, trades
from tickloom.analytics.duckdb_sql import EXACT_DRIFT
from tickloom.dates import DEFAULT_DATES
from tickloom.quality.bars import find_rescaled_histories
from tickloom.schemas import PRICE_BARS, STOCKS


def make_returns_df(spark, returns_by_symbol: dict):
    days = make_weekdays("2024-07-01", 250)
    rows = [
        {"symbol": symbol, "date": day, "value": float(value)}
        for symbol, values in returns_by_symbol.items()
        for day, value in zip(days, values)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def test_simulated_losses_match_binomial_distribution(spark):
    # Two holdings lose value on 20% of the days. The third has no returns for those days.
    returns = [0.01] * 80 + [-0.05] * 20
    returns_by_symbol = {
        "A": returns,
        "B": 2 * np.array(returns),
        "C": [0.002] * 80,
        "SHORT": [-0.5] * 59,
    }
    stocks_df = make_df(
        spark,
        STOCKS,
        [make_stock(i, symbol) for i, symbol in enumerate([*returns_by_symbol, "A"])],
    )
    returns_df = make_returns_df(spark, returns_by_symbol)
    actual = scenarios.simulate_losses(returns_df, stocks_df).toArrow()
    assert_same_rows(
        scenarios.simulate_losses(returns_df, stocks_df, holdings_per_block=1), actual
    )
    assert len(actual) == 6
    for _, horizon, percent, *sizes, value_at_risk, shortfall in zip(
        *actual.to_pydict().values()
    ):
        n_down_days, alpha = np.arange(horizon, -1, -1), percent / 100
        probabilities = np.array(
            [math.comb(horizon, k) * 0.2**k * 0.8 ** (horizon - k) for k in n_down_days]
        )
        growth_factors = [(1.01, 0.95), (1.02, 0.9), (1.002, 1)]
        losses = (
            1
            - sum(
                up ** (horizon - n_down_days) * down**n_down_days
                for up, down in growth_factors
            )
            / 3
        )
        tail_weights = np.diff(np.minimum(probabilities.cumsum(), alpha), prepend=0)
        assert sizes == [3, 100]
        assert probabilities[losses > value_at_risk + 1e-9].sum() <= 1.1 * alpha
        assert probabilities[losses > value_at_risk - 1e-9].sum() >= 0.9 * alpha
        assert shortfall == pytest.approx(tail_weights @ losses / alpha, rel=0.03)


def test_minimum_variance_portfolios_are_optimal_with_shared_price_outlier(spark):
    rng = np.random.default_rng(0)
    returns_by_symbol = {}
    stocks = []
    cases = [(size, factor) for size in (5, 60, 500) for factor in (1e8, 1e-8)]
    for sector, (size, factor) in enumerate(cases):
        log_returns = rng.normal(0, 0.02, (size, 251)) + rng.normal(0, 0.01, 251)
        prices = np.exp(log_returns.cumsum(axis=1))
        prices[: size // 4 + 1, 100] *= factor
        for returns in prices[:, 1:] / prices[:, :-1] - 1:
            stocks.append(make_stock(len(stocks), f"S{len(stocks)}", sector))
            returns_by_symbol[stocks[-1]["symbol"]] = returns
    inputs = (
        make_returns_df(spark, returns_by_symbol),
        make_df(spark, STOCKS, stocks),
        DEFAULT_DATES,
    )
    actual = risk.compute_minimum_variance_portfolios(*inputs).toPandas()
    assert len(actual) == len(stocks)
    for _, sector in actual.groupby("sector_id"):
        returns = np.array([returns_by_symbol[symbol] for symbol in sector["symbol"]])
        vectors = (returns - returns.mean(axis=1, keepdims=True)) / math.sqrt(249)
        portfolio = sector["weight"].to_numpy() @ vectors
        assert sector["weight"].min() >= 0 and sector["weight"].sum() == pytest.approx(
            1, abs=1e-9
        )
        assert (vectors @ portfolio).min() >= 0.999 * portfolio @ portfolio - 1e-12


def test_trade_exits_at_first_barrier_hit(spark):
    # Twenty alternating returns of +/-1% set the five-bar barriers at 2.3%.
    warmup_prices = 100 * np.cumprod([1, *[1.01, 0.99] * 10])
    price_paths = {
        "TARGET": [1.02, None, -1, 1.03, 0.5],
        "STOP": [1, 1, 1, 1, 0.97],
        "EXPIRED": [1.02, 0.98, 1, 1, 1.01, 2],
        "PENDING": [1, 1, 1, 1.02],
    }
    rows = [
        row
        for symbol, factors in price_paths.items()
        for row in make_price_history(
            symbol,
            [
                *warmup_prices,
                *(factor and factor * warmup_prices[-1] for factor in factors),
            ],
        )
    ]
    days = make_weekdays("2024-01-02", 30)
    actual = trades.compute_trade_exits(
        make_bars_df(spark, rows), DEFAULT_DATES, [5]
    ).collect()
    assert {row.symbol: row[3:] for row in actual if row.date == days[20]} == {
        "TARGET": ("target", days[24], 2, pytest.approx(0.03)),
        "STOP": ("stop", days[25], 5, pytest.approx(-0.03)),
        "EXPIRED": ("expired", days[25], 5, pytest.approx(0.01)),
        "PENDING": ("pending", None, None, None),
    }


def test_seasonal_adjustment_fully_removes_pure_seasonality(spark):
    pattern = [0.9, 1.1, 1.05, 0.95] * 3
    rows = [
        ("A", date(2020 + n // 12, n % 12 + 1, 15), 200 * pattern[n % 12])
        for n in range(30)
    ]
    observations_df = spark.createDataFrame(
        pd.DataFrame(rows, columns=["series_id", "date", "value"])
    )
    actual = (
        seasons.adjust_for_seasonality(observations_df)
        .orderBy("month_start")
        .toArrow()
        .to_pydict()
    )
    assert actual["trend"] == pytest.approx([None] * 6 + [200] * 18 + [None] * 6)
    assert actual["seasonal_factor"] == pytest.approx((pattern * 3)[:30])
    assert actual["monthly_inflation"] == pytest.approx([None] + [1] * 29)


def test_drift_approximates_exact_distance(spark, small_tables):
    result_df = queries.feature_drift(spark, small_tables)
    assert_same_rows(result_df, run_sql(EXACT_DRIFT, small_tables), tolerance=0.0025)


def test_computes_drift_across_symbol_shards(spark):
    # Uniform values from 0 to 1 shift up by 0.3, then a third are tied, then a year is missing.
    matrix_df = spark.range(4 * 9000).selectExpr(
        "id % 9000 AS symbol_id",
        "add_months(DATE '2020-01-15', array(0, 1, 13, 26)[int(id div 9000)]) AS date",
        """CASE id div 9000 WHEN 0 THEN symbol_id / 9000 WHEN 1 THEN symbol_id / 9000 + 0.3
            ELSE greatest(symbol_id, 3000) / 9000 + 0.3 END AS level""",
    )
    actual = sorted(
        drift.compute_feature_drift(matrix_df, {"level": (1, 2)}, 9000, 2000).collect()
    )
    assert actual == [
        (1, 2, date(2020, 2, 1), 9000, 9000, pytest.approx(0.3, abs=0.005)),
        (1, 2, date(2021, 2, 1), 9000, 9000, pytest.approx(1 / 3, abs=0.005)),
    ]


def test_drifting_ratio_is_not_reported_as_constant_scale_factor(spark):
    prices = make_random_walk(0, 100)
    rows = make_price_history("A", prices) + make_price_history(
        "A", prices / np.geomspace(1.03, 2, 100), fetched=1
    )
    raw_df = make_df(spark, PRICE_BARS, rows)
    assert find_rescaled_histories(raw_df, DEFAULT_DATES).isEmpty()
    (rescaled_range,) = find_rescaled_histories(
        raw_df, DEFAULT_DATES, min_bars=1
    ).collect()
    assert (rescaled_range.n_bars, rescaled_range.n_exceptions) == (6, 94)


def test_packed_drift_values_unpack_rounded_and_compress_below_half_size():
    edge_cases = [np.nan, np.inf, -np.inf, 0.0, 4e-7, 1e15 - 1, 1e15, -1.7e308]
    values = np.append(np.random.default_rng(0).normal(size=5000), edge_cases)
    expected = values.copy()
    expected[abs(values) < 1e15] = values[abs(values) < 1e15].round(drift.DECIMALS)
    packed = drift._pack_values(values)
    np.testing.assert_array_equal(drift._unpack_values(packed), expected)
    assert len(pa.compress(packed, "lz4")) < values.nbytes / 2
