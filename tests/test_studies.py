"""Tests for the backtest, event study and feature correlations against hand-calculated results."""

from datetime import date

import pytest

from tests.builders import (
    make_bar,
    make_bars_df,
    make_df,
    make_price_history,
    make_release,
    make_stock,
    make_weekdays,
    write_tables,
)
from tickloom.analytics import backtests, queries, releases
from tickloom.dates import DEFAULT_DATES
from tickloom.schemas import MACRO_RELEASES, STOCKS


def test_stocks_that_swap_ranks_swap_portfolios(spark):
    monthly_prices = {
        "A": [10, 25, 50],
        "B": [20, 15, 18],
        "C": [30, 33, 33],
        "D": [40, 40, 30],
        "E": [50, 100, None],
    }
    rows = [
        make_bar(symbol, date(2025, month, day), price)
        for symbol, prices in monthly_prices.items()
        for month, price in enumerate(prices, 4)
        for day in (9, 16, 23)
        if price
    ]
    stocks_df = make_df(
        spark,
        STOCKS,
        [make_stock(n, symbol) for n, symbol in enumerate(monthly_prices)],
    )
    result_df = backtests.run_quintile_backtest(
        make_bars_df(spark, rows), stocks_df, DEFAULT_DATES
    )
    moving_average_rows = result_df.where("attribute_id = 1 AND horizon = 2").collect()
    actual = {
        (row.month_start.month, row.quintile): row[4:] for row in moving_average_rows
    }
    # (month, quintile) -> (symbol count, return, turnover, wealth)
    expected = {
        (5, 1): (1, 1.5, 0.5, 2.5),
        (5, 2): (1, -0.25, 0.5, 0.75),
        (5, 3): (1, 0.1, 0.5, 1.1),
        (5, 4): (1, 0, 0.5, 1),
        (5, 5): (1, 1, 0.5, 2),
        (6, 1): (1, 0.2, 1, 3),
        (6, 2): (1, 1, 1, 1.5),
        (6, 3): (1, 0, 0, 1.1),
        (6, 4): (1, -0.25, 0, 0.75),
        (6, 5): (1, 0, 0, 2),
    }
    assert actual == {key: pytest.approx(values) for key, values in expected.items()}


def test_sector_reaction_starts_on_first_bar_after_release(spark):
    days = make_weekdays("2024-01-02", 71)
    returns_by_symbol = {
        "A": [0.01] * 65 + [0.05, -0.01] + [0.01] * 4,
        "B": [-0.02] * 65 + [0.0, -0.02] + [-0.02] * 4,
        "too short": [0.5] * 70,
    }
    rows = [
        (symbol, *point)
        for symbol, values in returns_by_symbol.items()
        for point in zip(days, values)
    ]
    returns_df = spark.createDataFrame(rows, "symbol string, date date, value double")
    stocks_df = make_df(
        spark,
        STOCKS,
        [make_stock(n, symbol) for n, symbol in enumerate(returns_by_symbol)],
    )
    vintages = [
        make_release("UNRATE", date(2024, 3, 1), days[n], 4.0) for n in (64, 66)
    ]
    releases_df = make_df(spark, MACRO_RELEASES, vintages)
    actual = (
        releases.compute_release_reactions(returns_df, stocks_df, releases_df)
        .orderBy("bar_offset")
        .toPandas()
    )
    assert list(actual.bar_offset) == list(range(-5, 6))
    assert set(zip(actual.release_date, actual.n_symbols)) == {(days[64], 2)}
    pre_event, post_event = [0] * 5, [0] * 4
    assert list(actual.mean_abnormal) == pytest.approx(
        [*pre_event, 0.03, -0.01, *post_event]
    )
    assert list(actual.sd_abnormal**2) == pytest.approx(
        [*pre_event, 0.0002, 0.0002, *post_event]
    )
    assert list(actual.cumulative_abnormal) == pytest.approx(
        [*pre_event, 0.03] + [0.02] * 5
    )


def test_feature_correlations_exclude_nulls_pairwise(spark, tmp_path):
    prices = {
        "high_price": [2, 1, 4, 3],
        "low_price": [8, 6, 4, 2],
        "close_price": [1, 3, 2, None],
    }
    rows = make_price_history("A", [1, 2, 3, 4], **prices)
    data_dir = write_tables(tmp_path, price_bars=rows, stocks=[make_stock(1, "A")])
    bar_correlations = (
        queries.feature_correlations(spark, data_dir)
        .where("attribute_id >= 10")
        .collect()
    )
    actual = {
        (row.attribute_id, row.other_attribute_id): row[4:] for row in bar_correlations
    }
    assert actual[10, 11] == pytest.approx((4, 0.6))
    assert actual[10, 12] == pytest.approx((4, -1))
    assert actual[11, 12] == pytest.approx((4, -0.6))
    assert actual[10, 13] == pytest.approx((3, 0.5))
    assert actual[10, 20] == (4, None)
