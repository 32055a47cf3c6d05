"""Tests for price indicators, using series short enough to verify by hand."""

from datetime import date
from math import inf, nan

import pytest

from tests.builders import (
    make_bar,
    make_bars_df,
    make_df,
    make_price_history,
    make_market,
    make_random_walk,
    make_stock,
    make_weekdays,
)
from tests.comparison import assert_same_rows
from tickloom.dates import DEFAULT_DATES, RunDates
from tickloom.features.price_facts import build_feature_matrix, pivot_facts, price_facts
from tickloom.features.prices import (
    FeatureSet,
    compute_daily_returns,
    compute_exponential_averages,
    compute_feature_columns,
    compute_feature_rows,
)
from tickloom.schemas import MARKETS, STOCKS
from tickloom.sources.symbols import listings

SHORT = FeatureSet(horizons=(2, 5))
EXPECTED_VALUES = {
    "moving_average_2": [None, 11, 11.5, 11, 12.5, 13.5],
    "price_to_mean_2": [None, 1.090909, 0.956522, 1, 1.12, 0.962963],
    "trend_2": [None, None, 10, -8.333333, 27.272727, 18.181818],
    "volatility_2": [None, None, 0.200347, 0.058926, 0.192847, 0.243355],
    "rsi_2": [50, 99.502488, 66.666667, 0, 99.337748, 75],
    "stochastic_k_2": [None, 0.75, 0.333333, 0.25, 0.75, 0.333333],
    "stochastic_d_2": [None, None, None, 0.444444, 0.444444, 0.444444],
    "obv_2": [None, -100, -350, 150, 50, -370],
    "macd_histogram_2": [0, 0.3, 0.27, 0.226333, 0.6287, 0.612589],
}


def make_example_bars(symbol: str) -> list[dict]:
    return make_price_history(
        symbol,
        [10, 12, 11, 11, 14, 13],
        high_price=[11, 13, 12, 14, 15, 14],
        low_price=[9, 10, 10, 11, 12, 12],
        close_price=[10.5, 11, 11.5, 13, 14.5, 12.5],
        volume=[100, 200, 150, 300, 250, 120],
    )


@pytest.fixture(scope="module")
def series(spark):
    rows = [
        *make_example_bars("worked"),
        *make_example_bars("extended"),
        make_bar("extended", "2024-01-10", 15),
        *make_price_history("flat", [10] * 4),
        *make_price_history("outside", [10] * 4, open_price=[11] * 4),
        *make_price_history("no volume", [1, 2, 3], volume=[10, None, 30]),
        *make_price_history("zero", [0, 1, 2, 3]),
        *make_price_history("hole", [10, nan, 12, 13]),
        *make_price_history("wild", [1, 1e300, 1, 2, 4]),
    ]
    wide_rows = (
        compute_feature_columns(make_bars_df(spark, rows), DEFAULT_DATES, SHORT)
        .orderBy("date")
        .collect()
    )
    return lambda symbol, column: [
        row[column] for row in wide_rows if row.symbol == symbol
    ]


@pytest.mark.parametrize("column", EXPECTED_VALUES)
def test_worked_example(series, column):
    assert series("worked", column) == pytest.approx(EXPECTED_VALUES[column], abs=1e-6)


@pytest.mark.parametrize(
    ("symbol", "column", "expected"),
    [
        ("flat", "rsi_2", [50, 0, 0, 0]),
        ("flat", "volatility_2", [None, None, 0, 0]),
        ("flat", "stochastic_k_2", [None] * 4),
        ("outside", "stochastic_k_2", [None, inf, inf, inf]),
        ("outside", "stochastic_d_2", [None] * 4),
        ("no volume", "obv_2", [None, None, -20]),
        ("extended", "obv_2", [None, -100, -350, 150, 50, -130, 20]),
        ("zero", "trend_2", [None, None, inf, 200]),
        ("zero", "volatility_2", [None, None, None, 0.5**1.5]),
        ("hole", "moving_average_2", [None, None, None, 12.5]),
        ("hole", "rsi_2", [50, 50, 50, 100 - 100 / 101]),
        ("wild", "moving_average_2", [None, 5e299, 5e299, 1.5, 3]),
    ],
)
def test_edge_cases(series, symbol, column, expected):
    assert series(symbol, column) == pytest.approx(expected)


def test_returns_and_averages_carry_forward_over_missing_open(spark):
    bars = make_bars_df(spark, make_price_history("A", [10, None, 12]))
    returns = compute_daily_returns(bars, DEFAULT_DATES).orderBy("date").collect()
    averages = (
        compute_exponential_averages(bars, DEFAULT_DATES, [2]).orderBy("date").collect()
    )
    assert [row.value for row in returns] == pytest.approx([0, 0.2])
    assert [row.value for row in averages] == pytest.approx([10, 10, 10.857143])


def test_warm_up_uses_only_bars_between_history_start_and_cutoff(spark):
    def compute_macd_histogram(dates: RunDates) -> list[float]:
        features = compute_feature_columns(
            make_bars_df(spark, make_example_bars("A"), dates), dates, SHORT
        )
        return [row.macd_histogram_2 for row in features.orderBy("date").collect()]

    warmed_up = compute_macd_histogram(
        RunDates(date(2025, 1, 5), history_years=2, retention_years=1)
    )
    assert warmed_up == pytest.approx(EXPECTED_VALUES["macd_histogram_2"][3:], abs=1e-6)
    assert (
        compute_macd_histogram(
            RunDates(date(2025, 1, 5), history_years=1, retention_years=1)
        )[0]
        == 0
    )


def test_fact_count_per_symbol(spark):
    rows = make_price_history("single", [7]) + make_price_history(
        "long", make_random_walk(1, 1010), "2020-01-02"
    )
    facts = compute_feature_rows(
        make_bars_df(spark, rows), DEFAULT_DATES, with_bar_values=True
    )
    counts = dict(facts.groupBy("symbol").count().collect())
    assert counts == {"single": 16, "long": 58 * 1010 - 9341}


def test_features_known_at_open_have_no_lookahead(spark):
    rows = make_price_history("A", make_random_walk(2, 12))
    day = make_weekdays("2024-01-02", 12)[8]
    modified_rows = [
        *rows[:8],
        rows[8] | {"high_price": 99, "low_price": 1, "volume": None},
    ]

    def compute_features(raw_rows: list[dict]):
        feature_set = FeatureSet(horizons=(2, 5), known_at_open=True)
        return compute_feature_rows(
            make_bars_df(spark, raw_rows), DEFAULT_DATES, feature_set
        ).filter(f"date = '{day}'")

    assert compute_features(rows).count() == 17
    assert_same_rows(compute_features(modified_rows), compute_features(rows))


def test_pivoted_facts_match_feature_matrix(spark):
    bars = make_bars_df(
        spark, make_example_bars("A") + make_price_history("B", [1, None, 0, 3])
    )
    stocks = make_df(spark, STOCKS, [make_stock(1, "A")])
    markets = make_df(spark, MARKETS, [make_market(2, "B")])
    symbol_listings = listings(stocks, markets)
    assert_same_rows(
        pivot_facts(price_facts(bars, symbol_listings, DEFAULT_DATES, SHORT), SHORT),
        build_feature_matrix(bars, symbol_listings, DEFAULT_DATES, SHORT),
    )


@pytest.mark.parametrize("horizons", [(), (1, 5), (5, 2), (5, 5)])
def test_rejects_invalid_horizons(horizons):
    with pytest.raises(ValueError):
        FeatureSet(horizons=horizons)


def test_leap_day_run_falls_back_to_end_of_february():
    dates = RunDates(date(2024, 2, 29), history_years=4, retention_years=3)
    assert (dates.history_start, dates.cutoff) == (date(2020, 2, 29), date(2021, 2, 28))
