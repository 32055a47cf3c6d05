"""Tests for analytics and data quality reports against hand-calculated results."""

from datetime import date

import numpy as np
import pytest

from tests.builders import (
    make_bars_df,
    make_df,
    make_price_history,
    make_monthly_payload,
    make_random_walk,
    make_release,
    make_response,
    make_weekdays,
)
from tickloom.analytics import releases, risk, signals
from tickloom.dates import DEFAULT_DATES
from tickloom.features.prices import compute_daily_returns
from tickloom.quality import bars, macro
from tickloom.schemas import (
    EXCHANGE_HOLIDAYS,
    MACRO_PAYLOADS,
    MACRO_RELEASES,
    MACRO_SERIES,
    PRICE_BARS,
    SYMBOL_EXCHANGES,
)

DAYS = make_weekdays("2024-01-02", 100)


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_computes_max_drawdown_and_recovery_date(spark):
    rows = make_price_history("A", [10, 8, 20, 15, 5, 19, 20]) + make_price_history(
        "B", [4, None, 3, 0]
    )
    assert collect_sorted_rows(
        signals.max_drawdowns(make_bars_df(spark, rows), DEFAULT_DATES)
    ) == [
        ("A", 0.75, DAYS[2], DAYS[4], DAYS[6]),
        ("B", 0.25, DAYS[0], DAYS[2], None),
    ]


def test_finds_overbought_and_oversold_rsi_episodes(spark):
    # The two-bar RSI values are 50, 99.01, 99.34, 50, 0.40 and 0.50.
    bars_df = make_bars_df(spark, make_price_history("A", [10, 11, 13, 11, 8, 7]))
    assert collect_sorted_rows(
        signals.rsi_episodes(bars_df, DEFAULT_DATES, horizon=2)
    ) == [
        ("A", DAYS[1], DAYS[2], "overbought", 2, pytest.approx(100 - 100 / 151), False),
        ("A", DAYS[4], DAYS[5], "oversold", 2, pytest.approx(100 - 100 / 1.004), True),
    ]


def test_crossover_requires_moving_average_difference_to_change_sign(spark):
    # From the third bar on, the fast average is above, equal to, below, below and above the slow one.
    bars_df = make_bars_df(spark, make_price_history("A", [1, 2, 3, 2, 1, 1, 5]))
    assert collect_sorted_rows(
        signals.find_moving_average_crossovers(bars_df, DEFAULT_DATES, [2, 3])
    ) == [
        ("A", DAYS[4], 2, 3, "down"),
        ("A", DAYS[6], 2, 3, "up"),
    ]


def test_constant_price_run_requires_five_equal_bars_with_non_null_open(spark):
    prices = [2] * 4 + [3] * 5 + [None] * 5
    result_df = bars.find_constant_price_runs(
        make_bars_df(spark, make_price_history("A", prices, volume=[7] * 6 + [0] * 8))
    )
    assert collect_sorted_rows(result_df) == [("A", DAYS[4], DAYS[8], 5, 3.0, 2)]


def test_series_coverage_assigns_first_matching_status(spark):
    kinds = dict.fromkeys(["ok", "outdated", "all_flawed", "no_response"], "interest")
    kinds["unknown_kind"] = None
    catalogue = [
        {"series_id": name, "indicator_kind": kind} for name, kind in kinds.items()
    ]
    valid_rows = [
        make_response(name, make_monthly_payload([1, 2]), 1)
        for name in ("ok", "outdated", "uncatalogued")
    ]
    invalid_rows = [
        make_response("ok", None, 0),
        make_response("outdated", None, 2),
        make_response("all_flawed", None),
    ]
    payloads_df = make_df(spark, MACRO_PAYLOADS, valid_rows * 2 + invalid_rows)
    result_df = macro.compute_series_coverage(
        make_df(spark, MACRO_SERIES, catalogue), payloads_df
    )
    assert result_df.filter("series_id != status").isEmpty()
    assert collect_sorted_rows(
        result_df.select("status", "n_responses", "n_sound", "last_date")
    ) == [
        ("all_flawed", 1, 0, None),
        ("no_response", 0, 0, None),
        ("ok", 2, 1, date(2000, 2, 1)),
        ("outdated", 2, 1, date(2000, 2, 1)),
        ("uncatalogued", 1, 1, date(2000, 2, 1)),
        ("unknown_kind", 0, 0, None),
    ]


def test_split_of_rounded_prices_reports_one_range_and_stale_bar_count(spark):
    factors = {
        "2:1": 2,
        "3:2": 1.5,
        "1:8": 1 / 8,
        "1:30": 1 / 30,
        "1:250": 1 / 250,
        "partly": 2,
    }
    rows, prices = [], make_random_walk(1, 100)
    for symbol, factor in factors.items():
        restated_rows = make_price_history(symbol, prices.round(2), fetched=1)
        rows += (
            make_price_history(symbol, (prices * factor).round(2))
            + restated_rows[40 * (symbol == "partly") :]
        )
    result_df = bars.find_rescaled_histories(
        make_df(spark, PRICE_BARS, rows), DEFAULT_DATES
    )
    assert collect_sorted_rows(result_df) == [
        (
            symbol,
            pytest.approx(factor, rel=0.005),
            DAYS[n_stale],
            DAYS[99],
            100 - n_stale,
            0,
            n_stale,
        )
        for (symbol, factor), n_stale in zip(
            sorted(factors.items()), [0, 0, 0, 0, 0, 40]
        )
    ]


def test_missed_sessions_include_only_trading_days(spark):
    rows = (
        make_price_history("A", [1] * 6)[::5]
        + make_price_history("unknown", [1] * 6)[::5]
    )
    exchanges_df = make_df(spark, SYMBOL_EXCHANGES, [{"symbol": "A", "exchange_id": 1}])
    holidays_df = make_df(
        spark, EXCHANGE_HOLIDAYS, [{"exchange_id": 1, "holiday_date": DAYS[2]}]
    )
    result_df = bars.find_missed_sessions(
        make_bars_df(spark, rows), exchanges_df, holidays_df
    )
    assert collect_sorted_rows(result_df) == [
        ("A", DAYS[n], 1, DAYS[0], DAYS[5]) for n in (1, 3, 4)
    ]


def test_macro_values_and_revisions_are_joined_as_of_release_date(spark):
    november = date(2023, 11, 1)
    december = date(2023, 12, 1)
    vintages = [
        (november, december, 5.0),
        (december, DAYS[1], 5.5),
        (december, DAYS[2], 5.25),
    ]
    releases_df = make_df(
        spark,
        MACRO_RELEASES,
        [make_release("FEDFUNDS", *vintage) for vintage in vintages],
    )
    bars_df = make_bars_df(spark, make_price_history("A", [1] * 3))
    result_df = releases.with_published_macro(bars_df, releases_df, DEFAULT_DATES)
    assert collect_sorted_rows(
        result_df.select("date", "interest", "interest_change_1")
    ) == [
        (DAYS[0], 5.0, None),
        (DAYS[1], 5.5, 0.5),
        (DAYS[2], 5.25, 0.25),
    ]


def test_value_at_risk_uses_only_prior_returns(spark):
    prices = np.cumprod([100, 0.5, 1.1, 0.9, 0.8, 1.0])
    returns_df = compute_daily_returns(
        make_bars_df(spark, make_price_history("A", prices)), DEFAULT_DATES
    )
    actual = collect_sorted_rows(
        risk.compute_value_at_risk(returns_df, horizons=[3], percents=[50])
    )
    assert [row[1] for row in actual] == DAYS[4:6]
    assert actual[0][4:] == pytest.approx((0.1, 0.3, 0.2, True))
    assert actual[1][4:] == pytest.approx((0.1, 0.15, 0, False))
