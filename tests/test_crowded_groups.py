"""Tests that skew-handling code paths return the same rows as the default paths."""

import numpy as np
import pytest

from tests.builders import (
    make_bar,
    make_bars_df,
    make_df,
    make_price_history,
    make_monthly_payload,
    make_random_walk,
    make_response,
    make_stock,
)
from tests.comparison import assert_same_rows
from tickloom.analytics.backtests import run_quintile_backtest
from tickloom.analytics.market import compute_daily_ranks
from tickloom.analytics.sectors import compute_sector_returns
from tickloom.dates import DEFAULT_DATES
from tickloom.features.indicators import TREND
from tickloom.features.prices import FeatureSet, compute_daily_returns
from tickloom.operators.correlation import find_top_correlations
from tickloom.operators.groups import SlicedGroups, find_skewed_keys
from tickloom.operators.joins import fan_out_join
from tickloom.quality.bars import get_revision_history
from tickloom.quality.macro import build_vintages
from tickloom.schemas import MACRO_PAYLOADS, PRICE_BARS, SECTORS, STOCKS
from tickloom.sources.symbols import semi_join_symbols, prefilter_by_symbols


@pytest.fixture
def bars(spark):
    """Return bars for 60 symbols. A third have identical prices; only a few cover the last day."""
    walks = [make_random_walk(max(i, 20), 7 if i > 55 else 6) for i in range(60)]
    return make_bars_df(
        spark,
        [
            row
            for i, walk in enumerate(walks)
            for row in make_price_history(f"S{i}", walk)
        ],
    )


def test_skewed_group_is_detected_and_split_into_slices(spark):
    df = spark.range(900).selectExpr("id div 600 AS a", "id div 500 AS b", "id")
    assert find_skewed_keys(df, ["a", "b"], 500) is None
    assert find_skewed_keys(df, ["a", "b"], 400).collect() == [(0, 0)]
    slice_counts = SlicedGroups(["a", "b"], ["id"]).slice(df).groupBy("_slice").count()
    assert max(row["count"] for row in slice_counts.collect()) < 200


def test_prefilter_matches_semi_join_for_few_symbols(spark, bars):
    symbols = spark.range(50, 53).selectExpr("'S' || id AS symbol")
    assert_same_rows(
        prefilter_by_symbols(bars, symbols), semi_join_symbols(bars, symbols)
    )


def test_fan_out_join_matches_inner_join_on_skewed_key(spark, bars):
    symbols = ["S1"] * 50 + ["S2", "S2", "S3", "absent"] + [None] * 20
    stocks = make_df(
        spark, STOCKS, [make_stock(i, symbol) for i, symbol in enumerate(symbols)]
    )
    joined = fan_out_join(bars, stocks, "symbol", partners_per_share=8)
    assert_same_rows(joined, bars.join(stocks, "symbol"))


def test_skew_handling_preserves_revision_history(spark):
    rng = np.random.default_rng(0)
    prices = [*rng.choice([1.0, 2.0, None], 150), *[3.0] * 150]
    rows = [
        make_bar("HOT", "2024-01-02", price, i // 100) for i, price in enumerate(prices)
    ]
    rows += (
        [rows[7]] * 100
        + make_price_history("HOT", [1, 2], "2024-02-01")
        + make_price_history("B", [1]) * 2
    )
    raw_bars = make_df(
        spark, PRICE_BARS, rows + make_price_history("B", [2], fetched=1)
    )
    assert_same_rows(
        get_revision_history(raw_bars, max_group_rows=20),
        get_revision_history(raw_bars),
    )


def test_skew_handling_preserves_vintages(spark):
    rows = [
        make_response("HOT", make_monthly_payload([i // 3, 1, i], step=i % 2), i // 4)
        for i in range(40)
    ]
    payloads = make_df(
        spark,
        MACRO_PAYLOADS,
        [*rows, *rows[:5], make_response("B", make_monthly_payload([1]))],
    )
    assert_same_rows(
        build_vintages(payloads, max_group_rows=20), build_vintages(payloads)
    )


def test_skew_handling_preserves_daily_ranks(bars):
    features = FeatureSet([TREND], [5])
    assert_same_rows(
        compute_daily_ranks(bars, DEFAULT_DATES, features, max_group_rows=20),
        compute_daily_ranks(bars, DEFAULT_DATES, features),
    )


def test_skew_handling_preserves_sector_medians(spark, bars):
    stocks = make_df(
        spark, STOCKS, [make_stock(i, f"S{i}", (i > 29) + (i > 54)) for i in range(60)]
    )
    inputs = compute_daily_returns(bars, DEFAULT_DATES), stocks, SECTORS.empty(spark)
    assert_same_rows(
        compute_sector_returns(*inputs, max_group_rows=20),
        compute_sector_returns(*inputs),
    )


def test_top_correlations_are_independent_of_block_size(bars):
    returns = compute_daily_returns(bars, DEFAULT_DATES).withColumnRenamed(
        "symbol", "name"
    )
    members = returns.selectExpr("1 AS group_id", "name").distinct()
    expected = find_top_correlations(returns, members, count=3, min_shared=5)
    assert expected.count() == 180
    assert_same_rows(
        find_top_correlations(returns, members, 3, 5, block_size=4), expected
    )
    assert_same_rows(
        find_top_correlations(returns, members, 3, 5, 4, values_per_side=2500), expected
    )


def test_skew_handling_preserves_quintile_backtest(spark):
    histories = (
        make_price_history(f"S{i}", make_random_walk(max(i, 9), 30)) for i in range(30)
    )
    stocks = make_df(spark, STOCKS, [make_stock(i, f"S{i}") for i in range(30)])
    inputs = make_bars_df(spark, sum(histories, [])), stocks, DEFAULT_DATES
    assert_same_rows(
        run_quintile_backtest(*inputs, max_group_rows=20),
        run_quintile_backtest(*inputs),
    )
