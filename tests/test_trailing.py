"""Tests for vectorized trailing statistics against brute force and native Spark window frames."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_bars_df, make_price_history, make_random_walk
from tests.comparison import assert_same_rows
from tickloom.operators import sliding, trailing

VALUES = st.one_of(st.just(np.nan), *[st.integers(-50, 50).map(float)] * 8)
SERIES = st.lists(st.lists(VALUES, min_size=1, max_size=40), min_size=1, max_size=4)


def full(agg_func):
    return lambda history, h: agg_func(history[-h:]) if len(history) >= h else np.nan


def drop_nans(values: np.ndarray) -> np.ndarray:
    return values[~np.isnan(values)]


BRUTE_FORCE_CASES = [
    (trailing.mean, full(np.mean)),
    (trailing.total, full(np.sum)),
    (trailing.lowest, full(np.min)),
    (trailing.highest, full(np.max)),
    (trailing.deviation, full(lambda window: np.std(window, ddof=1))),
    (
        trailing.earlier,
        lambda history, h: history[-h - 1] if len(history) > h else np.nan,
    ),
    (
        trailing.sparse_mean,
        lambda history, h: drop_nans(history[-h:]).sum() / len(drop_nans(history[-h:])),
    ),
    (
        trailing.sparse_sum,
        lambda history, h: full(np.sum)(drop_nans(history), h) + 0 * history[-1],
    ),
]


@pytest.mark.parametrize(("statistic", "brute_force"), BRUTE_FORCE_CASES)
@settings(max_examples=60, deadline=None, database=None)
@given(series=SERIES, horizons=st.lists(st.integers(2, 30), min_size=1, max_size=3))
def test_vectorized_statistics_match_brute_force(
    statistic, brute_force, series, horizons
):
    positions = np.concatenate([np.arange(len(values)) for values in series])
    histories = [
        np.array(values[: end + 1]) for values in series for end in range(len(values))
    ]
    with np.errstate(all="ignore"):
        actual = statistic("x").in_arrays(positions, horizons, np.concatenate(series))
        expected = [
            [brute_force(history, horizon) for history in histories]
            for horizon in horizons
        ]
    np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_variance_of_constant_series_is_exactly_zero():
    values = np.full(300, 0.1)
    (variances,) = sliding.covariance(np.arange(300), [250], values, values)
    assert set(variances[249:]) == {0}


@pytest.mark.parametrize("layout", [trailing.trailing_rows, trailing.trailing_columns])
def test_arrow_implementation_matches_native_window_frames(spark, monkeypatch, layout):
    prices_with_nulls = [
        None if i % 97 == 5 else price
        for i, price in enumerate(make_random_walk(1, 1600))
    ]
    rows = (
        make_price_history("A", prices_with_nulls, "2015-01-05")
        + make_price_history("B", [1])
        + make_price_history("C", prices_with_nulls[:30])
    )
    statistics = {
        "average": trailing.mean("open_price"),
        "turnover": trailing.total("open_price * volume"),
        "floor": trailing.lowest("open_price").delayed(2),
        "ceiling": trailing.highest("open_price"),
        "spread": trailing.deviation("open_price"),
        "together": trailing.covariance("open_price", "sqrt(close_price)"),
        "sparse": trailing.sparse_mean("open_price").delayed(1),
        "base": trailing.earlier("open_price").delayed(1),
        "last": trailing.current_value("open_price").delayed(1),
    }
    native_df = layout(
        make_bars_df(spark, rows), ["symbol"], statistics, [2, 13], ["volume"]
    )
    monkeypatch.setattr(trailing, "LONGEST_PLAIN_FRAME", 0)
    arrow_df = layout(
        make_bars_df(spark, rows), ["symbol"], statistics, [2, 13], ["volume"]
    )
    assert not arrow_df.sameSemantics(native_df)
    assert_same_rows(arrow_df, native_df)
