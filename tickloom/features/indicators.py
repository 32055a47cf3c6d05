"""Definitions of the nine price indicators, each a SQL formula over trailing-window statistics.

Horizons are measured in bars, not calendar days. Several indicators deliberately deviate from the
standard definition, as noted on each. ``tickloom.features.prices`` evaluates them and supplies each
bar's ``price``, ``move``, ``bar_return`` and ``signed_volume``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tickloom.functions.numbers import divide, double, finite_or_null
from tickloom.operators import sliding, trailing
from tickloom.operators.trailing import Statistic, Statistics

HORIZONS = (2, 5, 20, 60, 250, 1000)
SIGNAL_HORIZON = 9
STOCHASTIC_BARS = 3

# Default average gain (or loss) for RSI when the window contains no gains (or losses).
FALLBACK_PRICE_CHANGE = double(0.01)

# Attribute codes of the OHLCV values, which are stored at horizon 0.
BAR_ATTRIBUTES = {
    "open_price": 10,
    "high_price": 11,
    "low_price": 12,
    "close_price": 13,
    "volume": 20,
}


@dataclass(frozen=True, eq=False)
class Indicator:
    """A price indicator whose SQL ``formula`` has ``{name}`` placeholders for its ``statistics``.

    ``looks_ahead`` marks indicators that use data not yet available when the bar opens.
    ``paired`` marks indicators that combine each horizon with the next longer one.
    """

    attribute_id: int
    name: str
    formula: str
    statistics: Statistics
    looks_ahead: bool = False
    paired: bool = False

    def value(self, suffix: str = "") -> str:
        """Return the value's SQL (null where undefined), adding ``suffix`` to statistic names."""
        return self.formula.format(**{name: name + suffix for name in self.statistics})


_RANGE_STATISTICS = {
    "price": trailing.current_value("price"),
    "low": trailing.lowest("low_price"),
    "high": trailing.highest("high_price"),
}


def _build_range_statistics(lag: int) -> Statistics:
    """Return the price, trailing low and trailing high statistics, lagged by ``lag`` bars."""
    return {
        f"{name}{lag}": statistic.delayed(lag)
        for name, statistic in _RANGE_STATISTICS.items()
    }


def _compute_macd_histograms(
    position: np.ndarray, horizons: Sequence[int], prices: np.ndarray
) -> list:
    emas = sliding.exponential_mean(position, horizons, prices)
    macd_lines = [fast - slow for fast, slow in pairwise(emas)]
    signal_lines = [
        sliding.exponential_mean(position, [SIGNAL_HORIZON], line)[0]
        for line in macd_lines
    ]
    return [*map(np.subtract, macd_lines, signal_lines), np.full(len(prices), np.nan)]


_MEAN_PRICE = {"mean_price": trailing.mean("price")}

MOVING_AVERAGE = Indicator(1, "moving_average", "{mean_price}", _MEAN_PRICE)

PRICE_TO_MEAN = Indicator(
    2, "price_to_mean", divide("price", "{mean_price}"), _MEAN_PRICE
)

# Rate of change over the horizon, as a percentage.
TREND = Indicator(
    3,
    "trend",
    divide("price - {base}", "{base}") + " * 100",
    {"base": trailing.earlier("price")},
)

# The sample standard deviation of bar-to-bar returns: a fraction, not annualised.
VOLATILITY = Indicator(
    4, "volatility", "{spread}", {"spread": trailing.deviation("bar_return")}
)

# Gains are averaged over non-negative changes and losses over negative ones, without smoothing.
# Partial windows are allowed, so RSI is 50 on the first bar and 0 afterwards for a flat series.
RSI = Indicator(
    5,
    "rsi",
    f"100 - 100 / (1 + coalesce({{gain}}, {FALLBACK_PRICE_CHANGE}) / coalesce({{loss}}, {FALLBACK_PRICE_CHANGE}))",
    {
        "gain": trailing.sparse_mean("CASE WHEN move >= 0 THEN move END"),
        "loss": trailing.sparse_mean("CASE WHEN move < 0 THEN -move END"),
    },
)

# %K as an unclamped fraction. The range includes the current bar's high and low.
STOCHASTIC_K = Indicator(
    6,
    "stochastic_k",
    divide("{price0} - {low0}", "{high0} - {low0}"),
    _build_range_statistics(0),
    looks_ahead=True,
)

# The mean of the last three %K values, regardless of horizon; all three must be finite.
STOCHASTIC_D = Indicator(
    7,
    "stochastic_d",
    finite_or_null(
        "(try_divide({price0} - {low0}, {high0} - {low0})"
        " + try_divide({price1} - {low1}, {high1} - {low1})"
        " + try_divide({price2} - {low2}, {high2} - {low2})) / 3"
    ),
    _build_range_statistics(0)
    | _build_range_statistics(1)
    | _build_range_statistics(2),
    looks_ahead=True,
)

# A trailing (not cumulative) sum of volumes, each signed by the price change to the NEXT bar.
OBV = Indicator(
    8,
    "obv",
    "{balance}",
    {"balance": trailing.sparse_sum("signed_volume")},
    looks_ahead=True,
)

# The MACD line (EMA at this horizon minus EMA at the next longer one) minus its signal line.
MACD_HISTOGRAM = Indicator(
    9,
    "macd_histogram",
    "{histogram}",
    {"histogram": Statistic(("price",), _compute_macd_histograms)},
    paired=True,
)

INDICATORS = (
    MOVING_AVERAGE,
    PRICE_TO_MEAN,
    TREND,
    VOLATILITY,
    RSI,
    STOCHASTIC_K,
    STOCHASTIC_D,
    OBV,
    MACD_HISTOGRAM,
)
