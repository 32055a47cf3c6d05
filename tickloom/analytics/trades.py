"""Label simulated long trades by exit condition: profit target, stop loss or time limit.

These are the "triple barrier" labels of López de Prado, "Advances in Financial Machine Learning".
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.dates import RunDates
from tickloom.features.indicators import VOLATILITY
from tickloom.features.prices import FeatureSet, compute_feature_columns

TRADE_HORIZONS = (5, 20, 60, 250)
VOLATILITY_BARS = 20
MIN_VOLATILITY = 1e-6

_OUTCOMES = pa.array(["target", "stop", "expired", "pending"])


def compute_trade_exits(
    bars: DataFrame, dates: RunDates, horizons: Sequence[int] = TRADE_HORIZONS
) -> DataFrame:
    """Return outcome, exit_date, bars_held and trade_return per horizon for each entry at the open.

    Only bars with a positive open are used. The target and stop are set at plus and minus the 20-bar
    volatility times the square root of the horizon, in log price. A trade that hits neither is
    ``expired`` after that many bars, or ``pending`` with no exit if the history ends first.
    No join between entries and their subsequent bars is needed.
    """

    def label_trades(series: pa.Table) -> pa.Table:
        series = series.sort_by("date")
        opens = series["open_price"].to_numpy()
        volatility = series.columns[-1].to_numpy()
        entries = np.flatnonzero(volatility > MIN_VOLATILITY)
        tables = []
        for horizon in horizons:
            barriers = volatility[entries] * math.sqrt(horizon)
            bars_to_barrier = (
                _count_bars_between_barriers(opens, entries, barriers, horizon) + 1
            )
            exits = entries + np.minimum(bars_to_barrier, horizon)
            is_pending = exits >= len(opens)
            returns = opens.take(exits, mode="clip") / opens[entries] - 1
            outcomes = np.select(
                [is_pending, bars_to_barrier > horizon, returns < 0], [3, 2, 1], 0
            )
            columns = {
                **{name: series[name].take(entries) for name in ("symbol", "date")},
                "horizon": np.full(len(entries), horizon, np.int32),
                "outcome": _OUTCOMES.take(outcomes),
                "exit_date": series["date"].take(pa.array(exits, mask=is_pending)),
                "bars_held": pa.array(exits - entries, pa.int32(), mask=is_pending),
                "trade_return": pa.array(returns, mask=is_pending),
            }
            tables.append(pa.table(columns))
        return pa.concat_tables(tables)

    features = FeatureSet([VOLATILITY], [VOLATILITY_BARS])
    valid_bars = compute_feature_columns(
        bars, dates, features, carry=["open_price"]
    ).filter("open_price > 0")
    return valid_bars.groupBy("symbol").applyInArrow(
        label_trades,
        "symbol string, date date, horizon int, outcome string, exit_date date, bars_held int,"
        " trade_return double",
    )


def _count_bars_between_barriers(
    opens: np.ndarray, entries: np.ndarray, barriers: np.ndarray, horizon: int
) -> np.ndarray:
    """Count consecutive bars after each entry, up to ``horizon``, strictly between its barriers.

    A range stays between the barriers if its minimum and maximum do. Binary lifting over a sparse
    table of these extrema makes the cost logarithmic in the horizon.
    """
    strides = [1 << power for power in range(horizon.bit_length())]
    sparse_table = [(opens, opens)]
    for stride in strides[:-1]:
        lows, highs = sparse_table[-1]
        shifted_indices = np.minimum(np.arange(len(opens)) + stride, len(opens) - 1)
        sparse_table.append(
            (
                np.minimum(lows, lows[shifted_indices]),
                np.maximum(highs, highs[shifted_indices]),
            )
        )
    bar_counts, max_bars = np.zeros_like(entries), np.minimum(
        horizon, len(opens) - 1 - entries
    )
    for stride, extrema in zip(reversed(strides), reversed(sparse_table)):
        low, high = (
            e.take(entries + bar_counts + 1, mode="clip") / opens[entries]
            for e in extrema
        )
        within_barriers = (np.log(low) > -barriers) & (np.log(high) < barriers)
        bar_counts += stride * (within_barriers & (bar_counts + stride <= max_bars))
    return bar_counts
