"""Value at risk and minimum-variance portfolios. Every function takes daily returns."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tickloom.analytics.similarity import year_vectors
from tickloom.dates import RunDates
from tickloom.folders import materialized
from tickloom.functions.clauses import aggregate, with_columns
from tickloom.functions.numbers import double
from tickloom.operators.hulls import find_min_norm_combinations
from tickloom.operators.joins import build_hot_key_lookup
from tickloom.sources.symbols import get_sector_members

RISK_HORIZONS = (250, 1000)
RISK_PERCENTS = (1, 5)
BREACH_TOLERANCE = double(1e-9)

_WINDOWS_PER_BATCH = 256


def compute_value_at_risk(
    returns: DataFrame,
    horizons: Sequence[int] = RISK_HORIZONS,
    percents: Sequence[int] = RISK_PERCENTS,
) -> DataFrame:
    """Compute daily historical value at risk (VaR) and expected shortfall, and flag VaR breaches.

    The tail is the worst ``percent`` of the preceding ``horizon`` returns, rounded up to a whole
    number of returns. VaR is the smallest loss in the tail, and expected shortfall is its mean loss.
    """

    def estimate_risk(series: pa.Table) -> pa.Table:
        series = series.sort_by("date")
        values, tables = series["value"].to_numpy(), []
        for horizon in horizons:
            worst_returns = _get_trailing_smallest(
                values, horizon, math.ceil(horizon * max(percents) / 100)
            )
            for percent in percents:
                tail = worst_returns[:, : math.ceil(horizon * percent / 100)]
                columns = {
                    **{name: series[name][horizon:] for name in ("symbol", "date")},
                    "horizon": np.full(len(tail), horizon, np.int32),
                    "percent": np.full(len(tail), percent, np.int32),
                    "value_at_risk": 0 - tail[:, -1],
                    "expected_shortfall": 0
                    - np.minimum(tail.mean(axis=1), tail[:, -1]),
                    "loss": 0 - values[horizon:],
                }
                tables.append(pa.table(columns))
        return pa.concat_tables(tables)

    estimates = returns.groupBy("symbol").applyInArrow(
        estimate_risk,
        "symbol string, date date, horizon int, percent int, value_at_risk double,"
        " expected_shortfall double, loss double",
    )
    return with_columns(estimates, breach=f"loss - value_at_risk > {BREACH_TOLERANCE}")


def compute_minimum_variance_portfolios(
    returns: DataFrame, stocks: DataFrame, dates: RunDates
) -> DataFrame:
    """Compute each sector's long-only minimum-variance weights from the last year of returns.

    Missing returns are imputed with the mean. Stocks with fewer than 60 returns or with zero
    variance are excluded.
    """
    members = materialized(
        year_vectors(returns, dates)
        .join(get_sector_members(stocks), "symbol")
        .selectExpr(
            "sector_id AS group_id",
            "symbol AS name",
            "n_returns",
            "transform(vector, entry -> entry * deviation) AS vector",
        )
    )
    weights = find_min_norm_combinations(members.drop("n_returns"))
    volatilities = build_hot_key_lookup(
        aggregate(weights, ["group_id"], portfolio_volatility="max(length)")
    )
    return (
        members.join(weights, ["group_id", "name"], "left")
        .join(volatilities, "group_id")
        .selectExpr(
            "group_id AS sector_id",
            "name AS symbol",
            "n_returns",
            "coalesce(weight, 0) AS weight",
            "portfolio_volatility",
        )
    )


def _get_trailing_smallest(values: np.ndarray, horizon: int, count: int) -> np.ndarray:
    """Return the ``count`` smallest of the preceding ``horizon`` values per full window, ascending."""
    batches = [np.empty((0, count))]
    for start in range(0, len(values) - horizon, _WINDOWS_PER_BATCH):
        windows = sliding_window_view(values[start:-1], horizon)[:_WINDOWS_PER_BATCH]
        batches.append(np.sort(np.partition(windows, count - 1)[:, :count]))
    return np.vstack(batches)
