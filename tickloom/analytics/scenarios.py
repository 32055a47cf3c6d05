"""Monte Carlo loss estimates for buy-and-hold portfolios, bootstrapped from historical returns.

A scenario is a list of dates determined by the seed alone, so every task can generate it
independently. Holdings are hash-partitioned into blocks that each run all scenarios, and only their
summed wealth is shuffled. This avoids joining scenarios to holdings and scales to any sector size.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.folders import materialized
from tickloom.functions.clauses import (
    partition_window,
    aggregate,
    with_columns,
    ordered_window,
)
from tickloom.sources.bars import SYMBOL_KEY
from tickloom.sources.symbols import get_sector_members

LOSS_HORIZONS = (5, 20, 60)
LOSS_PERCENTS = (1, 5)
MIN_RETURNS = 60

# At this sample size, a 1% estimate's exceedance rate has a standard error of 0.03 percentage points.
N_SCENARIOS = 100_000

HOLDINGS_PER_BLOCK = 256
_SCENARIOS_PER_BATCH = 1000


def simulate_losses(
    returns: DataFrame,
    stocks: DataFrame,
    horizons: Sequence[int] = LOSS_HORIZONS,
    percents: Sequence[int] = LOSS_PERCENTS,
    *,
    n_scenarios: int = N_SCENARIOS,
    seed: int = 0,
    holdings_per_block: int = HOLDINGS_PER_BLOCK,
) -> DataFrame:
    """Return n_symbols, n_dates, value_at_risk and expected_shortfall per sector, horizon and percent.

    Each portfolio equally weights the sector's stocks with at least 60 ``returns`` and is never
    rebalanced. A scenario samples ``horizon`` dates with replacement from those on which any holding
    has a return. All holdings use the same dates, and a missing return counts as zero. Losses are
    fractions of the initial investment.
    """
    symbol_window = partition_window(SYMBOL_KEY)
    returns_with_counts = with_columns(
        returns,
        n_returns=f"count(*) {symbol_window}",
        is_first=f"date = min(date) {symbol_window}",
    )
    holding_returns = returns_with_counts.filter(f"n_returns >= {MIN_RETURNS}").join(
        get_sector_members(stocks), "symbol"
    )
    holding_returns = materialized(holding_returns)
    sector_key = ["sector_id"]
    calendars = aggregate(
        holding_returns, [*sector_key, "date"], n_new="count_if(is_first)"
    ).selectExpr(
        *sector_key,
        "date",
        f"row_number() {ordered_window(sector_key)} - 1 AS day",
        f"sum(n_new) {partition_window(sector_key)} AS n_symbols",
        f"count(*) {partition_window(sector_key)} AS n_dates",
    )
    sector_columns = [*sector_key, "n_symbols", "n_dates"]
    wealth_columns = {f"wealth_{h}": h for h in horizons}

    def simulate_block(block: pa.Table) -> pa.Table:
        sector_info = block.select(sector_columns).slice(0, 1).to_pylist()[0]
        _, symbol_indices = np.unique(block["symbol"].to_numpy(), return_inverse=True)
        growth_factors = np.ones((sector_info["n_dates"], symbol_indices.max() + 1))
        growth_factors[block["day"].to_numpy(), symbol_indices] += block[
            "value"
        ].to_numpy()
        totals = _simulate_total_wealth(growth_factors, horizons, n_scenarios, seed)
        constant_columns = {
            name: np.full(n_scenarios, value) for name, value in sector_info.items()
        }
        return pa.table(
            constant_columns
            | {"scenario": np.arange(n_scenarios)}
            | dict(zip(wealth_columns, totals))
        )

    def compute_tail_risk(scenarios: pa.Table) -> pa.Table:
        sector_info = scenarios.select(sector_columns).slice(0, 1).to_pylist()[0]
        rows = []
        for name, horizon in wealth_columns.items():
            losses = 1 - np.sort(scenarios[name]) / sector_info["n_symbols"]
            for percent in percents:
                tail = losses[: -(-n_scenarios * percent // 100)]
                risk_metrics = {
                    "value_at_risk": tail[-1],
                    "expected_shortfall": max(tail.mean(), tail[-1]),
                }
                rows.append(
                    sector_info
                    | {"horizon": horizon, "percent": percent}
                    | risk_metrics
                )
        return pa.Table.from_pylist(rows)

    block_expr = f"pmod(xxhash64(symbol), ceil(n_symbols / {holdings_per_block}))"
    blocks = with_columns(
        holding_returns.join(calendars, [*sector_key, "date"]), block=block_expr
    ).groupBy(*sector_key, "block")
    block_wealth = blocks.applyInArrow(
        simulate_block, _build_ddl([*sector_columns, "scenario"], wealth_columns)
    )
    sector_wealth = aggregate(
        block_wealth,
        [*sector_columns, "scenario"],
        **{name: f"sum({name})" for name in wealth_columns},
    )
    risk_columns = ["value_at_risk", "expected_shortfall"]
    schema = _build_ddl([*sector_columns, "horizon", "percent"], risk_columns)
    tail_risk = sector_wealth.groupBy(*sector_key).applyInArrow(
        compute_tail_risk, schema
    )
    return tail_risk.selectExpr(
        *sector_key, "int(horizon)", "int(percent)", *sector_columns[1:], *risk_columns
    )


def _build_ddl(bigint_columns: Sequence[str], double_columns: Sequence[str]) -> str:
    return ", ".join(
        [
            *(f"{c} bigint" for c in bigint_columns),
            *(f"{c} double" for c in double_columns),
        ]
    )


def _simulate_total_wealth(
    growth_factors: np.ndarray, horizons: Sequence[int], n_scenarios: int, seed: int
) -> np.ndarray:
    """Return total wealth by horizon and scenario, investing 1 per column of daily ``growth_factors``."""
    rng = np.random.default_rng(seed)
    totals = np.empty((len(horizons), n_scenarios))
    for start in range(0, n_scenarios, _SCENARIOS_PER_BATCH):
        batch_totals = totals[:, start : start + _SCENARIOS_PER_BATCH]
        wealth = np.ones((batch_totals.shape[1], growth_factors.shape[1]))
        for step in range(1, max(horizons) + 1):
            wealth *= growth_factors[
                rng.integers(len(growth_factors), size=len(wealth))
            ]
            if step in horizons:
                batch_totals[horizons.index(step)] = wealth.sum(axis=1)
    return totals
