"""Backtests of indicator-based trading strategies."""

from pyspark.sql import DataFrame

from tickloom.analytics.signals import monthly_bars
from tickloom.dates import RunDates
from tickloom.features.prices import FeatureSet, compute_feature_rows
from tickloom.folders import materialized
from tickloom.functions.calendar import date_literal
from tickloom.functions.clauses import (
    aggregate,
    with_columns,
    ordered_window,
    cumulative_window,
)
from tickloom.functions.numbers import finite_or_null, is_finite
from tickloom.operators.groups import (
    MAX_GROUP_ROWS,
    Groups,
    find_skewed_keys,
    apply_per_group,
)
from tickloom.sources.symbols import semi_join_symbols

N_PORTFOLIOS = 5

_SIGNAL_KEYS = ["attribute_id", "horizon"]
_PORTFOLIO_KEYS = [*_SIGNAL_KEYS, "quintile"]


def run_quintile_backtest(
    bars_df: DataFrame,
    stocks_df: DataFrame,
    dates: RunDates,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Backtest equal-weighted portfolios of listed stocks per indicator, horizon, quintile and month.

    Stocks are ranked each month by their last indicator value of the previous month, as known at
    market open. A missing monthly return counts as zero. Turnover is the fraction of the portfolio
    traded, and wealth is the compounded value of one unit invested. Transaction costs are ignored.
    """
    listed_bars_df = semi_join_symbols(bars_df, stocks_df)
    features_df = compute_feature_rows(
        listed_bars_df, dates, FeatureSet(known_at_open=True)
    ).filter(is_finite("value"))
    latest_signals_df = aggregate(
        with_columns(features_df, month_start="add_months(trunc(date, 'month'), 1)"),
        ["symbol", "month_start", *_SIGNAL_KEYS],
        signal="round(max_by(value, date), 6)",
    ).filter(f"month_start <= {date_literal(dates.as_of)}")
    returns_df = monthly_bars(listed_bars_df, dates).selectExpr(
        "symbol", "month_start", f"{finite_or_null('month_return')} AS earned"
    )
    signals_df = materialized(
        latest_signals_df.join(returns_df, ["symbol", "month_start"], "left")
    )

    def assign_quintiles(df: DataFrame, groups: Groups) -> DataFrame:
        ranked_df = groups.with_totals(
            groups.with_position(df, "place"), n_signals="count(*)"
        )
        quintile_expr = (
            f"int({N_PORTFOLIOS}L * (place - 1) div n_signals) + 1 AS quintile"
        )
        return ranked_df.selectExpr(
            "symbol", "month_start", *_SIGNAL_KEYS, "earned", quintile_expr
        )

    monthly_groups = Groups(["month_start", *_SIGNAL_KEYS], ["signal", "symbol"])
    skewed_keys = find_skewed_keys(signals_df, monthly_groups.keys, max_group_rows)
    holdings_df = apply_per_group(
        signals_df, monthly_groups, skewed_keys, assign_quintiles
    )
    portfolios_df = aggregate(
        with_columns(
            holdings_df,
            stayed=f"quintile = {_lag_one_month('quintile', ['symbol', *_SIGNAL_KEYS])}",
        ),
        [*_PORTFOLIO_KEYS, "month_start"],
        n_symbols="count(*)",
        n_stayed="count_if(stayed)",
        portfolio_return="avg(coalesce(earned, 0))",
    )
    history_df = with_columns(
        portfolios_df,
        n_before=_lag_one_month("n_symbols", _PORTFOLIO_KEYS),
        factors=f"collect_list(1 + portfolio_return) {cumulative_window(_PORTFOLIO_KEYS, 'month_start')}",
    )
    return history_df.selectExpr(
        *_PORTFOLIO_KEYS,
        "month_start",
        "n_symbols",
        "portfolio_return",
        "if(n_before IS NULL, 0.5D, 1 - n_stayed / greatest(n_symbols, n_before)) AS turnover",
        "aggregate(factors, 1D, (wealth, factor) -> wealth * factor) AS wealth",
    )


def _lag_one_month(column: str, partition_keys: list[str]) -> str:
    window = ordered_window(partition_keys, "month_start")
    is_consecutive = f"lag(month_start) {window} = add_months(month_start, -1)"
    return f"CASE WHEN {is_consecutive} THEN lag({column}) {window} END"
