"""Classical multiplicative decomposition of monthly price indexes into trend and seasonality."""

from pyspark.sql import DataFrame

from tickloom.functions.calendar import month_index
from tickloom.functions.clauses import (
    partition_window,
    aggregate,
    with_columns,
    ordered_window,
)

_SERIES = ["series_id"]
_SEASON = ["series_id", "month(month_start)"]


def adjust_for_seasonality(observations: DataFrame) -> DataFrame:
    """Return value, trend, seasonal_factor, adjusted and monthly_inflation per series and month.

    A month's value is its last positive observation. The trend is a centered 13-month moving
    average with half-weighted endpoints, and is null if any month is missing. Seasonal factors are
    the mean value-to-trend ratios per month of the year, normalized to average 1. They are null
    unless the series has all twelve. monthly_inflation is the ratio of the adjusted value to that
    of the previous calendar month.
    """

    def over_centered_window(agg_expr: str, half_width: int) -> str:
        frame = f"month RANGE BETWEEN {half_width} PRECEDING AND {half_width} FOLLOWING"
        return f"{agg_expr} {ordered_window(_SERIES, frame)}"

    valid_observations = with_columns(
        observations.filter("value > 0"), month_start="trunc(date, 'month')"
    )
    monthly = aggregate(
        valid_observations, [*_SERIES, "month_start"], value="max_by(value, date)"
    )
    trend_expr = f"{over_centered_window('sum(value / 24)', 6)} + {over_centered_window('sum(value / 24)', 5)}"
    trends = with_columns(
        with_columns(monthly, month=month_index("month_start")),
        trend=f"CASE WHEN {over_centered_window('count(*)', 6)} = 13 THEN {trend_expr} END",
    )
    seasonal_ratios = with_columns(
        trends,
        lift=f"avg(try_divide(value, trend)) {partition_window(_SEASON)}",
        is_first=f"month = min(month) {partition_window(_SEASON)}",
    )
    ratios_over_series = f"(if(is_first, lift, NULL)) {partition_window(_SERIES)}"
    factor_expr = f"CASE WHEN count{ratios_over_series} = 12 THEN try_divide(lift, avg{ratios_over_series}) END"
    adjusted = with_columns(
        with_columns(seasonal_ratios, seasonal_factor=factor_expr),
        adjusted="try_divide(value, seasonal_factor)",
    )
    previous_adjusted = f"max(adjusted) {ordered_window(_SERIES, 'month RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING')}"
    inflation = with_columns(
        adjusted, monthly_inflation=f"try_divide(adjusted, {previous_adjusted})"
    )
    return inflation.drop("month", "lift", "is_first")
