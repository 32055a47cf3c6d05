"""Regression models for per-symbol macro sensitivities and macro series forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tickloom.features.macro import CHANGE_ATTRIBUTES, feature_value_expr
from tickloom.functions.clauses import (
    partition_window,
    aggregate,
    with_columns,
    ordered_window,
)
from tickloom.functions.numbers import finite_or_null, is_finite
from tickloom.operators.regression import fit_least_squares
from tickloom.sources.bars import SYMBOL_KEY
from tickloom.sources.responses import SERIES_KEY

MIN_MONTHS = 36
MIN_OBSERVATIONS = 60
HOLDOUT_SIZE = 12

# Autoregressive lags, in observations. They capture momentum and the annual base effect of a
# twelve-period ratio. The slope shrinkage is equivalent to two extra years of data with no signal.
FORECAST_LAGS = (1, 2, 12)
FORECAST_SHRINKAGE = 24


def fit_sensitivities(monthly_bars: DataFrame, macro_facts: DataFrame) -> DataFrame:
    """Regress each symbol's monthly return on the same month's macro changes by least squares."""
    factors = list(CHANGE_ATTRIBUTES)
    month_start_facts = macro_facts.filter(f"day(date) = 1 AND {is_finite('value')}")
    changes = aggregate(
        month_start_facts.withColumnRenamed("date", "month_start"),
        ["month_start"],
        **{
            factor: f"max({feature_value_expr(f'{factor}_change_1')})"
            for factor in factors
        },
    ).dropna()
    returns = monthly_bars.filter(is_finite("month_return"))
    # Safe to broadcast: changes has one row per retained month, regardless of data volume.
    examples = returns.join(broadcast(changes), "month_start")
    fits = fit_least_squares(examples, SYMBOL_KEY, "month_return", factors)
    return fits.filter(f"n_rows >= {MIN_MONTHS}").withColumnRenamed(
        "n_rows", "n_months"
    )


def forecast_holdout(levels: DataFrame) -> DataFrame:
    """Hold out the last twelve values of each series and forecast them one step ahead.

    Each series gets its own autoregression on first differences. Series that can't be fitted, such
    as constant ones, fall back to the previous value.
    """
    window = ordered_window(SERIES_KEY)
    observations = (
        levels.filter(is_finite("value"))
        .selectExpr(
            "series_id",
            "date",
            "value AS actual",
            f"lag(value) {window} AS previous",
            f"lead(date, {HOLDOUT_SIZE}) {window} IS NULL AS held_out",
            f"count(*) {partition_window(SERIES_KEY)} AS n_values",
        )
        .filter(f"n_values >= {MIN_OBSERVATIONS} AND previous IS NOT NULL")
    )
    lags = {
        f"change_{lag}": f"lag(actual - previous, {lag}, 0D) {window}"
        for lag in FORECAST_LAGS
    }
    observations = with_columns(observations, change="actual - previous", **lags)
    models = fit_least_squares(
        observations.filter("NOT held_out"),
        SERIES_KEY,
        "change",
        list(lags),
        FORECAST_SHRINKAGE,
    )
    prediction = " + ".join(
        ["previous", "intercept", *(f"{lag}_slope * {lag}" for lag in lags)]
    )
    forecast = f"coalesce({finite_or_null(prediction)}, previous) AS forecast"
    holdout_df = observations.filter("held_out").join(models, "series_id", "left")
    return holdout_df.selectExpr("series_id", "date", "actual", "previous", forecast)
