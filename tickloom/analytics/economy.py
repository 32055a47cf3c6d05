"""As-of joins with macro features, and inflation-adjusted prices and interest rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.dates import RunDates
from tickloom.features.macro import FEATURES, LEVEL_ATTRIBUTES, feature_value_expr
from tickloom.functions.clauses import partition_window, with_columns
from tickloom.functions.numbers import is_finite
from tickloom.operators.as_of import with_values_as_of
from tickloom.sources.bars import apply_retention_cutoff
from tickloom.sources.responses import SERIES_KEY


def with_macro_features(
    df: DataFrame,
    macro_facts: DataFrame,
    dates: RunDates,
    feature_names: Sequence[str] = tuple(FEATURES),
) -> DataFrame:
    """As-of join the named macro features onto dated rows within the retention period.

    No publication lag is applied: a monthly value is treated as known from its observation date.
    """
    feature_exprs = {name: feature_value_expr(name) for name in feature_names}
    feature_keys = ["attribute_id", "horizon"]
    return with_values_as_of(
        df, macro_facts, feature_keys, feature_exprs, dates.cutoff, dates.as_of
    )


def compute_real_prices(
    bars: DataFrame, price_index: DataFrame, dates: RunDates
) -> DataFrame:
    """Inflation-adjust retained opening prices, using one price index's latest value as the base."""
    valid_index = with_columns(
        price_index.filter("value > 0"),
        newest=f"max_by(value, date) {partition_window(SERIES_KEY)}",
    )
    open_prices = apply_retention_cutoff(bars, dates).select(
        "symbol", "date", "open_price"
    )
    index_exprs = {"index_date": "date", "uplift": "newest / value"}
    joined = with_values_as_of(
        open_prices, valid_index, SERIES_KEY, index_exprs, dates.cutoff, dates.as_of
    )
    return with_columns(joined, real_open="open_price * uplift").drop("uplift")


def real_interest_rates(levels: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Subtract inflation from the nominal interest rate, joining the series on area and date."""
    areas = catalogue.select("series_id", "area").dropna()
    levels_with_area = levels.filter(is_finite("value")).join(areas, "series_id")
    rates = levels_with_area.filter(
        f"attribute_id = {LEVEL_ATTRIBUTES['interest']}"
    ).selectExpr(
        "area", "date", "series_id AS interest_series", "value AS nominal_rate"
    )
    inflation = levels_with_area.filter(
        f"attribute_id = {LEVEL_ATTRIBUTES['inflation']}"
    ).selectExpr(
        "area",
        "date",
        "series_id AS inflation_series",
        "(value - 1) * 100 AS inflation_percent",
    )
    return rates.join(inflation, ["area", "date"]).selectExpr(
        "area",
        "interest_series",
        "inflation_series",
        "date",
        "nominal_rate",
        "inflation_percent",
        "nominal_rate - inflation_percent AS real_rate",
    )
