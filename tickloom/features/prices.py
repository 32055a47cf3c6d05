"""Compute price indicators from current bars, in long or wide format.

The bars are shuffled and sorted once, regardless of the number of indicators and horizons.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickloom.dates import RunDates
from tickloom.features.indicators import BAR_ATTRIBUTES, HORIZONS, INDICATORS, Indicator
from tickloom.functions.calendar import date_literal
from tickloom.functions.clauses import (
    aggregate,
    with_columns,
    alias_expressions,
    ordered_window,
)
from tickloom.functions.numbers import finite_or_null
from tickloom.operators import trailing
from tickloom.operators.trailing import Statistics, trailing_columns, trailing_rows
from tickloom.sources.bars import SYMBOL_KEY, apply_retention_cutoff

_BAR_VALUES_EXPR = (
    f"array({', '.join(f'double({column})' for column in BAR_ATTRIBUTES)})"
)
_BAR_ATTRIBUTE_ID_EXPR = f"array({', '.join(map(str, BAR_ATTRIBUTES.values()))})[slot]"


@dataclass(frozen=True)
class FeatureSet:
    """The indicators, horizons and source price column used to compute features.

    With ``known_at_open``, indicators that need the day's range, its volume or the next price are
    lagged by one bar, so no row depends on data from after its open. Models must be trained on that
    variant to avoid look-ahead bias.
    """

    indicators: Sequence[Indicator] = INDICATORS
    horizons: Sequence[int] = HORIZONS
    price: str = "open_price"
    known_at_open: bool = False

    def __post_init__(self) -> None:
        if not self.indicators or not self.horizons:
            raise ValueError("name at least one indicator and one horizon")
        if self.horizons[0] < 2 or list(self.horizons) != sorted(set(self.horizons)):
            raise ValueError("horizons must be at least 2 bars and strictly rising")

    @property
    def statistics(self) -> Statistics:
        return {
            name: statistic.delayed(int(self.known_at_open and indicator.looks_ahead))
            for indicator in self.indicators
            for name, statistic in indicator.statistics.items()
        }

    @property
    def series(self) -> dict[str, tuple[Indicator, int]]:
        """Mapping from feature column name (e.g. ``rsi_20``) to its indicator and horizon."""
        return {
            f"{indicator.name}_{horizon}": (indicator, horizon)
            for indicator in self.indicators
            for horizon in (self.horizons[:-1] if indicator.paired else self.horizons)
        }


ALL_FEATURES = FeatureSet()


def with_price_changes(
    bars: DataFrame, keys: Sequence[str] = SYMBOL_KEY, price_col: str = "open_price"
) -> DataFrame:
    """Add bar-to-bar change columns; Catalyst prunes any that are unused.

    * ``move``: the price change since the previous bar, or null if either price is null.
    * ``bar_return``: the fractional change, where finite. Null prices are forward-filled, so they
      count as unchanged and the next non-null price is compared with the last non-null one.
    * ``signed_volume``, if there is a volume column: positive only if the next price is higher.
    """
    window = ordered_window(keys)
    column_exprs = {
        "price": price_col,
        "move": f"{price_col} - lag({price_col}) {window}",
        "last_known": f"lag({price_col}) IGNORE NULLS {window}",
    }
    if "volume" in bars.columns:
        is_next_higher = f"lead({price_col}) {window} > {price_col}"
        column_exprs["signed_volume"] = (
            f"if({is_next_higher}, double(volume), 0 - double(volume))"
        )
    return_expr = "try_divide(coalesce(price, last_known), last_known) - 1"
    return with_columns(
        with_columns(bars, **column_exprs), bar_return=finite_or_null(return_expr)
    ).drop("last_known")


def with_next_bar(bars: DataFrame) -> DataFrame:
    """Add the forecast target columns: next_date, next_open and next_return."""
    source_cols = {
        "next_date": "date",
        "next_open": "open_price",
        "next_return": "bar_return",
    }
    lead_exprs = {
        name: f"lead({column}) {ordered_window(SYMBOL_KEY)}"
        for name, column in source_cols.items()
    }
    return with_price_changes(bars).selectExpr(
        *bars.columns, *alias_expressions(lead_exprs)
    )


def compute_feature_rows(
    bars: DataFrame,
    dates: RunDates,
    features: FeatureSet = ALL_FEATURES,
    *,
    keys: Sequence[str] = SYMBOL_KEY,
    carry: Sequence[str] = (),
    with_bar_values: bool = False,
    since: str | None = None,
) -> DataFrame:
    """Compute the non-null features within the retention period, in long format.

    Returns ``keys``, date, the ``carry`` pass-through columns, attribute_id, horizon and value.
    ``with_bar_values`` adds the OHLCV values at horizon 0, including nulls.
    ``since`` names a column with a per-series start date that overrides the retention cutoff.
    """
    horizons = features.horizons
    required_cols = [*carry, "price"]
    values_expr = (
        f"array({', '.join(indicator.value() for indicator in features.indicators)})"
    )
    attribute_id_expr = (
        f"array({', '.join(str(i.attribute_id) for i in features.indicators)})[slot]"
    )
    if with_bar_values:
        horizons = [0, *horizons]
        required_cols = [*required_cols, *BAR_ATTRIBUTES]
        values_expr = f"if(horizon = 0, {_BAR_VALUES_EXPR}, {values_expr})"
        attribute_id_expr = (
            f"if(horizon = 0, {_BAR_ATTRIBUTE_ID_EXPR}, {attribute_id_expr})"
        )
    price_changes = with_price_changes(bars, keys, features.price)
    start_date = since or dates.cutoff
    window_stats = trailing_rows(
        price_changes, keys, features.statistics, horizons, required_cols, start_date
    )
    id_cols = [*keys, "date", *carry]
    return (
        window_stats.selectExpr(
            *id_cols, "horizon", f"posexplode({values_expr}) AS (slot, value)"
        )
        .filter("value IS NOT NULL OR horizon = 0")
        .selectExpr(
            *id_cols, f"{attribute_id_expr} AS attribute_id", "horizon", "value"
        )
    )


def compute_feature_columns(
    bars: DataFrame,
    dates: RunDates,
    features: FeatureSet = ALL_FEATURES,
    *,
    keys: Sequence[str] = SYMBOL_KEY,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one wide row per retained bar: ``keys``, date, ``carry`` and a column per feature."""
    price_changes = with_price_changes(bars, keys, features.price)
    horizons = features.horizons
    required_cols = [*carry, "price"]
    window_stats = trailing_columns(
        price_changes, keys, features.statistics, horizons, required_cols, dates.cutoff
    )
    feature_exprs = {
        name: indicator.value(f"_{h}")
        for name, (indicator, h) in features.series.items()
    }
    return window_stats.selectExpr(
        *keys, "date", *carry, *alias_expressions(feature_exprs)
    )


def compute_indicator_values(
    bars: DataFrame,
    dates: RunDates,
    indicator: Indicator,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Compute a single indicator as (symbol, date, horizon, value) rows."""
    return compute_feature_rows(bars, dates, FeatureSet([indicator], horizons)).drop(
        "attribute_id"
    )


def compute_bar_facts(bars: DataFrame, dates: RunDates) -> DataFrame:
    """Unpivot each retained bar's OHLCV values into facts at horizon 0, keeping nulls."""
    return (
        apply_retention_cutoff(bars, dates)
        .selectExpr(
            "symbol", "date", f"posexplode({_BAR_VALUES_EXPR}) AS (slot, value)"
        )
        .selectExpr(
            "symbol",
            "date",
            f"{_BAR_ATTRIBUTE_ID_EXPR} AS attribute_id",
            "0 AS horizon",
            "value",
        )
    )


def compute_daily_returns(bars: DataFrame, dates: RunDates) -> DataFrame:
    """Compute finite open-to-open returns (symbol, date, value) within the retention period."""
    returns = apply_retention_cutoff(with_price_changes(bars), dates).filter(
        "bar_return IS NOT NULL"
    )
    return returns.selectExpr("symbol", "date", "bar_return AS value")


def compute_last_year_returns(bars: DataFrame, dates: RunDates) -> DataFrame:
    """Compute daily returns for the trailing year.

    Older bars are reduced to each symbol's last non-null open before the shuffle.
    """
    is_recent = f"date > {date_literal(dates.year_ago)}"
    usable_bars = bars.filter(f"{is_recent} OR open_price IS NOT NULL")
    pruned_bars = aggregate(
        with_columns(usable_bars, day=f"if({is_recent}, date, NULL)"),
        ["symbol", "day"],
        open_price="max_by(open_price, date)",
        date="max(date)",
    )
    return compute_daily_returns(pruned_bars, dates).filter(is_recent)


def compute_exponential_averages(
    bars: DataFrame, dates: RunDates, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute the EMAs used by the MACD histogram as (symbol, date, horizon, value) rows."""
    statistics = {"value": trailing.exponential_moving_average("open_price")}
    ema_df = trailing_rows(bars, SYMBOL_KEY, statistics, horizons, since=dates.cutoff)
    return ema_df.filter("value IS NOT NULL")


def compute_price_channels(
    bars: DataFrame, dates: RunDates, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute the trailing low and high, and flag opens that break out of the previous channel."""
    low = trailing.lowest("low_price")
    high = trailing.highest("high_price")
    bounds = {
        "low": low,
        "high": high,
        "last_low": low.delayed(1),
        "last_high": high.delayed(1),
    }
    return (
        trailing_rows(bars, SYMBOL_KEY, bounds, horizons, ["open_price"], dates.cutoff)
        .filter("low IS NOT NULL OR high IS NOT NULL")
        .selectExpr(
            "symbol",
            "date",
            "horizon",
            "low AS channel_low",
            "high AS channel_high",
            "CASE WHEN open_price > last_high THEN 1 WHEN open_price < last_low THEN -1 ELSE 0 END"
            " AS breakout",
        )
    )
