"""Market regime detection from index and macroeconomic features."""

from pyspark.sql import DataFrame

from tickloom.analytics.economy import with_macro_features
from tickloom.dates import RunDates
from tickloom.features.indicators import TREND, VOLATILITY
from tickloom.features.prices import FeatureSet, compute_feature_columns
from tickloom.folders import materialized
from tickloom.functions.clauses import aggregate, with_columns
from tickloom.functions.numbers import clip, double, finite_or_null
from tickloom.operators.kmeans import (
    rank_clusters,
    build_standardized_exprs,
    assign_clusters,
)

# Ordered by increasing stress, meaning higher volatility and falling prices.
REGIME_NAMES = ("calm", "unsettled", "stressed")

FEATURES = FeatureSet([VOLATILITY, TREND], [20, 60])
MACRO_CHANGES = ("interest_change_3", "inflation_change_3", "unemployment_change_3")

# Daily feature expressions and the weight applied to each after standardisation.
FEATURE_WEIGHTS = {
    "ln(volatility_20 + 0.001D)": 1.0,
    "ln(volatility_60 + 0.001D)": 1.0,
    "asinh(trend_20 / 5)": 0.7,
    "asinh(trend_60 / 10)": 0.7,
} | {finite_or_null(change): 0.4 for change in MACRO_CHANGES}

# Clipping bound, in standard deviations. Without it, the weeks after a single bad print would form
# their own regime.
OUTLIER_BOUND = 2.5


def detect_market_regimes(
    market_bars: DataFrame, macro_facts: DataFrame, dates: RunDates
) -> DataFrame:
    """Return the regime and underlying features for every retained day that has a market bar.

    Market indicators are aggregated to daily medians and the days are clustered with k-means, with
    missing features imputed as the mean. Regimes are fitted on the full period, so they are
    descriptive only: using them in a backtest would introduce look-ahead bias.
    """
    medians = {
        name: f"percentile_approx({finite_or_null(name)}, 0.5)"
        for name in FEATURES.series
    }
    indicators = compute_feature_columns(market_bars, dates, FEATURES)
    daily_medians = aggregate(indicators, ["date"], n_markets="count(*)", **medians)
    daily_features = materialized(
        with_macro_features(daily_medians, macro_facts, dates, MACRO_CHANGES)
    )
    feature_exprs = [
        f"{clip(expr, OUTLIER_BOUND)} * {double(weight)}"
        for expr, weight in zip(
            build_standardized_exprs(daily_features, list(FEATURE_WEIGHTS)),
            FEATURE_WEIGHTS.values(),
        )
    ]
    clustered = assign_clusters(daily_features, feature_exprs, len(REGIME_NAMES))
    short_volatility, long_volatility, short_trend, long_trend = feature_exprs[:4]
    stress_score = (
        f"avg({short_volatility} + {long_volatility} - {short_trend} - {long_trend})"
    )
    labelled = rank_clusters(clustered, stress_score, "regime")
    name_literals = ", ".join(map(repr, REGIME_NAMES))
    return with_columns(labelled, regime_name=f"elt(regime, {name_literals})").select(
        "date", "regime", "regime_name", *daily_features.columns[1:]
    )
