"""K-means segmentation of symbols by price behaviour."""

from pyspark.sql import DataFrame

from tickloom.dates import RunDates
from tickloom.features.indicators import RSI, TREND, VOLATILITY
from tickloom.features.prices import FeatureSet, compute_feature_columns
from tickloom.folders import materialized
from tickloom.functions.clauses import aggregate
from tickloom.functions.numbers import finite_or_null
from tickloom.operators.kmeans import (
    rank_clusters,
    build_standardized_exprs,
    assign_clusters,
)
from tickloom.sources.bars import SYMBOL_KEY

FEATURES = FeatureSet([VOLATILITY, TREND, RSI], [20])


def segment_symbols(bars: DataFrame, dates: RunDates, n_segments: int = 5) -> DataFrame:
    """Return each symbol's median volatility, trend and RSI, and its k-means segment.

    Segments are numbered from 1, ordered by the minimum symbol in each.
    """
    medians = {
        f"median_{indicator.name}": f"median({finite_or_null(column)})"
        for column, (indicator, _) in FEATURES.series.items()
    }
    symbol_medians = aggregate(
        compute_feature_columns(bars, dates, FEATURES), SYMBOL_KEY, **medians
    )
    profiles = materialized(symbol_medians.dropna())
    clustered = assign_clusters(
        profiles, build_standardized_exprs(profiles, list(medians)), n_segments
    )
    return rank_clusters(clustered, "min(symbol)", "segment")
