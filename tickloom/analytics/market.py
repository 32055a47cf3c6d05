"""Daily cross-sectional statistics, and per-symbol statistics relative to the broad index."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tickloom.dates import RunDates
from tickloom.features.indicators import PRICE_TO_MEAN, RSI, TREND, VOLATILITY
from tickloom.features.prices import (
    FeatureSet,
    compute_daily_returns,
    compute_feature_columns,
    compute_feature_rows,
)
from tickloom.functions.clauses import aggregate, with_columns
from tickloom.functions.numbers import double, is_finite
from tickloom.operators import trailing
from tickloom.operators.groups import (
    MAX_GROUP_ROWS,
    Groups,
    find_skewed_keys,
    apply_per_group,
)
from tickloom.operators.latest import top_n_per_group
from tickloom.sources.bars import SYMBOL_KEY
from tickloom.sources.symbols import semi_join_symbols

BROAD_INDEX = "^OMNIA"
RANKED_FEATURES = FeatureSet([TREND, VOLATILITY, RSI], [60])
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# A KLL sketch of this size has a rank error of about 0.1% at 99% confidence.
QUANTILE_SKETCH_SIZE = 4096

# Keep floating-point error from counting a constant price as above its own mean.
ABOVE_MEAN_THRESHOLD = double(1.000000001)


def compute_market_breadth(
    bars: DataFrame, stocks: DataFrame, dates: RunDates
) -> DataFrame:
    """Count the stocks advancing, declining and trading above their 250-bar mean each day."""
    features = FeatureSet([PRICE_TO_MEAN], [250])
    daily_counts = aggregate(
        compute_feature_columns(
            semi_join_symbols(bars, stocks), dates, features, carry=["bar_return"]
        ),
        ["date"],
        n_symbols="count(*)",
        n_up="count_if(bar_return > 0)",
        n_down="count_if(bar_return < 0)",
        n_rated="count(price_to_mean_250)",
        n_above=f"count_if(price_to_mean_250 > {ABOVE_MEAN_THRESHOLD})",
    )
    # This unpartitioned window has one row per date, regardless of the number of stocks.
    return with_columns(
        daily_counts, advance_line="sum(n_up - n_down) OVER (ORDER BY date)"
    )


def compute_daily_ranks(
    bars: DataFrame,
    dates: RunDates,
    features: FeatureSet = RANKED_FEATURES,
    max_group_rows: int = MAX_GROUP_ROWS,
    deliveries: DataFrame | None = None,
) -> DataFrame:
    """Compute the exact daily cross-sectional percentile and z-score of each finite feature value.

    Values equal to six decimals tie. If the bars' source ``deliveries`` are provided, skewed dates
    are detected by counting those instead, which avoids shuffling the rows.
    """
    finite_values = compute_feature_rows(bars, dates, features).filter(
        is_finite("value")
    )

    def rank_and_standardise(df: DataFrame, groups: Groups) -> DataFrame:
        return groups.with_totals(
            groups.with_rank(df, "place"),
            n_values="count(*)",
            mean="avg(value)",
            deviation="stddev_samp(value)",
            lowest="min(rounded)",
            highest="max(rounded)",
        ).selectExpr(
            "symbol",
            "date",
            "attribute_id",
            "horizon",
            "coalesce(try_divide(place - 1, n_values - 1), 0D) AS percentile",
            "CASE WHEN lowest < highest THEN try_divide(value - mean, deviation) END AS z_score",
        )

    return apply_per_group(
        with_columns(finite_values, rounded="round(value, 6)"),
        Groups(["date", "attribute_id", "horizon"], ["rounded", "symbol"]),
        find_skewed_keys(
            bars if deliveries is None else deliveries, ["date"], max_group_rows
        ),
        rank_and_standardise,
    )


def top_movers(
    bars: DataFrame,
    stocks: DataFrame,
    dates: RunDates,
    horizon: int = 5,
    top_n: int = 10,
) -> DataFrame:
    """Return each day's top gainers and losers among the listed stocks."""
    trends = compute_feature_columns(
        semi_join_symbols(bars, stocks), dates, FeatureSet([TREND], [horizon])
    )
    moves = with_columns(
        trends.withColumnRenamed(f"trend_{horizon}", "value").filter(
            is_finite("value")
        ),
        side="if(value > 0, 'gainers', 'losers')",
        size="round(abs(value), 9)",
    )
    return top_n_per_group(
        moves.filter("size > 0"), ["date", "side"], "size DESC, symbol", top_n
    ).select("date", "side", "place", "symbol", "value")


def compute_rolling_beta(
    bars: DataFrame,
    dates: RunDates,
    index_symbol: str = BROAD_INDEX,
    horizons: Sequence[int] = (60, 250),
) -> DataFrame:
    """Compute each symbol's rolling beta and correlation with index returns, on shared dates."""
    index_returns = compute_daily_returns(
        bars.filter(col("symbol") == index_symbol), dates
    )
    # Safe to broadcast: one symbol has at most one return per date, regardless of data volume.
    market_returns = broadcast(index_returns.selectExpr("date", "value AS market"))
    moments = {
        "together": trailing.covariance("value", "market"),
        "own_variance": trailing.covariance("value", "value"),
        "market_variance": trailing.covariance("market", "market"),
    }
    paired_returns = compute_daily_returns(bars, dates).join(market_returns, "date")
    return (
        trailing.trailing_rows(paired_returns, SYMBOL_KEY, moments, horizons)
        .filter("together IS NOT NULL")
        .selectExpr(
            "symbol",
            "date",
            "horizon",
            "try_divide(together, market_variance) AS beta",
            "try_divide(together, sqrt(own_variance) * sqrt(market_variance)) AS correlation",
        )
    )


def compute_feature_quantiles(
    facts: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of each feature's finite values, shuffling only KLL sketches."""
    probabilities_sql = ", ".join(
        double(percentile / 100) for percentile in percentiles
    )
    sketch_expr = f"kll_sketch_agg_double(value, {QUANTILE_SKETCH_SIZE})"
    quantiles = aggregate(
        facts.filter(is_finite("value")),
        ["attribute_id", "horizon"],
        n_values="count(*)",
        percent=f"array({', '.join(map(str, percentiles))})",
        estimate=f"kll_sketch_get_quantile_double({sketch_expr}, array({probabilities_sql}))",
    )
    return quantiles.selectExpr(
        "attribute_id", "horizon", "n_values", "inline(arrays_zip(percent, estimate))"
    ).select("attribute_id", "horizon", "percent", "n_values", "estimate")
