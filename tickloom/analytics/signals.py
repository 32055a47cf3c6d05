"""Technical signals and summary statistics computed from each symbol's price history."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from tickloom.dates import RunDates
from tickloom.features.indicators import HORIZONS, MOVING_AVERAGE, RSI
from tickloom.features.price_facts import get_feature_codes
from tickloom.features.prices import (
    FeatureSet,
    compute_feature_columns,
    compute_feature_rows,
    with_next_bar,
)
from tickloom.functions.clauses import (
    partition_window,
    aggregate,
    with_columns,
    alias_expressions,
    ordered_window,
    cumulative_window,
)
from tickloom.functions.numbers import clip, double, is_finite
from tickloom.operators.moments import compute_pairwise_moments
from tickloom.operators.reshape import explode_records
from tickloom.sources.bars import SYMBOL_KEY, apply_retention_cutoff

OVERBOUGHT, OVERSOLD = 70, 30

# Averages within this relative tolerance count as equal, so rounding error can't cause a crossover.
LEVEL_TOLERANCE = double(1e-9)

# Minimum pair count and standard deviation (of both variables) to include a symbol's correlation.
MIN_PAIRS = 60
MIN_STDDEV = double(1e-6)


def monthly_bars(bars: DataFrame, dates: RunDates) -> DataFrame:
    """Aggregate to one bar per symbol and calendar month, with the month-over-month return."""
    # Repartition by symbol once so that the aggregation and the window share a single shuffle.
    daily_bars = with_columns(
        apply_retention_cutoff(bars, dates), month_start="trunc(date, 'month')"
    ).repartition(*SYMBOL_KEY)
    monthly_bars = aggregate(
        daily_bars,
        ["symbol", "month_start"],
        open_price="min_by(open_price, date) FILTER (WHERE open_price IS NOT NULL)",
        high_price="max(high_price)",
        low_price="min(low_price)",
        close_price="max_by(close_price, date) FILTER (WHERE close_price IS NOT NULL)",
        volume="sum(double(volume))",
        n_bars="count(*)",
    )
    window = ordered_window(SYMBOL_KEY, "month_start")
    return with_columns(
        monthly_bars,
        month_return=f"CASE WHEN lag(month_start) {window} = add_months(month_start, -1)"
        f" THEN try_divide(close_price, lag(close_price) {window}) - 1 END",
    )


def find_moving_average_crossovers(
    bars: DataFrame, dates: RunDates, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Find the dates on which a moving average crosses the next slower one."""
    horizon_pairs = list(pairwise(horizons))
    above_exprs = {}
    for fast, slow in horizon_pairs:
        spread = f"moving_average_{fast} - moving_average_{slow}"
        scale = f"abs(moving_average_{slow})"
        above_exprs[f"above_{fast}"] = (
            f"CASE WHEN abs({spread}) > {LEVEL_TOLERANCE} * greatest(1, {scale}) THEN {spread} > 0 END"
        )
    averages = compute_feature_columns(
        bars, dates, FeatureSet([MOVING_AVERAGE], horizons)
    )
    crossover_exprs = {
        f"turn_{fast}": f"CASE WHEN {above_column} != lag({above_column}) IGNORE NULLS {ordered_window(SYMBOL_KEY)}"
        f" THEN if({above_column}, 'up', 'down') END"
        for (fast, _), above_column in zip(horizon_pairs, above_exprs)
    }
    crossovers = with_columns(
        averages.selectExpr("symbol", "date", *alias_expressions(above_exprs)),
        **crossover_exprs,
    )
    records = [
        {"fast": str(f), "slow": str(s), "direction": f"turn_{f}"}
        for f, s in horizon_pairs
    ]
    return explode_records(crossovers, ["symbol", "date"], records).filter(
        "direction IS NOT NULL"
    )


def rsi_episodes(bars: DataFrame, dates: RunDates, horizon: int = 20) -> DataFrame:
    """Find runs of consecutive bars in which a symbol stays overbought or oversold."""
    rsi_column = f"rsi_{horizon}"
    window = ordered_window(SYMBOL_KEY)
    zones = with_columns(
        compute_feature_columns(bars, dates, FeatureSet([RSI], [horizon])),
        zone=f"CASE WHEN round({rsi_column}, 6) > {OVERBOUGHT} THEN 'overbought'"
        f" WHEN round({rsi_column}, 6) < {OVERSOLD} THEN 'oversold' END",
    )
    boundaries = with_columns(
        zones,
        entered=f"CASE WHEN NOT (zone <=> lag(zone) {window}) THEN date END",
        is_last=f"lead(date) {window} IS NULL",
    )
    episode_bars = with_columns(
        boundaries, start_date=f"max(entered) {cumulative_window(SYMBOL_KEY)}"
    ).filter("zone IS NOT NULL")
    return aggregate(
        episode_bars,
        ["symbol", "start_date", "zone"],
        end_date="max(date)",
        n_bars="count(*)",
        extreme=f"if(zone = 'overbought', max({rsi_column}), min({rsi_column}))",
        ongoing="bool_or(is_last)",
    ).select("symbol", "start_date", "end_date", "zone", "n_bars", "extreme", "ongoing")


def max_drawdowns(bars: DataFrame, dates: RunDates) -> DataFrame:
    """Compute each symbol's maximum open-price drawdown, with its peak, trough and recovery dates."""
    open_prices = (
        apply_retention_cutoff(bars, dates)
        .filter("open_price > 0")
        .select("symbol", "date", "open_price")
    )
    peaks = with_columns(
        open_prices,
        peak=f"max(struct(open_price, date)) {cumulative_window(SYMBOL_KEY)}",
    )
    drawdown_expr = "1 - open_price / peak.open_price"
    sort_key = f"struct(-round({drawdown_expr}, 9) AS depth, date, {drawdown_expr} AS fall, peak)"
    max_drawdowns = with_columns(
        peaks, worst=f"min({sort_key}) {partition_window(SYMBOL_KEY)}"
    )
    is_recovered = (
        "worst.fall > 0 AND date > worst.date AND open_price >= worst.peak.open_price"
    )
    return aggregate(
        max_drawdowns,
        SYMBOL_KEY,
        max_drawdown="max(worst.fall)",
        peak_date="max(worst.peak.date)",
        trough_date="max(worst.date)",
        recovery_date=f"min(date) FILTER (WHERE {is_recovered})",
    )


def compute_predictive_power(bars: DataFrame, dates: RunDates) -> DataFrame:
    """Correlate each indicator's value at the open with the next return, per horizon."""
    features = compute_feature_rows(
        with_next_bar(bars),
        dates,
        FeatureSet(known_at_open=True),
        carry=["next_return"],
    )
    symbol_stats = aggregate(
        features.filter(f"next_return IS NOT NULL AND {is_finite('value')}"),
        ["attribute_id", "horizon", "symbol"],
        n_pairs="count(*)",
        covariance="covar_samp(value, next_return)",
        sd_value="stddev_samp(value)",
        sd_return="stddev_samp(next_return)",
    ).filter(f"n_pairs >= {MIN_PAIRS} AND least(sd_value, sd_return) > {MIN_STDDEV}")
    return aggregate(
        with_columns(
            symbol_stats, correlation="try_divide(covariance, sd_value * sd_return)"
        ),
        ["attribute_id", "horizon"],
        n_symbols="count(*)",
        n_pairs="sum(n_pairs)",
        mean_correlation="avg(correlation)",
        sd_correlation="stddev_samp(correlation)",
    )


def compute_feature_correlations(matrix: DataFrame) -> DataFrame:
    """Compute pooled pairwise feature correlations over the rows where both values are finite.

    The correlation is null if either feature has near-zero variance over those rows.
    """
    codes = dict(sorted(get_feature_codes().items(), key=lambda item: item[1]))
    attributes, horizons = (f"array{values}" for values in zip(*codes.values()))
    has_variance = f"sqrt(try_divide(least(xx, yy), n - 1)) > {MIN_STDDEV}"
    return compute_pairwise_moments(matrix, list(codes)).selectExpr(
        f"{attributes}[one] AS attribute_id",
        f"{horizons}[one] AS horizon",
        f"{attributes}[other] AS other_attribute_id",
        f"{horizons}[other] AS other_horizon",
        "n AS n_pairs",
        f"CASE WHEN {has_variance} THEN {clip('xy / sqrt(xx) / sqrt(yy)', 1)} END AS correlation",
    )
