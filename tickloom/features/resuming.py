"""Incrementally recompute a listing's price facts from a given date without its full history.

All indicators except MACD use a bounded lookback window. The MACD's exponential moving averages
(EMAs) depend on the full history, but only through their latest values. A checkpoint stores that
state at the first priced bar of each quarter, along with the counts of preceding bars and volumes.
To recompute the facts from a changed bar onward, it is enough to resume from the latest checkpoint
that leaves a full warm-up period for the longest windows. Results are bit-for-bit identical to a
full recomputation.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from tickloom.dates import RunDates
from tickloom.features.indicators import (
    HORIZONS,
    INDICATORS,
    MACD_HISTOGRAM,
    SIGNAL_HORIZON,
    STOCHASTIC_BARS,
)
from tickloom.features.price_facts import LISTING_KEYS
from tickloom.features.prices import FeatureSet, compute_feature_rows
from tickloom.folders import Materializer
from tickloom.functions.calendar import date_literal
from tickloom.functions.clauses import (
    partition_window,
    aggregate,
    with_columns,
    ordered_window,
    cumulative_window,
)
from tickloom.operators import sliding
from tickloom.operators.joins import fan_out_join
from tickloom.operators.trailing import Statistic, trailing_columns
from tickloom.schemas import BAR_VALUES, PRICE_FACTS, TableSpec

# ``averages`` holds the price EMA for each horizon, then the MACD signal for each adjacent pair.
CHECKPOINTS = TableSpec(
    "checkpoints",
    {
        "symbol_id": "bigint",
        "symbol": "string",
        "date": "date",
        "n_bars": "bigint",
        "n_volumes": "bigint",
        "averages": "array<double>",
    },
    key=(*LISTING_KEYS, "date"),
)

WARM_UP_BARS = max(HORIZONS) + STOCHASTIC_BARS - 1

_INPUT_EXPRS = (
    "open_price",
    *(f"get(start.averages, {n})" for n in range(2 * len(HORIZONS) - 1)),
)


def get_bars_to_recompute(
    bars_df: DataFrame,
    changes_df: DataFrame,
    checkpoints_df: DataFrame,
    stored: Materializer = lambda df: df,
) -> DataFrame:
    """Return the bars needed to recompute each listing from its ``changed_from`` date onward.

    ``resume_from`` is the date of the last bar before the change, whose volume balance looks ahead
    to the changed bar. When a listing resumes from a checkpoint rather than the beginning of its
    history, its first bar carries that checkpoint in ``start``.

    Bucketed bars are not shuffled. To reuse the result, materialize only the resume points via
    ``stored``: a materialized copy of the selected bars would need a shuffle on every use.
    """
    resume_points_df = stored(
        changes_df.join(
            _find_resume_checkpoints(changes_df, checkpoints_df),
            list(LISTING_KEYS),
            "left",
        )
    )
    required_bars_df = fan_out_join(bars_df, resume_points_df, "symbol").filter(
        "start IS NULL OR date >= start.date"
    )
    last_unchanged_date = (
        f"max(if(date < changed_from, date, NULL)) {partition_window(LISTING_KEYS)}"
    )
    return required_bars_df.selectExpr(
        *LISTING_KEYS,
        "date",
        *BAR_VALUES,
        "if(date = start.date, start, NULL) AS start",
        f"coalesce({last_unchanged_date}, changed_from) AS resume_from",
    )


def compute_incremental_facts(bars_df: DataFrame, dates: RunDates) -> DataFrame:
    """Compute price facts from each listing's ``resume_from`` onward, within the retention period."""
    resumable_macd = replace(
        MACD_HISTOGRAM,
        statistics={"histogram": Statistic(_INPUT_EXPRS, _compute_macd_histograms)},
    )
    features = FeatureSet(
        [
            resumable_macd if indicator is MACD_HISTOGRAM else indicator
            for indicator in INDICATORS
        ]
    )
    input_df = with_columns(
        bars_df, since=f"greatest(resume_from, {date_literal(dates.cutoff)})"
    )
    facts_df = compute_feature_rows(
        input_df,
        dates,
        features,
        keys=LISTING_KEYS,
        with_bar_values=True,
        since="since",
    )
    return facts_df.select(*PRICE_FACTS.columns)


def build_checkpoints(bars_df: DataFrame) -> DataFrame:
    """Build the quarterly checkpoints for the bars being recomputed.

    Only bars with a price are eligible: at those bars the EMAs carry no gap state, and the next
    return does not depend on an earlier price.
    """
    quarter = "if(open_price IS NULL, NULL, trunc(date, 'quarter'))"

    def count_preceding(count_field: str, column: str) -> str:
        local_count = f"count({column}) {cumulative_window(LISTING_KEYS)} - int({column} IS NOT NULL)"
        return f"coalesce(max(start.{count_field}) {cumulative_window(LISTING_KEYS)}, 0) + {local_count}"

    counts_df = with_columns(
        bars_df,
        n_bars=count_preceding("n_bars", "date"),
        n_volumes=count_preceding("n_volumes", "volume"),
        follows=f"{quarter} <=> lag({quarter}) IGNORE NULLS {ordered_window(LISTING_KEYS)}",
    )
    statistics = {
        "average": Statistic(_INPUT_EXPRS, _compute_emas),
        "signal": Statistic(_INPUT_EXPRS, _compute_macd_signals),
    }
    passthrough_columns = ["n_bars", "n_volumes", "follows", "open_price"]
    states_df = trailing_columns(
        counts_df, LISTING_KEYS, statistics, HORIZONS, passthrough_columns
    )
    state_columns = [
        *(f"average_{h}" for h in HORIZONS),
        *(f"signal_{h}" for h in HORIZONS[:-1]),
    ]
    quarter_starts_df = states_df.filter("open_price IS NOT NULL AND NOT follows")
    return with_columns(
        quarter_starts_df, averages=f"array({', '.join(state_columns)})"
    ).select(*CHECKPOINTS.columns)


def _find_resume_checkpoints(
    changes_df: DataFrame, checkpoints_df: DataFrame
) -> DataFrame:
    """Find each listing's latest checkpoint with enough warm-up bars and volumes before the change."""
    prior_checkpoints_df = checkpoints_df.join(changes_df, list(LISTING_KEYS)).filter(
        "date < changed_from"
    )
    candidates_df = with_columns(
        prior_checkpoints_df,
        bars_after=f"max(n_bars) {partition_window(LISTING_KEYS)} - n_bars",
        volumes_after=f"max(n_volumes) {partition_window(LISTING_KEYS)} - n_volumes",
    )
    has_full_warm_up = (
        f"least(bars_after, if(n_volumes = 0, NULL, volumes_after)) >= {WARM_UP_BARS}"
    )
    latest_checkpoint = "max_by(struct(date, n_bars, n_volumes, averages), date)"
    return aggregate(
        candidates_df.filter(has_full_warm_up), LISTING_KEYS, start=latest_checkpoint
    )


def _resume_ema(
    position: np.ndarray, horizon: int, values: np.ndarray, saved: np.ndarray
):
    """Resume an EMA by replacing its first value, which seeds it, with the checkpointed state."""
    seeded_values = np.where(np.isnan(saved), values, saved)
    return sliding.exponential_mean(position, [horizon], seeded_values)[0]


def _compute_emas(
    position: np.ndarray, horizons: Sequence[int], prices: np.ndarray, *saved
) -> list:
    return [
        _resume_ema(position, h, prices, saved_ema)
        for h, saved_ema in zip(horizons, saved)
    ]


def _compute_macd_lines_and_signals(
    position: np.ndarray, horizons: Sequence[int], *inputs
) -> tuple[list, list]:
    """Compute the MACD line (fast minus slow EMA) and its signal for each adjacent horizon pair.

    The last horizon has no slower EMA, so its results are NaN.
    """
    macd_lines = [
        fast - slow
        for fast, slow in pairwise(_compute_emas(position, horizons, *inputs))
    ]
    saved_signals = inputs[1 + len(horizons) :]
    nan_padding = np.full(len(position), np.nan)
    signals = [
        _resume_ema(position, SIGNAL_HORIZON, *ema_inputs)
        for ema_inputs in zip(macd_lines, saved_signals)
    ]
    return [*macd_lines, nan_padding], [*signals, nan_padding]


def _compute_macd_signals(*arguments) -> list:
    return _compute_macd_lines_and_signals(*arguments)[1]


def _compute_macd_histograms(*arguments) -> list:
    return list(map(np.subtract, *_compute_macd_lines_and_signals(*arguments)))
