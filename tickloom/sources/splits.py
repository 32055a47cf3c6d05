"""Detect stock splits from refetched bars and adjust price history to the latest share basis.

After a split, the provider adjusts the bars it resends, but it doesn't resend the full history.
The remaining bars stay on the old basis and would produce a large spurious return.

Splits are defined by replaying a symbol's fetches in order. A fetch indicates an m-for-1 split if,
for most of the dates it resends, the stored open is m times the fetched open. All stored bars are
then adjusted before the fetched bars are upserted.

A sequential replay would send all of a symbol's deliveries through one task, so this module uses
fixed-point iteration instead. A stored open is just the date's previous delivery divided by the
ratios of the splits since. Given a set of candidate splits, all fetches can therefore be evaluated
in parallel to produce the next candidates. Each fetch's result depends only on earlier fetches, so
every iteration resolves at least one more, and the only fixed point is the result of the replay.
"""

import logging

from pyspark.sql import DataFrame

from tickloom.dates import RunDates
from tickloom.folders import materialized, scratch_tables
from tickloom.functions.clauses import aggregate, with_columns, alias_expressions
from tickloom.functions.numbers import double
from tickloom.operators.groups import (
    MAX_GROUP_ROWS,
    Groups,
    find_skewed_keys,
    apply_per_group,
)
from tickloom.operators.joins import salted_lookup
from tickloom.schemas import BARS, PRICES
from tickloom.sources.bars import (
    SYMBOL_KEY,
    current_bars,
    get_current_bars_by_symbol,
    get_dated_deliveries,
)
from tickloom.sources.symbols import prefilter_by_symbols

log = logging.getLogger(__name__)

# A split requires at least MIN_COMPARED compared opens, a median ratio outside
# NON_SPLIT_RATIO_RANGE, and over half of the ratios within a relative TOLERANCE of the median.
MIN_COMPARED = 3
NON_SPLIT_RATIO_RANGE = double(0.85), double(1.15)
TOLERANCE = double(0.01)

MAX_LOGGED_SPLITS = 100


def detect_splits(
    raw_bars: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return symbol, fetched_at, ratio, n_compared and n_agreeing for each detected split.

    The ratio is 2 for a 2-for-1 split and 0.125 for a 1-for-8. No date range filter is applied.
    """
    with scratch_tables() as materialize:
        open_pairs = materialize(_pair_with_previous_opens(raw_bars, max_group_rows))
        candidates = materialize(
            _infer_splits_per_symbol(open_pairs, "kept.open_price")
        )
        converged = candidates.limit(0)
        adjusted_open_sql = """aggregate(
            filter(splits, s -> s.fetched_at > kept.fetched_at AND s.fetched_at < fetched_at),
            kept.open_price, (price, s) -> price / s.ratio)"""
        while not candidates.isEmpty():
            joined = salted_lookup(
                prefilter_by_symbols(open_pairs, candidates),
                candidates,
                "symbol",
                "fetched_at",
            )
            refined = _infer_splits_per_symbol(joined, adjusted_open_sql).join(
                candidates.toDF("symbol", "guess"), "symbol"
            )
            refined = materialize(
                refined.selectExpr("symbol", "splits", "splits = guess AS is_settled")
            )
            converged = converged.union(refined.filter("is_settled").drop("is_settled"))
            candidates = refined.filter("NOT is_settled").drop("is_settled")
        return materialized(converged.selectExpr("symbol", "inline(splits)"))


def apply_split_adjustments(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Adjust current bars to the latest share basis, adding ``factor`` and per-symbol ``n_splits``.

    The factor is the product of the ratios of splits detected after the bar was fetched. Prices
    are divided by it. Volume is multiplied by it and becomes a double.
    """
    splits_by_symbol = aggregate(
        splits, SYMBOL_KEY, splits="sort_array(collect_list(struct(fetched_at, ratio)))"
    )
    later_splits_sql = "filter(splits, s -> s.fetched_at > fetched_at)"
    factor_sql = f"coalesce(aggregate({later_splits_sql}, 1D, (product, s) -> product * s.ratio), 1D)"
    adjusted_prices = {price: f"try_divide({price}, factor)" for price in PRICES}
    columns = (
        {c: c for c in bars.columns} | adjusted_prices | {"volume": "volume * factor"}
    )
    return with_columns(
        bars.join(splits_by_symbol, "symbol", "left"), factor=factor_sql
    ).selectExpr(
        *alias_expressions(columns),
        "factor",
        "coalesce(array_size(splits), 0) AS n_splits",
    )


def get_adjusted_bars(
    raw_bars: DataFrame, dates: RunDates, n_partitions: int | None = None
) -> DataFrame:
    """Return the current bars, adjusted for the splits detected in the same deliveries.

    Only the latest splits are logged; ``detect_splits`` returns all of them. If ``n_partitions`` is
    set, the bars are partitioned as in ``get_current_bars_by_symbol``.
    """
    splits = detect_splits(raw_bars)
    for split in splits.orderBy(splits["fetched_at"].desc(), "symbol").take(
        MAX_LOGGED_SPLITS
    ):
        log.info("%r: the fetch at %s reveals a split of %g for 1", *split[:3])
    if n_partitions:
        bars = get_current_bars_by_symbol(raw_bars, dates, n_partitions)
        return apply_split_adjustments(
            bars, splits.repartition(n_partitions, *SYMBOL_KEY)
        )
    return apply_split_adjustments(current_bars(raw_bars, dates), splits)


def _pair_with_previous_opens(raw_bars: DataFrame, max_group_rows: int) -> DataFrame:
    """Pair each open with its date's previous delivery (``kept``) where both opens are positive."""
    deliveries = get_dated_deliveries(raw_bars)
    latest_open_sql = "max_by(open_price, bar_id)"
    opens = aggregate(deliveries, [*BARS.key, "fetched_at"], open_price=latest_open_sql)

    def pair_with_previous(df: DataFrame, groups: Groups) -> DataFrame:
        pairs = groups.with_neighbour(
            df, "kept", "struct(open_price, fetched_at)", before=True
        )
        positive_pairs = pairs.filter("open_price > 0 AND kept.open_price > 0")
        return positive_pairs.select("symbol", "fetched_at", "open_price", "kept")

    skewed_keys = find_skewed_keys(deliveries, BARS.key, max_group_rows)
    return apply_per_group(
        opens, Groups(BARS.key, ["fetched_at"]), skewed_keys, pair_with_previous
    )


def _infer_splits_per_symbol(
    open_pairs: DataFrame, previous_open_sql: str
) -> DataFrame:
    """Infer each symbol's ``splits`` array from the ratios of previous to refetched opens.

    A fetch has at most one ratio per date, which bounds the size of the collected list.
    """
    ratios_sql = f"sort_array(collect_list({previous_open_sql} / open_price))"
    fetches = with_columns(
        aggregate(open_pairs, ["symbol", "fetched_at"], ratios=ratios_sql),
        n_compared="size(ratios)",
        ratio="get(ratios, int((size(ratios) - 1) div 2))",
    )
    low, high = NON_SPLIT_RATIO_RANGE
    candidates = with_columns(
        fetches.filter(
            f"n_compared >= {MIN_COMPARED} AND ratio NOT BETWEEN {low} AND {high}"
        ),
        n_agreeing=f"size(filter(ratios, r -> abs(r - ratio) <= {TOLERANCE} * ratio))",
    )
    splits_sql = (
        "sort_array(collect_list(struct(fetched_at, ratio, n_compared, n_agreeing)))"
    )
    confirmed = candidates.filter("2 * n_agreeing > n_compared AND ratio > 0")
    return aggregate(confirmed, SYMBOL_KEY, splits=splits_sql)
