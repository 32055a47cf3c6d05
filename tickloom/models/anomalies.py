"""Anomaly scores for price bars, relative to symbol and sector baselines."""

from pyspark.sql import DataFrame

from tickloom.folders import materialized
from tickloom.functions.clauses import (
    partition_window,
    aggregate,
    with_columns,
    alias_expressions,
    ordered_window,
    cumulative_window,
)
from tickloom.functions.numbers import double
from tickloom.operators.joins import build_hot_key_lookup
from tickloom.schemas import PRICES
from tickloom.sources.bars import SYMBOL_KEY
from tickloom.sources.symbols import get_sector_members

# A bar is suspect at or above this multiple of the baseline jump or spread (a score of 0.5).
SUSPECT_MULTIPLE = 15

# Weight of the sector baseline, in bars, when it is blended with a symbol's own baseline.
SECTOR_WEIGHT = 20

# Fallback baseline when neither symbol nor sector has one, and the minimum baseline, in log price.
DEFAULT_SIZE = double(0.01)
MIN_SIZE = double(0.001)

# Minimum number of members that must trade on a day to compute the sector's move.
MIN_MEMBERS = 3

# Number of bars in the median on each side of a price, and the minimum a side needs to establish
# a persistent level.
NEIGHBOURS, MIN_NEIGHBOURS = 5, 3

# Common split and reverse split ratios, and the tolerance for matching one, in log price.
SPLIT_RATIOS = (1.5, 2, 3, 4, 5, 6, 8, 10, 15, 20, 25, 30, 50, 100)
SPLIT_TOLERANCE = double(0.08)

# Minimum log price change that counts as a level shift (the ``leap`` column). The next shift
# reverses it if their net change is less than UNDONE_SHARE of the first.
MIN_LEAP = double(0.35)
UNDONE_SHARE = double(0.25)

_PRICED_PARTITION_KEYS = (*SYMBOL_KEY, "unpriced")
_MEASURES = ("jump", "spread")


def score_anomalies(bars: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return symbol, date, bar_id, a ``score`` from 0 to 1 and a ``verdict`` for every bar.

    Two measures are compared with their medians, which are robust to bad bars: the price jump
    relative to neighbouring bars, net of that day's sector move, and the spread between the bar's
    own prices. The ratios are returned as jump_multiple and spread_multiple.

    A suspect bar is a ``bad_print`` if it has a non-positive price or an excessive spread, or if
    its price level does not persist. So is every bar between a level shift and its reversal,
    regardless of the distance between them. Any other suspect bar is ``unconfirmed`` until three
    more bars arrive, then an ``unadjusted_split`` if its price change matches a split ratio and a
    ``large_move`` otherwise. All remaining bars are ``ordinary``.
    """
    primary_sectors = aggregate(
        get_sector_members(stocks), SYMBOL_KEY, sector_id="min(sector_id)"
    )
    level_changes = materialized(
        _with_level_change(bars).join(primary_sectors, "symbol", "left")
    )
    sector_moves = aggregate(
        level_changes.filter("sector_id IS NOT NULL AND step IS NOT NULL"),
        ["date", "sector_id"],
        sector_move=f"if(count(*) >= {MIN_MEMBERS}, percentile_approx(step, 0.5, 100), 0)",
    )
    with_sector_moves = level_changes.join(sector_moves, ["date", "sector_id"], "left")
    measures = materialized(
        _with_anomaly_measures(_with_displacement(with_sector_moves))
    )
    with_multiples = with_columns(
        measures.join(_compute_baselines(measures), "symbol"),
        jump_multiple=f"""if(displacement IS NULL,
            least(abs(jump), abs(jump - sector_move)) / typical_jump,
            greatest(abs(displacement) / typical_jump, {SUSPECT_MULTIPLE}))""",
        spread_multiple="spread / typical_spread",
    )
    max_multiple = "greatest(jump_multiple, spread_multiple, 0)"
    split_distances = ", ".join(
        f"abs(abs(step) - ln({ratio}))" for ratio in SPLIT_RATIOS
    )
    return with_multiples.selectExpr(
        "symbol",
        "date",
        "bar_id",
        f"if(impossible, 1D, {max_multiple} / ({max_multiple} + {SUSPECT_MULTIPLE})) AS score",
        f"""CASE
            WHEN impossible OR spread_multiple >= {SUSPECT_MULTIPLE} THEN 'bad_print'
            WHEN displacement IS NOT NULL THEN 'bad_print'
            WHEN {max_multiple} < {SUSPECT_MULTIPLE} THEN 'ordinary'
            WHEN abs(from_after) > abs(jump) / 2 THEN 'bad_print'
            WHEN NOT has_sequel THEN 'unconfirmed'
            WHEN least({split_distances}) < {SPLIT_TOLERANCE} THEN 'unadjusted_split'
            ELSE 'large_move' END AS verdict""",
        "jump_multiple",
        "spread_multiple",
    )


def _with_level_change(bars: DataFrame) -> DataFrame:
    log_prices = ", ".join(f"ln({price})" for price in PRICES)
    levels = bars.selectExpr(
        "symbol",
        "date",
        "bar_id",
        f"coalesce({log_prices}) AS level",
        f"coalesce({log_prices}) IS NULL AS unpriced",
        f"greatest({log_prices}) - least({log_prices}) AS spread",
        f"least({', '.join(PRICES)}) <= 0 AS impossible",
    )
    return with_columns(
        levels, step=f"level - lag(level) {ordered_window(_PRICED_PARTITION_KEYS)}"
    )


def _with_displacement(bars: DataFrame) -> DataFrame:
    """Add the offset from the true price level for bars between a level shift and its reversal.

    When consecutive shifts reverse each other, the price alternates between two levels. The level
    with fewer bars is treated as erroneous.
    """
    window = ordered_window(_PRICED_PARTITION_KEYS)
    chain_keys = [*_PRICED_PARTITION_KEYS, "chain"]

    def is_reversal(later: str, earlier: str) -> str:
        return f"(abs({later} + {earlier}) < {UNDONE_SHARE} * abs({earlier}))"

    median_step = f"percentile_approx(nullif(abs(step), 0), 0.5, 100) {partition_window(_PRICED_PARTITION_KEYS)}"
    shift_threshold = f"greatest({MIN_LEAP}, {SUSPECT_MULTIPLE} * {median_step})"
    with_shifts = with_columns(
        bars,
        leap=f"if(least(abs(step), abs(step - sector_move)) >= {shift_threshold}, step, NULL)",
        position=f"row_number() {window}",
    )
    prev_shift = f"lag(leap) IGNORE NULLS {window}"
    prev_shift_position = f"lag(if(leap IS NULL, NULL, position)) IGNORE NULLS {window}"
    with_boundaries = with_columns(
        with_shifts,
        opening=f"coalesce(leap, {prev_shift})",
        closing=f"lead(leap) IGNORE NULLS {window}",
        starts_chain=f"leap IS NOT NULL AND {is_reversal('leap', prev_shift)} IS NOT TRUE",
        n_before=f"position - coalesce({prev_shift_position}, 1)",
    )
    with_chain_ids = with_columns(
        with_boundaries,
        chain=f"count_if(starts_chain) {cumulative_window(_PRICED_PARTITION_KEYS)}",
    )
    with_shift_parity = with_columns(
        with_chain_ids, is_away=f"count(leap) {cumulative_window(chain_keys)} % 2 = 1"
    )
    is_base_level_majority = f"sum(if(is_away, -1, 1) + if(starts_chain, n_before, 0)) {partition_window(chain_keys)} >= 0"
    is_displaced = (
        f"{is_reversal('closing', 'opening')} AND is_away = ({is_base_level_majority})"
    )
    displacement = f"if({is_displaced}, (opening - closing) / 2, NULL) AS displacement"
    return with_shift_parity.selectExpr(*bars.columns, displacement)


def _with_anomaly_measures(bars: DataFrame) -> DataFrame:
    """Add each bar's price jump relative to the medians of its neighbours.

    A bar jumps if it deviates from the previous level and either starts a new level or is an
    isolated spike. This excludes the bars that follow a spike or a split. Near either end of a
    series, only the side with enough bars is used. Displaced bars are corrected first so they do
    not cause false positives in their neighbours.
    """
    window = ordered_window(_PRICED_PARTITION_KEYS)

    def neighbour_levels_expr(offset_fn: str) -> str:
        offset_exprs = (
            f"{offset_fn}(level, {n + 1}) {window}" for n in range(NEIGHBOURS)
        )
        return f"array_compact(array({', '.join(offset_exprs)}))"

    def median_deviation_expr(levels: str) -> str:
        middle_values = (
            f"get(sort_array({levels}), int((size({levels}) - {offset}) div 2))"
            for offset in (0, 1)
        )
        return f"level - ({' + '.join(middle_values)}) / 2"

    corrected_level = "level - coalesce(displacement, 0) AS level"
    corrected_bars = bars.selectExpr("* EXCEPT (level, step)", corrected_level)
    with_neighbours = with_columns(
        corrected_bars,
        before=neighbour_levels_expr("lag"),
        after=neighbour_levels_expr("lead"),
    )
    with_deviations = with_columns(
        with_neighbours,
        step="level - get(before, 0)",
        from_before=median_deviation_expr("before"),
        from_after=median_deviation_expr("after"),
        has_past=f"size(before) >= {MIN_NEIGHBOURS}",
        has_sequel=f"size(after) >= {MIN_NEIGHBOURS}",
    )
    return with_deviations.selectExpr(
        *bars.columns,
        f"""CASE WHEN has_past AND has_sequel THEN
                signum(from_before) * least(abs(from_before), greatest(abs(step), abs(from_after)))
            WHEN has_past THEN from_before WHEN has_sequel THEN from_after
            ELSE {median_deviation_expr("concat(before, array(level), after)")} END AS jump""",
        "from_after",
        "has_sequel",
    )


def _compute_baselines(measures: DataFrame) -> DataFrame:
    """Return typical_jump and typical_spread for each symbol.

    Flat bars are excluded from the medians. A symbol with few remaining bars, which could all be
    bad, is excluded from its sector's baseline, and the weighted geometric mean shrinks its own
    baseline towards the sector's.
    """
    symbol_aggs = {}
    sector_aggs = {}
    baseline_exprs = {}
    for m in _MEASURES:
        symbol_aggs[f"n_{m}"] = f"count(nullif({m}, 0))"
        symbol_aggs[f"own_{m}"] = (
            f"coalesce(percentile_approx(ln(abs({m})), 0.5, 100), 0)"
        )
        sector_aggs[f"sector_{m}"] = (
            f"percentile_approx(own_{m}, 0.5, 100) FILTER (WHERE n_{m} >= {SECTOR_WEIGHT})"
        )
        weighted_sum = f"n_{m} * own_{m} + {SECTOR_WEIGHT} * coalesce(sector_{m}, ln({DEFAULT_SIZE}))"
        geometric_mean = f"exp(({weighted_sum}) / (n_{m} + {SECTOR_WEIGHT}))"
        baseline_exprs[f"typical_{m}"] = f"greatest({MIN_SIZE}, {geometric_mean})"
    symbol_stats = aggregate(measures, ["symbol", "sector_id"], **symbol_aggs)
    sector_stats = aggregate(
        symbol_stats.filter("sector_id IS NOT NULL"), ["sector_id"], **sector_aggs
    )
    joined = symbol_stats.join(build_hot_key_lookup(sector_stats), "sector_id", "left")
    return joined.selectExpr("symbol", *alias_expressions(baseline_exprs))
