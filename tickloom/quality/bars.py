"""Data quality checks for raw bars and symbol listings."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame

from tickloom.dates import RunDates
from tickloom.features.indicators import HORIZONS, STOCHASTIC_BARS
from tickloom.functions.calendar import date_literal, weekdays_between
from tickloom.functions.clauses import (
    partition_window,
    aggregate,
    with_columns,
    ordered_window,
    cumulative_window,
)
from tickloom.operators.groups import (
    MAX_GROUP_ROWS,
    Groups,
    find_skewed_keys,
    apply_per_group,
)
from tickloom.operators.joins import build_hot_key_lookup
from tickloom.operators.keys import find_key_violations
from tickloom.operators.versions import build_version_history
from tickloom.schemas import BAR_VALUES, BARS, PRICES
from tickloom.sources.bars import (
    DELIVERY_ORDER,
    SYMBOL_KEY,
    get_dated_deliveries,
    get_deliveries_in_range,
    parse_deliveries,
)
from tickloom.sources.symbols import count_listings

DEFECT_CONDITIONS = {
    "missing_price": " OR ".join(f"{price} IS NULL" for price in PRICES),
    "missing_volume": "volume IS NULL",
    "nonpositive_price": " OR ".join(f"{price} <= 0" for price in PRICES),
    "negative_volume": "volume < 0",
    "high_below_low": "high_price < low_price",
    "open_outside_range": "open_price < low_price OR open_price > high_price",
    "close_outside_range": "close_price < low_price OR close_price > high_price",
}

STALE_AFTER = timedelta(days=7)
MIN_BARS_FOR_ALL_FEATURES = max(HORIZONS) + STOCHASTIC_BARS - 1

# 2^14 registers give a standard error of 0.8%.
SKETCH_BITS = 14


def key_violations(listings_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return duplicate or null symbol IDs, symbols and bar keys, with each key as a string."""
    checks = {
        "symbol_id": (listings_df, ["symbol_id"]),
        "symbol": (listings_df, ["symbol"]),
        "bar": (parse_deliveries(raw_df), BARS.key),
    }
    reports = []
    for name, (df, key) in checks.items():
        key_exprs = ", ".join(f"coalesce(string({column}), '')" for column in key)
        labels = [f"'{name}' AS check_name", f"concat_ws('|', {key_exprs}) AS key_text"]
        reports.append(
            find_key_violations(df, key).selectExpr(*labels, "has_null", "n_rows")
        )
    return reduce(DataFrame.unionByName, reports)


def find_defects(bars_df: DataFrame) -> DataFrame:
    """Return one row per bar and matching condition in ``DEFECT_CONDITIONS``."""
    defect_exprs = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in DEFECT_CONDITIONS.items()
    )
    return (
        bars_df.filter(" OR ".join(DEFECT_CONDITIONS.values()))
        .selectExpr(
            "symbol", "date", f"explode(array({defect_exprs})) AS defect", "bar_id"
        )
        .filter("defect IS NOT NULL")
    )


def find_gaps(bars_df: DataFrame, min_weekdays: int = 3) -> DataFrame:
    """Find gaps of at least ``min_weekdays`` between consecutive bars of a symbol."""
    pairs_df = bars_df.selectExpr(
        "symbol",
        f"lag(date) {ordered_window(SYMBOL_KEY)} AS last_before",
        "date AS first_after",
    )
    gaps_df = with_columns(
        pairs_df, missing_weekdays=weekdays_between("last_before", "first_after")
    )
    return gaps_df.filter(f"missing_weekdays >= {min_weekdays}")


def find_missed_sessions(
    bars_df: DataFrame, exchanges_df: DataFrame, holidays_df: DataFrame
) -> DataFrame:
    """Find missing trading days between consecutive bars of a symbol.

    An exchange is open on every weekday except its holidays. If it has no holidays listed, or the
    symbol has no exchange, the trading calendar is unknown and nothing is reported.
    """
    closures_df = holidays_df.selectExpr("exchange_id", "holiday_date AS date").dropna()
    known_exchanges_df = build_hot_key_lookup(
        closures_df.select("exchange_id").distinct()
    )
    gaps_df = find_gaps(bars_df, min_weekdays=1).join(
        exchanges_df.join(known_exchanges_df, "exchange_id"), "symbol"
    )
    gap_dates = "explode(sequence(date_add(last_before, 1), date_sub(first_after, 1)))"
    weekdays_df = with_columns(gaps_df, date=gap_dates).filter("weekday(date) < 5")
    missed_df = weekdays_df.join(
        build_hot_key_lookup(closures_df), closures_df.columns, "left_anti"
    )
    return missed_df.select(
        "symbol", "date", "exchange_id", "last_before", "first_after"
    )


def find_constant_price_runs(bars_df: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least ``min_bars`` consecutive bars with unchanged OHLC prices.

    A run with no volume indicates a trading halt; otherwise it indicates a stale feed. Either
    way it drives volatility and relative strength to zero.
    """
    prices = f"struct({', '.join(PRICES)})"
    window = ordered_window(SYMBOL_KEY)
    is_unchanged = f"open_price IS NOT NULL AND {prices} <=> lag({prices}) {window}"
    run_starts_df = with_columns(
        bars_df, started=f"CASE WHEN NOT ({is_unchanged}) THEN date END"
    )
    runs_df = aggregate(
        with_columns(
            run_starts_df, start_date=f"max(started) {cumulative_window(SYMBOL_KEY)}"
        ),
        ["symbol", "start_date"],
        end_date="max(date)",
        n_bars="count(*)",
        open_price="max(open_price)",
        n_traded="count_if(volume > 0)",
    )
    return runs_df.filter(f"n_bars >= {min_bars}")


def find_rescaled_histories(
    raw_df: DataFrame, dates: RunDates, min_bars: int = 20, tolerance: float = 0.02
) -> DataFrame:
    """Find history segments that the provider restated by a common factor, as after a stock split.

    A bar's ratio is its originally delivered open divided by its latest open, e.g. 2 after a
    two-for-one split. Price rounding adds noise, so adjacent sorted ratios within ``tolerance``
    on a log scale are grouped into one segment, and ``factor`` is their median.

    ``n_bars`` counts bars within ``tolerance`` of the factor, after allowing for rounding to cents,
    so a drifting ratio yields a low count. ``n_exceptions`` counts the other bars in the segment's
    date range, and ``n_stale_before`` counts earlier bars that were not restated. Bars in either
    group may be on a different scale, which would appear as an extreme return.
    """
    order = f"struct({', '.join(DELIVERY_ORDER)})"
    first_open, latest_open = (
        f"{agg_func}(open_price, {order})" for agg_func in ("min_by", "max_by")
    )
    ratio = f"try_divide({first_open}, {latest_open})"
    rounding_error = f"try_divide(0.005D, least({first_open}, {latest_open}))"
    ratios_df = with_columns(
        aggregate(
            get_deliveries_in_range(raw_df, dates),
            BARS.key,
            ratio=ratio,
            rounding=rounding_error,
        ),
        position=f"row_number() {ordered_window(SYMBOL_KEY)}",
        n_stale=f"count_if(abs(ln(ratio)) <= {tolerance}) {cumulative_window(SYMBOL_KEY)}",
    )
    ratio_order = "ratio, date"
    restated_df = with_columns(
        ratios_df.filter(f"abs(ln(ratio)) > {tolerance}"),
        is_apart=f"ln(ratio / lag(ratio) {ordered_window(SYMBOL_KEY, ratio_order)}) > {tolerance}",
    )
    segmented_df = with_columns(
        restated_df,
        stretch=f"count_if(is_apart) {cumulative_window(SYMBOL_KEY, ratio_order)}",
    )
    n_within_tolerance = (
        f"count_if(abs(ln(ratio / factor)) <= {tolerance} + abs(rounding))"
    )
    segment_stats_df = aggregate(
        with_columns(
            segmented_df,
            factor=f"median(ratio) {partition_window(['symbol', 'stretch'])}",
        ),
        ["symbol", "stretch", "factor"],
        first_date="min(date)",
        last_date="max(date)",
        n_bars=n_within_tolerance,
        n_exceptions=f"max(position) - min(position) + 1 - {n_within_tolerance}",
        n_stale_before="min(n_stale)",
    )
    return segment_stats_df.filter(f"n_bars >= {min_bars}").drop("stretch")


def compute_symbol_coverage(
    listings_df: DataFrame, raw_df: DataFrame, dates: RunDates
) -> DataFrame:
    """Report listing and bar counts per symbol, and whether the data suffices for all features."""
    in_range = f"date BETWEEN {date_literal(dates.history_start)} AND {date_literal(dates.as_of)}"
    daily_counts_df = aggregate(parse_deliveries(raw_df), BARS.key, n_rows="count(*)")
    symbol_stats_df = aggregate(
        with_columns(daily_counts_df, bar_date=f"CASE WHEN {in_range} THEN date END"),
        SYMBOL_KEY,
        n_landed="sum(n_rows)",
        n_bars="count(bar_date)",
        n_warmup=f"count_if(bar_date < {date_literal(dates.cutoff)})",
        first_date="min(bar_date)",
        last_date="max(bar_date)",
    )
    return with_columns(
        count_listings(listings_df).join(symbol_stats_df, "symbol", "full").fillna(0),
        status=f"""CASE
            WHEN n_listings = 0 THEN 'unlisted'
            WHEN n_bars = 0 THEN 'no_bars'
            WHEN last_date < {date_literal(dates.as_of - STALE_AFTER)} THEN 'stale'
            WHEN n_bars < {MIN_BARS_FOR_ALL_FEATURES} THEN 'short'
            ELSE 'ok' END""",
    )


def get_revision_history(
    raw_df: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return every version of each bar restated at least once, with its validity interval."""
    deliveries_df = get_dated_deliveries(raw_df)
    history_df = apply_per_group(
        deliveries_df,
        Groups(BARS.key, DELIVERY_ORDER),
        find_skewed_keys(deliveries_df, BARS.key, max_group_rows),
        lambda df, groups: build_version_history(df, groups, list(BAR_VALUES)),
        cheap_to_reread=True,
    )
    return history_df.filter("version > 1 OR valid_to IS NOT NULL")


def summarize_activity(raw_df: DataFrame) -> DataFrame:
    """Count rows and approximate distinct symbols and bars per month, per year and for ``all``.

    Each task shuffles only monthly HyperLogLog sketches, which are merged for years and the total.
    """
    monthly_df = aggregate(
        with_columns(get_dated_deliveries(raw_df), month="trunc(date, 'month')"),
        ["month"],
        n_rows="count(*)",
        symbols=f"hll_sketch_agg(xxhash64(symbol), {SKETCH_BITS})",
        bars=f"hll_sketch_agg(xxhash64(symbol, date), {SKETCH_BITS})",
    )
    periods = "explode(array(left(string(month), 7), left(string(month), 4), 'all'))"
    return aggregate(
        with_columns(monthly_df, period=periods),
        ["period"],
        n_rows="sum(n_rows)",
        approx_symbols="hll_sketch_estimate(hll_union_agg(symbols))",
        approx_bars="hll_sketch_estimate(hll_union_agg(bars))",
    )
