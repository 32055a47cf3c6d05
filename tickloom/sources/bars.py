"""Parse and deduplicate raw price deliveries into one bar per symbol and trading day."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from tickloom.dates import RunDates
from tickloom.folders import temporary
from tickloom.functions.calendar import date_literal, parse_date_prefix
from tickloom.functions.clauses import with_columns, alias_expressions
from tickloom.functions.numbers import finite_or_null
from tickloom.operators.bloom import bloom_filter
from tickloom.operators.groups import find_skewed_keys
from tickloom.operators.latest import get_latest_rows
from tickloom.operators.reshape import add_columns_with_pushdown_barrier
from tickloom.schemas import BARS, PRICE_BARS, PRICES

SYMBOL_KEY = ("symbol",)
DELIVERY_ORDER = ("fetched_at", "bar_id")
YEAR_AND_KEY = ("year", *BARS.key)

MAX_DELIVERIES = 100_000


def parse_deliveries(raw_df: DataFrame) -> DataFrame:
    """Parse each row's local ``date`` (null if invalid) and replace non-finite prices with null.

    Columns outside the raw bar schema pass through unchanged.
    """
    column_exprs = {c: finite_or_null(c) if c in PRICES else c for c in BARS.columns}
    extra_columns = [
        column for column in raw_df.columns if column not in PRICE_BARS.columns
    ]
    return add_columns_with_pushdown_barrier(
        raw_df, date=parse_date_prefix("bar_time")
    ).selectExpr(*alias_expressions(column_exprs), *extra_columns)


def get_dated_deliveries(raw_df: DataFrame) -> DataFrame:
    return parse_deliveries(raw_df).filter("date IS NOT NULL")


def get_deliveries_in_range(raw_df: DataFrame, dates: RunDates) -> DataFrame:
    """Return deliveries dated from ``history_start`` to ``as_of``, inclusive.

    ISO dates sort lexicographically, so the filter uses the raw column to allow predicate pushdown.
    """
    end_exclusive = dates.as_of + timedelta(days=1)
    return get_dated_deliveries(
        raw_df.filter(
            f"bar_time >= '{dates.history_start}' AND bar_time < '{end_exclusive}'"
        )
    )


def newest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest fetched row per symbol and date, even if an older row has fewer nulls."""
    return get_latest_rows(deliveries, BARS.key, DELIVERY_ORDER)


def current_bars(raw_df: DataFrame, dates: RunDates) -> DataFrame:
    """Return the latest bar for each symbol and date in the history range.

    Deduplication also removes skew: a symbol has at most one row per calendar day, however often it
    was fetched, so downstream per-symbol windows hold under 9,000 rows for 24 years.
    """
    return newest_deliveries(get_deliveries_in_range(raw_df, dates))


def get_current_bars_by_symbol(
    raw_df: DataFrame,
    dates: RunDates,
    n_partitions: int,
    max_deliveries: int = MAX_DELIVERIES,
) -> DataFrame:
    """Return the same rows as ``current_bars``, partitioned by symbol in a single shuffle.

    Downstream windows, joins and bucketing by symbol need no further shuffle. Symbols with more
    than ``max_deliveries`` rows are deduplicated by day first to avoid skewed tasks.
    """
    skewed_df = raw_df.groupBy(*SYMBOL_KEY).count().filter(f"count > {max_deliveries}")
    with temporary(skewed_df) as skewed_symbols:
        is_skewed = bloom_filter(skewed_symbols, *SYMBOL_KEY)
    deliveries = get_deliveries_in_range(raw_df.filter(~is_skewed), dates)
    combined_df = deliveries.union(current_bars(raw_df.filter(is_skewed), dates))
    return newest_deliveries(combined_df.repartition(n_partitions, *SYMBOL_KEY))


def reduce_skewed_symbols(
    deliveries: DataFrame, reduce_by_day: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reduce_by_day`` to the deliveries of skewed symbols and pass the rest through."""
    if (
        skewed_symbols := find_skewed_keys(deliveries, SYMBOL_KEY, MAX_DELIVERIES)
    ) is None:
        return deliveries
    is_skewed = bloom_filter(skewed_symbols, *SYMBOL_KEY)
    return deliveries.filter(~is_skewed).unionByName(
        reduce_by_day(deliveries.filter(is_skewed))
    )


def partition_by_year_and_symbol(deliveries: DataFrame) -> DataFrame:
    """Add ``year`` and range-partition by year and symbol, so incremental loads read few files.

    Expects the output of ``reduce_skewed_symbols``. Grouping the result by ``YEAR_AND_KEY`` needs
    no further shuffle.
    """
    return with_columns(deliveries, year="year(date)").repartitionByRange(
        "year", *SYMBOL_KEY
    )


def apply_retention_cutoff(rows: DataFrame, dates: RunDates) -> DataFrame:
    """Keep rows on or after the cutoff. Apply after window functions, which need the older rows."""
    return rows.filter(f"date >= {date_literal(dates.cutoff)}")
