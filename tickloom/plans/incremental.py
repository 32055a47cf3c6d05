"""Incrementally update stored bars and price facts from new, late and revised deliveries.

Every step is idempotent: a delivery is only applied if it is newer than the stored row.
"""

from pyspark.sql import DataFrame

from tickloom.dates import RunDates
from tickloom.features.price_facts import IdOverlap, detect_id_overlap, price_facts
from tickloom.folders import COMPACT_CODEC, temporary
from tickloom.functions.clauses import with_columns, ordered_window
from tickloom.operators.bloom import bloom_filter
from tickloom.operators.joins import filter_to_range_of
from tickloom.schemas import BAR_VALUES, BARS
from tickloom.sinks.loads import LoadResult, skipped_result
from tickloom.sinks.store import Table
from tickloom.sources.bars import (
    DELIVERY_ORDER,
    SYMBOL_KEY,
    YEAR_AND_KEY,
    partition_by_year_and_symbol,
    get_deliveries_in_range,
    newest_deliveries,
    reduce_skewed_symbols,
)
from tickloom.sources.symbols import semi_join_symbols, prefilter_by_symbols

BAR_KEY = list(BARS.key)

_VALUES = f"struct({', '.join(BAR_VALUES)})"
_ORDER = f"struct({', '.join(DELIVERY_ORDER)})"
_ACTION = f"""CASE WHEN held_values IS NULL THEN 'inserted'
    WHEN {_VALUES} <=> held_values THEN 'unchanged' ELSE 'updated' END AS action"""


def classify_changes(bars_df: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare each bar with the stored bar for the same symbol and date, adding two columns.

    ``is_newer`` is true if the bar was delivered later or has no stored match. ``action`` is
    ``inserted`` if it has no match, ``updated`` if a price or the volume differs, and ``unchanged``
    otherwise.
    """
    existing_df = stored.selectExpr(
        *BAR_KEY, f"{_ORDER} AS held_order", f"{_VALUES} AS held_values"
    )
    return bars_df.join(existing_df, BAR_KEY, "left").selectExpr(
        *bars_df.columns,
        f"held_order IS NULL OR {_ORDER} > held_order AS is_newer",
        _ACTION,
    )


def get_merge_candidates(bars_table: Table, deliveries_df: DataFrame) -> DataFrame:
    """Return the stored bars matching the delivered symbols and dates, plus a few false positives.

    Date range and Bloom filters avoid a full table scan and shuffle for small deliveries.
    """
    if not bars_table.version().parts:
        return bars_table.read()
    might_match = bloom_filter(deliveries_df, ", ".join(BAR_KEY))
    return filter_to_range_of(bars_table.read(), deliveries_df, "date").filter(
        might_match
    )


def get_bars_to_upsert(
    landed_df: DataFrame, bars_table: Table, dates: RunDates
) -> DataFrame:
    """Return the landed bars that are new or supersede a stored bar, with their ``action``.

    A single shuffle both deduplicates the bars and partitions them for writing.
    """
    deliveries_df = get_deliveries_in_range(landed_df, dates)
    incoming_df = with_columns(
        reduce_skewed_symbols(deliveries_df, newest_deliveries), is_held="false"
    )
    existing_df = with_columns(
        get_merge_candidates(bars_table, deliveries_df).select(*BARS.columns),
        is_held="true",
    )
    order_by = ", ".join(f"{column} DESC" for column in (*DELIVERY_ORDER, "is_held"))
    key_window = ordered_window(
        YEAR_AND_KEY,
        f"{order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
    )
    ranked_df = with_columns(
        partition_by_year_and_symbol(
            incoming_df.unionByName(existing_df, allowMissingColumns=True)
        ),
        place=f"row_number() {ordered_window(YEAR_AND_KEY, order_by)}",
        held_values=f"first(if(is_held, {_VALUES}, NULL), true) {key_window}",
    )
    return ranked_df.filter("place = 1 AND NOT is_held").selectExpr(
        *deliveries_df.columns, _ACTION
    )


def merge_deliveries(
    landed_df: DataFrame, bars_table: Table, dates: RunDates
) -> LoadResult:
    """Upsert landed rows into a bar table. An older delivery never overwrites a newer one."""
    return bars_table.upsert(
        get_bars_to_upsert(landed_df, bars_table, dates).drop("action"), BAR_KEY
    )


def refresh_changed(
    landed_df: DataFrame,
    listings_df: DataFrame,
    bars_table: Table,
    facts_table: Table,
    dates: RunDates,
    run_id: str | None = None,
) -> LoadResult:
    """Merge landed rows into ``bars_table`` and replace the facts of the changed symbols.

    One revised bar affects every later exponential moving average and the earlier volume balance,
    so a changed symbol is recomputed in full. Facts are committed before bars: if the job stops in
    between, a rerun detects the same changes again. Returns the result of the fact load.
    """
    with temporary(
        get_bars_to_upsert(landed_df, bars_table, dates), COMPACT_CODEC
    ) as upserts_df:
        changed_df = upserts_df.filter("action != 'unchanged'")
        if changed_df.isEmpty():
            result = skipped_result(facts_table.name, "no symbol has changed")
        else:
            deliveries_df = bars_table.read().unionByName(upserts_df.drop("action"))
            symbols_df = changed_df.select("symbol").distinct()
            result = _replace_symbol_facts(
                deliveries_df, symbols_df, listings_df, facts_table, dates
            )
        bars_table.upsert(upserts_df.drop("action"), BAR_KEY, run_id)
    return result


def _replace_symbol_facts(
    deliveries_df: DataFrame,
    symbols_df: DataFrame,
    listings_df: DataFrame,
    facts_table: Table,
    dates: RunDates,
) -> LoadResult:
    overlap = detect_id_overlap(listings_df, deliveries_df, dates)
    overlap.require_unique_keys()
    # Each key has at most one stored and one new bar, so repartitioning directly by symbol is safe.
    affected_df = semi_join_symbols(
        prefilter_by_symbols(deliveries_df, symbols_df).repartition(*SYMBOL_KEY),
        symbols_df,
    )
    recomputed_df = price_facts(newest_deliveries(affected_df), listings_df, dates)
    # When two symbols share an id, only the date distinguishes their facts. Bars are never
    # deleted, so a symbol's new facts cover all dates of its old ones.
    merge_keys = ["symbol_id"] if overlap is IdOverlap.NONE else ["symbol_id", "date"]
    return facts_table.upsert(recomputed_df, merge_keys)
