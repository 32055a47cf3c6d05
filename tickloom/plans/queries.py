"""Predefined runs of the batch jobs.

Each function runs its job against a new store in the shared scratch folder and returns the stored
result. Production runs specify their own store; see ``python -m tickloom --help``.
"""

import logging
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import date, datetime, time, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tickloom.dates import DEFAULT_DATES, RunDates
from tickloom.errors import KeyViolationError, SourceError
from tickloom.features.prices import compute_feature_columns
from tickloom.folders import materialized, create_scratch_folder
from tickloom.functions.calendar import timestamp_literal
from tickloom.functions.clauses import with_columns
from tickloom.plans import incremental, nightly, setup
from tickloom.schemas import (
    BARS,
    FACT_TABLES,
    MACRO_FACTS,
    PRICE_BARS,
    PRICE_FACTS,
    SERIES_FACTS,
)
from tickloom.sinks.layouts import bucket_count
from tickloom.sinks.store import Store
from tickloom.sources.inputs import Inputs

log = logging.getLogger(__name__)

# Per stage: the inclusive fetch cutoff date, and the run date if it is a nightly run.
_CATCH_UP_STAGES = [
    (date(2025, 5, 31), date(2025, 5, 30)),
    (date(2025, 6, 27), None),
    (date(2025, 6, 28), date(2025, 6, 27)),
    (None, None),
]


def refresh_price_facts(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Refresh and return the price facts; the result is empty if key validation fails."""
    table = Store.scratch(spark).create(PRICE_FACTS)
    with suppress(KeyViolationError):
        nightly.refresh_prices(Inputs(spark, folder), table, dates)
    return table.read()


def refresh_macro_facts(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Refresh and return the macro facts; the result is empty if a national series is missing."""
    table = Store.scratch(spark).create(MACRO_FACTS)
    try:
        nightly.refresh_macro(Inputs(spark, folder), table, dates)
    except SourceError as error:
        log.error("the macro branch failed: %s", error)
    return table.read()


def macro_facts_all_series(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Refresh and return the levels and changes of every catalogued macro series."""
    table = Store.scratch(spark).create(SERIES_FACTS)
    nightly.refresh_series_facts(Inputs(spark, folder), table, dates)
    return table.read()


def merge_bar_deliveries(
    spark: SparkSession,
    folder: str,
    dates: RunDates = DEFAULT_DATES,
    since: datetime = datetime(2025, 6, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Upsert deliveries fetched at or after ``since`` and return each bar with its change type.

    The older deliveries are replayed at the end, which is a no-op.
    """
    older_df, newer_df = _split_by_fetch_time(
        Inputs(spark, folder).read(PRICE_BARS), since
    )
    table = Store.scratch(spark).create(BARS)
    incremental.merge_deliveries(older_df, table, dates)
    baseline_df = table.read()
    incremental.merge_deliveries(newer_df, table, dates)
    incremental.merge_deliveries(older_df, table, dates)
    return incremental.classify_changes(table.read(), baseline_df).drop(
        "fetched_at", "is_newer"
    )


def refresh_changed_symbols(
    spark: SparkSession,
    folder: str,
    dates: RunDates = DEFAULT_DATES,
    since: datetime = datetime(2025, 6, 29, tzinfo=timezone.utc),
) -> DataFrame:
    """Incrementally refresh price facts for fetches from ``since`` on, flagging recomputed rows."""
    inputs = Inputs(spark, folder)
    store = Store.scratch(spark)
    older_df, newer_df = _split_by_fetch_time(inputs.read(PRICE_BARS), since)
    listings_df = inputs.listings()
    bars = store.create(BARS)
    facts = store.create(PRICE_FACTS)
    with suppress(KeyViolationError):
        incremental.refresh_changed(older_df, listings_df, bars, facts, dates)
        if (
            incremental.refresh_changed(
                newer_df, listings_df, bars, facts, dates
            ).outcome
            == "loaded"
        ):
            return facts.read_flagging_last_load("recomputed")
    return with_columns(facts.read(), recomputed="false")


def refresh_adjusted_price_facts(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Refresh and return the price facts using split-adjusted bars."""
    table = Store.scratch(spark).create(PRICE_FACTS)
    with suppress(KeyViolationError):
        nightly.refresh_prices(Inputs(spark, folder, adjust_splits=True), table, dates)
    return table.read()


def stored_bar_indicators(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Compute all 53 indicators, one row per symbol and day, from bucketed bars with no shuffle."""
    inputs = Inputs(spark, folder)
    table = Store.scratch(spark).create(BARS)
    n_buckets = bucket_count(spark, inputs.estimated_bars())
    table.replace(inputs.bars_by_symbol(dates), n_buckets=n_buckets)
    return compute_feature_columns(table.read(), dates)


def _end_of_day(day: date | None) -> datetime | None:
    return day and datetime.combine(day, time.max, timezone.utc)


def _read_fact_tables(store: Store) -> dict[str, DataFrame]:
    return {spec.name: store.table(spec.name).read() for spec in FACT_TABLES}


def _split_by_fetch_time(
    raw_df: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    is_older = f"fetched_at < {timestamp_literal(cutoff)}"
    return raw_df.filter(is_older), raw_df.filter(f"NOT {is_older}")
