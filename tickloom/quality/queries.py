"""Predefined data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.dates import DEFAULT_DATES, RunDates
from tickloom.quality import bars, macro
from tickloom.schemas import (
    EXCHANGE_HOLIDAYS,
    MACRO_PAYLOADS,
    MACRO_SERIES,
    PRICE_BARS,
    SYMBOL_EXCHANGES,
)
from tickloom.sources.inputs import Inputs


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate and null keys in the symbol listings and raw bars."""
    inputs = Inputs(spark, folder)
    return bars.key_violations(inputs.listings(), inputs.read(PRICE_BARS))


def bar_defects(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Report bars with missing or invalid values, which cause null or distorted indicators."""
    return bars.find_defects(Inputs(spark, folder).bars(dates))


def bar_gaps(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Report gaps in price histories, which silently lengthen horizons measured in bars."""
    return bars.find_gaps(Inputs(spark, folder).bars(dates))


def missed_sessions(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Report days on which a symbol has no bar although its exchange was open."""
    inputs = Inputs(spark, folder)
    calendar_dfs = inputs.read(SYMBOL_EXCHANGES), inputs.read(EXCHANGE_HOLIDAYS)
    return bars.find_missed_sessions(inputs.bars(dates), *calendar_dfs)


def frozen_price_spells(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Report runs of constant prices per symbol, caused by trading halts or a stale feed."""
    return bars.find_constant_price_runs(Inputs(spark, folder).bars(dates))


def split_restatements(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Report histories the provider rescaled, as after a split, with counts of unadjusted bars."""
    return bars.find_rescaled_histories(Inputs(spark, folder).read(PRICE_BARS), dates)


def symbol_coverage(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Report which symbols are unlisted, empty, stale or lack history for the longest horizon."""
    inputs = Inputs(spark, folder)
    return bars.compute_symbol_coverage(
        inputs.listings(), inputs.read(PRICE_BARS), dates
    )


def bar_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the version history of the bars that the provider restated."""
    return bars.get_revision_history(Inputs(spark, folder).read(PRICE_BARS))


def active_symbol_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct symbols and bars in the landing zone per month, per year and overall."""
    return bars.summarize_activity(Inputs(spark, folder).read(PRICE_BARS))


def macro_gaps(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Report macro horizons with the wrong time span due to missing months or non-monthly data."""
    return macro.check_horizon_spans(Inputs(spark, folder).observations(dates))


def macro_series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which macro series are uncatalogued or have missing, invalid or outdated responses."""
    inputs = Inputs(spark, folder)
    return macro.compute_series_coverage(
        inputs.read(MACRO_SERIES), inputs.read(MACRO_PAYLOADS)
    )


def macro_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """Return every published version of each macro observation, for point-in-time research."""
    return macro.build_vintages(Inputs(spark, folder).read(MACRO_PAYLOADS))
