"""Predefined queries on the cleaned inputs."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tickloom.dates import DEFAULT_DATES, RunDates
from tickloom.folders import materialized
from tickloom.functions.calendar import timestamp_literal
from tickloom.schemas import MACRO_PAYLOADS, MARKETS, PRICE_BARS, STOCKS
from tickloom.sources import responses, splits, symbols
from tickloom.sources.inputs import Inputs


def symbol_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of both symbol lists, with shared-id flags and per-symbol listing counts."""
    inputs = Inputs(spark, folder)
    return symbols.build_symbol_universe(inputs.read(STOCKS), inputs.read(MARKETS))


def current_bars(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Return the latest delivery for each symbol and trading day in the history window."""
    return Inputs(spark, folder).bars(dates).drop("fetched_at")


def refetched_symbol_bars(
    spark: SparkSession,
    folder: str,
    dates: RunDates = DEFAULT_DATES,
    since: datetime = datetime(2025, 6, 29, tzinfo=timezone.utc),
) -> DataFrame:
    """Return all current bars for symbols fetched at or after ``since``, to refresh a replica."""
    inputs = Inputs(spark, folder)
    recent_bars = inputs.read(PRICE_BARS).filter(
        f"fetched_at >= {timestamp_literal(since)}"
    )
    return inputs.bars(
        dates, materialized(recent_bars.select("symbol").distinct())
    ).drop("fetched_at")


def revealed_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fetch with a detected split, its ratio and the number of opens supporting it."""
    return splits.detect_splits(Inputs(spark, folder).read(PRICE_BARS))


def split_adjusted_bars(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Return the current bars adjusted to each symbol's latest share basis, and log the splits."""
    adjusted_bars = splits.get_adjusted_bars(
        Inputs(spark, folder).read(PRICE_BARS), dates
    )
    return adjusted_bars.drop("bar_id", "fetched_at")


def macro_payload_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each macro response's validation status: ``ok`` or the rejection reason."""
    return responses.validate_responses(Inputs(spark, folder).read(MACRO_PAYLOADS))


def macro_observations(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Return the observations from each series' latest valid response, and log rejections."""
    decoded = materialized(
        responses.decode_responses(Inputs(spark, folder).read(MACRO_PAYLOADS))
    )
    responses.report_rejections(decoded)
    return responses.extract_observations(
        responses.get_latest_valid_responses(decoded), dates
    )
