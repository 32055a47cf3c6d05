"""Predefined queries for the price indicators and macro features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.dates import DEFAULT_DATES, RunDates
from tickloom.features import indicators, macro, price_facts, prices
from tickloom.features.prices import FeatureSet
from tickloom.schemas import (
    ATTRIBUTE_CODES,
    MACRO_SERIES,
    MARKETS,
    PRICE_BARS,
    SECTORS,
    STOCKS,
)
from tickloom.sources.inputs import Inputs


def moving_average(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Return the simple moving average of the opening price."""
    return _compute_indicator(spark, folder, dates, indicators.MOVING_AVERAGE)


def price_to_mean(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Return the ratio of the opening price to its moving average."""
    return _compute_indicator(spark, folder, dates, indicators.PRICE_TO_MEAN)


def trend(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Return the percent change in the opening price over each horizon."""
    return _compute_indicator(spark, folder, dates, indicators.TREND)


def volatility(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Return the trailing standard deviation of daily returns."""
    return _compute_indicator(spark, folder, dates, indicators.VOLATILITY)


def rsi(spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES) -> DataFrame:
    """Return the relative strength index (RSI), from 0 to 100."""
    return _compute_indicator(spark, folder, dates, indicators.RSI)


def stochastic_k(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Return stochastic %K: the opening price's position within the trailing low-to-high range."""
    return _compute_indicator(spark, folder, dates, indicators.STOCHASTIC_K)


def stochastic_d(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Return stochastic %D: the three-bar moving average of %K."""
    return _compute_indicator(spark, folder, dates, indicators.STOCHASTIC_D)


def obv(spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES) -> DataFrame:
    """Return trailing on-balance volume, with each volume signed by the next open's direction."""
    return _compute_indicator(spark, folder, dates, indicators.OBV)


def macd_histogram(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Return the MACD line (fast EMA minus slow EMA) minus its signal line."""
    return _compute_indicator(spark, folder, dates, indicators.MACD_HISTOGRAM)


def bar_facts(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Return open, high, low, close and volume in long format."""
    return prices.compute_bar_facts(Inputs(spark, folder).bars(dates), dates)


def daily_returns(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Compute open-to-open returns, forward-filling missing opens."""
    return prices.compute_daily_returns(Inputs(spark, folder).bars(dates), dates)


def exponential_average(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Return exponential moving averages (EMAs) of the opening price."""
    return prices.compute_exponential_averages(Inputs(spark, folder).bars(dates), dates)


def price_channel(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Return the trailing lowest low and highest high, with a breakout flag for each open."""
    return prices.compute_price_channels(Inputs(spark, folder).bars(dates), dates)


def custom_close_indicators(
    spark: SparkSession,
    folder: str,
    dates: RunDates = DEFAULT_DATES,
    price: str = "close_price",
    horizons: Sequence[int] = (12, 26, 50, 200),
) -> DataFrame:
    """Return all nine indicators for a custom price column and horizons."""
    features = FeatureSet(horizons=horizons, price=price)
    return prices.compute_feature_rows(
        Inputs(spark, folder).bars(dates), dates, features
    )


def features_known_at_open(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Return all nine indicators without look-ahead bias."""
    features = FeatureSet(known_at_open=True)
    return prices.compute_feature_rows(
        Inputs(spark, folder).bars_by_symbol(dates), dates, features
    )


def feature_matrix(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Return the price facts in wide format: one row of 58 features per listing and date."""
    inputs = Inputs(spark, folder)
    listings_df = price_facts.get_loadable_listings(
        inputs.listings(), inputs.read(PRICE_BARS), dates
    )
    return price_facts.build_feature_matrix(
        inputs.bars_by_symbol(dates), listings_df, dates
    )


def latest_facts(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Return the latest value of each feature per listing, with sector and attribute names."""
    inputs = Inputs(spark, folder)
    dimension_tables = map(inputs.read, (STOCKS, MARKETS, SECTORS, ATTRIBUTE_CODES))
    return price_facts.build_labelled_screen(
        inputs.bars(dates), *dimension_tables, dates
    )


def macro_levels(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Return interest and unemployment levels and inflation ratios for all catalogued series."""
    inputs = Inputs(spark, folder)
    return macro.compute_catalogue_levels(
        inputs.observations(dates), inputs.read(MACRO_SERIES)
    )


def macro_changes(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Return the changes in each catalogued series over 1, 3, 12 and 48 observations."""
    return macro.compute_levels_and_changes(macro_levels(spark, folder, dates)).filter(
        "horizon > 0"
    )


def macro_carry_in_by_horizon(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Return the latest value of each macro feature as of the retention cutoff."""
    facts = macro.compute_levels_and_changes(macro_levels(spark, folder, dates))
    return macro.get_latest_facts_at_cutoff(facts, dates)


def _compute_indicator(
    spark: SparkSession, folder: str, dates: RunDates, indicator: indicators.Indicator
) -> DataFrame:
    return prices.compute_indicator_values(
        Inputs(spark, folder).bars(dates), dates, indicator
    )
