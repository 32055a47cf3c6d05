"""Entry points for model runs. Models are saved to a new folder in the shared scratch space."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics.queries import monthly_bars
from tickloom.dates import DEFAULT_DATES, RunDates
from tickloom.features.macro import compute_current_macro_facts
from tickloom.features.queries import daily_returns, macro_levels
from tickloom.folders import create_scratch_folder
from tickloom.models import (
    anomalies,
    direction,
    garch,
    macro,
    regimes,
    segments,
    volatility,
)
from tickloom.models.walk_forward import walk_forward
from tickloom.schemas import MACRO_PAYLOADS, MARKETS, PRICE_BARS, STOCKS
from tickloom.sources.bars import current_bars
from tickloom.sources.inputs import Inputs
from tickloom.sources.symbols import semi_join_symbols, prefilter_by_symbols


def direction_model(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Predict the probability of a higher next open for this year, training on earlier years."""
    model_path = create_scratch_folder(spark, "direction-model").path
    bars = Inputs(spark, folder).bars(dates)
    return direction.backtest(bars, dates, dates.year_start, model_path)


def volatility_forecast(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Forecast 20-bar forward volatility for each day of this year, training on earlier years."""
    model_path = create_scratch_folder(spark, "volatility-model").path
    bars = Inputs(spark, folder).bars(dates)
    return volatility.backtest(bars, dates, dates.year_start, model_path)


def volatility_model_fit(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Fit a GARCH(1,1) model for each symbol and forecast the next bar's volatility."""
    return garch.fit_garch(daily_returns(spark, folder, dates))


def walk_forward_returns(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Forecast the next bar's return out of sample, refitting each year on all earlier data."""
    return walk_forward(Inputs(spark, folder).bars(dates), dates)


def symbol_segments(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Cluster symbols into five segments by median volatility, trend and RSI."""
    return segments.segment_symbols(Inputs(spark, folder).bars(dates), dates)


def macro_sensitivities(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Estimate each symbol's monthly return sensitivity to interest, inflation and unemployment."""
    facts = compute_current_macro_facts(
        Inputs(spark, folder).read(MACRO_PAYLOADS), dates
    )
    return macro.fit_sensitivities(monthly_bars(spark, folder, dates), facts)


def macro_forecast(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Forecast every catalogued series one step ahead, holding out its last twelve values."""
    return macro.forecast_holdout(macro_levels(spark, folder, dates))


def market_regimes(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Label every trading day as calm, unsettled or stressed."""
    inputs = Inputs(spark, folder)
    facts = compute_current_macro_facts(inputs.read(MACRO_PAYLOADS), dates)
    markets = inputs.read(MARKETS)
    bars = current_bars(prefilter_by_symbols(inputs.read(PRICE_BARS), markets), dates)
    return regimes.detect_market_regimes(semi_join_symbols(bars, markets), facts, dates)


def bar_anomaly_scores(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Score every bar for anomalies such as bad prints and unadjusted splits."""
    inputs = Inputs(spark, folder)
    return anomalies.score_anomalies(inputs.bars(dates), inputs.read(STOCKS))
