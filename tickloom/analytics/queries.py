"""Query entry points that load the input tables and run each analysis."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import (
    backtests,
    drift,
    economy,
    market,
    releases,
    risk,
    scenarios,
    seasons,
    sectors,
    signals,
    trades,
)
from tickloom.dates import DEFAULT_DATES, RunDates
from tickloom.features import prices
from tickloom.features.macro import NATIONAL_PRICE_INDEX, compute_current_macro_facts
from tickloom.features.price_facts import (
    get_feature_codes,
    build_feature_matrix,
    get_loadable_listings,
    price_facts,
)
from tickloom.features.prices import compute_last_year_returns
from tickloom.features.queries import daily_returns, macro_levels
from tickloom.schemas import (
    MACRO_PAYLOADS,
    MACRO_RELEASES,
    MACRO_SERIES,
    PRICE_BARS,
    SECTORS,
    STOCKS,
)
from tickloom.sources.bars import get_deliveries_in_range, apply_retention_cutoff
from tickloom.sources.inputs import Inputs
from tickloom.sources.responses import get_current_observations


def monthly_bars(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Resample daily bars to calendar months, matching the frequency of the macro series."""
    return signals.monthly_bars(Inputs(spark, folder).bars(dates), dates)


def average_crossovers(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Find the dates on which a faster moving average crosses the next slower one."""
    return signals.find_moving_average_crossovers(
        Inputs(spark, folder).bars(dates), dates
    )


def rsi_episodes(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Find runs of consecutive bars in which a symbol's RSI is overbought or oversold."""
    return signals.rsi_episodes(Inputs(spark, folder).bars(dates), dates)


def max_drawdowns(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery date."""
    return signals.max_drawdowns(Inputs(spark, folder).bars(dates), dates)


def indicator_predictive_power(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Measure how well each indicator and horizon predicts the next bar's return across symbols."""
    return signals.compute_predictive_power(Inputs(spark, folder).bars(dates), dates)


def indicator_backtest(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Backtest monthly quintile portfolios per indicator, reporting return, turnover and wealth."""
    inputs = Inputs(spark, folder)
    return backtests.run_quintile_backtest(
        inputs.bars(dates), inputs.read(STOCKS), dates
    )


def feature_correlations(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Compute pairwise correlations between price features to identify redundant model inputs."""
    inputs = Inputs(spark, folder)
    listings = get_loadable_listings(inputs.listings(), inputs.read(PRICE_BARS), dates)
    return signals.compute_feature_correlations(
        build_feature_matrix(inputs.bars(dates), listings, dates)
    )


def value_at_risk(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Compute each symbol's daily value at risk and expected shortfall, and flag VaR breaches."""
    return risk.compute_value_at_risk(daily_returns(spark, folder, dates))


def minimum_variance_portfolios(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Compute each sector's long-only minimum-variance portfolio from the last year of returns."""
    stocks = Inputs(spark, folder).read(STOCKS)
    return risk.compute_minimum_variance_portfolios(
        _load_last_year_returns(spark, folder, dates), stocks, dates
    )


def simulated_portfolio_losses(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Simulate weekly, monthly and quarterly sector losses from the last year of daily returns."""
    stocks = Inputs(spark, folder).read(STOCKS)
    return scenarios.simulate_losses(
        _load_last_year_returns(spark, folder, dates), stocks
    )


def feature_drift(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Measure each price feature's monthly distribution drift against the preceding year."""
    inputs = Inputs(spark, folder)
    listings = get_loadable_listings(inputs.listings(), inputs.read(PRICE_BARS), dates)
    feature_matrix = build_feature_matrix(inputs.bars_by_symbol(dates), listings, dates)
    return drift.compute_feature_drift(
        feature_matrix, get_feature_codes(), listings.count()
    )


def trade_exits(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Find the first exit (profit target, stop loss or time limit) for a long entry at each open."""
    return trades.compute_trade_exits(Inputs(spark, folder).bars(dates), dates)


def seasonally_adjusted_inflation(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Seasonally adjust each catalogued price index and compute month-on-month inflation."""
    inputs = Inputs(spark, folder)
    inflation_series = inputs.read(MACRO_SERIES).filter("indicator_kind = 'inflation'")
    observations = inputs.observations(dates).join(
        inflation_series, "series_id", "left_semi"
    )
    return seasons.adjust_for_seasonality(observations)


def market_breadth(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Count advancing and declining stocks per day, with the cumulative advance-decline line."""
    inputs = Inputs(spark, folder)
    return market.compute_market_breadth(inputs.bars(dates), inputs.read(STOCKS), dates)


def indicator_ranks(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Rank and standardise 60-bar trend, volatility and RSI within each day."""
    inputs = Inputs(spark, folder)
    deliveries = get_deliveries_in_range(inputs.read(PRICE_BARS), dates)
    return market.compute_daily_ranks(
        inputs.bars(dates), dates, deliveries=deliveries
    ).drop("horizon")


def top_movers(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Return each day's top ten gainers and losers over five bars."""
    inputs = Inputs(spark, folder)
    return market.top_movers(inputs.bars(dates), inputs.read(STOCKS), dates)


def rolling_beta(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Compute each symbol's rolling beta and correlation against the broad index."""
    return market.compute_rolling_beta(Inputs(spark, folder).bars(dates), dates)


def indicator_quantiles(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Compute approximate quantiles of each price feature, for scaling and alert thresholds."""
    inputs = Inputs(spark, folder)
    listings = get_loadable_listings(inputs.listings(), inputs.read(PRICE_BARS), dates)
    return market.compute_feature_quantiles(
        price_facts(inputs.bars(dates), listings, dates)
    )


def sector_returns(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Compute each sector's daily equal-weighted return and cross-sectional dispersion."""
    inputs = Inputs(spark, folder)
    returns = daily_returns(spark, folder, dates)
    return sectors.compute_sector_returns(
        returns, inputs.read(STOCKS), inputs.read(SECTORS)
    )


def sector_returns_by_rate_move(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Aggregate sector returns by whether the national interest rate is rising, falling or flat."""
    inputs = Inputs(spark, folder)
    returns = daily_returns(spark, folder, dates)
    macro_facts = compute_current_macro_facts(inputs.read(MACRO_PAYLOADS), dates)
    return sectors.compute_returns_by_rate_move(
        returns, inputs.read(STOCKS), inputs.read(SECTORS), macro_facts, dates
    )


def bars_with_macro(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """As-of join the 15 macro features onto daily opening prices."""
    inputs = Inputs(spark, folder)
    open_prices = apply_retention_cutoff(inputs.bars(dates), dates).select(
        "symbol", "date", "open_price"
    )
    macro_facts = compute_current_macro_facts(inputs.read(MACRO_PAYLOADS), dates)
    return economy.with_macro_features(open_prices, macro_facts, dates)


def bars_with_macro_as_published(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Join daily opening prices with point-in-time macro features, as published by each date."""
    inputs = Inputs(spark, folder)
    open_prices = apply_retention_cutoff(inputs.bars(dates), dates).select(
        "symbol", "date", "open_price"
    )
    return releases.with_published_macro(
        open_prices, inputs.read(MACRO_RELEASES), dates
    )


def macro_release_reactions(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Compute each sector's abnormal returns in the bars around national macro releases."""
    inputs = Inputs(spark, folder)
    returns = daily_returns(spark, folder, dates)
    return releases.compute_release_reactions(
        returns, inputs.read(STOCKS), inputs.read(MACRO_RELEASES)
    )


def real_prices(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Inflation-adjust opening prices to the latest level of the national price index."""
    inputs = Inputs(spark, folder)
    payloads = inputs.read(MACRO_PAYLOADS).filter(
        f"series_id = '{NATIONAL_PRICE_INDEX}'"
    )
    return economy.compute_real_prices(
        inputs.bars(dates), get_current_observations(payloads, dates), dates
    )


def real_interest_rates(
    spark: SparkSession, folder: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Compute real interest rates for each area that has both interest and inflation series."""
    catalogue = Inputs(spark, folder).read(MACRO_SERIES)
    return economy.real_interest_rates(macro_levels(spark, folder, dates), catalogue)


def _load_last_year_returns(
    spark: SparkSession, folder: str, dates: RunDates
) -> DataFrame:
    return compute_last_year_returns(Inputs(spark, folder).bars(dates), dates)
