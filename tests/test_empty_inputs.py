"""Tests that queries which eagerly inspect their data before planning handle empty inputs."""

import pytest

from tests.builders import write_tables
from tickloom.cli import discover_queries

EAGER_QUERIES = """
    refresh_all refresh_changed_symbols macro_observations feature_matrix indicator_ranks
    correlation_clusters market_factor similar_symbols similar_price_patterns direction_model
    volatility_forecast walk_forward_returns symbol_segments market_regimes bar_anomaly_scores
    catch_up_nightly_tables minimum_variance_portfolios feature_correlations indicator_backtest
    resume_price_facts read_facts_by_sql stored_bar_indicators split_adjusted_bars feature_drift
    refetched_symbol_bars simulated_portfolio_losses
""".split()


@pytest.mark.parametrize("name", EAGER_QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, name):
    assert discover_queries()[name](spark, write_tables(tmp_path)).collect() == []
