"""Check the error bounds of sketches, searches and factors against brute-force results."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests.comparison import run_sql
from tickloom.analytics import queries
from tickloom.features.duckdb_sql import DAILY_RETURNS, PRICE_FACTS
from tickloom.features.queries import daily_returns
from tickloom.quality.duckdb_sql import EXACT_ACTIVITY
from tickloom.quality.queries import active_symbol_counts


@pytest.fixture(params=["awkward_tables", "medium_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def returns(folder) -> pd.DataFrame:
    return run_sql(f"SELECT * FROM ({DAILY_RETURNS}) ORDER BY date", folder).to_pandas()


@pytest.fixture
def dot_products(returns) -> pd.DataFrame:
    recent_returns = returns[returns["date"].astype(str) > "2024-06-27"]
    wide = recent_returns.pivot(index="date", columns="symbol", values="value")
    wide = wide.loc[:, (wide.count() >= 60) & (wide.nunique() > 1)]
    centred = (wide - wide.mean()).fillna(0)
    vectors = centred / np.linalg.norm(centred, axis=0)
    return vectors.T @ vectors


def test_active_symbol_counts(spark, folder):
    estimates = (
        active_symbol_counts(spark, folder).toPandas().set_index("period").sort_index()
    )
    exact = run_sql(EXACT_ACTIVITY, folder).to_pandas().set_index("period").sort_index()
    assert estimates["n_rows"].equals(exact["n_rows"])
    assert (abs(estimates.to_numpy() - exact) <= np.maximum(2, 0.05 * exact)).all(
        axis=None
    )


def test_indicator_quantiles(spark, folder):
    estimates = queries.indicator_quantiles(spark, folder).toPandas()
    estimates_by_feature = estimates.groupby(["attribute_id", "horizon"])
    facts = run_sql(
        f"SELECT * FROM ({PRICE_FACTS}) WHERE isfinite(value)", folder
    ).to_pandas()
    values_by_feature = facts.groupby(["attribute_id", "horizon"])["value"]
    assert len(estimates_by_feature) == len(values_by_feature)
    for feature, values in values_by_feature:
        quantiles = estimates_by_feature.get_group(feature)
        sorted_values = np.sort(values)
        tolerance = 1e-8 + 1e-6 * quantiles["estimate"].abs()
        target_ranks = quantiles["percent"] / 100 * len(values)
        max_rank_error = 0.005 * len(values) + 1
        assert list(quantiles["n_values"]) == [len(values)] * 7
        assert (
            np.searchsorted(sorted_values, quantiles["estimate"] - tolerance)
            <= target_ranks + max_rank_error
        ).all()
        assert (
            np.searchsorted(sorted_values, quantiles["estimate"] + tolerance)
            >= target_ranks - max_rank_error
        ).all()


def test_minimum_variance_portfolios(spark, folder, returns, dot_products):
    recent_returns = returns[returns["date"].astype(str) > "2024-06-27"]
    wide = recent_returns.pivot(index="date", columns="symbol", values="value")
    vectors = (wide - wide.mean()).fillna(0) / np.sqrt(wide.count() - 1)
    sector_symbols = (
        run_sql("SELECT DISTINCT sector_id, symbol FROM stocks", folder)
        .to_pandas()
        .dropna()
    )
    portfolios = queries.minimum_variance_portfolios(spark, folder).toPandas()
    n_members = sector_symbols["symbol"].isin(dot_products.index).sum()
    assert len(portfolios) == len(portfolios.merge(sector_symbols)) == n_members > 0
    for _, sector in portfolios.groupby("sector_id"):
        member_vectors = vectors[sector["symbol"]].to_numpy()
        weights = sector["weight"].to_numpy()
        gradient = member_vectors.T @ member_vectors @ weights
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-9)
        assert gradient.min() >= 0.999 * weights @ gradient - 1e-12
        assert list(sector["n_returns"]) == list(wide[sector["symbol"]].count())
        np.testing.assert_allclose(
            sector["portfolio_volatility"], np.sqrt(weights @ gradient)
        )
