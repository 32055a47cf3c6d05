"""Test models against brute-force fits, synthetic ground truth and held-out data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.builders import (
    make_bars_df,
    make_df,
    make_price_history,
    make_random_walk,
    make_stock,
    make_weekdays,
)
from tests.comparison import assert_same_rows, run_sql
from tickloom.analytics.duckdb_sql import MONTHLY_BARS, NEXT_RETURNS
from tickloom.dates import DEFAULT_DATES
from tickloom.features import duckdb_sql
from tickloom.models import anomalies, direction, queries, regimes, volatility
from tickloom.models.duckdb_sql import (
    DIRECTION_LABELS,
    HELD_OUT_OBSERVATIONS,
    SYMBOL_PROFILES,
    VOLATILITY_TARGETS,
)
from tickloom.schemas import MACRO_FACTS, STOCKS


@pytest.fixture(params=["awkward_tables", "medium_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    n_pos = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (len(labels) - n_pos)
    )


def test_direction_model_beats_momentum_baseline_out_of_sample(spark, medium_tables):
    trends = run_sql(
        f"SELECT * FROM ({duckdb_sql.TREND}) WHERE horizon = 5", medium_tables
    )
    scored = queries.direction_model(spark, medium_tables).toPandas()
    scored = scored.merge(trends.to_pandas(), "left", ["symbol", "date"])
    label = scored["label"]
    probability = scored["probability"]
    assert scored["date"].min() >= date(2025, 1, 1)
    assert probability.between(0, 1, inclusive="neither").all()
    assert area_under_curve(label, probability) > area_under_curve(
        label, scored["value"].fillna(0)
    )
    assert -np.log(probability.where(label == 1, 1 - probability)).mean() < np.log(2)


def test_volatility_forecast_beats_naive_and_median_baselines(spark, medium_tables):
    scored = queries.volatility_forecast(spark, medium_tables).toPandas()
    mae = (
        scored[["forecast", "current_volatility"]]
        .sub(scored["target"], axis=0)
        .abs()
        .mean()
    )
    assert scored["date"].min() >= date(2025, 1, 1)
    assert np.isfinite(scored["forecast"]).all() and (scored["forecast"] >= 0).all()
    assert mae["forecast"] < mae["current_volatility"]
    training_sql = f"FROM ({duckdb_sql.VOLATILITY}) WHERE horizon = 20 AND date < DATE '2025-01-01'"
    training_median = np.median(run_sql(training_sql, medium_tables)["value"])
    assert mae["forecast"] < (scored["target"] - training_median).abs().mean()


@pytest.mark.parametrize(
    ("query", "statement", "output"),
    [
        (queries.direction_model, DIRECTION_LABELS, "probability"),
        (queries.volatility_forecast, VOLATILITY_TARGETS, "forecast"),
        (queries.macro_forecast, HELD_OUT_OBSERVATIONS, "forecast"),
        (queries.symbol_segments, SYMBOL_PROFILES, "segment"),
    ],
    ids=["direction", "volatility", "macro", "segments"],
)
def test_every_row_has_finite_output_on_edge_case_inputs(
    spark, awkward_tables, query, statement, output
):
    scored = query(spark, awkward_tables).toArrow()
    outputs = scored[output].to_numpy()
    assert len(outputs) > 0 and np.isfinite(outputs).all()
    assert output != "probability" or ((outputs > 0) & (outputs < 1)).all()
    assert_same_rows(scored.drop_columns(output), run_sql(statement, awkward_tables))


@pytest.mark.parametrize(
    "model", [direction, volatility], ids=["direction", "volatility"]
)
def test_saved_model_scores_unlabeled_bar(spark, tmp_path, model):
    bars_df = make_bars_df(spark, make_price_history("A", make_random_walk(1, 80)))
    model_path = str(tmp_path / "model")
    assert model.train(model.examples(bars_df, DEFAULT_DATES), model_path)
    latest_df = model.model_inputs(bars_df, DEFAULT_DATES).where("date = '2024-04-22'")
    (scored,) = model.score(latest_df, model_path).collect()
    assert 0 < scored[-1] < 1


def test_models_fall_back_to_baseline_without_training_data(spark, tmp_path):
    bars_df = make_bars_df(spark, make_price_history("A", range(1, 51), "2024-12-23"))
    args = bars_df, DEFAULT_DATES, date(2025, 1, 1), str(tmp_path / "model")
    assert {row.probability for row in direction.backtest(*args).collect()} == {0.5}
    forecasts = volatility.backtest(*args).collect()
    assert [row.forecast - row.current_volatility for row in forecasts] == [0] * 10


def test_garch_fits_are_consistent_and_no_worse_than_grid_search(spark, folder):
    daily_returns = run_sql(
        f"SELECT * FROM ({duckdb_sql.DAILY_RETURNS}) ORDER BY date", folder
    )
    returns_by_symbol = daily_returns.to_pandas().groupby("symbol")["value"]
    eligible_returns = {
        symbol: r.to_numpy()
        for symbol, r in returns_by_symbol
        if len(r) >= 250 and r.any()
    }
    fits = queries.volatility_model_fit(spark, folder).collect()
    assert sorted(fit.symbol for fit in fits) == sorted(eligible_returns)
    grid = [(a / 20, b / 20) for a in range(20) for b in range(20 - a)]
    for fit in fits:
        squared_returns = eligible_returns[fit.symbol] ** 2
        alpha, beta = np.array([(fit.alpha, fit.beta), *grid]).T
        variance = long_run_variance = squared_returns.mean()
        log_likelihood = 0
        for squared_return in squared_returns:
            log_likelihood = (
                log_likelihood - (np.log(variance) + squared_return / variance) / 2
            )
            variance = (
                long_run_variance * (1 - alpha - beta)
                + alpha * squared_return
                + beta * variance
            )
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        assert fit.log_likelihood == pytest.approx(log_likelihood[0], rel=1e-9)
        assert fit.log_likelihood >= log_likelihood.max() - 1e-6
        assert fit.next_volatility == pytest.approx(variance[0] ** 0.5, rel=1e-9)


def test_walk_forward_matches_annual_refit(spark, folder):
    join_sql = (
        f"SELECT * FROM ({duckdb_sql.TREND}) JOIN ({NEXT_RETURNS}) USING (symbol, date)"
    )
    rows = run_sql(
        f"{join_sql} WHERE horizon <= 60 AND isfinite(value)", folder
    ).to_pandas()
    index_cols = ["symbol", "date", "next_date", "next_return"]
    trends = rows.pivot(index=index_cols, columns="horizon", values="value").dropna()
    features = np.column_stack([np.ones(len(trends)), (trends / 100).clip(-0.5, 0.5)])
    examples = trends.index.to_frame(index=False)
    target = examples["next_return"].clip(-0.5, 0.5)
    years, target_years = (
        pd.to_datetime(examples[c]).dt.year for c in ("date", "next_date")
    )
    for year in years.unique():
        x = features[target_years < year]
        y = target[target_years < year]
        if len(y) >= 250:
            weights = np.linalg.solve(x.T @ x + np.diag([0, 1, 1, 1, 1]), x.T @ y)
            examples.loc[years == year, "n_train"] = len(y)
            examples.loc[years == year, "prediction"] = (
                features[years == year] @ weights
            )
    actual = (
        queries.walk_forward_returns(spark, folder).orderBy("symbol", "date").toPandas()
    )
    expected = examples.assign(target=target).dropna().reset_index()[actual.columns]
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=0, atol=1e-10
    )


def test_macro_sensitivities_match_numpy(spark, folder):
    changes = run_sql(
        f"SELECT * FROM ({duckdb_sql.MACRO_FACTS}) WHERE horizon = 1", folder
    )
    pivoted_changes = changes.to_pandas().pivot(
        index="date", columns="attribute_id", values="value"
    )
    monthly_bars = (
        run_sql(MONTHLY_BARS, folder)
        .to_pandas()
        .join(pivoted_changes, "month_start")
        .assign(one=1)
    )
    monthly_bars = monthly_bars[
        np.isfinite(monthly_bars[["month_return", 17, 18, 19]]).all(axis=1)
    ]
    expected = {
        symbol: (
            len(rows),
            *np.linalg.lstsq(rows[["one", 17, 18, 19]], rows["month_return"])[0],
        )
        for symbol, rows in monthly_bars.groupby("symbol")
        if len(rows) >= 36
    }
    actual = {
        fit.symbol: fit[1:6]
        for fit in queries.macro_sensitivities(spark, folder).collect()
    }
    assert expected and actual == {
        symbol: pytest.approx(fit) for symbol, fit in expected.items()
    }


def test_macro_forecasts_beat_naive_baseline(spark, medium_tables):
    forecasts = (
        queries.macro_forecast(spark, medium_tables).toPandas().set_index("series_id")
    )
    errors = (
        forecasts[["forecast", "previous"]]
        .sub(forecasts["actual"], axis=0)
        .abs()
        .groupby(level=0)
    )
    assert set(errors.size()) == {12} and np.isfinite(forecasts["forecast"]).all()
    assert (errors.mean()["forecast"] / errors.mean()["previous"]).median() < 1


def test_segments_converge_and_are_numbered_by_min_symbol(spark, folder):
    actual = (
        queries.symbol_segments(spark, folder)
        .orderBy("symbol")
        .toPandas()
        .set_index("symbol")
    )
    median_sql = f"""SELECT symbol, median(value) AS median_trend FROM ({duckdb_sql.TREND})
        WHERE horizon = 20 AND isfinite(value) GROUP BY symbol"""
    expected = (
        run_sql(median_sql, folder).to_pandas().set_index("symbol").loc[actual.index]
    )
    np.testing.assert_allclose(
        actual["median_trend"], expected["median_trend"], atol=1e-9
    )
    segment = actual.pop("segment")
    points = (actual - actual.mean()) / actual.std(ddof=0)
    centroids = points.groupby(segment).mean().to_numpy()
    nearest_segment = ((points.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    ).argmin(axis=1) + 1
    assert list(segment.unique()) == [1, 2, 3, 4, 5]
    assert (nearest_segment == segment).all()


def test_segmentation_cost_is_close_to_best_kmeans_restart(spark, large_tables):
    actual = queries.symbol_segments(spark, large_tables).toPandas().set_index("symbol")
    segment = actual.pop("segment")
    points = (actual - actual.mean()) / actual.std(ddof=0)
    rng = np.random.default_rng(0)
    values = points.to_numpy()
    restart_costs = []
    for _ in range(500):
        centroids = rng.choice(values, 5, replace=False)
        for _ in range(30):
            sq_distances = ((values[:, None] - centroids) ** 2).sum(axis=2)
            centroids = [
                values[sq_distances.argmin(1) == k].mean(0)
                for k in set(sq_distances.argmin(1))
            ]
        restart_costs.append(sq_distances.min(axis=1).sum())
    cost = ((points - points.groupby(segment).transform("mean")) ** 2).to_numpy().sum()
    assert len(points) >= 100 and cost <= 1.25 * min(restart_costs)


def test_detects_simulated_calm_and_stress_regimes(spark):
    volatilities = np.repeat([0.003, 0.04, 0.011, 0.003, 0.04], 300)
    prices = 100 * np.exp(
        (
            np.random.default_rng(0).normal(size=len(volatilities)) * volatilities
        ).cumsum()
    )
    bars_df = make_bars_df(spark, make_price_history("INDEX", prices, "2015-01-05"))
    regimes_df = regimes.detect_market_regimes(
        bars_df, MACRO_FACTS.empty(spark), DEFAULT_DATES
    )
    regime_names = regimes_df.orderBy("date").toPandas()["regime_name"]
    assert len(regime_names) == len(volatilities)
    assert (regime_names[volatilities == 0.003] == "calm").mean() > 0.8
    assert (regime_names[volatilities == 0.04] != "calm").mean() > 0.9


def test_injected_anomalies_score_highest_and_are_classified_correctly(spark):
    prices_by_symbol = {f"S{i}": make_random_walk(i, 200, 0.01) for i in range(6)}
    for prices in prices_by_symbol.values():
        prices[150:] *= 0.7
    prices_by_symbol["S0"][50] *= 10
    prices_by_symbol["S1"][80:] /= 2
    prices_by_symbol["S2"][120] = 0
    prices_by_symbol["S3"][30:] *= 1.3
    rows = [
        row
        for symbol, prices in prices_by_symbol.items()
        for row in make_price_history(symbol, prices)
    ]
    rows[900]["high_price"] *= 10
    rows += make_price_history("UNLISTED", [None, 5, 5])
    stocks_df = make_df(
        spark,
        STOCKS,
        [make_stock(i, symbol) for i, symbol in enumerate(prices_by_symbol)],
    )
    scored = anomalies.score_anomalies(make_bars_df(spark, rows), stocks_df).collect()
    dates = make_weekdays("2024-01-02", 200)
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert {
        (row.symbol, row.date): row.verdict for row in scored if row.score >= 0.5
    } == {
        ("S0", dates[50]): "bad_print",
        ("S1", dates[80]): "unadjusted_split",
        ("S2", dates[120]): "bad_print",
        ("S3", dates[30]): "large_move",
        ("S4", dates[100]): "bad_print",
    }


def test_boundary_and_consecutive_spikes_do_not_flag_adjacent_bars_or_count_as_splits(
    spark,
):
    spikes = {
        "FIRST": [0],
        "SECOND": [1],
        "START": [0, 1],
        "PAIR": [40, 41],
        "LATE": [98],
    }
    spikes |= {"LAST": [99], "END": [98, 99]}
    rows, dates = [], make_weekdays("2024-01-02", 100)
    for seed, (symbol, indices) in enumerate(spikes.items()):
        prices = make_random_walk(seed, 100)
        prices[indices] *= 10
        rows += make_price_history(symbol, prices)
    scored = anomalies.score_anomalies(
        make_bars_df(spark, rows), STOCKS.empty(spark)
    ).collect()
    assert {
        (row.symbol, row.date): row.verdict for row in scored if row.score >= 0.5
    } == {
        (symbol, dates[i]): "unconfirmed" if 99 in indices else "bad_print"
        for symbol, indices in spikes.items()
        for i in indices
    }


def test_flags_exactly_the_spike_bars_as_bad_prints_for_any_spike_length(spark):
    spikes = {f"UP{n}": [*range(40, 40 + n)] for n in (*range(1, 11), 35)}
    spikes |= {"TWICE": [*range(20, 24), *range(26, 33)], "DOWN": [*range(50, 56)]}
    rows, dates = [], make_weekdays("2024-01-02", 100)
    for seed, (symbol, indices) in enumerate(spikes.items()):
        prices = make_random_walk(seed, 100)
        prices[indices] *= 0.5 if symbol == "DOWN" else 10
        rows += make_price_history(symbol, prices)
    scored = anomalies.score_anomalies(
        make_bars_df(spark, rows), STOCKS.empty(spark)
    ).collect()
    assert {
        (row.symbol, row.date): row.verdict for row in scored if row.score >= 0.5
    } == {
        (symbol, dates[i]): "bad_print"
        for symbol, indices in spikes.items()
        for i in indices
    }
