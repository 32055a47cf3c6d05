"""Test graph, search, clustering and regression operators against brute-force results."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.builders import make_weekdays
from tickloom.operators.components import connected_components
from tickloom.operators.correlation import find_top_correlations
from tickloom.operators.hulls import find_min_norm_combinations
from tickloom.operators.kmeans import build_standardized_exprs, assign_clusters
from tickloom.operators.regression import fit_least_squares


def columns(spark, **values):
    return spark.createDataFrame(pa.table(values))


@pytest.mark.parametrize("sql_only", [False, True])
def test_connected_components_handle_long_chains_and_high_degree_nodes(spark, sql_only):
    rng = np.random.default_rng(0)
    chain = rng.permutation(400).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 900)),
        (450, 450),
    ]
    src, dst = rng.permutation(edges + edges[:50]).T
    edges_df = columns(spark, one=src, other=dst).repartition(8)
    roots = dict(connected_components(edges_df, sql_only).collect())
    assert roots == dict.fromkeys(range(1, 400), 0) | dict.fromkeys(
        [*range(501, 900), 999], 500
    )


def test_pairwise_correlation_uses_only_overlapping_dates(spark):
    series = {
        "steady there": [0.1, 0.1, 0.1, 5.0],
        "almost steady": [0.1, 0.1 + 1e-10, 0.1 + 2e-10, None],
        "rising": [1.0, 2.0, 3.0, None],
    }
    values_df = columns(
        spark,
        name=np.repeat(list(series), 4),
        date=make_weekdays("2024-01-02", 4) * 3,
        value=sum(series.values(), []),
    ).dropna()
    members_df = values_df.selectExpr("1 AS group_id", "name").distinct()
    actual = find_top_correlations(
        values_df, members_df, count=5, min_shared=3
    ).collect()
    assert {row.name: row.correlation for row in actual} == pytest.approx(
        {"almost steady": 1, "rising": 1}
    )


def test_kmeans_recovers_imbalanced_clusters(spark):
    true_labels = np.repeat(range(4), [2000, 300, 20, 1])
    points = np.array([[0, 0], [9, 0], [0, 30], [200, 200]])[true_labels]
    x, y = (points + np.random.default_rng(2).normal(0, 0.3, points.shape)).T
    clustered_df = assign_clusters(
        columns(spark, x=x, y=y, truth=true_labels), ["x", "y"], 4
    )
    pairs = clustered_df.select("cluster", "truth").distinct().collect()
    assert len(pairs) == len({pair.cluster for pair in pairs}) == 4


def test_kmeans_logs_non_convergence(spark, monkeypatch, caplog):
    monkeypatch.setattr("tickloom.operators.kmeans.MAX_PASSES", 1)
    assign_clusters(columns(spark, x=np.arange(100.0)), ["x"], 2)
    assert "did not settle" in caplog.text


def test_min_norm_combinations_are_optimal_when_candidates_are_added_in_batches(spark):
    rng = np.random.default_rng(4)
    groups = [
        rng.normal(0.5, 1, (60, 12)),
        rng.normal(0, 1, (60, 12)),
        np.ones((3, 12)),
    ]
    members_df = columns(
        spark,
        group_id=np.repeat(range(3), [60, 60, 3]),
        name=[str(i) for vectors in groups for i in range(len(vectors))],
        vector=np.vstack(groups).tolist(),
    )
    solutions = (
        find_min_norm_combinations(members_df, entrants=15)
        .toPandas()
        .groupby("group_id")
    )
    for (_, solution), vectors in zip(solutions, groups, strict=True):
        combination = solution["weight"] @ vectors[solution["name"].astype(int)]
        assert (solution["weight"] > 0).all() and solution[
            "weight"
        ].sum() == pytest.approx(1, abs=1e-12)
        assert (
            vectors @ combination >= 0.999 * combination @ combination - 1e-12
        ).all()
        np.testing.assert_allclose(
            solution["length"], np.linalg.norm(combination), atol=1e-9
        )


def test_kmeans_assigns_one_cluster_per_distinct_point_when_fewer_than_k(spark):
    points_df = columns(spark, x=[0.0, 0.0, 1e-6, 5.0], y=[0.1] * 4)
    feature_exprs = build_standardized_exprs(points_df, ["x", "y"])
    assert (
        assign_clusters(points_df, feature_exprs, 5)
        .select("cluster")
        .distinct()
        .count()
        == 3
    )


def test_least_squares_matches_numpy_and_omits_rank_deficient_groups(spark):
    rng = np.random.default_rng(3)
    full_rank = pd.DataFrame(
        rng.normal(5, [1, 0.001, 100, 1], (50, 4)), columns=list("abcy")
    )
    groups = {
        "sound": full_rank,
        "flat target": full_rank.assign(y=0.1),
        "constant input": full_rank.assign(b=0.1),
        "dependent inputs": full_rank.assign(c=full_rank.a * 3 - full_rank.b),
    }
    df = spark.createDataFrame(
        pd.concat(group.assign(name=name) for name, group in groups.items())
    )
    fits = {
        fit.name: fit
        for fit in fit_least_squares(df, ["name"], "y", list("abc")).collect()
    }
    weights, rss, *_ = np.linalg.lstsq(full_rank.assign(y=1)[list("yabc")], full_rank.y)
    assert sorted(fits) == ["flat target", "sound"]
    assert fits["sound"][2:] == pytest.approx(
        (*weights, 1 - rss[0] / full_rank.y.var() / 49)
    )
    assert fits["flat target"].r_squared is None
