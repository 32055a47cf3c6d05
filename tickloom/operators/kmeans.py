"""k-means with multiple restarts that share each pass over the data.

A single k-means run often ends in a poor local optimum, and separate restarts would each cost
dozens of passes. Here every pass advances all runs at once, from k-means++ initialization to
convergence, and only their per-cluster sums are collected.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.folders import temporary
from tickloom.functions.clauses import aggregate, with_columns
from tickloom.functions.numbers import double
from tickloom.operators.arrays import sum_over_batches, sum_by_label, vectors_to_matrix

log = logging.getLogger(__name__)

RESTARTS = 32
MAX_PASSES = 200

# The best run has converged when at most this fraction of the points is reassigned. It is selected
# once no run's cost is still improving by more than MIN_RELATIVE_IMPROVEMENT.
CONVERGENCE_TOLERANCE = 0.001
MIN_RELATIVE_IMPROVEMENT = 0.05


def build_standardized_exprs(df: DataFrame, exprs: Sequence[str]) -> list[str]:
    """Return SQL for the z-score of each expression over ``df``, using 0 where constant or null."""
    moments = df.selectExpr(
        *(
            f"struct(avg({e}), if(min({e}) < max({e}), stddev_pop({e}), 0))"
            for e in exprs
        )
    ).first()
    return [
        (
            f"coalesce(({expr} - {double(mean)}) / {double(stddev)}, 0D)"
            if stddev
            else "0D"
        )
        for expr, (mean, stddev) in zip(exprs, moments)
    ]


def assign_clusters(df: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """Add a ``cluster`` column with ``k`` non-empty clusters, or one per distinct point if fewer.

    ``features`` are SQL expressions with finite values. Logs a warning if k-means doesn't converge.
    """
    vectors_df = df.selectExpr(
        f"CAST(array({', '.join(features)}) AS array<double>) AS vector"
    )
    weighted_df = aggregate(
        vectors_df, ["vector"], weight="count(*)", draw="xxhash64(vector)"
    )
    with temporary(weighted_df) as points_df:
        runs = np.empty((RESTARTS, 0, len(features)))
        for _ in range(min(k, points_df.count())):
            runs = np.concatenate(
                [runs, _sample_next_centroids(points_df, runs)[:, None]], axis=1
            )
        cluster_expr = (
            _nearest_centroid_sql(features, _fit_best_centroids(points_df, runs))
            if runs.size
            else "0"
        )
    return with_columns(df, cluster=cluster_expr)


def rank_clusters(clustered_df: DataFrame, agg_expr: str, name: str) -> DataFrame:
    """Replace ``cluster`` with column ``name``, the cluster's 1-based rank by ``agg_expr``."""
    stats = aggregate(clustered_df, ["cluster"], measure=agg_expr).collect()
    sorted_ids = [
        row.cluster for row in sorted(stats, key=lambda row: (row.measure, row.cluster))
    ]
    rank_expr = (
        f"int(array_position(array({', '.join(map(str, sorted_ids))}), cluster))"
    )
    return with_columns(clustered_df, **{name: rank_expr}).drop("cluster")


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def _sample_next_centroids(points_df: DataFrame, runs: np.ndarray) -> np.ndarray:
    """Sample one point per run, weighted by squared distance to the run's nearest centroid.

    Each point gets a pseudo-random exponential key with its sampling weight as the rate, and the
    point with the smallest key is selected.
    """

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors, candidates = vectors_to_matrix(batch), []
            for run, centroids in enumerate(runs):
                hashes = pd.util.hash_array(
                    batch["draw"].to_numpy() + run + RESTARTS * len(centroids)
                )
                sq_dists = (
                    _squared_distances(vectors, centroids).min(axis=1)
                    if len(centroids)
                    else 1
                )
                with np.errstate(divide="ignore"):
                    keys = -np.log((hashes + 1.0) / 2.0**64) / (
                        batch["weight"].to_numpy() * sq_dists
                    )
                candidates.append(
                    {"run": run, "wait": keys.min(), "vector": vectors[keys.argmin()]}
                )
            yield pa.RecordBatch.from_pylist(candidates)

    candidates_df = points_df.mapInArrow(
        sample_batches, "run bigint, wait double, vector array<double>"
    )
    samples = aggregate(candidates_df, ["run"], vector="min_by(vector, wait)").collect()
    return np.array([vector for _, vector in sorted(samples)])


def _fit_best_centroids(points_df: DataFrame, runs: np.ndarray) -> np.ndarray:
    prev_runs = runs
    prev_costs = np.full(len(runs), np.inf)
    for _ in range(MAX_PASSES):
        stats = _compute_cluster_stats(points_df, runs, prev_runs)
        n_points, n_reassigned, costs = stats[..., :3].sum(axis=1).T
        best = costs.argmin()
        stalled = costs >= (1 - MIN_RELATIVE_IMPROVEMENT) * prev_costs
        if (
            stalled.all()
            and n_reassigned[best] <= CONVERGENCE_TOLERANCE * n_points[best]
        ):
            return runs[best]
        prev_runs, prev_costs = runs, costs
        runs = np.divide(
            stats[..., 3:], stats[..., :1], runs.copy(), where=stats[..., :1] > 0
        )
    log.warning(
        "k-means did not settle: %d of %d points still move",
        n_reassigned[best],
        n_points[best],
    )
    return runs[best]


def _compute_cluster_stats(
    points_df: DataFrame, runs: np.ndarray, prev_runs: np.ndarray
) -> np.ndarray:
    """Return the point count, reassigned count, cost and coordinate sums per run and cluster."""

    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        vectors = vectors_to_matrix(batch)
        weights = batch["weight"].to_numpy()[:, None]
        stats = []
        for centroids, prev_centroids in zip(runs, prev_runs):
            sq_dists = _squared_distances(vectors, centroids)
            reassigned = sq_dists.argmin(axis=1) != _squared_distances(
                vectors, prev_centroids
            ).argmin(axis=1)
            values = np.column_stack(
                [np.ones(len(batch)), reassigned, sq_dists.min(axis=1), vectors]
            )
            stats.append(
                sum_by_label(sq_dists.argmin(axis=1), weights * values, len(centroids))
            )
        return np.array(stats)

    return sum_over_batches(
        points_df, compute_batch_stats, (*runs.shape[:2], runs.shape[2] + 3)
    )


def _nearest_centroid_sql(features: Sequence[str], centroids: np.ndarray) -> str:
    distances = ", ".join(
        " + ".join(
            f"pow({expr} - {double(coord)}, 2)"
            for expr, coord in zip(features, centroid)
        )
        for centroid in centroids
    )
    return f"int(array_position(array({distances}), array_min(array({distances})))) - 1"
