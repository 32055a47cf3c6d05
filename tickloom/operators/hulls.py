"""Minimum-norm point of a convex hull, for groups with any number of vectors.

In d dimensions, that point is a convex combination of at most d + 1 vectors. Each pass therefore
uses Spark to find the members that would most improve a group's combination, then solves exactly
over just those candidates and the active set (Wolfe, "Finding the Nearest Point in a Polytope",
1976).
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tickloom.errors import ConvergenceError
from tickloom.folders import materialized, scratch_tables
from tickloom.functions.clauses import with_columns
from tickloom.functions.numbers import double
from tickloom.operators.joins import broadcast_if_small
from tickloom.operators.latest import top_n_per_group

CANDIDATES_PER_PASS = 500
MAX_PASSES = 200
MAX_BROADCAST_GROUPS = 5000

# A solution x has converged when no member's dot product with it is below SLACK * |x|^2 - NOISE.
SLACK, NOISE = 1 - 1e-4, 1e-13


def find_min_norm_combinations(
    members_df: DataFrame, entrants: int = CANDIDATES_PER_PASS
) -> DataFrame:
    """Find the minimum-norm convex combination of each group's vectors.

    Returns group_id, name, weight and ``length`` (the combination's norm) for each member with a
    positive weight. ``members_df`` has a bigint group_id, a string name and a ``vector``, and is
    read once per pass. Raises ``ConvergenceError`` if rounding error prevents reaching the optimum.
    """
    member_cols = ["group_id", "name", "vector"]
    schema = (
        "group_id bigint, name string, vector array<double>, weight double, length double,"
        " mix array<double>"
    )
    with scratch_tables() as stored:
        candidates_df = with_columns(members_df, product=_dot("vector", "vector"))
        solutions_df = members_df.sparkSession.createDataFrame([], schema)
        for _ in range(MAX_PASSES):
            top_candidates_df = top_n_per_group(
                candidates_df, ["group_id"], "product, name", entrants
            )
            entering_df = stored(top_candidates_df.select(member_cols))
            if entering_df.isEmpty():
                return materialized(solutions_df.drop("vector", "mix"))
            working_set_df = (
                solutions_df.join(entering_df, "group_id", "left_semi")
                .select(member_cols)
                .union(entering_df)
            )
            updated_df = working_set_df.groupBy("group_id").applyInPandas(
                _solve_group, schema
            )
            solutions_df = stored(
                solutions_df.join(entering_df, "group_id", "left_anti").unionByName(
                    updated_df
                )
            )
            points_df = solutions_df.where("mix IS NOT NULL").select(
                "group_id", "mix", "length"
            )
            joined_df = members_df.join(
                broadcast_if_small(points_df, MAX_BROADCAST_GROUPS), "group_id"
            )
            candidates_df = (
                with_columns(joined_df, product=_dot("vector", "mix"))
                .where(f"product < {double(SLACK)} * length * length - {double(NOISE)}")
                .join(solutions_df, ["group_id", "name"], "left_anti")
            )
    raise ConvergenceError(
        f"some mixes could still be shortened after {MAX_PASSES} passes"
    )


def _dot(left: str, right: str) -> str:
    terms = f"zip_with({left}, {right}, (a, b) -> a * b)"
    return f"aggregate({terms}, 0D, (total, term) -> total + term)"


def _solve_group(group: pd.DataFrame) -> pd.DataFrame:
    """Return the active members of the minimum-norm combination, with their weights.

    Only the first row stores the combined vector, in ``mix``.
    """
    group = group.sort_values("name")
    vectors = np.stack(group["vector"])
    active, weights = _min_norm_point(vectors)
    point = weights @ vectors[active]
    point_column = [point, *[None] * (len(active) - 1)]
    return group.iloc[active].assign(
        weight=weights, length=np.linalg.norm(point), mix=point_column
    )


def _min_norm_point(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the active vectors' indices and weights; raise rather than return a suboptimal result."""
    norms = np.linalg.norm(vectors, axis=1)
    active = np.array([norms.argmin()])
    weights = np.ones(1)
    for _ in range(20 * len(vectors)):
        point = weights @ vectors[active]
        violations = (1 - 1e-6) * (point @ point) - NOISE / 10 - vectors @ point
        violations[active] = 0
        if violations.max() <= 0:
            return active, weights
        active = np.append(active, (violations / norms).argmax())
        weights = np.append(weights, 0)
        while (
            (target := _affine_min_norm_weights(vectors[active], norms[active])) <= 0
        ).any():
            step_limits = np.divide(
                weights, weights - target, np.ones(len(active)), where=target < 0
            )
            weights = weights + step_limits.min() * (target - weights)
            weights[(target <= 0) & (step_limits == step_limits.min())] = 0
            active = active[weights > 0]
            weights = weights[weights > 0]
        weights = target
    raise ConvergenceError(
        "rounding keeps the solver from shortening a mix that isn't optimal"
    )


def _affine_min_norm_weights(vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Return the weights of the minimum-norm affine combination (any sign, summing to 1).

    This is solved as a least-squares problem on normalized columns. Using the Gram matrix would
    square the condition number, letting one very large entry dominate all the others.
    """
    augmented = np.vstack([vectors.T, np.full(len(vectors), norms.min())])
    rhs = np.append(np.zeros(vectors.shape[1]), 1)
    weights = np.linalg.lstsq(augmented / norms, rhs, rcond=1e-15)[0] / norms
    return weights / weights.sum()
