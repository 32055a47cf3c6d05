"""Walk-forward ridge regression of the next bar's return on recent trends, refitted each year."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from tickloom.dates import RunDates
from tickloom.features.indicators import TREND
from tickloom.features.prices import FeatureSet, compute_feature_columns, with_next_bar
from tickloom.folders import materialized
from tickloom.functions.clauses import aggregate, with_columns, alias_expressions
from tickloom.functions.numbers import clip, double, is_finite

FEATURES = FeatureSet([TREND], [2, 5, 20, 60])
CLIP = 0.5
PENALTY = 1.0
MIN_TRAINING_EXAMPLES = 250

_REGRESSORS = ["1D", *FEATURES.series]


def walk_forward(bars: DataFrame, dates: RunDates) -> DataFrame:
    """Score each example with a model trained on all outcomes known before its calendar year.

    The normal equations are aggregated by year in a single pass. Each model needs only the sums
    from earlier years, so refitting requires no additional scans.
    """
    examples = materialized(_build_examples(bars, dates))
    years = range(dates.cutoff.year, dates.as_of.year + 1)
    gram_by_year = _gram_matrices_by_year(examples)
    zero_matrix = np.zeros((len(_REGRESSORS) + 1,) * 2)
    models = [
        _fit_model_literal(
            sum((gram_by_year[y] for y in gram_by_year if y < year), zero_matrix)
        )
        for year in years
    ]
    prediction = " + ".join(
        f"model.weights[{i}] * {term}" for i, term in enumerate(_REGRESSORS)
    )
    return (
        with_columns(
            examples, model=f"array({', '.join(models)})[year(date) - {years[0]}]"
        )
        .filter(f"model.n_train >= {MIN_TRAINING_EXAMPLES}")
        .selectExpr(
            "symbol", "date", "model.n_train", "target", f"{prediction} AS prediction"
        )
    )


def _build_examples(bars: DataFrame, dates: RunDates) -> DataFrame:
    clipped_exprs = {trend: clip(f"{trend} / 100", CLIP) for trend in FEATURES.series}
    clipped_exprs["target"] = clip("next_return", CLIP)
    return (
        compute_feature_columns(
            with_next_bar(bars), dates, FEATURES, carry=["next_date", "next_return"]
        )
        .filter(" AND ".join(map(is_finite, [*FEATURES.series, "next_return"])))
        .selectExpr(
            "symbol",
            "date",
            "year(next_date) AS outcome_year",
            *alias_expressions(clipped_exprs),
        )
    )


def _gram_matrices_by_year(examples: DataFrame) -> dict[int, np.ndarray]:
    """Compute the Gram matrix of the regressors and the target for each outcome year."""
    columns = [*_REGRESSORS, "target"]
    sum_exprs = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(columns, 2)
    )
    matrices = {}
    for year, totals in aggregate(
        examples, ["outcome_year"], totals=f"array({sum_exprs})"
    ).collect():
        upper = np.zeros((len(columns),) * 2)
        upper[np.triu_indices(len(columns))] = totals
        matrices[year] = upper + np.triu(upper, 1).T
    return matrices


def _fit_model_literal(gram_matrix: np.ndarray) -> str:
    """Fit a ridge model and return its training set size and weights as a SQL struct literal.

    The intercept is not penalised.
    """
    n_train = int(gram_matrix[0, 0])
    weights = np.zeros(len(_REGRESSORS))
    if n_train:
        penalty = np.diag([0, *[PENALTY] * len(FEATURES.series)])
        weights = np.linalg.solve(gram_matrix[:-1, :-1] + penalty, gram_matrix[:-1, -1])
    return f"struct({n_train}L AS n_train, array({', '.join(map(double, weights))}) AS weights)"
