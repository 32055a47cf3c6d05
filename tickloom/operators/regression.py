"""Small linear regressions for any number of groups, computed from aggregates only."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from tickloom.functions.clauses import aggregate, with_columns, alias_expressions
from tickloom.functions.numbers import double

MAX_INPUTS = 4

# Features are treated as collinear when the determinant of their correlation matrix is below the
# first tolerance. A feature is treated as constant when variance / mean^2 is below the second.
_SINGULARITY_TOLERANCE = 1e-13
_ZERO_VARIANCE_TOLERANCE = 1e-20


def fit_least_squares(
    df: DataFrame,
    keys: Sequence[str],
    target: str,
    features: Sequence[str],
    shrinkage: float = 0,
) -> DataFrame:
    """Fit each group and return n_rows, intercept, ``<feature>_slope`` per feature, and r_squared.

    Groups without a unique solution are omitted. ``shrinkage`` regularizes the slopes towards zero,
    equivalent to adding that many uncorrelated rows. Only covariances are shuffled, and the normal
    equations are solved with Cramer's rule in a projection, so groups can be of any size.
    """
    if not 1 <= len(features) <= MAX_INPUTS:
        raise ValueError(f"between 1 and {MAX_INPUTS} inputs can be fitted")
    dims = range(len(features))
    moments = {
        "n_rows": "count(*)",
        "mean_y": f"avg({target})",
        "c_yy": f"var_pop({target})",
    }
    for i, column in enumerate(features):
        moments |= {
            f"mean_{i}": f"avg({column})",
            f"c_{i}y": f"covar_pop({column}, {target})",
        }
    for i, j in combinations_with_replacement(dims, 2):
        ridge_factor = f" * (1 + {double(shrinkage)} / count(*))" if i == j else ""
        moments[f"c_{i}{j}"] = f"covar_pop({features[i]}, {features[j]}){ridge_factor}"

    cov_matrix = [[f"c_{min(i, j)}{max(i, j)}" for j in dims] for i in dims]
    has_variance = " AND ".join(
        f"c_{i}{i} > {double(_ZERO_VARIANCE_TOLERANCE)} * mean_{i} * mean_{i}"
        for i in dims
    )
    is_full_rank = f"determinant > {double(_SINGULARITY_TOLERANCE)} * {' * '.join(f'c_{i}{i}' for i in dims)}"
    solvable_df = with_columns(
        aggregate(df, keys, **moments), determinant=_determinant_sql(cov_matrix)
    ).filter(f"{has_variance} AND {is_full_rank}")
    rhs = [f"c_{i}y" for i in dims]
    slopes = {
        f"{column}_slope": "try_divide({}, determinant)".format(
            _determinant_sql([*cov_matrix[:i], rhs, *cov_matrix[i + 1 :]])
        )
        for i, column in enumerate(features)
    }
    mean_terms = " + ".join(f"{slope} * mean_{i}" for i, slope in enumerate(slopes))
    explained_variance = " + ".join(
        f"{slope} * c_{i}y" for i, slope in enumerate(slopes)
    )
    output_exprs = {"intercept": f"mean_y - ({mean_terms})"} | {
        slope: slope for slope in slopes
    }
    output_exprs["r_squared"] = f"try_divide({explained_variance}, c_yy)"
    return with_columns(solvable_df, **slopes).selectExpr(
        *keys, "n_rows", *alias_expressions(output_exprs)
    )


def _determinant_sql(matrix: Sequence[Sequence[str]]) -> str:
    if len(matrix) == 1:
        return matrix[0][0]
    terms = [
        f"{'-' if j % 2 else '+'} {entry} * "
        + _determinant_sql([[*row[:j], *row[j + 1 :]] for row in matrix[1:]])
        for j, entry in enumerate(matrix[0])
    ]
    return f"({' '.join(terms)})"
