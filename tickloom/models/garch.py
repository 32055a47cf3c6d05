"""A GARCH(1,1) model of volatility clustering for each symbol (Bollerslev, 1986).

The long-run variance v is fixed at the mean squared return, so the conditional variance is
``s[t] = v * (1 - alpha - beta) + alpha * r[t-1]^2 + beta * s[t-1]``, starting from v.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

MIN_RETURNS = 250
MAX_PERSISTENCE = 0.999
GRID_STEP = 0.05
REFINEMENTS = 6

_FIT_COLUMNS = {"symbol": "string", "n_returns": "bigint"} | dict.fromkeys(
    ["long_run_variance", "alpha", "beta", "log_likelihood", "next_volatility"],
    "double",
)


def fit_garch(returns: DataFrame) -> DataFrame:
    """Fit one model per symbol, skipping symbols with too few returns or only zero returns.

    The recursion is sequential, so each symbol is fitted within a single task.
    """
    schema = ", ".join(
        f"{column} {data_type}" for column, data_type in _FIT_COLUMNS.items()
    )
    inputs = returns.selectExpr("symbol", "unix_date(date) AS day", "value")
    return inputs.groupBy("symbol").applyInPandas(_fit_symbol, schema)


def _fit_symbol(history: pd.DataFrame) -> pd.DataFrame:
    """Fit one symbol by coarse-to-fine grid search, since the likelihood can have local maxima."""
    squared_returns = history["value"].to_numpy()[history["day"].argsort()] ** 2
    if len(squared_returns) < MIN_RETURNS or not squared_returns.any():
        return pd.DataFrame(columns=list(_FIT_COLUMNS))
    grid = np.arange(0, 1, GRID_STEP)
    best = _grid_search(squared_returns, grid, grid)
    for step in GRID_STEP / 2 ** np.arange(1, REFINEMENTS + 1):
        offsets = np.arange(-2, 3) * step
        best = max(
            best, _grid_search(squared_returns, best[1] + offsets, best[2] + offsets)
        )
    log_likelihood, alpha, beta, next_variance = best
    fit = [
        len(squared_returns),
        squared_returns.mean(),
        alpha,
        beta,
        log_likelihood,
        np.sqrt(next_variance),
    ]
    return pd.DataFrame([[history["symbol"].iloc[0], *fit]], columns=list(_FIT_COLUMNS))


def _grid_search(
    squared_returns: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> tuple[float, ...]:
    """Return the log-likelihood, alpha, beta and next variance of the best feasible pair.

    ``s - v`` is alpha times a discounted sum that depends only on beta, so the sum is computed once
    per beta and reused for all alphas.
    """
    long_run_variance = squared_returns.mean()
    fits = []
    for beta in betas[betas >= 0]:
        valid_alphas = alphas[(alphas >= 0) & (alphas + beta <= MAX_PERSISTENCE)]
        if len(valid_alphas):
            variances = long_run_variance + np.outer(
                valid_alphas,
                _lagged_discounted_sum(squared_returns - long_run_variance, beta),
            )
            fitted = variances[:, :-1]
            log_likelihoods = -0.5 * (np.log(fitted) + squared_returns / fitted).sum(
                axis=1
            )
            best_idx = log_likelihoods.argmax()
            fits.append(
                (
                    log_likelihoods[best_idx],
                    valid_alphas[best_idx],
                    beta,
                    variances[best_idx, -1],
                )
            )
    return max(fits)


def _lagged_discounted_sum(values: np.ndarray, discount: float) -> np.ndarray:
    """Compute ``y[0] = 0``, ``y[t] = values[t-1] + discount * y[t-1]`` in log2(n) vector steps."""
    sums, stride = np.concatenate([[0], values]), 1
    while stride < len(sums) and discount > 1e-30:
        sums[stride:] += discount * sums[:-stride]
        stride, discount = stride * 2, discount * discount
    return sums
