"""Pairwise moments of a wide table's columns, over the rows where both values are finite."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tickloom.functions.clauses import partition_window, aggregate, with_columns

_MOMENTS = ["n", "mean_x", "mean_y", "xx", "yy", "xy"]


def compute_pairwise_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return n and the centred sums xx, yy and xy for each column index pair ``one`` < ``other``.

    Input rows are never expanded into pairs or shuffled. Each task reduces its rows to one set of
    moments per column pair, and these partial results are merged without subtracting large sums.
    """
    schema = (
        f"one bigint, other bigint, {', '.join(f'{name} double' for name in _MOMENTS)}"
    )
    partials_df = df.select(*columns).mapInPandas(_accumulate_moments, schema)
    window = partition_window(["one", "other"])
    deltas = {
        f"d{v}": f"mean_{v} - sum(n * mean_{v}) {window} / sum(n) {window}"
        for v in "xy"
    }
    sums = {
        name: f"sum({name} + n * d{name[0]} * d{name[1]})"
        for name in ("xx", "yy", "xy")
    }
    return aggregate(
        with_columns(partials_df, **deltas),
        ["one", "other"],
        n="bigint(sum(n))",
        **sums,
    )


def _accumulate_moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Accumulate pairwise moments over the batches of one partition.

    Entry (i, j) of each matrix describes column i over the rows where column j is also finite. Rows
    with the same missing-value pattern are centred together, then merged as in Chan et al. (1979).
    """
    totals = None
    for values in (batch.to_numpy(float) for batch in batches):
        if totals is None:
            totals = np.zeros((4, values.shape[1], values.shape[1]))
        finite = np.isfinite(values)
        patterns = pd.Series(map(bytes, np.packbits(finite, axis=1)))
        for row_idx in patterns.groupby(patterns).indices.values():
            col_idx = np.flatnonzero(finite[row_idx[0]])
            block = values[np.ix_(row_idx, col_idx)]
            cells = (..., *np.ix_(col_idx, col_idx))
            mean = block[0] + (block - block[0]).mean(axis=0)
            comoments = (block - mean).T @ (block - mean)
            n, means, squares, products = totals[cells]
            delta = mean[:, None] - means
            weight = len(row_idx) / (n + len(row_idx))
            totals[cells] = [
                n + len(row_idx),
                means + delta * weight,
                squares + comoments.diagonal()[:, None] + delta * delta * n * weight,
                products + comoments + delta * delta.T * n * weight,
            ]
    if totals is not None:
        n, means, squares, products = totals
        i, j = np.nonzero(np.triu(n, 1))
        matrices = [n, means, means.T, squares, squares.T, products]
        moments = {name: matrix[i, j] for name, matrix in zip(_MOMENTS, matrices)}
        yield pd.DataFrame({"one": i, "other": j, **moments})
