"""Helpers for fixed-length vector columns and distributed sums of fixed-shape arrays."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.functions.clauses import aggregate


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``batch_fn`` over all Arrow batches of ``df``. Only the total is collected."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, filter(len, batches)), np.zeros(shape)).ravel()
        yield pa.record_batch(
            {"entry": np.flatnonzero(total), "total": total[total != 0]}
        )

    partial_sums = df.mapInArrow(sum_partition, "entry bigint, total double")
    totals = aggregate(partial_sums, ["entry"], total="sum(total)").toArrow()
    result = np.zeros(math.prod(shape))
    result[totals["entry"].to_numpy()] = totals["total"].to_numpy()
    return result.reshape(shape)


def sum_by_label(labels: np.ndarray, values: np.ndarray, n_labels: int) -> np.ndarray:
    """Sum the rows of ``values``, grouped by zero-based label."""
    return np.column_stack(
        [np.bincount(labels, column, n_labels) for column in values.T]
    )


def vectors_to_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the equal-length arrays in the ``vector`` column to a matrix."""
    flat = pc.list_flatten(batch["vector"]).to_numpy(zero_copy_only=False)
    return flat.reshape(len(batch), -1 if len(batch) else 0)


def smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` smallest values, in no particular order."""
    if k == 1:
        return values.argmin(axis=1)[:, None]
    return np.argpartition(values, min(k, values.shape[1]) - 1, axis=1)[:, :k]
