"""NumPy kernels for long trailing windows, used by ``tickloom.operators.trailing``.

Each kernel takes complete series concatenated into one array, with ``position`` as the 0-based
index within each series and NaN for missing values, and returns one array per horizon. Each window
is built by merging its two halves, so six horizons of up to 1000 rows take 19 vector operations.
Nothing is subtracted from a running total, so an outlier only affects the windows that contain it.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd

Horizons = Sequence[int]
MergeFunction = Callable[[np.ndarray, np.ndarray, int, int], np.ndarray]


def positions_in_series(is_start: np.ndarray) -> np.ndarray:
    """Return 0-based row positions that reset wherever ``is_start`` is true."""
    index = np.arange(len(is_start))
    return index - np.maximum.accumulate(np.where(is_start, index, 0))


def shift(
    position: np.ndarray, offset: int, values: np.ndarray, fill: float = np.nan
) -> np.ndarray:
    """Lag ``values`` by ``offset`` rows within each series."""
    if offset == 0:
        return values
    lagged = np.full_like(values, fill)
    np.copyto(
        lagged[..., offset:], values[..., :-offset], where=position[offset:] >= offset
    )
    return lagged


def reduce(
    ufunc: np.ufunc,
    position: np.ndarray,
    horizons: Horizons,
    values: np.ndarray,
    fill: float = np.nan,
) -> list[np.ndarray]:
    """Reduce each window with ``ufunc``, padding with ``fill`` before the start of the series."""
    return _aggregate_windows(
        position, horizons, values, lambda new, old, *_: ufunc(new, old), fill
    )


def mean(
    position: np.ndarray, horizons: Horizons, values: np.ndarray
) -> list[np.ndarray]:
    return [
        total / h
        for h, total in zip(horizons, reduce(np.add, position, horizons, values))
    ]


def sparse_mean(
    position: np.ndarray, horizons: Horizons, values: np.ndarray
) -> list[np.ndarray]:
    present = ~np.isnan(values)
    sums = reduce(
        np.add, position, horizons, np.stack([np.where(present, values, 0), present]), 0
    )
    return [total / count for total, count in sums]


def sparse_sum(
    position: np.ndarray, horizons: Horizons, values: np.ndarray
) -> list[np.ndarray]:
    present = ~np.isnan(values)
    series_ids = np.cumsum(position == 0)[present]
    dense_position = positions_in_series(np.diff(series_ids, prepend=0) != 0)
    sums = np.full((len(horizons), len(values)), np.nan)
    sums[:, present] = reduce(np.add, dense_position, horizons, values[present])
    return list(sums)


def covariance(
    position: np.ndarray, horizons: Horizons, x: np.ndarray, y: np.ndarray
) -> list[np.ndarray]:
    """Compute the rolling sample covariance of ``x`` and ``y``.

    Merges (mean of x, mean of y, co-moment) as in Chan, Golub and LeVeque (1979).
    """

    def merge(new: np.ndarray, old: np.ndarray, n_new: int, n_old: int) -> np.ndarray:
        delta = old[:2] - new[:2]
        weight = n_old / (n_new + n_old)
        return np.vstack(
            [
                new[:2] + delta * weight,
                new[2] + old[2] + delta[0] * delta[1] * n_new * weight,
            ]
        )

    moments = _aggregate_windows(
        position, horizons, np.stack([x, y, np.zeros_like(x)]), merge, np.nan
    )
    return [moment[2] / (h - 1) for h, moment in zip(horizons, moments)]


def exponential_mean(
    position: np.ndarray, horizons: Horizons, values: np.ndarray
) -> list[np.ndarray]:
    series = [
        pd.Series(part) for part in np.split(values, np.flatnonzero(position == 0)[1:])
    ]
    return [
        np.concatenate(
            [part.ewm(com=h, adjust=False).mean().to_numpy() for part in series]
        )
        for h in horizons
    ]


def _aggregate_windows(
    position: np.ndarray,
    horizons: Horizons,
    row_states: np.ndarray,
    merge: MergeFunction,
    fill: float,
) -> list[np.ndarray]:
    sizes, pending = set(), set(horizons)
    while pending := pending - sizes - {1}:
        sizes |= pending
        pending = {half for size in pending for half in (size // 2, size - size // 2)}
    windows = {1: row_states}
    for size in sorted(sizes):
        n_old, n_new = size // 2, size - size // 2
        older = shift(position, n_new, windows[n_old], fill)
        windows[size] = merge(windows[n_new], older, n_new, n_old)
    return [windows[horizon] for horizon in horizons]
