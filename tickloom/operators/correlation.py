"""Exact top-N most correlated series for each series within a group.

An exact result requires evaluating every pair, but the full set of pairs is never materialized as
rows. Each group's series are packed into arrays once, ordered by date span, and split into chunks
with a bounded number of values. Each pair of chunks with enough date overlap forms a tile, which
one task multiplies block by block, emitting only the top partners per series. A large group is
therefore spread over many tasks of bounded size.
"""

from __future__ import annotations

from itertools import combinations_with_replacement, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tickloom.folders import Materializer, materialized, scratch_tables
from tickloom.functions.clauses import aggregate, with_columns, cumulative_window
from tickloom.operators.joins import broadcast_if_small
from tickloom.operators.latest import top_n_per_group

# A series is shuffled once per chunk it is compared with. Short series still count as
# MIN_SERIES_WEIGHT values towards the chunk size.
VALUES_PER_CHUNK = 4_000_000
MIN_SERIES_WEIGHT = 250

BLOCK_SIZE = 500
RANKING_DECIMALS = 9

_DAYS_PER_STEP = 256
_PAIRS_PER_STEP = 256

# Below this fraction of the sum of squares, a variance computed from matrix products has lost too
# much precision to cancellation.
_MIN_STABLE_VARIANCE = 1e-4


def find_top_correlations(
    values_df: DataFrame,
    members_df: DataFrame,
    count: int,
    min_shared: int,
    block_size: int = BLOCK_SIZE,
    values_per_side: int = VALUES_PER_CHUNK,
) -> DataFrame:
    """Return the ``count`` most correlated partners of each group member.

    The output columns are group_id, name, place, partner, n_shared and correlation.

    ``values_df`` has one row per name and date with a finite value; ``members_df`` is unique on
    group_id and name. Pearson correlation is computed over a pair's common dates only. It requires
    at least ``min_shared`` such dates, with neither series constant. Ties are broken by ascending
    partner name.
    """
    packed_df = aggregate(
        with_columns(values_df, day="unix_date(date)"),
        ["name"],
        points="sort_array(collect_list(struct(day, value)))",
        first="min(day)",
        last="max(day)",
        span="max(day) div 32 * 1000000 + min(day) div 32",
        weight=f"greatest(count(*), {MIN_SERIES_WEIGHT})",
    ).where(f"size(points) >= {min_shared}")
    series_df = with_columns(packed_df, days="points.day", numbers="points.value").drop(
        "points"
    )

    def correlate_tile(tile: pd.DataFrame) -> pd.DataFrame:
        chunks = [
            [
                chunk[i : i + block_size].sort_values("name")
                for i in range(0, len(chunk), block_size)
            ]
            for _, chunk in tile.sort_values("span").groupby("side")
        ]
        pairs = (
            product(*chunks)
            if len(chunks) == 2
            else combinations_with_replacement(chunks[0], 2)
        )
        candidates = pd.concat(
            _top_correlations_between(*pair, count, min_shared) for pair in pairs
        )
        ranked = candidates.sort_values(
            ["strength", "partner"], ascending=[False, True]
        )
        return (
            ranked.groupby("name").head(count).assign(group_id=tile["group_id"].iloc[0])
        )

    schema = (
        f"group_id {dict(members_df.dtypes)['group_id']}, name string, partner string,"
        " n_shared bigint, correlation double, strength double"
    )
    with scratch_tables() as stored:
        tiles_df = _replicate_to_tiles(
            stored(series_df.join(members_df, "name")),
            values_per_side,
            min_shared,
            stored,
        )
        candidates_df = tiles_df.groupBy("group_id", "low", "high").applyInPandas(
            correlate_tile, schema
        )
        ranked_df = top_n_per_group(
            candidates_df, ["group_id", "name"], "strength DESC, partner", count
        )
        return materialized(
            ranked_df.select(
                "group_id", "name", "place", "partner", "n_shared", "correlation"
            )
        )


def _replicate_to_tiles(
    series_df: DataFrame, values_per_side: int, min_shared: int, stored: Materializer
) -> DataFrame:
    """Assign each series to a chunk (``side``) and replicate it to every tile that needs it.

    A tile is identified by its two chunk numbers, ``low`` and ``high``.
    """
    spans_df = aggregate(series_df, ["group_id", "span"], total="sum(weight)")
    offsets_df = with_columns(
        spans_df, start=f"sum(total) {cumulative_window(['group_id'], 'span')} - total"
    )
    chunked_df = with_columns(
        series_df.join(broadcast_if_small(stored(offsets_df)), ["group_id", "span"]),
        side=f"(start + pmod(xxhash64(name), total)) div {values_per_side}",
    )
    bounds_df = aggregate(
        chunked_df, ["group_id", "side"], first="min(first)", last="max(last)"
    )
    overlapping_df = bounds_df.join(
        bounds_df.toDF("group_id", "other", "since", "until"), "group_id"
    ).where(f"least(last, until) - greatest(first, since) + 1 >= {min_shared}")
    pairs_df = overlapping_df.selectExpr(
        "group_id", "side", "least(side, other) AS low", "greatest(side, other) AS high"
    )
    replicated_df = chunked_df.join(
        broadcast_if_small(stored(pairs_df)), ["group_id", "side"]
    )
    return replicated_df.select(
        "group_id", "low", "high", "side", "span", "name", "days", "numbers"
    )


def _top_correlations_between(
    a: pd.DataFrame, b: pd.DataFrame, count: int, min_shared: int
) -> pd.DataFrame:
    combined = a if a is b else pd.concat([a, b])
    names = combined["name"].to_numpy()
    days, col_idx = np.unique(
        np.concatenate(combined["days"].to_list()), return_inverse=True
    )
    matrix = np.full((len(combined), len(days)), np.nan)
    row_idx = np.repeat(np.arange(len(combined)), combined["days"].map(len))
    matrix[row_idx, col_idx] = np.concatenate(combined["numbers"].to_list())

    left = np.arange(len(a))
    right = np.arange(len(combined) - len(b), len(combined))
    overlap, correlation = _pairwise_correlations(
        matrix[: len(a)], matrix[-len(b) :], min_shared
    )
    if a is b:
        correlation = np.where(left[:, None] < right, correlation, correlation.T)
        np.fill_diagonal(correlation, np.nan)
        directions = [(left, right, overlap, correlation)]
    else:
        directions = [
            (left, right, overlap, correlation),
            (right, left, overlap.T, correlation.T),
        ]

    results = []
    for name_idx, partner_idx, n_shared, values in directions:
        strength = values.round(RANKING_DECIMALS)
        top_idx = np.argsort(-strength, axis=1, kind="stable")[:, :count]
        i = np.repeat(np.arange(len(name_idx)), top_idx.shape[1])
        j = top_idx.ravel()
        pairs = {
            "name": names[name_idx[i]],
            "partner": names[partner_idx[j]],
            "n_shared": n_shared[i, j],
        }
        results.append(
            pd.DataFrame(pairs).assign(
                correlation=values[i, j], strength=strength[i, j]
            )
        )
    return pd.concat(results).dropna()


def _pairwise_correlations(
    a: np.ndarray, b: np.ndarray, min_shared: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return overlap counts and correlations between rows of ``a`` and ``b``; NaN means missing."""
    n, sum_x, sum_y, sum_xx, sum_yy, sum_xy = _pairwise_sums(a, b)
    with np.errstate(all="ignore"):
        centred_xx = sum_xx - sum_x**2 / n
        centred_yy = sum_yy - sum_y**2 / n
        correlation = (sum_xy - sum_x * sum_y / n) / np.sqrt(centred_xx * centred_yy)
    unstable = centred_xx < _MIN_STABLE_VARIANCE * sum_xx
    unstable |= centred_yy < _MIN_STABLE_VARIANCE * sum_yy
    unstable_pairs = np.argwhere(unstable & (n >= min_shared))
    for start in range(0, len(unstable_pairs), _PAIRS_PER_STEP):
        i, j = unstable_pairs[start : start + _PAIRS_PER_STEP].T
        correlation[i, j] = _centred_correlations(a[i], b[j])
    return n.astype(np.int64), np.where(
        n >= min_shared, correlation.clip(-1, 1), np.nan
    )


def _centred_correlations(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Correlate each row of ``a`` with the same row of ``b``; return NaN if either is constant."""
    pairs = np.where(np.isnan(a + b), np.nan, [a, b])
    has_variance = (np.nanmin(pairs, axis=2) < np.nanmax(pairs, axis=2)).all(axis=0)
    x, y = np.nan_to_num(pairs - np.nanmean(pairs, axis=2, keepdims=True))
    scale = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    return (x * y).sum(axis=1) / np.where(has_variance, scale, np.nan)


def _pairwise_sums(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the sums of 1, x, y, x*x, y*y and x*y over the common days of each pair of rows.

    Most histories are short, so each batch of days multiplies only the series with data in it.
    """
    sums = np.zeros((6, len(a), len(b)))
    for start in range(0, a.shape[1], _DAYS_PER_STEP):
        x, y = (
            a[:, start : start + _DAYS_PER_STEP],
            b[:, start : start + _DAYS_PER_STEP],
        )
        rows, columns = (
            np.flatnonzero(np.isfinite(block).any(axis=1)) for block in (x, y)
        )
        has_x = np.isfinite(x[rows]).astype(float)
        has_y = np.isfinite(y[columns].T).astype(float)
        x, y = np.nan_to_num(x[rows]), np.nan_to_num(y[columns].T)
        factors = [
            (has_x, has_y),
            (x, has_y),
            (has_x, y),
            (x * x, has_y),
            (has_x, y * y),
            (x, y),
        ]
        for total, (left, right) in zip(sums, factors):
            total[np.ix_(rows, columns)] += left @ right
    return sums
