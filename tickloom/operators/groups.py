"""Order-dependent calculations over groups of any size.

A window function sends a whole group to one task. That works for a time series, whose length is
bounded by the calendar, but not for all symbols on a day or all deliveries of a bar.
``apply_per_group`` runs the same calculation in two ways: with plain windows for regular groups,
and on range-partitioned slices for skewed groups. Both give the same exact result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickloom.folders import materialized
from tickloom.functions.clauses import (
    partition_window,
    aggregate,
    with_columns,
    ordered_window,
    lag_or_lead,
    cumulative_window,
)
from tickloom.operators.joins import build_hot_key_lookup

MAX_GROUP_ROWS = 100_000


@dataclass(frozen=True)
class Groups:
    """Window operations partitioned by non-null ``keys`` and ordered by the ``order`` columns."""

    keys: Sequence[str]
    order: Sequence[str]

    @property
    def _window(self) -> str:
        return ordered_window(self.keys, ", ".join(self.order))

    def with_position(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return with_columns(df, **{name: f"row_number() {self._window}"})

    def with_rank(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based rank within each group by the first order column, with gaps after ties."""
        return with_columns(
            df, **{name: f"rank() {ordered_window(self.keys, self.order[0])}"}
        )

    def with_neighbour(
        self, df: DataFrame, name: str, value: str, *, before: bool
    ) -> DataFrame:
        """Add ``value`` from the previous (lag) or next (lead) row; null at the group boundary."""
        return with_columns(
            df, **{name: lag_or_lead(value, 1 if before else -1, self._window)}
        )

    def with_totals(self, df: DataFrame, **totals: str) -> DataFrame:
        """Add group-level aggregates to every row of the group."""
        return with_columns(
            df,
            **{
                name: f"{expr} {partition_window(self.keys)}"
                for name, expr in totals.items()
            },
        )


class SlicedGroups(Groups):
    """``Groups`` operations for rows that ``slice`` has split into ordered, task-sized slices.

    Each window covers either one slice or one summary row per slice, and the slice is part of
    every join key.
    """

    @property
    def _slice_keys(self) -> list[str]:
        return [*self.keys, "_slice"]

    @property
    def _window(self) -> str:
        return ordered_window(self._slice_keys, ", ".join(self.order))

    def slice(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` and range-partition it into slices.

        Exact duplicates are dropped first because range partitioning can't split them. The range
        bounds vary between executions, so the slices are materialized once. An explicit partition
        count prevents adaptive query execution from coalescing them.
        """
        n_slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitioned_df = df.distinct().repartitionByRange(
            n_slices, *self.keys, *self.order
        )
        sliced_df = materialized(
            with_columns(partitioned_df, _slice="spark_partition_id()")
        )
        return sliced_df.repartition(n_slices, *self._slice_keys)

    def with_position(self, df: DataFrame, name: str) -> DataFrame:
        offsets_df = aggregate(df, self._slice_keys, _rows="count(*)").selectExpr(
            *self._slice_keys,
            f"sum(_rows) {cumulative_window(self.keys, '_slice')} - _rows AS _offset",
        )
        joined_df = df.join(offsets_df, self._slice_keys)
        return with_columns(
            joined_df, **{name: f"_offset + row_number() {self._window}"}
        ).drop("_offset")

    def with_rank(self, df: DataFrame, name: str) -> DataFrame:
        tie_groups = SlicedGroups([*self.keys, self.order[0]], self.order)
        numbered_df = materialized(self.with_position(df, "_position"))
        return tie_groups.with_totals(numbered_df, **{name: "min(_position)"}).drop(
            "_position"
        )

    def with_neighbour(
        self, df: DataFrame, name: str, value: str, *, before: bool
    ) -> DataFrame:
        offset, boundary_agg = (1, "max_by") if before else (-1, "min_by")
        value_struct = f"struct({value} AS content)"
        boundary_expr = (
            f"{boundary_agg}({value_struct}, struct({', '.join(self.order)}))"
        )
        boundaries_df = aggregate(df, self._slice_keys, _edge=boundary_expr).selectExpr(
            *self._slice_keys,
            f"{lag_or_lead('_edge', offset, ordered_window(self.keys, '_slice'))} AS _carried",
        )
        neighbour_expr = f"coalesce({lag_or_lead(value_struct, offset, self._window)}, _carried).content"
        return with_columns(
            df.join(boundaries_df, self._slice_keys), **{name: neighbour_expr}
        ).drop("_carried")

    def with_totals(self, df: DataFrame, **totals: str) -> DataFrame:
        summary_df = aggregate(df, self.keys, **totals, _slices="collect_set(_slice)")
        per_slice_df = summary_df.selectExpr(
            "* EXCEPT (_slices)", "explode(_slices) AS _slice"
        )
        return df.join(per_slice_df, self._slice_keys)


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int = MAX_GROUP_ROWS
) -> DataFrame | None:
    """Return the values of ``keys`` with more than ``max_rows`` rows, or None if there are none.

    The search adds one key column at a time, so it usually only needs to count by the first.
    """
    skewed_keys = None
    for depth in range(1, len(keys) + 1):
        candidates_df = (
            df
            if skewed_keys is None
            else df.join(skewed_keys, skewed_keys.columns, "left_semi")
        )
        oversized_df = (
            candidates_df.groupBy(*keys[:depth])
            .count()
            .filter(f"count > {max_rows}")
            .drop("count")
        )
        if oversized_df.isEmpty():
            return None
        skewed_keys = build_hot_key_lookup(oversized_df)
    return skewed_keys


def apply_per_group(
    df: DataFrame,
    groups: Groups,
    skewed_keys: DataFrame | None,
    transform: Callable[[DataFrame, Groups], DataFrame],
    *,
    cheap_to_reread: bool = False,
) -> DataFrame:
    """Apply ``transform`` to every group, first slicing those that match ``skewed_keys``.

    ``skewed_keys`` may contain a subset of the key columns. The transform must end by selecting its
    output columns and must be insensitive to exact duplicate rows. The regular and skewed branches
    both read ``df``, so it is materialized first unless ``cheap_to_reread`` is set.
    """
    if skewed_keys is None:
        return transform(df, groups)
    if not cheap_to_reread:
        df = materialized(df)
    sliced_groups = SlicedGroups(groups.keys, groups.order)
    regular_df = df.join(skewed_keys, skewed_keys.columns, "left_anti")
    skewed_df = sliced_groups.slice(
        df.join(skewed_keys, skewed_keys.columns, "left_semi")
    )
    return transform(regular_df, groups).unionByName(
        transform(skewed_df, sliced_groups)
    )
