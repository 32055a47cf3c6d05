"""Helpers for exploding one row into multiple rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tickloom.functions.clauses import struct


def explode_records(
    df: DataFrame, keep_cols: Sequence[str], records: Sequence[Mapping[str, str]]
) -> DataFrame:
    """Explode each row into one row per record. All records must define the same columns."""
    return df.selectExpr(
        *keep_cols, f"inline(array({', '.join(map(struct, records))}))"
    )


def add_columns_with_pushdown_barrier(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add expensive columns so that a downstream filter on them doesn't evaluate them twice.

    Catalyst pushes a filter below a projection by inlining the expressions into the predicate, but
    leaves it above a generator.
    """
    return explode_records(df, ["*"], [columns])
