"""Helpers for window clauses and aliased SQL expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def ordered_window(keys: Sequence[str], order_by: str = "date") -> str:
    """Build an ordered window partitioned by ``keys``, for ``lag``, ``lead`` and ranking functions."""
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"


def cumulative_window(keys: Sequence[str], order_by: str = "date") -> str:
    """Build a window partitioned by ``keys`` that spans the first row through the current row."""
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"


def partition_window(keys: Sequence[str]) -> str:
    """Build an unbounded window partitioned by ``keys``."""
    return f"OVER (PARTITION BY {', '.join(keys)})"


def lag_or_lead(value: str, offset: int, window: str) -> str:
    """Lag ``value`` by ``offset`` rows over ``window``, or lead it if ``offset`` is negative."""
    if offset == 0:
        return value
    return f"{'lag' if offset > 0 else 'lead'}({value}, {abs(offset)}) {window}"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def struct(fields: Mapping[str, str]) -> str:
    return f"struct({', '.join(alias_expressions(fields))})"


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Append columns defined by SQL expressions to ``df``."""
    return df.selectExpr("*", *alias_expressions(columns))


def aggregate(df: DataFrame, keys: Sequence[str], /, **columns: str) -> DataFrame:
    """Group ``df`` by ``keys`` and compute the given SQL aggregate expressions."""
    return df.groupBy(*keys).agg(*map(expr, alias_expressions(columns)))
