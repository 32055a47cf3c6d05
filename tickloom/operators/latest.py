"""Top-N and latest-row selection per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.clauses import with_columns, ordered_window


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, numbered from 1 in ``place``.

    Spark also applies the limit on the map side, so each group shuffles at most ``n`` rows per
    input partition, regardless of its size.
    """
    return with_columns(
        df, place=f"row_number() {ordered_window(keys, order_by)}"
    ).filter(f"place <= {n}")


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row of each group, as ordered by ``recency_cols``."""
    return top_n_per_group(
        df, keys, ", ".join(f"{column} DESC" for column in recency_cols), 1
    ).drop("place")
