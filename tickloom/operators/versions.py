"""Build a version history (SCD Type 2) from repeated deliveries of a value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.operators.groups import Groups


def build_version_history(
    deliveries_df: DataFrame, groups: Groups, value_cols: Sequence[str]
) -> DataFrame:
    """Collapse consecutive deliveries with equal values into a single version.

    Returns the keys, version, ``value_cols``, valid_from and valid_to. The first ordering column of
    ``groups`` is the delivery time. Comparison is null-safe, and reverting to earlier values starts
    a new version.
    """
    time_col = groups.order[0]
    values_expr = f"struct({', '.join(value_cols)})"
    lagged_df = groups.with_neighbour(
        deliveries_df, "_previous", values_expr, before=True
    )
    changes_df = lagged_df.filter(f"NOT (_previous <=> {values_expr})").drop(
        "_previous"
    )
    versions_df = groups.with_position(changes_df, "version")
    return groups.with_neighbour(
        versions_df, "valid_to", time_col, before=False
    ).selectExpr(
        *groups.keys,
        "int(version) AS version",
        *value_cols,
        f"{time_col} AS valid_from",
        "valid_to",
    )
