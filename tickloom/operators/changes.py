"""Change data capture between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def diff_rows(
    before: DataFrame, after: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the changed rows with an ``action`` of inserted, updated or deleted.

    Both snapshots must have the same columns, and ``key_columns`` must form a unique, non-null key.
    Comparison is null-safe. Deleted rows have their old values; all others have their new values.
    """
    value_columns = [column for column in after.columns if column not in key_columns]
    old_df, new_df = (
        df.selectExpr(*key_columns, f"struct({', '.join(value_columns)}) AS {alias}")
        for df, alias in ((before, "_old"), (after, "_new"))
    )
    output_exprs = (
        c if c in key_columns else f"coalesce(_new, _old).{c} AS {c}"
        for c in after.columns
    )
    action = (
        "if(_old IS NULL, 'inserted', if(_new IS NULL, 'deleted', 'updated')) AS action"
    )
    changed_df = old_df.join(new_df, list(key_columns), "full").filter(
        "NOT (_old <=> _new)"
    )
    return changed_df.selectExpr(*output_exprs, action)
