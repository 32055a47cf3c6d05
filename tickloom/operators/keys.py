"""Checks for null and duplicate keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickloom.errors import KeyViolationError
from tickloom.functions.clauses import aggregate, with_columns

_WORDS_PER_YEAR = 6


@dataclass(frozen=True)
class KeyAudit:
    n_rows: int
    n_null: int
    n_repeated: int

    def require_sound(self, table_name: str) -> None:
        if self.n_null or self.n_repeated:
            raise KeyViolationError(
                f"{table_name} refuses {self.n_null} rows with a null key"
                f" and {self.n_repeated} rows that repeat a key"
            )


def find_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each key value that contains a null or is duplicated, with has_null and n_rows."""
    counts_df = with_columns(
        aggregate(df, key_cols, n_rows="count(*)"), has_null=_has_null(key_cols)
    )
    return counts_df.filter("has_null OR n_rows > 1")


def audit_keys(df: DataFrame, key_cols: Sequence[str]) -> KeyAudit:
    """Return exact counts of all rows, rows with a null key and rows that duplicate another's key.

    Grouping by a unique key would shuffle every row. If the key includes a date, each year's days
    are instead packed into a small bitmap before the shuffle, and duplicates show up as fewer set
    bits than rows.
    """
    if not key_cols:
        return KeyAudit(df.count(), 0, 0)
    dtypes = dict(df.dtypes)
    date_col = next((column for column in key_cols if dtypes[column] == "date"), None)
    group_cols = [column for column in key_cols if column != date_col]
    year, n_words = (f"year({date_col})", _WORDS_PER_YEAR) if date_col else ("0", 1)
    bit_index = f"pmod(unix_date({date_col}), {64 * n_words})" if date_col else "0"
    words = (
        f"if(shiftright(_spot, 6) = {n}, shiftleft(1L, _spot), 0)"
        for n in range(n_words)
    )
    counts_df = aggregate(
        with_columns(df, _has_null=_has_null(key_cols), _year=year, _spot=bit_index),
        [*group_cols, "_has_null", "_year"],
        _rows="count(*)",
        _distinct=" + ".join(f"bit_count(bit_or({word}))" for word in words),
    )
    totals = counts_df.selectExpr(
        "sum(_rows)",
        "sum(_rows) FILTER (WHERE _has_null)",
        "sum(_rows - _distinct) FILTER (WHERE NOT _has_null)",
    ).first()
    return KeyAudit(*(total or 0 for total in totals))


def _has_null(key_cols: Sequence[str]) -> str:
    return " OR ".join(f"{column} IS NULL" for column in key_cols)
