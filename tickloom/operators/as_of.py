"""As-of join of slowly changing values onto daily rows."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tickloom.functions.calendar import date_literal
from tickloom.functions.clauses import aggregate, with_columns, ordered_window


def with_values_as_of(
    df: DataFrame,
    updates: DataFrame,
    series_keys: Sequence[str],
    value_exprs: Mapping[str, str],
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Add the values in effect on each row's date, from ``start_date`` to ``end_date`` inclusive.

    An update is effective from its date until the next update with the same ``series_keys``, even
    if its value is null. Each of ``value_exprs`` is an expression over ``updates`` that must be
    null for all but one series.

    Updates are forward-filled onto a calendar with one row per day. Its size is independent of data
    volume, so it is broadcast, which avoids shuffling or sorting ``df``.
    """
    intervals = with_columns(
        updates,
        _from=f"greatest(date, {date_literal(start_date)})",
        _until=f"least(date_sub(lead(date) {ordered_window(series_keys)}, 1), {date_literal(end_date)})",
    )
    daily_values = with_columns(
        intervals.filter("_from <= _until"), _day="explode(sequence(_from, _until))"
    )
    calendar = aggregate(
        daily_values,
        ["_day"],
        **{name: f"max({expr})" for name, expr in value_exprs.items()},
    )
    joined = df.join(
        broadcast(calendar.withColumnRenamed("_day", "date")), "date", "left"
    )
    return joined.select(*df.columns, *value_exprs)
