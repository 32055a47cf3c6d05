"""Rolling-window statistics over keyed time series, for multiple horizons in one pass.

Short windows use native Spark window frames. However, Spark re-aggregates a sliding frame for every
row, so a 1000-row frame costs 1000 steps per row, and it has no recursive frame for exponential
moving averages. Those statistics use a single ``mapInArrow`` pass over the same sorted partitions.

Both paths need one shuffle and one sort, and a task holds one series at a time. Callers must
deduplicate each series to one row per date, which bounds its length by the number of calendar days.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tickloom.functions.calendar import date_literal
from tickloom.functions.clauses import alias_expressions, ordered_window, lag_or_lead
from tickloom.operators import sliding
from tickloom.operators.reshape import explode_records

LONGEST_PLAIN_FRAME = 20


@dataclass(frozen=True)
class WindowFrame:
    """A window frame of ``rows`` rows, ending ``delay`` rows before the current row."""

    keys: Sequence[str]
    rows: int
    delay: int

    def apply(self, agg_expr: str) -> str:
        bounds = f"{self.rows - 1 + self.delay} PRECEDING AND {self.delay} PRECEDING"
        return f"{agg_expr} {ordered_window(self.keys, f'date ROWS BETWEEN {bounds}')}"

    def if_full(self, function: str, *inputs: str) -> str:
        count = self.apply(f"count({' + '.join(inputs)})")
        value = self.apply(f"{function}({', '.join(inputs)})")
        return f"CASE WHEN {count} = {self.rows} THEN {value} END"

    def back(self, rows: int, value: str) -> str:
        return lag_or_lead(value, rows + self.delay, ordered_window(self.keys))


@dataclass(frozen=True)
class Statistic:
    """A rolling statistic, computed per row and horizon from the SQL expressions ``inputs``.

    ``in_sql`` builds its Spark window expression, if one exists, and ``slides`` indicates whether
    that expression's cost grows with the horizon. ``in_arrays`` is the equivalent NumPy
    implementation, which computes all horizons at once.
    """

    inputs: tuple[str, ...]
    in_arrays: Callable[..., Sequence[np.ndarray]]
    in_sql: Callable[..., str] | None = None
    slides: bool = True
    delay: int = 0

    def delayed(self, rows: int) -> Statistic:
        """Return this statistic lagged by ``rows`` rows."""
        return replace(self, delay=self.delay + rows)


Statistics = dict[str, Statistic]

# Computed values for one batch, keyed by statistic name and horizon.
Results = dict[tuple[str, int], pa.Array]


def current_value(value: str) -> Statistic:
    """The current row's value at every horizon; useful in combination with ``delayed``."""
    return Statistic(
        (value,),
        lambda position, horizons, x: [x] * len(horizons),
        lambda frame, x: frame.back(0, x),
        slides=False,
    )


def earlier(value: str) -> Statistic:
    """The value lagged by the horizon."""
    return Statistic(
        (value,),
        lambda position, horizons, x: [sliding.shift(position, h, x) for h in horizons],
        lambda frame, x: frame.back(frame.rows, x),
        slides=False,
    )


def mean(value: str) -> Statistic:
    """The rolling mean; null unless the window is full and contains no nulls.

    The same applies to ``total``, ``lowest``, ``highest``, ``deviation`` and ``covariance``.
    """
    return Statistic((value,), sliding.mean, lambda frame, x: frame.if_full("avg", x))


def total(value: str) -> Statistic:
    array_fn = partial(sliding.reduce, np.add)
    return Statistic((value,), array_fn, lambda frame, x: frame.if_full("sum", x))


def lowest(value: str) -> Statistic:
    array_fn = partial(sliding.reduce, np.minimum)
    return Statistic((value,), array_fn, lambda frame, x: frame.if_full("min", x))


def highest(value: str) -> Statistic:
    array_fn = partial(sliding.reduce, np.maximum)
    return Statistic((value,), array_fn, lambda frame, x: frame.if_full("max", x))


def deviation(value: str) -> Statistic:
    """The rolling sample standard deviation."""
    return Statistic(
        (value,),
        lambda position, horizons, x: np.sqrt(
            sliding.covariance(position, horizons, x, x)
        ),
        lambda frame, x: frame.if_full("stddev_samp", x),
    )


def covariance(first: str, second: str) -> Statistic:
    """The rolling sample covariance; exactly 0 where either input is constant."""
    return Statistic(
        (first, second),
        sliding.covariance,
        lambda frame, x, y: frame.if_full("covar_samp", x, y),
    )


def sparse_mean(value: str) -> Statistic:
    """The rolling mean ignoring nulls; requires at least one non-null value in the window."""
    return Statistic(
        (value,), sliding.sparse_mean, lambda frame, x: frame.apply(f"avg({x})")
    )


def sparse_sum(value: str) -> Statistic:
    """The sum of the last H non-null values, with unbounded lookback; null on null rows."""
    return Statistic((value,), sliding.sparse_sum)


def exponential_moving_average(value: str) -> Statistic:
    """The exponential moving average with alpha = 1 / (1 + H), seeded by the series' first value.

    The average is carried forward over nulls, while the weight of past values keeps decaying.
    """
    return Statistic((value,), sliding.exponential_mean)


def trailing_rows(
    rows: DataFrame,
    keys: Sequence[str],
    statistics: Statistics,
    horizons: Sequence[int],
    carry: Sequence[str] = (),
    since: date | str = date.min,
) -> DataFrame:
    """Compute rolling statistics in long format, with one row per input row and horizon.

    Returns ``keys``, date, ``carry``, horizon and one column per statistic. Horizon 0 represents
    the input row itself, and all its statistics are null. Rows dated before ``since`` (a date or a
    column) only warm up the windows and are excluded from the output.
    """
    passthrough_cols = list(dict.fromkeys([*keys, "date", *carry]))
    window_sizes = [horizon for horizon in horizons if horizon]
    if _can_use_native_windows(statistics, window_sizes):
        records = [
            {"horizon": str(h)}
            | {name: f"{name}_{h}" if h else "NULL" for name in statistics}
            for h in horizons
        ]
        wide_df = trailing_columns(rows, keys, statistics, window_sizes, carry, since)
        return explode_records(wide_df, passthrough_cols, records)

    def build_columns(results: Results, n_rows: int) -> Iterator[list[pa.Array]]:
        nulls = pa.nulls(n_rows, pa.float64())
        for h in horizons:
            values = [results.get((name, h), nulls) for name in statistics]
            yield [pa.array(np.full(n_rows, h, np.int32)), *values]

    added_fields = [StructField("horizon", IntegerType())]
    added_fields += [StructField(name, DoubleType()) for name in statistics]
    return _compute_with_arrow(
        rows,
        keys,
        passthrough_cols,
        statistics,
        window_sizes,
        since,
        build_columns,
        added_fields,
    )


def trailing_columns(
    rows: DataFrame,
    keys: Sequence[str],
    statistics: Statistics,
    horizons: Sequence[int],
    carry: Sequence[str] = (),
    since: date | str = date.min,
) -> DataFrame:
    """Compute rolling statistics in wide format.

    Returns ``keys``, date, ``carry`` and a ``NAME_H`` column for each statistic and horizon.
    """
    passthrough_cols = list(dict.fromkeys([*keys, "date", *carry]))
    result_keys = [(name, horizon) for name in statistics for horizon in horizons]
    if _can_use_native_windows(statistics, horizons):
        input_exprs, inputs = _build_input_projection(statistics)
        window_exprs = {
            f"{name}_{h}": statistic.in_sql(
                WindowFrame(keys, h, statistic.delay), *inputs[name]
            )
            for name, statistic in statistics.items()
            for h in horizons
        }
        prepared_df = rows.selectExpr(
            *passthrough_cols, *input_exprs, _is_wanted(since)
        )
        wide_df = prepared_df.selectExpr(
            *passthrough_cols, *alias_expressions(window_exprs), "_is_wanted"
        )
        return wide_df.where("_is_wanted").drop("_is_wanted")

    def build_columns(results: Results, n_rows: int) -> Iterator[list[pa.Array]]:
        yield [results[key] for key in result_keys]

    added_fields = [
        StructField(f"{name}_{horizon}", DoubleType()) for name, horizon in result_keys
    ]
    return _compute_with_arrow(
        rows,
        keys,
        passthrough_cols,
        statistics,
        horizons,
        since,
        build_columns,
        added_fields,
    )


def _can_use_native_windows(statistics: Statistics, horizons: Sequence[int]) -> bool:
    is_short = max(horizons) <= LONGEST_PLAIN_FRAME
    return all(
        s.in_sql is not None and (is_short or not s.slides) for s in statistics.values()
    )


def _is_wanted(since: date | str) -> str:
    return f"date >= {since if isinstance(since, str) else date_literal(since)} AS _is_wanted"


def _build_input_projection(
    statistics: Statistics,
) -> tuple[list[str], dict[str, list[str]]]:
    """Return a select expression per distinct input, and the input columns of each statistic."""
    expressions = dict.fromkeys(expr for s in statistics.values() for expr in s.inputs)
    aliases = {expr: f"_input_{index}" for index, expr in enumerate(expressions)}
    input_exprs = [f"double({expr}) AS {name}" for expr, name in aliases.items()]
    return input_exprs, {
        name: [aliases[expr] for expr in s.inputs] for name, s in statistics.items()
    }


def _compute_with_arrow(
    rows: DataFrame,
    keys: Sequence[str],
    keep: Sequence[str],
    statistics: Statistics,
    horizons: Sequence[int],
    since: date | str,
    build_columns: Callable[[Results, int], Iterator[list[pa.Array]]],
    added: Sequence[StructField],
) -> DataFrame:
    input_exprs, inputs = _build_input_projection(statistics)
    # The row_number window forces Spark to keep each series in one partition. A plain repartition
    # would not: adaptive query execution may drop it after a join on the same keys.
    position_expr = f"row_number() {ordered_window(keys)} - 1 AS _position"
    prepared_df = rows.selectExpr(*keep, *input_exprs, _is_wanted(since), position_expr)
    passthrough_fields = [
        StructField(field.name, field.dataType)
        for field in prepared_df.schema[: len(keep)]
    ]
    schema = StructType([*passthrough_fields, *added])
    names = schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_series(batches):
            output_mask = batch["_is_wanted"].to_numpy(zero_copy_only=False)
            passthrough = batch.select(keep).filter(output_mask)
            results = _evaluate_statistics(
                batch, statistics, inputs, horizons, output_mask
            )
            for columns in build_columns(results, len(passthrough)):
                yield pa.record_batch([*passthrough.columns, *columns], names=names)

    return prepared_df.sortWithinPartitions(*keys, "date").mapInArrow(
        process_batches, schema
    )


def _evaluate_statistics(
    batch: pa.RecordBatch,
    statistics: Statistics,
    inputs: dict[str, list[str]],
    horizons: Sequence[int],
    output_mask: np.ndarray,
) -> Results:
    """Evaluate the statistics on a batch, reusing results for those that differ only in delay."""
    position = batch["_position"].to_numpy()
    cache = {}
    results = {}
    for name, statistic in statistics.items():
        base = replace(statistic, delay=0)
        if base not in cache:
            arrays = [
                batch[column].to_numpy(zero_copy_only=False) for column in inputs[name]
            ]
            with np.errstate(all="ignore"):
                cache[base] = statistic.in_arrays(position, horizons, *arrays)
        for horizon, values in zip(horizons, cache[base]):
            lagged = sliding.shift(position, statistic.delay, values)
            results[name, horizon] = pa.array(lagged[output_mask], from_pandas=True)
    return results


def _rebatch_by_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches so that no series crosses a batch boundary."""
    pending = None
    for batch in filter(len, batches):
        if pending is not None:
            batch = pa.concat_batches([pending, batch])
        last_series_start = len(batch) - 1 - batch["_position"][-1].as_py()
        pending = batch.slice(last_series_start)
        if last_series_start:
            yield batch.slice(0, last_series_start)
    if pending is not None:
        yield pending
