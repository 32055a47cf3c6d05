"""Helpers for comparing Spark results with DuckDB results or each other, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = """
    price_bars macro_payloads macro_series macro_releases stocks markets sectors attribute_codes
    symbol_exchanges exchange_holidays
""".split()


def run_sql(query: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(input_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-8,
) -> None:
    """Assert that schemas and rows match, with floats within ``tolerance`` (absolute or relative)."""
    actual, expected = _normalise_table(actual), _normalise_table(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n---\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            actual_values = actual[name].to_numpy()
            expected_values = expected[name].to_numpy()
            matches = np.isclose(
                actual_values,
                expected_values,
                rtol=tolerance,
                atol=tolerance,
                equal_nan=True,
            )
            matches &= (
                actual[name].is_null().to_numpy() == expected[name].is_null().to_numpy()
            )
        elif actual[name].equals(expected[name]):
            continue
        else:
            matches = np.array([a == b for a, b in zip(actual[name], expected[name])])
        mismatches = np.flatnonzero(~matches)
        assert len(mismatches) == 0, (
            f"{len(mismatches)} rows differ in {name}, such as {actual.take(mismatches[:2]).to_pylist()}"
            f" instead of {expected.take(mismatches[:2]).to_pylist()}"
        )


def _normalise_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    types = {
        field.name: (
            pa.timestamp("us", "UTC")
            if pa.types.is_timestamp(field.type)
            else field.type
        )
        for field in table.schema
    }
    sort_columns = sorted(types, key=lambda name: pa.types.is_floating(types[name]))
    return table.cast(pa.schema(types)).sort_by(
        [(name, "ascending") for name in sort_columns]
    )
