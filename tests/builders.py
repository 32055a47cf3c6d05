"""Builders for small input tables. All symbols, prices and responses are synthetic test data."""

import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.dates import DEFAULT_DATES
from tickloom.schemas import TableSpec
from tickloom.sources.bars import current_bars

FIRST_FETCH_TIME = datetime(2025, 5, 5, 1, 2, 3, 456789, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ids = count(1)


def get_fetch_time(offset_days: float) -> datetime:
    return FIRST_FETCH_TIME + timedelta(days=offset_days)


def make_weekdays(first: str, n_days: int) -> list[date]:
    return np.busday_offset(first, range(n_days), roll="forward").tolist()


def make_bar(
    symbol: str, day: object, price: float | None, fetched: float = 0, **values
) -> dict:
    """Build a raw bar with all OHLC prices set to ``price``, unless overridden in ``values``."""
    row = {
        "bar_id": next(_ids),
        "symbol": symbol,
        "bar_time": day and str(day),
        "volume": 100,
    }
    return (
        row
        | dict.fromkeys(schemas.PRICES, price)
        | {"fetched_at": get_fetch_time(fetched)}
        | values
    )


def make_price_history(
    symbol: str,
    prices: Sequence,
    first: str = "2024-01-02",
    fetched: float = 0,
    **columns,
) -> list[dict]:
    """Build one raw bar per price on consecutive weekdays."""
    return [
        make_bar(
            symbol,
            day,
            price,
            fetched,
            **{name: values[i] for name, values in columns.items()},
        )
        for i, (day, price) in enumerate(zip(make_weekdays(first, len(prices)), prices))
    ]


def make_random_walk(seed: int, n_days: int, volatility: float = 0.02) -> np.ndarray:
    return 50 * np.exp(
        np.random.default_rng(seed).normal(0, volatility, n_days).cumsum()
    )


def make_monthly_payload(
    values: Iterable, first: str = "2000-01", step: int = 1
) -> str:
    observations = [
        {
            "date": f"{np.datetime64(first) + i * step}-01",
            "value": None if v is None else str(v),
        }
        for i, v in enumerate(values)
    ]
    return json.dumps({"observations": observations})


def make_response(series_id: str, payload: str | None, fetched: float = 0) -> dict:
    return {
        "payload_id": next(_ids),
        "series_id": series_id,
        "fetched_at": get_fetch_time(fetched),
        "http_status": 200,
        "payload": payload,
    }


def make_national_responses(n_months: int = 72, first: str = "2000-01") -> list[dict]:
    """Build the three national series as linear trends, so changes are easy to verify by hand."""
    trends = {"FEDFUNDS": (1, 0.25), "CPIAUCNS": (100, 1), "UNRATE": (10, -0.125)}
    return [
        make_response(
            series_id,
            make_monthly_payload(
                (intercept + slope * i for i in range(n_months)), first
            ),
        )
        for series_id, (intercept, slope) in trends.items()
    ]


def make_release(
    series_id: str,
    observation_date: date | None,
    release_date: date | None,
    value: object,
) -> dict:
    dates = {"observation_date": observation_date, "release_date": release_date}
    return {"release_id": next(_ids), "series_id": series_id, **dates, "value": value}


def make_stock(stock_id: int, symbol: str | None, sector_id: int | None = 1) -> dict:
    return {"stock_id": stock_id, "symbol": symbol, "sector_id": sector_id}


def make_market(market_id: int, symbol: str | None) -> dict:
    return {"market_id": market_id, "symbol": symbol}


def make_arrow_table(spec: TableSpec, rows: Sequence[dict]) -> pa.Table:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in spec.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, spec: TableSpec, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows))


def make_bars_df(
    spark: SparkSession, rows: Sequence[dict], dates=DEFAULT_DATES
) -> DataFrame:
    return current_bars(make_df(spark, schemas.PRICE_BARS, rows), dates)


def write_tables(output_dir: Path, **rows_by_table: Sequence[dict]) -> str:
    """Write all ten input tables as Parquet. Tables not in ``rows_by_table`` are written empty."""
    output_dir.mkdir(exist_ok=True)
    raw_specs = (schemas.PRICE_BARS, schemas.MACRO_PAYLOADS, schemas.MACRO_RELEASES)
    reference_specs = (
        schemas.MACRO_SERIES,
        schemas.SYMBOL_EXCHANGES,
        schemas.EXCHANGE_HOLIDAYS,
    )
    for spec in (*raw_specs, *reference_specs, *schemas.LIST_TABLES):
        pq.write_table(
            make_arrow_table(spec, rows_by_table.get(spec.name, [])),
            output_dir / f"{spec.name}.parquet",
        )
    return str(output_dir)
