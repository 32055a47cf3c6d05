"""Explicit schemas for the input and published tables. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class TableSpec:
    """A table's name, its columns with their Spark SQL types, and its key columns.

    If ``by_year`` is set, the stored table's files are partitioned by the year of ``date``.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    by_year: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column}` {dtype}" for column, dtype in self.columns.items()
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        nulls = (
            f"CAST(NULL AS {dtype}) AS `{column}`"
            for column, dtype in self.columns.items()
        )
        return spark.sql(f"SELECT {', '.join(nulls)} LIMIT 0")


PRICES = ("open_price", "high_price", "low_price", "close_price")
BAR_VALUES = {**dict.fromkeys(PRICES, "double"), "volume": "bigint"}

PRICE_BARS = TableSpec(
    "price_bars",
    {
        "bar_id": "bigint",
        "symbol": "string",
        "bar_time": "string",
        **BAR_VALUES,
        "fetched_at": "timestamp",
    },
)
MACRO_PAYLOADS = TableSpec(
    "macro_payloads",
    {
        "payload_id": "bigint",
        "series_id": "string",
        "fetched_at": "timestamp",
        "http_status": "int",
        "payload": "string",
    },
)
MACRO_SERIES = TableSpec(
    "macro_series",
    {
        "series_id": "string",
        "indicator_kind": "string",
        "area": "string",
        "title": "string",
    },
    key=("series_id",),
)
MACRO_RELEASES = TableSpec(
    "macro_releases",
    {
        "release_id": "bigint",
        "series_id": "string",
        "observation_date": "date",
        "release_date": "date",
        "value": "double",
    },
)
SYMBOL_EXCHANGES = TableSpec(
    "symbol_exchanges", {"symbol": "string", "exchange_id": "bigint"}, key=("symbol",)
)
EXCHANGE_HOLIDAYS = TableSpec(
    "exchange_holidays",
    {
        "holiday_id": "bigint",
        "exchange_id": "bigint",
        "holiday_date": "date",
        "holiday_name": "string",
    },
    key=("holiday_id",),
)

STOCKS = TableSpec(
    "stocks",
    {
        "stock_id": "bigint",
        "symbol": "string",
        "description": "string",
        "sector_id": "bigint",
    },
    key=("stock_id",),
)
MARKETS = TableSpec(
    "markets",
    {"market_id": "bigint", "symbol": "string", "description": "string"},
    key=("market_id",),
)
SECTORS = TableSpec(
    "sectors",
    {"sector_id": "bigint", "symbol": "string", "description": "string"},
    key=("sector_id",),
)
ATTRIBUTE_CODES = TableSpec(
    "attribute_codes",
    {"attribute_id": "bigint", "attribute_name": "string"},
    key=("attribute_id",),
)
LIST_TABLES = (STOCKS, MARKETS, SECTORS, ATTRIBUTE_CODES)

FEATURE_COLUMNS = {"attribute_id": "int", "horizon": "int", "value": "double"}
PRICE_FACTS = TableSpec(
    "price_facts",
    {"date": "date", "symbol_id": "bigint", **FEATURE_COLUMNS},
    key=("date", "symbol_id", "attribute_id", "horizon"),
    by_year=True,
)
MACRO_FACTS = TableSpec(
    "macro_facts",
    {"date": "date", **FEATURE_COLUMNS},
    key=("date", "attribute_id", "horizon"),
)
FACT_TABLES = (PRICE_FACTS, MACRO_FACTS)

SERIES_FACTS = TableSpec(
    "series_facts",
    {"series_id": "string", "date": "date", **FEATURE_COLUMNS},
    key=("series_id", "date", "attribute_id", "horizon"),
)
BARS = TableSpec(
    "bars",
    {
        "symbol": "string",
        "date": "date",
        **BAR_VALUES,
        "bar_id": "bigint",
        "fetched_at": "timestamp",
    },
    key=("symbol", "date"),
)
