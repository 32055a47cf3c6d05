"""An incremental run must read only new data, recompute affected rows and match a full refresh."""

import os
from dataclasses import replace
from datetime import date
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_arrow_table,
    make_bars_df,
    make_price_history,
    make_market,
    make_random_walk,
    make_stock,
    make_weekdays,
    write_tables,
)
from tests.comparison import assert_same_rows
from tickloom.dates import DEFAULT_DATES
from tickloom.features import resuming
from tickloom.features.indicators import HORIZONS
from tickloom.features.price_facts import price_facts
from tickloom.folders import materialized
from tickloom.plans.nightly import refresh_prices
from tickloom.schemas import PRICE_BARS, PRICE_FACTS
from tickloom.sources.inputs import Inputs


@pytest.fixture
def table(store):
    return store.create(PRICE_FACTS)


@pytest.fixture
def inputs(spark, tmp_path) -> Inputs:
    """Return inputs that read bars from the landing directory. OLD shares its ID with B."""
    (tmp_path / "land ing").mkdir()
    listing_tables = {
        "stocks": [make_stock(1, "A"), make_stock(2, "B"), make_stock(3, "C")],
        "markets": [make_market(2, "OLD")],
    }
    return Inputs(
        spark,
        write_tables(tmp_path, **listing_tables),
        {"price_bars": f"{tmp_path}/land ing"},
    )


def write_landing_file(inputs: Inputs, name: str, rows: list[dict]) -> Path:
    path = Path(inputs.paths["price_bars"], f"{name}.parquet")
    pq.write_table(make_arrow_table(PRICE_BARS, rows), path)
    return path


def corrupt_file(path: Path) -> None:
    """Deliberately corrupt a file for the test, preserving its size and timestamps."""
    original_stat = path.stat()
    path.write_bytes(b"x" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def assert_matches_full_refresh(
    table, inputs: Inputs, rows: list[dict], dates=DEFAULT_DATES
) -> None:
    expected = price_facts(
        make_bars_df(inputs.spark, rows, dates), inputs.listings(), dates
    )
    assert_same_rows(table.read(), expected, tolerance=0)


def test_checkpoints_store_averages_at_first_price_of_each_quarter(spark):
    prices = pd.Series(make_random_walk(0, 140), make_weekdays("2024-01-02", 140))
    prices[date(2024, 4, 1)] = None
    bars = make_bars_df(
        spark, make_price_history("A", prices.tolist(), volume=[None, 5] * 70)
    )
    listing = spark.sql(
        "SELECT 1L AS symbol_id, 'A' AS symbol, DATE '2000-01-01' AS changed_from"
    )
    bars_to_recompute = resuming.get_bars_to_recompute(
        bars, listing, resuming.CHECKPOINTS.empty(spark)
    )
    checkpoints = sorted(
        resuming.build_checkpoints(materialized(bars_to_recompute)).collect()
    )
    expected_dates = [date(2024, 1, 2), date(2024, 4, 2), date(2024, 7, 1)]
    assert [row[2:5] for row in checkpoints] == list(
        zip(expected_dates, [0, 65, 129], [0, 32, 64])
    )
    averages = [prices.ewm(com=h, adjust=False).mean() for h in HORIZONS]
    signals = [
        (fast - slow).ewm(com=9, adjust=False).mean()
        for fast, slow in zip(averages, averages[1:])
    ]
    for row in checkpoints:
        assert row.averages == [series[row.date] for series in averages + signals]
