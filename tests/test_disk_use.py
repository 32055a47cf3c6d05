"""Tests that recurring jobs use no more disk space than their tables require."""

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_price_history,
    make_random_walk,
    make_stock,
    write_tables,
)
from tests.test_layouts import count_shuffled_rows
from tickloom.dates import DEFAULT_DATES
from tickloom.features.prices import with_price_changes
from tickloom.plans.nightly import refresh_prices
from tickloom.schemas import PRICE_BARS, PRICE_FACTS
from tickloom.sinks import layouts
from tickloom.sources.inputs import Inputs


@pytest.fixture
def inputs(spark, tmp_path) -> Inputs:
    bars = make_price_history("A", make_random_walk(1, 30))
    return Inputs(
        spark, write_tables(tmp_path, stocks=[make_stock(1, "A")], price_bars=bars)
    )


def test_nightly_refresh_partitions_bars_by_symbol_in_one_shuffle(
    inputs, store, monkeypatch
):
    write_bucketed = layouts.write_bucketed
    n_shuffled = []

    def write_bucketed_spy(bars, *args):
        n_shuffled.append(sum(count_shuffled_rows(with_price_changes(bars))))
        write_bucketed(bars, *args)

    monkeypatch.setattr(layouts, "write_bucketed", write_bucketed_spy)
    refresh_prices(inputs, store.create(PRICE_FACTS), DEFAULT_DATES)
    assert n_shuffled == [30]
