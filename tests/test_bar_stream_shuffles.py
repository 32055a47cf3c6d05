"""Tests for the bar stream's shuffles per batch and its delivery counts for skewed symbols."""

from tests.builders import (
    make_bar,
    make_bars_df,
    make_df,
    make_price_history,
    make_random_walk,
)
from tests.comparison import assert_same_rows
from tests.shuffles import counting_shuffles
from tickloom.dates import DEFAULT_DATES
from tickloom.schemas import PRICE_BARS
from tickloom.streaming.bars import BarStream


def test_batch_is_shuffled_once_as_full_rows_and_once_as_ids(spark, store):
    job = BarStream(store, DEFAULT_DATES)
    with counting_shuffles(spark) as counts:
        job.apply(
            make_df(
                spark, PRICE_BARS, make_price_history("A", make_random_walk(0, 300))
            ),
            "first",
        )
    assert [n for n in counts if n > 100] == [300, 300]


def test_skewed_symbol_counts_each_delivery_once(spark, store, monkeypatch):
    monkeypatch.setattr("tickloom.sources.bars.MAX_DELIVERIES", 5)
    skewed_rows = [make_bar("OFTEN", "2024-01-02", n, fetched=n) for n in range(20)]
    regular_rows = make_price_history("B", [1])
    job = BarStream(store, DEFAULT_DATES)
    job.apply(make_df(spark, PRICE_BARS, (skewed_rows[8:] + regular_rows) * 2), "first")
    job.apply(
        make_df(spark, PRICE_BARS, (skewed_rows[:12] + regular_rows) * 2), "second"
    )
    assert dict(job.result().select("symbol", "n_deliveries").collect()) == {
        "OFTEN": 20,
        "B": 1,
    }
    assert_same_rows(
        job.bars.read().drop("n_deliveries"),
        make_bars_df(spark, skewed_rows + regular_rows),
    )
