"""Tests that fact recomputation reuses the stored bars' buckets, which scale with the row count."""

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
from tickloom.plans import price_state as states
from tickloom.schemas import PRICE_BARS, PRICE_FACTS


def test_recompute_does_not_shuffle_stored_bars(spark, store, monkeypatch):
    monkeypatch.setattr(states, "bucket_count", lambda spark, n_rows: 3)
    listings_df = spark.sql("SELECT 'stocks' AS source, 1L AS symbol_id, 'A' AS symbol")
    with states.price_state(store.create(PRICE_FACTS), DEFAULT_DATES) as state:
        for rows in make_price_history("A", make_random_walk(0, 900), "2020-01-02"), [
            make_bar("A", "2020-01-03", 1, 1)
        ]:
            state.take_deliveries(make_df(spark, PRICE_BARS, rows))
        with counting_shuffles(spark) as shuffle_counts:
            assert state.recompute(listings_df).outcome == "loaded"
    assert max(shuffle_counts) < 900


def test_bucket_count_grows_with_bar_count(spark, store, monkeypatch):
    monkeypatch.setattr(states, "bucket_count", lambda spark, n_rows: n_rows // 10)
    batches = [
        make_price_history(symbol, make_random_walk(0, n))
        for symbol, n in zip("ABC", [20, 10, 20])
    ]
    with states.price_state(store.create(PRICE_FACTS), DEFAULT_DATES) as state:
        for rows, n_buckets in zip(batches, [2, 2, 5]):
            state.take_deliveries(make_df(spark, PRICE_BARS, rows))
            assert state.bars.version().n_buckets == n_buckets
        assert_same_rows(state.bars.read(), make_bars_df(spark, sum(batches, [])))
