"""Tests that raw bars are partitioned by symbol in one shuffle, without creating skewed tasks."""

from tests.builders import make_df, make_price_history, make_random_walk
from tests.comparison import assert_same_rows
from tests.test_layouts import count_shuffled_rows
from tickloom.dates import DEFAULT_DATES
from tickloom.features.prices import with_price_changes
from tickloom.schemas import PRICE_BARS
from tickloom.sources.bars import current_bars, get_current_bars_by_symbol


def test_only_skewed_symbols_are_shuffled_twice(spark):
    rows = make_price_history("A", make_random_walk(0, 30)) + make_price_history(
        "A", [7, None], fetched=1
    )
    rows += [
        row
        for n in range(20)
        for row in make_price_history("OFTEN", make_random_walk(n, 5), fetched=n)
    ]
    raw_bars = make_df(spark, PRICE_BARS, rows).repartition(2).localCheckpoint()
    bars = get_current_bars_by_symbol(raw_bars, DEFAULT_DATES, 3, max_deliveries=50)
    n_shuffled_by_symbol, n_shuffled_by_day = count_shuffled_rows(
        with_price_changes(bars)
    )
    assert n_shuffled_by_symbol == 32 + 5 and n_shuffled_by_day <= 2 * 5
    assert_same_rows(bars, current_bars(raw_bars, DEFAULT_DATES))
