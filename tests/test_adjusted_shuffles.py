"""Tests that split adjustment adds no extra shuffle of the bars."""

from tests.builders import make_price_history, make_random_walk, write_tables
from tests.comparison import assert_same_rows
from tests.shuffles import counting_shuffles
from tickloom.dates import DEFAULT_DATES
from tickloom.features.prices import with_price_changes
from tickloom.sources.inputs import Inputs


def test_adjusted_bars_are_partitioned_by_symbol_in_one_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tickloom.sources.inputs.bucket_count", lambda spark, n_rows: 3)
    prices = make_random_walk(0, 200)
    rows = make_price_history("A", prices) + make_price_history(
        "A", prices[:5] / 2, fetched=1
    )
    inputs = Inputs(spark, write_tables(tmp_path, price_bars=rows), adjust_splits=True)
    bars = with_price_changes(inputs.bars_by_symbol(DEFAULT_DATES))
    with counting_shuffles(spark) as counts:
        actual = bars.toArrow()
    assert [n for n in counts if n > 1] == [205]
    assert_same_rows(actual, with_price_changes(inputs.bars(DEFAULT_DATES)))
