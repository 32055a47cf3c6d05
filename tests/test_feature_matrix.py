"""Tests that building the feature matrix shuffles the bars only once."""

from tests.builders import (
    make_price_history,
    make_random_walk,
    make_stock,
    write_tables,
)
from tests.test_layouts import count_shuffled_rows
from tickloom.features.queries import feature_matrix


def test_bars_are_shuffled_once(spark, tmp_path):
    bars = make_price_history("A", make_random_walk(1, 300))
    input_dir = write_tables(tmp_path, stocks=[make_stock(1, "A")], price_bars=bars)
    assert count_shuffled_rows(feature_matrix(spark, input_dir)).count(300) == 1
