"""Test that point-in-time indicators (no look-ahead) shuffle each bar once."""

from tests.builders import make_price_history, make_random_walk, write_tables
from tests.test_layouts import count_shuffled_rows
from tickloom.features.queries import features_known_at_open


def test_each_bar_is_shuffled_once(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, price_bars=make_price_history("A", make_random_walk(0, 30))
    )
    assert sum(count_shuffled_rows(features_known_at_open(spark, input_dir))) == 30
