"""Tests that reads avoid a full table shuffle when there are too many deleted keys to broadcast."""

import pytest

from tests.builders import make_bars_df, make_price_history, make_random_walk
from tests.comparison import assert_same_rows
from tests.shuffles import counting_shuffles
from tickloom.features.prices import with_price_changes
from tickloom.schemas import BARS
from tickloom.sinks.store import FROM_DATE


@pytest.mark.parametrize("n_buckets", [None, 3])
def test_read_with_deleted_keys_avoids_full_shuffle(
    spark, store, monkeypatch, n_buckets
):
    monkeypatch.setattr("tickloom.sinks.store.MAX_BROADCAST_KEYS", 0)
    rows = [
        row
        for n in range(9)
        for row in make_price_history(f"S{n}", make_random_walk(n, 100))
    ]
    rows_to_truncate = make_price_history("ENDED", [1, 2, 3])
    revised_rows = make_price_history("S1", [1, 2], fetched=1)
    table = store.create(BARS)
    updates_df = make_bars_df(spark, revised_rows)
    table.replace(make_bars_df(spark, rows + rows_to_truncate), n_buckets=n_buckets)
    delete_range_df = spark.sql(
        f"SELECT 'ENDED' AS symbol, DATE '2024-01-03' AS {FROM_DATE}"
    )
    with table.begin() as transaction:
        transaction.patch(updates_df, updates_df.select(*BARS.key), delete_range_df)
        transaction.commit()
    with counting_shuffles(spark) as shuffle_counts:
        actual = (
            with_price_changes(table.read()) if n_buckets else table.read()
        ).toArrow()
    assert max(shuffle_counts) < 100
    assert_same_rows(
        actual.select(list(BARS.columns)),
        make_bars_df(spark, rows + rows_to_truncate[:1] + revised_rows),
    )
