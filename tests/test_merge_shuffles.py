"""Test that merges shuffle incoming bars once and do not shuffle unaffected stored bars."""

import pytest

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
from tickloom.plans import incremental
from tickloom.schemas import BARS, PRICE_BARS, PRICE_FACTS

ROWS = make_price_history(
    "LONG", make_random_walk(0, 900), "2020-01-02"
) + make_price_history("SHORT", [1, 2, 3])


@pytest.fixture
def bars(spark, store):
    table = store.create(BARS)
    incremental.merge_deliveries(make_df(spark, PRICE_BARS, ROWS), table, DEFAULT_DATES)
    return table


def test_refresh_shuffles_only_bars_of_changed_symbols(spark, store, bars):
    listings_df = spark.sql(
        "SELECT 'stocks' AS source, 1L AS symbol_id, 'SHORT' AS symbol"
    )
    listings_df = listings_df.localCheckpoint()
    facts_table = store.create(PRICE_FACTS)
    revision_df = make_df(
        spark, PRICE_BARS, [make_bar("SHORT", "2024-01-03", 9, fetched=1)]
    )
    with counting_shuffles(spark) as row_counts:
        incremental.refresh_changed(
            revision_df, listings_df, bars, facts_table, DEFAULT_DATES
        )
    assert max(row_counts) < 100
    open_prices_df = facts_table.read().filter("attribute_id = 10")
    assert [row.value for row in sorted(open_prices_df.collect())] == [1, 9, 3]


def test_revisions_across_history_do_not_shuffle_unchanged_bars(spark, bars):
    revisions = [
        make_bar("LONG", row["bar_time"], 1, fetched=1) for row in ROWS[:900:45]
    ]
    with counting_shuffles(spark) as row_counts:
        upserts_df = incremental.get_bars_to_upsert(
            make_df(spark, PRICE_BARS, revisions), bars, DEFAULT_DATES
        )
        assert [row.action for row in upserts_df.collect()] == ["updated"] * 20
    assert max(row_counts) < 100


def test_merge_deduplicates_and_partitions_in_one_shuffle(spark, store):
    raw_df = make_df(spark, PRICE_BARS, ROWS)
    with counting_shuffles(spark) as row_counts:
        incremental.merge_deliveries(raw_df, store.create(BARS), DEFAULT_DATES)
    assert [n for n in row_counts if n > 100] == [len(ROWS)]


def test_heavily_duplicated_bar_is_deduplicated_before_shuffle(
    spark, bars, monkeypatch
):
    monkeypatch.setattr("tickloom.sources.bars.MAX_DELIVERIES", 50)
    skewed_rows = [
        make_bar("SHORT", "2024-01-02", n, fetched=n) for n in range(500)
    ] + make_price_history("NEW", [1])
    with counting_shuffles(spark) as row_counts:
        incremental.merge_deliveries(
            make_df(spark, PRICE_BARS, skewed_rows), bars, DEFAULT_DATES
        )
    assert max(row_counts) < 100
    assert_same_rows(bars.read(), make_bars_df(spark, ROWS + skewed_rows))
