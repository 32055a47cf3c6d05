"""Tests for split adjustment against a reference implementation that replays fetches in order."""

import math
from datetime import timezone
from itertools import groupby
from operator import itemgetter
from random import Random

import pyarrow as pa
import pytest

from tests.builders import (
    make_bar,
    get_fetch_time,
    make_df,
    make_price_history,
    make_random_walk,
    make_stock,
    make_weekdays,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql
from tickloom.dates import DEFAULT_DATES
from tickloom.features.duckdb_sql import PRICE_FACTS
from tickloom.plans.queries import refresh_adjusted_price_facts
from tickloom.schemas import PRICE_BARS, PRICES
from tickloom.sources import queries, splits
from tickloom.sources.duckdb_sql import DELIVERIES


def replay_fetches(data_dir: str) -> list[dict]:
    query = f"FROM ({DELIVERIES}) WHERE date IS NOT NULL ORDER BY symbol, fetched_at, bar_id"
    results = []
    for _, rows in groupby(run_sql(query, data_dir).to_pylist(), itemgetter("symbol")):
        stored, n_splits = {}, 0
        for _, batch in groupby(rows, itemgetter("fetched_at")):
            batch = {row["date"]: row | {"factor": 1.0} for row in batch}
            open_pairs = [
                (stored[d]["open_price"], batch[d]["open_price"])
                for d in batch.keys() & stored
            ]
            ratios = sorted(
                old / new
                for old, new in open_pairs
                if (old or 0) > 0 and (new or 0) > 0
            )
            median = ratios[(len(ratios) - 1) // 2] if len(ratios) >= 3 else 1
            n_matching = sum(abs(ratio - median) <= 0.01 * median for ratio in ratios)
            if not 0.85 <= median <= 1.15 and 2 * n_matching > len(ratios):
                n_splits += 1
                for row in stored.values():
                    row |= {
                        price: row[price] and row[price] / median for price in PRICES
                    }
                    row |= {
                        name: row[name] and row[name] * median
                        for name in ("volume", "factor")
                    }
            stored |= batch
        results += [
            row
            | {"n_splits": n_splits, "volume": row["volume"] and float(row["volume"])}
            for day, row in stored.items()
            if DEFAULT_DATES.history_start <= day <= DEFAULT_DATES.as_of
        ]
    return results


def assert_matches_replay(spark, data_dir: str) -> list[dict]:
    actual = queries.split_adjusted_bars(spark, data_dir).toArrow()
    expected = replay_fetches(data_dir)
    assert_same_rows(
        actual, pa.Table.from_pylist(expected, actual.schema), tolerance=1e-12
    )
    return expected


def make_erratic_fetches(n_symbols: int) -> list[dict]:
    """Build partial fetches with a changing price scale, so that splits mask and mimic each other."""
    rng = Random(0)
    days = make_weekdays("2025-06-10", 16)
    rows = []
    for symbol in range(n_symbols):
        scale = 1
        for fetch_index in range(9):
            scale *= rng.choice([1, 1, 1.1, 2, 0.5, 3, 0.125])
            for day in rng.choices(days, k=rng.randint(2, 14)):
                price = rng.choice(
                    [(50 + day.day) / scale] * 20 + [None, 0, -1, math.nan, 7]
                )
                rows.append(make_bar(f"S{symbol}", day, price, fetch_index))
    return rows + rows[::7]


@pytest.mark.parametrize("tables", ["awkward_tables", "medium_tables"])
def test_split_adjustment_matches_replay_on_full_tables(spark, request, tables):
    expected = assert_matches_replay(spark, request.getfixturevalue(tables))
    assert any(row["n_splits"] for row in expected)


def test_detects_splits_that_depend_on_earlier_adjustments(spark, tmp_path):
    expected = assert_matches_replay(
        spark, write_tables(tmp_path, price_bars=make_erratic_fetches(60))
    )
    assert max(row["n_splits"] for row in expected) >= 4


def test_detects_splits_when_fetches_per_date_exceed_max_group_rows(spark):
    rows = [
        row
        for n in range(30)
        for row in make_price_history("A", [8 / 2 ** (n // 10)] * 3, fetched=n)
    ]
    actual = splits.detect_splits(
        make_df(spark, PRICE_BARS, rows), max_group_rows=5
    ).collect()
    assert sorted(
        (row.fetched_at.astimezone(timezone.utc), *row[2:]) for row in actual
    ) == [
        (get_fetch_time(10), 2.0, 3, 3),
        (get_fetch_time(20), 2.0, 3, 3),
    ]


def test_split_and_reverse_split_produce_no_spurious_returns(spark, tmp_path):
    prices = make_random_walk(0, 90)
    days = make_weekdays("2024-01-02", 90)
    rows = make_price_history("A", prices[:40] / 4, volume=[400] * 40)
    rows += make_price_history(
        "A", prices[35:70] / 8, str(days[35]), fetched=1, volume=[800] * 35
    )
    rows += make_price_history("A", prices[65:], str(days[65]), fetched=2)
    raw_dir, expected_dir = (
        write_tables(tmp_path / name, price_bars=bars, stocks=[make_stock(1, "A")])
        for name, bars in [("landed", rows), ("true", make_price_history("A", prices))]
    )
    detected_splits = sorted(queries.revealed_splits(spark, raw_dir).collect())
    assert [row.ratio for row in detected_splits] == [2, 1 / 8]
    assert_same_rows(
        refresh_adjusted_price_facts(spark, raw_dir), run_sql(PRICE_FACTS, expected_dir)
    )
