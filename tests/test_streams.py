"""Streaming results must match a batch run over all rows, regardless of where a stream fails."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_bar,
    make_df,
    make_price_history,
    make_random_walk,
)
from tickloom.dates import DEFAULT_DATES
from tickloom.schemas import MACRO_PAYLOADS, PRICE_BARS
from tickloom.sinks.store import Table
from tickloom.sources.symbols import listings
from tickloom.streaming.board import BoardStream
from tickloom.streaming.health import HealthStream

FIRST = make_price_history(
    "A", make_random_walk(1, 25), "2025-03-31", fetched=1
) + make_price_history("B", [1, 2], fetched=1)
SECOND = [
    FIRST[3],
    make_bar("A", "2025-04-29", 7, fetched=0),
    make_bar("A", "2025-04-30", 8, fetched=2),
    make_bar("A", "2025-04-26", 9, fetched=2),
    make_bar("B", "2024-01-03", None, fetched=2),
    make_bar("C", "NaT", 1, fetched=2),
]


def test_micro_batch_rewrites_only_affected_symbols_and_dates(spark, store):
    first_batch = [
        make_bar(symbol, "2025-04-01", 1, fetch_index)
        for fetch_index, symbol in enumerate("ABCD")
    ]
    second_batch = [
        make_bar("A", "2025-04-02", 2, fetched=0),
        make_bar("D", "2025-04-02", 2, fetched=3),
    ]
    board = BoardStream(store, DEFAULT_DATES)
    health = HealthStream(store)
    for job, table, expected_keys in [
        (board, board.board, ["A", "D"]),
        (health, health.health, [date(2025, 5, 5), date(2025, 5, 8)]),
    ]:
        for batch_id, rows in [
            ("1", first_batch),
            ("2", second_batch),
            ("2", second_batch),
            ("3", []),
        ]:
            job.apply(make_df(spark, job.source, rows), batch_id)
        flagged_rows = table.read_flagging_last_load("new").collect()
        assert (
            len(flagged_rows) == 4
            and sorted(row[0] for row in flagged_rows if row.new) == expected_keys
        )
    assert [row.n_rows for row in health.result().orderBy("fetch_date").collect()] == [
        2,
        1,
        1,
        2,
    ]
