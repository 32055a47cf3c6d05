"""Tests on low-cardinality integer series, where ties, zero divisors and nulls are common."""

import numpy as np
import pytest

from tests.builders import (
    make_price_history,
    make_monthly_payload,
    make_response,
    make_stock,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql
from tests.test_against_sql import QUERIES, STATEMENTS
from tickloom.features.macro import LEVEL_ATTRIBUTES
from tickloom.schemas import BAR_VALUES

TIE_SENSITIVE_QUERIES = """
    feature_matrix features_known_at_open price_channel monthly_bars sector_returns market_breadth
    indicator_ranks top_movers average_crossovers rsi_episodes max_drawdowns rolling_beta
    correlated_peers correlation_clusters bar_revisions macro_changes macro_vintages
""".split()


@pytest.fixture(scope="module")
def tied_tables(tmp_path_factory) -> str:
    rng = np.random.default_rng(0)
    value_pools = [[-1, 0, 0, 1, 2, None], [1, 2, 4], [1] * 30 + [2, None]]

    def sample_values(symbol_index: int, length: int) -> list:
        pool = value_pools[symbol_index % len(value_pools)]
        return [pool[i] for i in rng.integers(len(pool), size=length)]

    symbols = ["A", "B", "^OMNIA", *(f"S{i}" for i in range(90))]
    bars = []
    payloads = []
    for i, symbol in enumerate(symbols):
        for fetch_index, length in enumerate([140 - i, 5]):
            values = {column: sample_values(i, length) for column in BAR_VALUES}
            bars += make_price_history(
                symbol, [None] * length, f"2005-06-{10 + i % 9}", fetch_index, **values
            )
            payloads.append(
                make_response(
                    symbol, make_monthly_payload(sample_values(i, 70)), fetch_index
                )
            )
    kinds = list(LEVEL_ATTRIBUTES)
    return write_tables(
        tmp_path_factory.mktemp("ties"),
        price_bars=bars,
        stocks=[make_stock(i, symbol, i % 2) for i, symbol in enumerate(symbols)],
        macro_payloads=payloads,
        macro_series=[
            {"series_id": name, "indicator_kind": kinds[i // 3 % 3]}
            for i, name in enumerate(symbols)
        ],
    )


@pytest.mark.parametrize("name", TIE_SENSITIVE_QUERIES)
def test_matches_reference_sql(spark, tied_tables, name):
    expected = run_sql(STATEMENTS[name], tied_tables)
    assert len(expected) > 0
    assert_same_rows(QUERIES[name](spark, tied_tables), expected)
