"""Tests that every query expressible in SQL matches its DuckDB reference query."""

import pytest

from tests.comparison import assert_same_rows, run_sql
from tickloom.analytics import duckdb_sql as analytics_sql
from tickloom.cli import discover_queries
from tickloom.features import duckdb_sql as features_sql
from tickloom.plans import duckdb_sql as plans_sql
from tickloom.quality import duckdb_sql as quality_sql
from tickloom.sources import duckdb_sql as sources_sql

QUERIES = discover_queries()

REPORT_SQL = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in (sources_sql, features_sql, quality_sql, analytics_sql)
    if hasattr(module, name.upper())
}

JOB_SQL = {
    "refresh_price_facts": features_sql.PRICE_FACTS,
    "refresh_macro_facts": features_sql.MACRO_FACTS,
    "macro_facts_all_series": features_sql.SERIES_FACTS,
    "merge_bar_deliveries": plans_sql.MERGED_BARS,
    "refresh_changed_symbols": plans_sql.FACTS_AFTER_CHANGES,
    "stored_bar_indicators": features_sql.INDICATOR_MATRIX,
}

STATEMENTS = REPORT_SQL | JOB_SQL


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_duckdb_on_edge_case_tables(spark, awkward_tables, name):
    expected = run_sql(STATEMENTS[name], awkward_tables)
    assert len(expected) > 0
    assert_same_rows(QUERIES[name](spark, awkward_tables), expected)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_duckdb_on_realistic_tables(spark, small_tables, name):
    assert_same_rows(
        QUERIES[name](spark, small_tables), run_sql(STATEMENTS[name], small_tables)
    )
