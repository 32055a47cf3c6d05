"""Tests for read optimizations: file pruning by year, bucketed bars and symbol prefiltering."""

import time
from datetime import date

import pytest

from tests.builders import make_bars_df, make_df, make_price_history, make_random_walk
from tests.comparison import assert_same_rows
from tickloom import cli
from tickloom.dates import DEFAULT_DATES
from tickloom.features.prices import compute_feature_columns
from tickloom.operators.bloom import bloom_filter
from tickloom.operators.joins import filter_to_range_of
from tickloom.schemas import BARS, PRICE_FACTS
from tickloom.sinks.store import Store
from tickloom.sources.inputs import Inputs

TOTAL_SQL = "SELECT sum(value) FROM price_facts"
DAYS = [date(2022, 12, 31), date(2023, 1, 1), date(2023, 12, 31), date(2024, 1, 1)]


def make_facts_df(spark, symbol_id: int, value: float, days=DAYS):
    base_row = {"symbol_id": symbol_id, "attribute_id": 1, "horizon": 2, "value": value}
    return make_df(spark, PRICE_FACTS, [base_row | {"date": day} for day in days])


def count_shuffled_rows(df) -> list[int]:
    """Execute the query and return the number of rows written by each shuffle."""

    def collect_row_counts(node) -> list[int]:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return collect_row_counts(node.executedPlan())
        if name.endswith("QueryStage"):
            return collect_row_counts(node.plan())
        children = (node.children().apply(i) for i in range(node.children().size()))
        node_counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if name == "Exchange"
            else []
        )
        return node_counts + [
            count for child in children for count in collect_row_counts(child)
        ]

    df.collect()
    return collect_row_counts(df._jdf.queryExecution().executedPlan())


def test_cli_runs_sql_query(spark, store, tmp_path):
    store.create(PRICE_FACTS).replace(make_facts_df(spark, 1, 1.0))
    statement = "SELECT max(date) AS last FROM price_facts"
    output_dir = str(tmp_path / "answer")
    assert (
        cli.main(["sql", statement, "--store", store.path, "--output", output_dir]) == 0
    )
    assert spark.read.parquet(output_dir).collect() == [(DAYS[-1],)]


def test_indicators_on_bucketed_bars_shuffle_only_uncompacted_rows(spark, tmp_path):
    rows = [
        row
        for n in range(9)
        for row in make_price_history(f"S{n}", make_random_walk(n, 70))
    ]
    table = Store(spark, str(tmp_path / "it's a store")).create(BARS)
    table.replace(make_bars_df(spark, rows), n_buckets=3)
    assert (
        count_shuffled_rows(compute_feature_columns(table.read(), DEFAULT_DATES)) == []
    )

    upsert_rows = make_price_history(
        "S1", [1, 2], "2024-04-08", fetched=1
    ) + make_price_history("NEW", [3])
    table.upsert(make_bars_df(spark, upsert_rows), BARS.key)
    actual_df = compute_feature_columns(table.read(), DEFAULT_DATES)
    assert count_shuffled_rows(actual_df) == [3]
    assert_same_rows(
        actual_df,
        compute_feature_columns(make_bars_df(spark, rows + upsert_rows), DEFAULT_DATES),
    )
    table.compact()
    assert (
        count_shuffled_rows(compute_feature_columns(table.read(), DEFAULT_DATES)) == []
    )
    assert spark.catalog.listTables(pattern="tickloom*") == []


def test_bars_are_prefiltered_before_shuffle_when_many_symbols_change(spark, tmp_path):
    raw_df = spark.range(200_000).selectExpr(
        "id AS bar_id",
        "'S' || id % 20000 AS symbol",
        "'2024-01-1' || id div 20000 AS bar_time",
    )
    raw_df.write.parquet(str(tmp_path / "price_bars.parquet"))
    changed_symbols_df = spark.range(0, 20_000, 20).selectExpr("'S' || id AS symbol")
    bars_df = Inputs(spark, str(tmp_path)).bars(DEFAULT_DATES, changed_symbols_df)
    assert 10_000 <= max(count_shuffled_rows(bars_df)) < 10_500
    assert sorted(row.bar_id for row in bars_df.collect()) == list(
        range(0, 200_000, 20)
    )


def test_undersized_bloom_filter_has_no_false_negatives(spark):
    keys_df = spark.range(0, 3000, 3)
    filtered_df = spark.range(3000).filter(bloom_filter(keys_df, "id", max_words=64))
    assert (
        filtered_df.filter("id % 3 = 0").count() == 1000 and filtered_df.count() < 1500
    )


def test_range_filter_skips_years_between_sparse_dates(spark):
    reference_df = make_facts_df(spark, 1, 0.0, [DAYS[0], DAYS[-1], None])
    actual_df = filter_to_range_of(make_facts_df(spark, 1, 0.0), reference_df, "date")
    assert sorted(row.date for row in actual_df.collect()) == [DAYS[0], DAYS[-1]]
