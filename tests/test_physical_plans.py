"""Tests for physical plan properties that determine job performance at scale."""

import re

import pytest

from tickloom.cli import discover_queries
from tickloom.dates import DEFAULT_DATES
from tickloom.features.price_facts import price_facts
from tickloom.sources.inputs import Inputs

QUERIES = discover_queries()


@pytest.fixture
def plan(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with auto-broadcast disabled."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 999,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    yield explain
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize(
    "name",
    [
        "features_known_at_open",
        "monthly_bars",
        "rsi_episodes",
        "max_drawdowns",
        "price_channel",
    ],
)
def test_bars_are_deduplicated_map_side_then_shuffled_once(
    spark, small_tables, plan, name
):
    plan_text = plan(QUERIES[name](spark, small_tables))
    # In the two-scan plan, only skewed symbols go through the first shuffle.
    n_scans = 2 if name == "features_known_at_open" else 1
    assert plan_text.count("Exchange") == 2 and plan_text.count("FileScan") == n_scans
    assert re.search(r"WindowGroupLimit .* Partial", plan_text)


def test_price_facts_are_not_shuffled_after_fan_out(spark, small_tables, plan):
    inputs = Inputs(spark, small_tables)
    plan_text = plan(
        price_facts(inputs.bars(DEFAULT_DATES), inputs.listings(), DEFAULT_DATES)
    )
    assert "Exchange" not in plan_text.partition("SortMergeJoin")[0]
    assert plan_text.count("MapInArrow") == 1


def test_scan_pushes_down_date_filters_and_prunes_columns(spark, small_tables, plan):
    scan = plan(QUERIES["moving_average"](spark, small_tables)).partition("FileScan")[2]
    assert "GreaterThanOrEqual(bar_time,2001-06-27)" in scan
    assert "LessThan(bar_time,2025-06-28)" in scan
    assert "volume" not in scan and "close_price" not in scan


def test_macro_join_decodes_only_national_responses_and_broadcasts_only_calendar(
    spark, small_tables, plan
):
    plan_text = plan(QUERIES["bars_with_macro"](spark, small_tables))
    assert "In(series_id, [CPIAUCNS,FEDFUNDS,UNRATE])" in plan_text
    assert plan_text.count("BroadcastExchange") == 1


@pytest.mark.parametrize(
    "name",
    ["trend", "top_movers", "rsi_episodes", "macro_changes", "macro_sensitivities"],
)
def test_lags_and_short_windows_avoid_python_udfs(spark, small_tables, plan, name):
    assert not re.search(
        "Python|Arrow|Pandas", plan(QUERIES[name](spark, small_tables))
    )


@pytest.mark.parametrize(
    "name",
    ["real_interest_rates", "indicator_ranks", "top_movers"],
)
def test_cross_series_queries_avoid_cartesian_joins_single_partitions_and_broadcasts(
    spark, small_tables, plan, name
):
    plan_text = plan(QUERIES[name](spark, small_tables))
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|BroadcastExchange", plan_text
    )
