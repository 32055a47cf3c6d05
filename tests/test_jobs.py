"""Tests for the batch jobs and CLI, including failure handling and recovery."""

import json
from unittest.mock import Mock

import pytest

from tests.builders import (
    make_bar,
    make_df,
    make_price_history,
    make_market,
    make_monthly_payload,
    make_national_responses,
    make_response,
    make_stock,
    write_tables,
)
from tests.comparison import assert_same_rows
from tickloom import cli
from tickloom.dates import DEFAULT_DATES
from tickloom.errors import KeyViolationError, SourceError
from tickloom.features.price_facts import price_facts
from tickloom.features.queries import feature_matrix
from tickloom.plans import incremental, ingest, nightly, setup
from tickloom.schemas import BARS, PRICE_BARS, PRICE_FACTS
from tickloom.sinks.store import Store
from tickloom.sources.bars import current_bars
from tickloom.sources.inputs import Inputs

AS_OF_ARGS = ["--as-of", "2025-06-27"]


@pytest.fixture
def tables():
    return {
        "price_bars": make_price_history("A", [1, 2, 3])
        + make_price_history("M", [4, 5]),
        "stocks": [make_stock(1, "A")],
        "markets": [make_market(2, "M")],
        "macro_payloads": make_national_responses(),
    }


def read_stored_ids(table) -> set[int]:
    return {row.symbol_id for row in table.read().collect()}


def test_cli_nightly_exit_codes(spark, store, tmp_path, tables, monkeypatch):
    monkeypatch.delenv(cli.STORE_ENV_VAR, raising=False)
    input_args = ["--inputs", write_tables(tmp_path, **tables)]
    assert cli.main(["nightly", *input_args, *AS_OF_ARGS]) == 2
    monkeypatch.setenv(cli.STORE_ENV_VAR, store.path)
    assert cli.main(["nightly", *input_args, *AS_OF_ARGS]) == 1
    assert cli.main(["create-tables", *input_args]) == 0
    assert cli.main(["nightly", *input_args, *AS_OF_ARGS]) == 0
    assert read_stored_ids(store.table("price_facts")) == {1, 2}
    assert store.table("macro_facts").read().count() == 96


def test_streaming_does_not_modify_nightly_tables(spark, store, tmp_path, tables):
    input_args = ["--inputs", write_tables(tmp_path, **tables)]
    store_args = ["--store", store.path]
    landing_dir = str(tmp_path / "landing")
    make_df(spark, PRICE_BARS, tables["price_bars"]).write.parquet(landing_dir)
    assert cli.main(["create-tables", *input_args, *store_args]) == 0
    assert (
        cli.main(
            [
                "stream",
                "price-facts",
                "--landing",
                landing_dir,
                *store_args,
                *AS_OF_ARGS,
            ]
        )
        == 0
    )
    facts_df = (
        Store(spark, f"{store.path}/as-of-2025-06-27").table("price_facts").read()
    )
    assert facts_df.filter("symbol_id = 1 AND attribute_id = 10").count() == 3
    assert store.table("price_facts").read().isEmpty()


def test_catch_up_applies_new_data_and_listing_changes_to_nightly_tables(
    spark, store, tmp_path, tables
):
    def run_cli(command: str, input_dir: str, *extra_args: str) -> int:
        return cli.main(
            [command, "--inputs", input_dir, "--store", store.path, *extra_args]
        )

    tables["price_bars"] += make_price_history("NEW", [7, 8]) + make_price_history(
        "SAME", [9]
    )
    tables["stocks"].append(make_stock(4, "SAME"))
    nightly_dir = write_tables(tmp_path / "night", **tables)
    tables["stocks"][0] = make_stock(3, "NEW")
    tables["price_bars"] += [
        make_bar("M", "2024-01-03", None, 1),
        make_bar("SAME", "2024-01-02", 9, 1),
    ]
    tables["macro_payloads"] = make_national_responses(73)
    updated_inputs = Inputs(spark, write_tables(tmp_path / "later", **tables))
    price_table, macro_table = setup.create_missing_tables(store)[-2:]
    assert run_cli("catch-up", nightly_dir) == 1
    assert run_cli("nightly", nightly_dir, *AS_OF_ARGS) == 0
    assert run_cli("catch-up", updated_inputs.folder) == 0

    expected_df = price_facts(
        updated_inputs.bars(DEFAULT_DATES), updated_inputs.listings(), DEFAULT_DATES
    )
    assert_same_rows(price_table.read(), expected_df)
    load_flags_df = (
        price_table.read_flagging_last_load("new").select("symbol_id", "new").distinct()
    )
    assert dict(load_flags_df.collect()) == {2: True, 3: True, 4: False}
    assert macro_table.read().count() == 96 + 15
    versions = price_table.version(), macro_table.version()
    assert run_cli("catch-up", updated_inputs.folder) == 0
    tables_without_listings = tables | {"stocks": [], "markets": []}
    assert (
        run_cli(
            "catch-up", write_tables(tmp_path / "unlisted", **tables_without_listings)
        )
        == 0
    )
    assert (price_table.version(), macro_table.version()) == versions
    assert (
        run_cli(
            "catch-up", write_tables(tmp_path / "delisted", **tables | {"markets": []})
        )
        == 0
    )
    assert cli.main(["compact", "price_facts", "--store", store.path]) == 0
    assert read_stored_ids(price_table) == {3, 4}


def test_single_day_increment_does_not_rewrite_existing_bar_files(spark, store, tables):
    bars_table = store.create(BARS)
    raw_df = make_df(spark, PRICE_BARS, tables["price_bars"])
    incremental.merge_deliveries(raw_df, bars_table, DEFAULT_DATES)
    original_parts = bars_table.version().parts
    increment_df = make_df(
        spark, PRICE_BARS, [make_bar(symbol, "2024-01-05", 6) for symbol in "AM"]
    )
    assert (
        incremental.merge_deliveries(increment_df, bars_table, DEFAULT_DATES).n_rows
        == 2
    )
    assert (bars_table.version().kept, bars_table.version().withdrawn) == (
        original_parts,
        {},
    )


def test_cli_query_respects_as_of_date(spark, tmp_path, tables):
    output_dir = str(tmp_path / "result")
    args = ["--inputs", write_tables(tmp_path, **tables), "--as-of", "2024-01-03"]
    assert cli.main(["query", "current_bars", *args, "--output", output_dir]) == 0
    assert spark.read.parquet(output_dir).count() == 4


def test_catalogue_job_logs_skipped_series_and_rejected_responses(
    spark, store, tmp_path, tables, caplog
):
    kinds = {"UNRATE": "unemployment", "FEDFUNDS": "wages"}
    catalogue = [
        {"series_id": series_id, "indicator_kind": kind}
        for series_id, kind in kinds.items()
    ]
    tables["macro_payloads"].append(make_response("UNRATE", None, fetched=1))
    input_dir = write_tables(tmp_path, **tables, macro_series=catalogue)
    assert (
        cli.main(
            ["catalogue", "--inputs", input_dir, "--store", store.path, *AS_OF_ARGS]
        )
        == 0
    )
    assert {row.series_id for row in store.table("series_facts").read().collect()} == {
        "UNRATE"
    }
    assert "without a known kind, such as 'FEDFUNDS'" in caplog.text
    assert "rejected 1 responses as bad_json" in caplog.text


def test_macro_facts_are_sorted_by_date_before_load(spark, tmp_path, tables):
    target_table = Mock()
    target_table.replace = lambda df, run_id: [row.date for row in df.collect()]
    inputs = Inputs(spark, write_tables(tmp_path, **tables))
    dates = nightly.refresh_macro(inputs, target_table, DEFAULT_DATES)
    assert len(dates) == 96 and dates == sorted(dates)


def test_restart_reruns_only_failed_branch(spark, store, tmp_path, tables):
    setup.create_missing_tables(store)
    incomplete_tables = tables | {"macro_payloads": make_national_responses()[:2]}
    first_run, second_run = (
        nightly.run_nightly(
            Inputs(spark, write_tables(tmp_path / name, **input_tables)),
            store,
            DEFAULT_DATES,
            run_id="n1",
        )
        for name, input_tables in [("lacking", incomplete_tables), ("whole", tables)]
    )
    assert [result.outcome for result in first_run] == ["loaded", "failed"]
    assert [result.outcome for result in second_run] == ["skipped", "loaded"]
    assert "UNRATE" in str(first_run[1].error)


def test_duplicate_symbol_id_with_overlapping_dates_fails_price_load(
    spark, store, tmp_path, tables
):
    setup.create_missing_tables(store)
    inputs = Inputs(
        spark, write_tables(tmp_path, **tables | {"markets": [make_market(1, "M")]})
    )
    price_result, macro_result = nightly.run_nightly(inputs, store, DEFAULT_DATES)
    assert isinstance(price_result.error, KeyViolationError)
    assert macro_result.outcome == "loaded"
    assert feature_matrix(spark, inputs.folder).isEmpty()


def test_price_refresh_optionally_tolerates_one_unreadable_listing_source(
    spark, store, tmp_path, tables
):
    input_dir = write_tables(tmp_path, **tables)
    table = store.create(PRICE_FACTS)
    # Synthetic test file, intentionally corrupt.
    (tmp_path / "damaged").write_text("not parquet")
    one_unreadable = Inputs(spark, input_dir, {"markets": f"{input_dir}/damaged"})
    both_unreadable = Inputs(
        spark,
        input_dir,
        {"markets": f"{input_dir}/damaged", "stocks": f"{input_dir}/absent"},
    )
    assert (
        nightly.run_nightly(one_unreadable, store, DEFAULT_DATES)[0].outcome == "failed"
    )
    nightly.refresh_prices(
        one_unreadable, table, DEFAULT_DATES, tolerate_unreadable_list=True
    )
    with pytest.raises(SourceError):
        nightly.refresh_prices(
            both_unreadable, table, DEFAULT_DATES, tolerate_unreadable_list=True
        )
    assert read_stored_ids(table) == {1}


def test_incremental_refresh_recovers_from_failure_between_loads(
    spark, store, tmp_path, tables, monkeypatch
):
    inputs = Inputs(spark, write_tables(tmp_path, **tables))
    listings_df = inputs.listings()
    bars_table = store.create(BARS)
    facts_table = store.create(PRICE_FACTS)
    incremental.refresh_changed(
        inputs.read(PRICE_BARS), listings_df, bars_table, facts_table, DEFAULT_DATES
    )
    revision_df = make_df(
        spark, PRICE_BARS, [make_bar("A", "2024-01-03", None, fetched=1)]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(bars_table, "upsert", lambda *args: 1 / 0)
        incremental.refresh_changed(
            revision_df, listings_df, bars_table, facts_table, DEFAULT_DATES
        )
    incremental.refresh_changed(
        revision_df, listings_df, bars_table, facts_table, DEFAULT_DATES
    )

    expected_bars_df = current_bars(
        inputs.read(PRICE_BARS).union(revision_df), DEFAULT_DATES
    )
    assert_same_rows(bars_table.read(), expected_bars_df)
    assert_same_rows(
        facts_table.read(), price_facts(expected_bars_df, listings_df, DEFAULT_DATES)
    )


def test_incremental_refresh_rejects_bar_causing_duplicate_fact_key(
    spark, store, tmp_path, tables
):
    inputs = Inputs(
        spark, write_tables(tmp_path, **tables | {"markets": [make_market(1, "NEW")]})
    )
    listings_df = inputs.listings()
    bars_table = store.create(BARS)
    facts_table = store.create(PRICE_FACTS)
    incremental.refresh_changed(
        inputs.read(PRICE_BARS), listings_df, bars_table, facts_table, DEFAULT_DATES
    )
    versions = bars_table.version(), facts_table.version()
    conflicting_df = make_df(spark, PRICE_BARS, [make_bar("NEW", "2024-01-03", 9)])
    with pytest.raises(KeyViolationError):
        incremental.refresh_changed(
            conflicting_df, listings_df, bars_table, facts_table, DEFAULT_DATES
        )
    assert (bars_table.version(), facts_table.version()) == versions


def test_bar_ingestion_casts_types_and_quarantines_invalid_records(
    spark, store, tmp_path
):
    # All records, including the malformed ones, are synthetic test data.
    fetched_at = "2025-05-05T01:02:03.456789Z"
    newer_bar = {
        "bar_id": 5,
        "symbol": "B",
        "bar_time": "2024-01-02",
        "fetched_at": fetched_at,
    }
    lines_by_format = {
        "csv": [
            ",".join(PRICE_BARS.columns),
            f'1," a,""b""",2024-01-02,1.5,NaN,,2,7,{fetched_at}',
            f"2,B,2024-01-02,1,1,1,1,1,{fetched_at}",
            f"3,B,NaT,1,1,1,1,1,{fetched_at}",
            f"4,B,2024-01-03,much,1,1,1,1,{fetched_at}",
        ],
        "json": [json.dumps(newer_bar), "{oops", "{}"],
    }
    args = ["ingest-bars", "--store", store.path, *AS_OF_ARGS]
    for file_format, records in lines_by_format.items():
        (tmp_path / file_format).mkdir()
        (tmp_path / file_format / "bars").write_text("\n".join(records) + "\n")
        args += [f"--{file_format}", str(tmp_path / file_format)]
    assert cli.main(args) == 0

    stored_df = store.table(ingest.FILE_BARS.name).read()
    actual = stored_df.select(
        "symbol", "open_price", "high_price", "file_format"
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (' a,"b"', 1.5, None, "csv"),
        ("B", None, None, "json"),
    ]
    reason_counts_df = (
        store.table(ingest.RECORD_QUARANTINE.name).read().groupBy("reason").count()
    )
    assert dict(reason_counts_df.collect()) == {"broken_record": 3, "no_date": 1}


def test_response_ingestion_parses_series_id_from_directory_name(
    spark, store, tmp_path
):
    # Both documents, including the malformed one, are synthetic test data.
    documents = {
        "a%2Fb%20%C3%A9+": '{"observations": [\n{"date": "2020-01-01", "value": ""}\n]}',
        "CUT": '{"observations": [',
    }
    for encoded_id, payload in documents.items():
        (tmp_path / "landing" / f"series-{encoded_id}").mkdir(parents=True)
        (tmp_path / "landing" / f"series-{encoded_id}" / "response.json").write_text(
            payload
        )
    args = ["--store", store.path, "--landing", str(tmp_path / "landing")]
    assert cli.main(["ingest-responses", *args]) == 0
    report = sorted(
        tuple(row)[:4] for row in ingest.build_document_report(store).collect()
    )
    assert report == [("CUT", "bad_json", 0, 0), ("a/b é+", "ok", 1, 0)]


def test_corrected_bar_file_is_removed_from_quarantine(store, tmp_path):
    (tmp_path / "csv").mkdir()
    for price, n_quarantined in [("much", 1), ("1", 0)]:
        # Synthetic test record, malformed on the first iteration.
        record = f"1,B,2024-01-02,{price},1,1,1,1,2025-05-05T01:02:03Z"
        (tmp_path / "csv" / "bars").write_text(
            f"{','.join(PRICE_BARS.columns)}\n{record}\n"
        )
        ingest.load_bar_files(
            {"csv": str(tmp_path / "csv")}, store, DEFAULT_DATES, splittable=True
        )
        assert (
            store.table(ingest.RECORD_QUARANTINE.name).read().count() == n_quarantined
        )


def test_corrected_response_is_removed_from_quarantine_and_latest_file_is_used(
    store, tmp_path
):
    series_dir = tmp_path / "landing" / "series-A"
    series_dir.mkdir(parents=True)
    # All documents, including the malformed one, are synthetic test data.
    for filename, payload, *expected in [
        ("a", "{", "bad_json", 0),
        ("a", make_monthly_payload([1]), "ok", 1),
        ("b", make_monthly_payload([1, 2]), "ok", 2),
    ]:
        (series_dir / filename).write_text(payload)
        ingest.load_response_files(str(series_dir.parent), store)
        assert [row[:3] for row in ingest.build_document_report(store).collect()] == [
            ("A", *expected)
        ]
