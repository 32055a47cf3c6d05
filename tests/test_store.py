"""Tests that table loads are atomic."""

from datetime import date, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.builders import make_df
from tickloom.errors import (
    ConfigurationError,
    KeyViolationError,
    LoadError,
    MissingTableError,
)
from tickloom.folders import Folder, get_scratch_root, temporary
from tickloom.operators.keys import KeyAudit, audit_keys
from tickloom.schemas import TableSpec
from tickloom.sinks.store import FROM_DATE, Store

SPEC = TableSpec(
    "facts", {"id": "bigint", "date": "date", "value": "double"}, ("id", "date")
)
DAY = date(2024, 1, 2)


@pytest.fixture
def rows(spark):
    return lambda *tuples: make_df(
        spark, SPEC, [dict(zip(SPEC.columns, row)) for row in tuples]
    )


@pytest.fixture
def table(store, rows):
    table = store.create(SPEC)
    table.replace(rows((1, DAY, 1.0)))
    return table


def read_sorted_rows(table) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()))


def test_replace_resolves_columns_by_name_and_preserves_reader_snapshots(table, rows):
    snapshot_df = table.read()
    result = table.replace(
        rows((2, DAY, None), (3, DAY, 3.0)).select("value", "date", "id")
    )
    assert (result.outcome, result.n_rows) == ("loaded", 2)
    assert read_sorted_rows(table) == [(2, DAY, None), (3, DAY, 3.0)]
    assert snapshot_df.count() == 1
    (superseded,) = table.superseded_folders(versions_kept=1)
    assert all(
        file.startswith(f"file://{superseded}/") for file in snapshot_df.inputFiles()
    )
    assert table.superseded_folders(versions_kept=2) == []


def test_empty_and_failed_loads_leave_rows_and_files_unchanged(table, rows, caplog):
    files_before = sorted(Path(table.path).rglob("*"))
    valid_df = rows((2, DAY, 2.0))
    assert table.replace(valid_df.limit(0)).outcome == "skipped"
    for invalid_df, error in [
        (valid_df.union(valid_df), KeyViolationError),
        (rows((2, None, 2.0)), KeyViolationError),
        (valid_df.drop("value"), LoadError),
        (
            valid_df.selectExpr(
                "id", "date", "double(raise_error(string(rand()))) AS value"
            ),
            LoadError,
        ),
    ]:
        with pytest.raises(error):
            table.replace(invalid_df)
    assert read_sorted_rows(table) == [(1, DAY, 1.0)]
    assert sorted(Path(table.path).rglob("*")) == files_before
    assert caplog.text.count("failed and changed nothing") == 4


def test_load_does_not_create_missing_table(store, rows):
    with pytest.raises(MissingTableError):
        store.table("absent").replace(rows((1, DAY, 1.0)))
    assert store.table("absent").replace(rows()).outcome == "skipped"
    assert not Path(store.path, "absent").exists()


def test_creating_existing_table_is_noop(store, table):
    assert read_sorted_rows(store.create(TableSpec(SPEC.name, {"other": "int"}))) == [
        (1, DAY, 1.0)
    ]


def test_upsert_writes_only_incoming_rows_when_keys_span_all_files(spark, table, rows):
    table.replace(rows(*((i, DAY, 1.0) for i in range(40))).repartitionByRange(4, "id"))
    files_before = set(table.read().inputFiles())
    table.upsert(rows(*((i, DAY, 2.0) for i in range(5, 40, 10))), ["id"])
    assert len(files_before) == 4 and files_before <= set(table.read().inputFiles())
    assert spark.read.parquet(f"{table.path}/load-*").count() == 1 + 40 + 4
    assert read_sorted_rows(table) == [(i, DAY, 1.0 + (i % 10 == 5)) for i in range(40)]


def test_later_loads_take_precedence_and_compaction_preserves_rows(table, rows):
    next_day = DAY + timedelta(1)
    table.upsert(
        rows((2, DAY, 2.0), (2, next_day, 2.5), (3, DAY, 3.0), (4, DAY, 0.0)), SPEC.key
    )
    assert table.version().withdrawn == {}
    table.upsert(rows((4, DAY, 4.0)), SPEC.key)
    assert (
        table.upsert(rows(), ["id"], dropping=rows((3, None, None))).outcome == "loaded"
    )
    table.upsert(rows((2, DAY, 9.0)), ["id"], "last")
    flagged_rows = (
        table.read_flagging_last_load("new").select("id", "value", "new").collect()
    )
    assert sorted(flagged_rows) == [(1, 1.0, False), (2, 9.0, True), (4, 4.0, False)]
    expected = read_sorted_rows(table)
    table.compact()
    assert read_sorted_rows(table) == expected and table.was_loaded_by("last")
    assert len(table.version().folders) == 1


def test_small_loads_are_compacted_without_rewriting_base_part(
    table, rows, monkeypatch
):
    monkeypatch.setattr("tickloom.sinks.store.MAX_PARTS", 3)
    (base_part,) = table.version().parts
    for row in [(1, DAY, 2.0), (2, DAY, 3.0), (2, DAY, 4.0)]:
        table.upsert(rows(row), ["id"])
    assert (
        table.version().parts[2:] == [base_part] and len(table.version().withdrawn) == 2
    )
    assert read_sorted_rows(table) == [(1, DAY, 2.0), (2, DAY, 4.0)]


def test_transaction_commits_rows_and_companion_tables_atomically(table, rows):
    companion_spec = TableSpec("side", SPEC.columns)
    next_day = DAY + timedelta(1)
    files_before = sorted(Path(table.path).rglob("*"))
    for should_commit in (False, True):
        assert sorted(Path(table.path).rglob("*")) == files_before
        with table.begin() as transaction:
            transaction.replace(
                rows((2, DAY, 2.0), (2, next_day, 2.0), (3, next_day, 3.0))
            )
            delete_range_df = rows((2, next_day, None)).selectExpr(
                "id", f"date AS {FROM_DATE}"
            )
            transaction.patch(rows((2, next_day + timedelta(1), 4.0)), delete_range_df)
            transaction.companion(companion_spec).replace(rows((9, DAY, 9.0)))
            assert read_sorted_rows(table) == [(1, DAY, 1.0)]
            if should_commit:
                transaction.commit()
    table.compact()
    assert [row[2] for row in read_sorted_rows(table)] == [2.0, 4.0, 3.0]
    assert read_sorted_rows(table.begin().companion(companion_spec)) == [(9, DAY, 9.0)]
    assert not any("side" in Path(path).name for path in table.superseded_folders(1))


def test_commit_fails_after_concurrent_load(table, rows):
    with table.begin() as transaction, pytest.raises(LoadError, match="meantime"):
        table.replace(rows((2, DAY, 2.0)))
        transaction.commit()
    assert read_sorted_rows(table) == [(2, DAY, 2.0)]


def test_rejects_loads_that_could_duplicate_existing_keys(table, rows):
    with pytest.raises(ValueError):
        table.upsert(rows((1, DAY, 2.0)), ["value"])
    with pytest.raises(ValueError):
        table.append(rows((1, DAY, 2.0)))


def test_load_is_idempotent_per_run_id(store, rows):
    ledger = store.create(TableSpec("ledger", SPEC.columns))
    outcomes = [ledger.append(rows((1, DAY, 1.0)), run_id).outcome for run_id in "aab"]
    assert outcomes == ["loaded", "skipped", "loaded"]
    assert ledger.read().count() == 2


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("note", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "second")
    assert (folder.names(), folder.read_text("note")) == (["note"], "first")


def test_temporary_files_are_deleted_on_context_exit(rows):
    with temporary(rows((1, DAY, 1.0))) as temp_df:
        file = Path(temp_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.parent.exists()


def test_store_requires_path(spark):
    with pytest.raises(ConfigurationError):
        Store(spark, None)


def test_key_audit_is_exact_across_date_buckets(rows):
    unique_rows = [
        (1, date(1970, 1, 1) + timedelta(days), 0.0) for days in range(-130, 130)
    ]
    input_df = rows(
        *unique_rows,
        *unique_rows[::64],
        unique_rows[0],
        (None, DAY, 0.0),
        (1, None, 0.0),
    )
    assert audit_keys(input_df, SPEC.key) == KeyAudit(268, 2, 6)
    assert audit_keys(input_df, ["id"]) == KeyAudit(268, 1, 266)


def test_scratch_root_does_not_fall_back_to_local_directory_on_cluster():
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert get_scratch_root(session) == "hdfs:///shared"
    session.conf = {}
    with pytest.raises(ConfigurationError):
        get_scratch_root(session)


def test_store_without_history_deletes_only_its_own_superseded_loads(
    spark, store, table, rows
):
    snapshot_df = table.read()
    no_history_store = Store(spark, store.path, keep_history=False)
    for value in (2.0, 3.0):
        no_history_store.table(SPEC.name).replace(rows((1, DAY, value)))
    with pytest.raises(KeyViolationError):
        no_history_store.table(SPEC.name).replace(rows((1, None, 4.0)))
    assert read_sorted_rows(table) == [(1, DAY, 3.0)] and snapshot_df.collect() == [
        (1, DAY, 1.0)
    ]
    assert len(list(Path(table.path).glob("load-*"))) == 2


def test_store_without_history_purges_deleted_rows_and_preserves_load_numbers(
    spark, rows
):
    partitioned_spec = TableSpec(SPEC.name, SPEC.columns, SPEC.key, by_year=True)
    table = Store.scratch(spark, keep_history=False).create(partitioned_spec)
    stored_counts = []
    table.replace(rows(*((n, DAY, 1.0) for n in range(6))))
    for value, ids in [(2.0, [0]), (3.0, [1, 2, 3])]:
        with table.begin() as transaction:
            updates_df = rows(*((n, DAY, value) for n in ids))
            transaction.patch(updates_df, updates_df.select("id"))
            transaction.commit()
        files = map(str, Path(table.path).glob("load-*/*/*.parquet"))
        stored_counts.append(spark.read.parquet(*files).count())
    assert stored_counts == [7, 6]
    actual = sorted(table.read_numbering_loads("load").collect())
    assert [row[2:] for row in actual] == [(2.0, 2), *[(3.0, 3)] * 3, *[(1.0, 0)] * 2]
