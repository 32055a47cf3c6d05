"""Tests for JDBC publishing, using the embedded Derby database that ships with Spark."""

import uuid
from dataclasses import replace
from datetime import date

import pytest

from tests.builders import (
    make_df,
    make_price_history,
    make_market,
    make_national_responses,
    make_stock,
    write_tables,
)
from tests.comparison import assert_same_rows
from tickloom import cli
from tickloom.dates import DEFAULT_DATES
from tickloom.errors import ConfigurationError, KeyViolationError, LoadError
from tickloom.features.price_facts import price_facts
from tickloom.operators.changes import diff_rows
from tickloom.schemas import MACRO_FACTS, PRICE_FACTS, STOCKS
from tickloom.sinks.database import (
    CONNECTIONS_SETTING,
    CREDENTIAL_ENV_VARS,
    URL_ENV_VAR,
    Database,
)
from tickloom.sources.inputs import Inputs


@pytest.fixture
def database(spark, monkeypatch):
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    monkeypatch.setenv(
        URL_ENV_VAR, f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
    )
    return Database.configured(spark)


def make_facts_df(spark, *horizons: int):
    rows = [
        {"date": date(2024, 1, 1), "attribute_id": 17, "horizon": h} for h in horizons
    ]
    return make_df(spark, MACRO_FACTS, rows)


def read_stored_horizons(database) -> list[int]:
    return sorted(row.horizon for row in database.read(MACRO_FACTS).collect())


def test_table_names_are_validated_and_matched_exactly(database):
    database.create(replace(MACRO_FACTS, name="macroxfacts"))
    assert not database.has(MACRO_FACTS)
    # The table name is a synthetic SQL injection attempt.
    for operation in (database.create, database.read):
        with pytest.raises(ConfigurationError):
            operation(replace(MACRO_FACTS, name="facts; DROP TABLE stocks"))


def test_connection_count_is_configurable(spark, database):
    database.create(STOCKS)
    database.replace(
        STOCKS, make_df(spark, STOCKS, [make_stock(1, "A"), make_stock(99, "B")])
    )
    try:
        spark.conf.set(CONNECTIONS_SETTING, "7")
        assert Database.configured(spark).read(STOCKS).rdd.getNumPartitions() == 7
        spark.conf.set(CONNECTIONS_SETTING, "0")
        with pytest.raises(ConfigurationError):
            Database.configured(spark)
    finally:
        spark.conf.unset(CONNECTIONS_SETTING)


def test_jdbc_url_is_required(spark, monkeypatch):
    monkeypatch.delenv(URL_ENV_VAR, raising=False)
    with pytest.raises(ConfigurationError, match=URL_ENV_VAR):
        Database.configured(spark)


def test_every_connection_uses_the_configured_user(spark, database, monkeypatch):
    # The username is a dummy value. Derby gives each user a separate schema.
    monkeypatch.setenv(CREDENTIAL_ENV_VARS["user"], "loader")
    loader_db = Database.configured(spark)
    loader_db.create(MACRO_FACTS)
    loader_db.replace(MACRO_FACTS, make_facts_df(spark, 1))
    assert read_stored_horizons(loader_db) == [1]
    assert not database.has(MACRO_FACTS)


def test_failed_or_empty_load_leaves_table_unchanged(spark, database):
    with pytest.raises(LoadError):
        database.replace(MACRO_FACTS, make_facts_df(spark, 1))
    assert not database.has(MACRO_FACTS)
    database.create(MACRO_FACTS)
    database.replace(MACRO_FACTS, make_facts_df(spark, 1, 3))
    database.create(MACRO_FACTS)
    with database._transaction() as statement:
        statement.executeUpdate('ALTER TABLE macro_facts ADD CHECK ("Horizon" < 99)')

    assert database.replace(MACRO_FACTS, make_facts_df(spark)).outcome == "skipped"
    with pytest.raises(KeyViolationError):
        database.replace(MACRO_FACTS, make_facts_df(spark, 12, 12))
    with pytest.raises(LoadError):
        database.replace(MACRO_FACTS, make_facts_df(spark, 12, 99))
    assert read_stored_horizons(database) == [1, 3]


def test_deduplicates_rows_staged_twice_by_task_retry(spark, database, monkeypatch):
    database.create(MACRO_FACTS)
    original_write = database._write
    monkeypatch.setattr(
        database, "_write", lambda df, *args: original_write(df.union(df), *args)
    )
    database.replace(MACRO_FACTS, make_facts_df(spark, 1, 3))
    assert read_stored_horizons(database) == [1, 3]


def test_full_publish_writes_price_facts_with_infinities_as_null(
    spark, database, tmp_path
):
    input_dir = write_tables(
        tmp_path,
        price_bars=make_price_history("A", [0, 1, None, 3])
        + make_price_history(" é", [5, 6]),
        stocks=[make_stock(1, "A"), make_stock(2, None)],
        markets=[make_market(3, " é")],
        macro_payloads=make_national_responses(),
    )
    assert cli.main(["create-database", "--inputs", input_dir]) == 0
    assert (
        cli.main(["publish", "--inputs", input_dir, "--as-of", "2025-06-27", "--full"])
        == 0
    )
    inputs = Inputs(spark, input_dir)
    expected = price_facts(inputs.bars(DEFAULT_DATES), inputs.listings(), DEFAULT_DATES)
    assert_same_rows(
        database.read(PRICE_FACTS), expected.replace(float("inf"), None, "value")
    )
    assert len(read_stored_horizons(database)) == 96


def test_apply_is_atomic_and_rejects_stale_changes(spark, database, monkeypatch):
    database.create(MACRO_FACTS)
    database.replace(MACRO_FACTS, make_facts_df(spark, 1, 3, 12))
    updated_facts = (
        make_facts_df(spark, 3).fillna(7.0).union(make_facts_df(spark, 12, 48))
    )
    changes = diff_rows(make_facts_df(spark, 1, 3, 12), updated_facts, MACRO_FACTS.key)
    stale_changes = diff_rows(
        make_facts_df(spark, 5), make_facts_df(spark), MACRO_FACTS.key
    )
    with pytest.raises(LoadError, match="instead of"):
        database.apply([(MACRO_FACTS, changes), (MACRO_FACTS, stale_changes)])
    assert read_stored_horizons(database) == [1, 3, 12]

    original_write = database._write
    monkeypatch.setattr(
        database, "_write", lambda df, *args: original_write(df.union(df), *args)
    )
    assert database.apply([(MACRO_FACTS, changes)]) == [3]
    stored = database.read(MACRO_FACTS).select("horizon", "value").collect()
    assert dict(stored) == {3: 7.0, 12: None, 48: None}


def test_matching_reads_only_requested_rows_for_large_key_set(spark, database):
    database.create(MACRO_FACTS)
    database.replace(MACRO_FACTS, make_facts_df(spark, *range(3000)))
    lookup_keys = make_facts_df(spark, *range(0, 3000, 3), 3, 3, 5000, None).select(
        "horizon"
    )
    with database.matching(MACRO_FACTS, lookup_keys) as matched_facts:
        assert sorted(row.horizon for row in matched_facts.collect()) == list(
            range(0, 3000, 3)
        )
