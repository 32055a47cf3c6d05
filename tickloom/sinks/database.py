"""JDBC sink for tables in a SQL database.

Executors write to a staging table in parallel. A single transaction then overwrites the target with
the staged rows, or merges the staged changes into it. Updates are therefore atomic for readers, and
only SQL statements go through the Spark driver's own connection.
"""

from __future__ import annotations

import os
import re
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tickloom.errors import ConfigurationError, LoadError, MissingTableError
from tickloom.folders import temporary
from tickloom.operators.keys import audit_keys
from tickloom.schemas import TableSpec
from tickloom.sinks.loads import (
    LoadResult,
    align_to_schema,
    load_failures,
    loaded_result,
    skipped_result,
)

URL_SETTING = "spark.tickloom.database.url"
URL_ENV_VAR = "TICKLOOM_DATABASE_URL"
CONNECTIONS_SETTING = "spark.tickloom.database.connections"
DEFAULT_CONNECTIONS = 4

# Keep credentials out of the JDBC URL, which can appear in error messages.
CREDENTIAL_ENV_VARS = {
    "user": "TICKLOOM_DATABASE_USER",
    "password": "TICKLOOM_DATABASE_PASSWORD",
}

# Case-sensitive database column names. A lookup table's primary key is named ID instead.
COLUMN_NAMES = {
    "symbol": "Symbol",
    "description": "Desc",
    "sector_id": "SectorID",
    "attribute_name": "Attribute",
    "date": "Date",
    "symbol_id": "SymbolID",
    "attribute_id": "AttributeID",
    "horizon": "Horizon",
    "value": "Value",
    "revision": "Revision",
}

# Numeric code for each change type, as stored in a staging table.
ACTION_CODES = {"inserted": 1, "updated": 2, "deleted": 3}


class Database:
    """JDBC client with at most ``max_connections`` open connections, each using ``properties``."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int = DEFAULT_CONNECTIONS,
    ) -> None:
        self.spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._max_connections = max_connections

    @classmethod
    def configured(cls, spark: SparkSession) -> Database:
        """Create a client from the JDBC URL in the Spark config or the environment."""
        url = spark.conf.get(URL_SETTING, None) or os.environ.get(URL_ENV_VAR)
        if not url:
            raise ConfigurationError(
                f"no database is configured: set {URL_SETTING} or {URL_ENV_VAR} to a JDBC address"
            )
        credentials = {
            name: os.environ[env_var]
            for name, env_var in CREDENTIAL_ENV_VARS.items()
            if env_var in os.environ
        }
        max_connections = spark.conf.get(CONNECTIONS_SETTING, str(DEFAULT_CONNECTIONS))
        if not re.fullmatch("[1-9][0-9]*", max_connections):
            raise ConfigurationError(
                f"{CONNECTIONS_SETTING} must be a positive whole number"
            )
        return cls(spark, url, credentials, int(max_connections))

    def create(self, spec: TableSpec) -> None:
        """Create the table with its primary key if it doesn't exist. Spark picks the column types."""
        if self.has(spec):
            return
        column_mapping = _get_column_mapping(spec)
        fields = [
            StructField(
                column_mapping[field.name], field.dataType, field.name not in spec.key
            )
            for field in spec.empty(self.spark).schema
        ]
        self._write(
            self.spark.createDataFrame([], StructType(fields)).limit(0),
            spec.name,
            "error",
        )
        primary_key = ", ".join(f'"{column_mapping[column]}"' for column in spec.key)
        with self._transaction() as statement:
            statement.executeUpdate(
                f"ALTER TABLE {spec.name} ADD PRIMARY KEY ({primary_key})"
            )

    def has(self, spec: TableSpec) -> bool:
        _validate_table_name(spec)
        with self._transaction() as statement:
            connection = statement.getConnection()
            metadata = connection.getMetaData()
            table_name = (
                spec.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else spec.name
            )
            # getTables treats the name as a LIKE pattern, where an underscore matches any character.
            tables = metadata.getTables(None, connection.getSchema(), table_name, None)
            while tables.next():
                if tables.getString("TABLE_NAME") == table_name:
                    return True
            return False

    def require(self, spec: TableSpec) -> None:
        if not self.has(spec):
            raise MissingTableError(f"the database has no table {spec.name}")

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table with tickloom column names, partitioned on its first integer key column."""
        return self._scan(spec, spec.name)

    @contextmanager
    def matching(self, spec: TableSpec, filter_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the table semi-joined with ``filter_df`` on all of that DataFrame's columns.

        ``filter_df`` is staged and joined in the database, so only matching rows are transferred.
        The result is only valid inside the ``with`` block.
        """
        join_columns = [
            _get_column_mapping(spec)[column] for column in filter_df.columns
        ]
        join_condition = " AND ".join(
            f't."{name}" = s."{name}"' for name in join_columns
        )
        with self._staged(filter_df.toDF(*join_columns)) as staging_table:
            subquery = f"(SELECT DISTINCT * FROM {staging_table}) s"
            yield self._scan(
                spec,
                f"(SELECT t.* FROM {spec.name} t JOIN {subquery} ON {join_condition}) m",
            )

    def _scan(self, spec: TableSpec, source: str) -> DataFrame:
        _validate_table_name(spec)
        column_mapping = _get_column_mapping(spec)
        partition_column = next(
            f'"{column_mapping[c]}"'
            for c in spec.key
            if spec.columns[c] in ("int", "bigint")
        )
        with self._transaction() as statement:
            bounds = statement.executeQuery(
                f"SELECT MIN({partition_column}), MAX({partition_column}) FROM {spec.name}"
            )
            bounds.next()
            lower_bound = bounds.getLong(1)
            upper_bound = bounds.getLong(2)
        options = self._properties | {"fetchsize": "10000"}
        df = self.spark.read.jdbc(
            self._url,
            source,
            partition_column,
            lower_bound,
            upper_bound,
            self._max_connections,
            properties=options,
        )
        return align_to_schema(
            df.select(*column_mapping.values()).toDF(*column_mapping), spec.columns
        )

    def replace(self, spec: TableSpec, rows: DataFrame) -> LoadResult:
        """Overwrite an existing table with ``rows``. Empty input leaves the table unchanged."""
        with load_failures(spec.name):
            if not self.has(spec) and rows.isEmpty():
                return skipped_result(spec.name)
            self.require(spec)
            target_df = self.spark.read.jdbc(
                self._url, spec.name, properties=self._properties
            )
            column_mapping = _get_column_mapping(spec)
            aligned_df = align_to_schema(
                rows.withColumnsRenamed(column_mapping), dict(target_df.dtypes)
            )
            with temporary(aligned_df) as source_df:
                audit = audit_keys(
                    source_df, [column_mapping[column] for column in spec.key]
                )
                audit.require_sound(spec.name)
                if audit.n_rows == 0:
                    return skipped_result(spec.name)
                with self._staged(source_df) as staging_table:
                    self._swap(
                        spec.name, staging_table, source_df.columns, audit.n_rows
                    )
            return loaded_result(spec.name, audit.n_rows)

    def clear(self, spec: TableSpec) -> None:
        self.require(spec)
        with self._transaction() as statement:
            statement.executeLargeUpdate(f"DELETE FROM {spec.name}")

    def apply(self, changes: Sequence[tuple[TableSpec, DataFrame]]) -> list[int]:
        """Apply materialised ``diff_rows`` results in one transaction and return their row counts.

        Other rows are left untouched. If a row to update or delete is missing, or a row to insert
        already exists, the diff is stale and none of the changes are applied.
        """
        totals, operations = [], []
        with ExitStack() as cleanup:
            for spec, changes_df in changes:
                self.require(spec)
                counts = Counter(dict(changes_df.groupBy("action").count().collect()))
                totals.append(counts.total())
                if counts:
                    staging_table = self._staged_once(
                        _to_staging_rows(spec, changes_df), counts.total(), cleanup
                    )
                    operations += _build_merge_statements(spec, staging_table, counts)
            with self._transaction() as statement:
                for sql, n_expected in operations:
                    self._change(statement, sql, n_expected)
        return totals

    def _change(self, statement: JavaObject, sql: str, n_expected: int) -> None:
        if (
            n_expected
            and (n_affected := statement.executeLargeUpdate(sql)) != n_expected
        ):
            raise LoadError(
                f"{n_affected} rows would have changed instead of {n_expected}"
            )

    def _staged_once(self, rows: DataFrame, n_rows: int, cleanup: ExitStack) -> str:
        """Stage ``rows``, deduplicate them if needed, and return the staging table name.

        A task retried after it has committed writes its rows twice, and MERGE rejects duplicates.
        """
        staging_table = cleanup.enter_context(self._staged(rows))
        with self._transaction() as statement:
            count_result = statement.executeQuery(
                f"SELECT COUNT(*) FROM {staging_table}"
            )
            count_result.next()
            if count_result.getLong(1) == n_rows:
                return staging_table
        deduped_table = cleanup.enter_context(self._staged(rows.limit(0)))
        with self._transaction() as statement:
            statement.executeLargeUpdate(
                f"INSERT INTO {deduped_table} SELECT DISTINCT * FROM {staging_table}"
            )
        return deduped_table

    def _swap(
        self, target_table: str, staging_table: str, columns: list[str], n_rows: int
    ) -> None:
        column_list = ", ".join(f'"{column}"' for column in columns)
        with self._transaction() as statement:
            count_result = statement.executeQuery(
                f"SELECT COUNT(*) FROM {staging_table}"
            )
            count_result.next()
            # Deduplicate if needed: a task retried after it has committed stages its rows twice.
            select = (
                "SELECT" if count_result.getLong(1) == n_rows else "SELECT DISTINCT"
            )
            statement.executeLargeUpdate(f"DELETE FROM {target_table}")
            n_inserted = statement.executeLargeUpdate(
                f"INSERT INTO {target_table} ({column_list}) {select} {column_list} FROM {staging_table}"
            )
            if n_inserted != n_rows:
                raise LoadError(
                    f"{n_inserted} rows reached {target_table} instead of {n_rows}"
                )

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[str]:
        table_name = f"staging_{uuid.uuid4().hex}"
        self._write(rows.limit(0), table_name, "error")
        try:
            self._write(rows, table_name, "append")
            yield table_name
        finally:
            with self._transaction() as statement:
                statement.executeUpdate(f"DROP TABLE {table_name}")

    def _write(self, rows: DataFrame, table_name: str, mode: str) -> None:
        writer = rows.write.options(
            numPartitions=self._max_connections, batchsize=10_000
        )
        writer.jdbc(self._url, table_name, mode, self._properties)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Yield a JDBC statement, committing on success and rolling back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _to_staging_rows(spec: TableSpec, changes_df: DataFrame) -> DataFrame:
    """Map changes to database column names, sorted by key so the index fills evenly."""
    select_exprs = (
        f"{column} AS `{name}`" for column, name in _get_column_mapping(spec).items()
    )
    action_codes = ", ".join(
        f"'{action}', {code}" for action, code in ACTION_CODES.items()
    )
    return changes_df.orderBy(*spec.key).selectExpr(
        *select_exprs, f"map({action_codes})[action] AS Action"
    )


def _build_merge_statements(
    spec: TableSpec, staging_table: str, counts: Counter
) -> list[tuple[str, int]]:
    """Return standard SQL statements that apply staged changes, with their expected row counts."""
    quoted_names = {
        column: f'"{name}"' for column, name in _get_column_mapping(spec).items()
    }
    merge_condition = " AND ".join(
        f"t.{quoted_names[c]} = s.{quoted_names[c]}" for c in spec.key
    )
    assignments = ", ".join(
        f"{name} = s.{name}" for c, name in quoted_names.items() if c not in spec.key
    )
    column_list = ", ".join(quoted_names.values())
    merge_sql = f"""MERGE INTO {spec.name} t USING {staging_table} s ON {merge_condition}
        WHEN MATCHED AND s."Action" = {ACTION_CODES["deleted"]} THEN DELETE
        WHEN MATCHED AND s."Action" = {ACTION_CODES["updated"]} THEN UPDATE SET {assignments}"""
    insert_sql = f"""INSERT INTO {spec.name} ({column_list})
        SELECT {column_list} FROM {staging_table} WHERE "Action" = {ACTION_CODES["inserted"]}"""
    return [
        (insert_sql, counts["inserted"]),
        (merge_sql, counts["deleted"] + counts["updated"]),
    ]


def _validate_table_name(spec: TableSpec) -> None:
    """Require a plain identifier, since table names are interpolated into SQL unquoted."""
    if not re.fullmatch("[A-Za-z][A-Za-z0-9_]*", spec.name):
        raise ConfigurationError(
            f"{spec.name!r} is no table name: use letters, digits and _"
        )


def _get_column_mapping(spec: TableSpec) -> dict[str, str]:
    return {c: "ID" if spec.key == (c,) else COLUMN_NAMES[c] for c in spec.columns}
