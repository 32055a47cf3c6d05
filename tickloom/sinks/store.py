"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, so a failure in between loses the table. Instead,
each load writes a new folder, validates it, and then publishes a small manifest listing the data
folders. Readers use the latest manifest and never see partial writes::

    STORE/TABLE/versions/0000000002.json
    STORE/TABLE/load-<random>/part-*.parquet

Upserts are merge-on-read, so their cost scales with the size of the change. Each writes its rows and
a small table of tombstones (deleted keys), both tagged with the version number. Readers filter out
older rows with those keys. ``compact`` rewrites the table into a single folder.

A table supports one writer at a time. Published files are immutable. They are only deleted by a
store with history disabled, and only if that store wrote them.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field, fields, replace
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, lit

from tickloom.errors import ConfigurationError, LoadError, MissingTableError
from tickloom.folders import COMPACT_CODEC, Folder, UniqueFolder, create_scratch_folder
from tickloom.functions.calendar import date_literal
from tickloom.functions.clauses import aggregate, with_columns
from tickloom.operators.bloom import bloom_filter
from tickloom.operators.joins import MAX_BROADCAST_KEYS, filter_to_range_of
from tickloom.operators.keys import audit_keys
from tickloom.schemas import TableSpec
from tickloom.settings import shuffle_cleanup_enabled
from tickloom.sinks import layouts
from tickloom.sinks.layouts import YEAR
from tickloom.sinks.loads import (
    LoadResult,
    align_to_schema,
    load_failures,
    loaded_result,
    skipped_result,
)

# Once a table has this many data folders, all but the oldest are compacted before adding another.
MAX_PARTS = 200

# With history disabled, a commit rewrites earlier loads once their deleted fraction exceeds this.
MAX_DELETED_FRACTION = 1 / 3

# Tombstone column for range deletes: matches rows on or after this date.
FROM_DATE = "from_date"

# Called after this process publishes a version of any table. Listeners must not raise.
commit_listeners: list[Callable[[Table], None]] = []

_LOAD_COLUMN = "_load"


@dataclass(frozen=True)
class TableVersion:
    """The manifest for one snapshot of a table.

    ``written`` names the data folder from the latest load, and ``kept`` those from earlier loads.
    ``withdrawn`` maps each tombstone folder to its key columns. ``years`` is None unless the table
    is partitioned by year, and ``n_buckets`` is None unless the oldest folder is bucketed. A job
    can tag a load with a ``run_id`` to detect after a restart that it has already completed.
    For ``companions`` and ``notes``, see ``Table.begin``.
    """

    number: int
    columns: dict[str, str]
    key: list[str]
    written: list[str] = field(default_factory=list)
    kept: list[str] = field(default_factory=list)
    run_id: str | None = None
    withdrawn: dict[str, list[str]] = field(default_factory=dict)
    n_withdrawn: int = 0
    years: list[int] | None = None
    n_buckets: int | None = None
    companions: dict[str, TableVersion] = field(default_factory=dict)
    notes: dict[str, str | None] = field(default_factory=dict)

    @classmethod
    def empty(cls, spec: TableSpec) -> TableVersion:
        return cls(
            0, dict(spec.columns), list(spec.key), years=[] if spec.by_year else None
        )

    @classmethod
    def parse(cls, manifest: dict) -> TableVersion:
        known_fields = {
            f.name: manifest[f.name] for f in fields(cls) if f.name in manifest
        }
        auxiliary_versions = {
            name: cls.parse(entry)
            for name, entry in manifest.get("companions", {}).items()
        }
        return cls(**known_fields | {"companions": auxiliary_versions})

    @property
    def parts(self) -> list[str]:
        """The data folders, newest first."""
        return self.written + self.kept

    @property
    def folders(self) -> set[str]:
        table_folders = {*self.parts, *self.withdrawn}
        return table_folders.union(
            *(auxiliary.folders for auxiliary in self.companions.values())
        )

    def emptied(self) -> TableVersion:
        years = None if self.years is None else []
        return TableVersion(
            self.number, self.columns, self.key, run_id=self.run_id, years=years
        )


class Table:
    """A versioned Parquet table. A failed load raises ``LoadError`` and leaves it unchanged.

    If ``tracked_folders`` is given, new folders are added to it and deleted once superseded.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_path: str,
        name: str,
        tracked_folders: list[UniqueFolder] | None = None,
    ) -> None:
        self._expiring = tracked_folders
        self.spark = spark
        self.name = name
        self.path = f"{store_path}/{name}"
        self._versions = Folder(spark, f"{self.path}/versions")

    def exists(self) -> bool:
        return self._versions.last("*.json") is not None

    def create(self, spec: TableSpec) -> Table:
        """Create an empty table if it doesn't exist. An existing table is left unchanged."""
        if not self.exists():
            self._publish(TableVersion.empty(spec))
        return self

    def version(self) -> TableVersion:
        latest_manifest = self._versions.last("*.json")
        if latest_manifest is None:
            raise MissingTableError(f"there is no table {self.name} at {self.path}")
        return self._read_version(latest_manifest)

    def read(self, since: date | None = None, until: date | None = None) -> DataFrame:
        """Read the current snapshot. Later loads don't affect the returned DataFrame.

        ``since`` and ``until`` are inclusive date bounds. If the table is partitioned by year,
        partitions outside that range are pruned.
        """
        df = self.read_with_year()
        for comparison, bound in ((">=", since), ("<=", until)):
            if bound is not None:
                partition_filter = (
                    f"{YEAR} {comparison} {bound.year}"
                    if YEAR in df.columns
                    else "true"
                )
                df = df.filter(
                    f"date {comparison} {date_literal(bound)} AND {partition_filter}"
                )
        return df.drop(YEAR)

    def read_with_year(self) -> DataFrame:
        """Read the table, including the year partition column if it has one."""
        version = self.version()
        return self._rows(version, version.parts).drop(_LOAD_COLUMN)

    def read_numbering_loads(self, version_column: str) -> DataFrame:
        """Read the table with the version that added each row, or 0 for rows from an overwrite."""
        version = self.version()
        version_expr = f"coalesce({_LOAD_COLUMN}, 0) AS {version_column}"
        return self._rows(version, version.parts).selectExpr(
            *version.columns, version_expr
        )

    def read_flagging_last_load(self, flag_column: str) -> DataFrame:
        """Read the table with a boolean column that flags rows from the latest load."""
        version = self.version()
        latest_df = with_columns(
            self._rows(version, version.written), **{flag_column: "true"}
        )
        earlier_df = with_columns(
            self._rows(version, version.kept), **{flag_column: "false"}
        )
        return latest_df.union(earlier_df).select(*version.columns, flag_column)

    def n_stored_rows(self) -> int:
        """Count this version's physical rows, including tombstoned ones, without reading columns."""
        version = self.version()
        return self._scan(replace(version, n_buckets=None), version.parts).count()

    def was_loaded_by(self, run_id: str | None) -> bool:
        """Return whether the latest load used ``run_id``. A load that repeats it is skipped."""
        return run_id is not None and self.version().run_id == run_id

    def replace(
        self, rows: DataFrame, run_id: str | None = None, n_buckets: int | None = None
    ) -> LoadResult:
        """Overwrite the table with ``rows``. Empty input leaves the table unchanged.

        If ``n_buckets`` is set, the data is bucketed for windows and joins on the first key column.
        """
        return self._load(rows, run_id, adds=False, n_buckets=n_buckets)

    def append(self, rows: DataFrame, run_id: str | None = None) -> LoadResult:
        """Append ``rows`` to a table that has no primary key."""
        if self.version().key:
            raise ValueError(
                f"{self.name} has a key, which an append could repeat; use upsert"
            )
        return self._load(rows, run_id, adds=True)

    def upsert(
        self,
        rows: DataFrame,
        on: Sequence[str],
        run_id: str | None = None,
        *,
        dropping: DataFrame | None = None,
    ) -> LoadResult:
        """Insert ``rows``, replacing existing rows that match on the key columns in ``on``.

        Existing rows that match ``dropping`` are also deleted, even if ``rows`` is empty.
        """
        primary_key = self.version().key
        if not on or not set(on) <= set(primary_key):
            raise ValueError(
                f"an upsert matches on columns of the key {primary_key}, not on {list(on)}"
            )

        def build_tombstones(staged_df: DataFrame) -> list[DataFrame]:
            keys = staged_df.select(*on)
            if "date" in on:
                # New dates replace no rows, so their tombstones would only add cost to every read.
                keys = filter_to_range_of(self.read(), keys, "date").join(
                    keys, list(on), "left_semi"
                )
            delete_keys = keys.limit(0) if dropping is None else dropping
            return [keys.select(*on).union(delete_keys.select(*on)).distinct()]

        return self._load(rows, run_id, adds=True, keys_to_withdraw=build_tombstones)

    def begin(self) -> Transaction:
        """Start a transaction that commits multiple loads as one version.

        The version can include auxiliary tables that record lineage (``companions``) and metadata
        (``notes``). A load outside a transaction clears both, since they would be stale.
        """
        return Transaction(self)

    def compact(self) -> None:
        """Rewrite the live rows into one folder, so readers have no tombstones to apply."""
        with self.begin() as transaction, load_failures(self.name):
            staged_tables = [transaction, *transaction.companions.values()]
            if any([table.fold() for table in staged_tables]):
                transaction.commit()

    def superseded_folders(self, versions_kept: int = 2) -> list[str]:
        """List folders that the latest ``versions_kept`` versions don't reference, for cleanup."""
        if versions_kept < 1:
            raise ValueError("the current version is always kept")
        folders_by_version = [
            self._read_version(name).folders for name in self._versions.names()
        ]
        unreferenced = (
            set()
            .union(*folders_by_version)
            .difference(*folders_by_version[-versions_kept:])
        )
        return [f"{self.path}/{folder}" for folder in sorted(unreferenced)]

    def _load(
        self,
        rows: DataFrame,
        run_id: str | None,
        adds: bool,
        keys_to_withdraw: Callable[
            [DataFrame], Sequence[DataFrame]
        ] = lambda staged_df: (),
        n_buckets: int | None = None,
    ) -> LoadResult:
        with (
            load_failures(self.name),
            shuffle_cleanup_enabled(self.spark),
            shuffle_cleanup_enabled(rows.sparkSession),
        ):
            if not self.exists() and rows.isEmpty():
                return skipped_result(self.name)
            if self.was_loaded_by(run_id):
                return skipped_result(self.name, f"{run_id} is already in it")
            with ExitStack() as rollback:
                base = self.version() if adds else self.version().emptied()
                if len(base.parts) >= MAX_PARTS:
                    base = self._with_small_loads_merged(base, rollback)
                version_tag = {_LOAD_COLUMN: str(base.number + 1)} if adds else {}
                versioned_df = with_columns(
                    align_to_schema(rows, base.columns), **version_tag
                )
                version = self._with_rows(base, versioned_df, rollback, n_buckets)
                staged_df = self._scan(
                    replace(version, n_buckets=None), version.written
                )
                n_rows = self._audited_count(staged_df, base.key)
                for keys in keys_to_withdraw(staged_df) if base.parts else ():
                    version = self._without(
                        version, with_columns(keys, **version_tag), rollback
                    )
                if n_rows == 0 and version.n_withdrawn == base.n_withdrawn:
                    return skipped_result(self.name)
                rollback.pop_all()
            next_number = base.number + 1
            self._publish(
                replace(
                    version, number=next_number, run_id=run_id, companions={}, notes={}
                )
            )
            return (
                LoadResult(self.name, "loaded")
                if n_rows is None
                else loaded_result(self.name, n_rows)
            )

    def _audited_count(self, staged_df: DataFrame, key: Sequence[str]) -> int | None:
        audit = audit_keys(staged_df, key)
        audit.require_sound(self.name)
        return audit.n_rows

    def _new_folder(self, prefix: str, rollback: ExitStack) -> UniqueFolder:
        folder = UniqueFolder(self.spark, self.path, prefix)
        rollback.callback(folder.discard)
        if self._expiring is not None:
            self._expiring.append(folder)
        return folder

    def _with_rows(
        self,
        base: TableVersion,
        rows: DataFrame,
        rollback: ExitStack,
        n_buckets: int | None = None,
    ) -> TableVersion:
        folder = self._new_folder("load", rollback)
        layout = {}
        if base.years is not None:
            layout["years"] = sorted(
                {*base.years, *layouts.write_by_year(rows, folder)}
            )
        elif n_buckets:
            layouts.write_bucketed(rows, folder, base.key, n_buckets)
            layout["n_buckets"] = n_buckets
        else:
            rows.write.parquet(folder.path, compression=COMPACT_CODEC)
        return replace(base, written=[folder.name], kept=base.parts, **layout)

    def _without(
        self, base: TableVersion, keys: DataFrame, rollback: ExitStack
    ) -> TableVersion:
        folder = self._new_folder("withdrawn", rollback)
        if not (n_keys := folder.fill(keys).count()):
            folder.discard()
            return base
        tombstone_folders = base.withdrawn | {
            folder.name: keys.drop(_LOAD_COLUMN).columns
        }
        return replace(
            base, withdrawn=tombstone_folders, n_withdrawn=base.n_withdrawn + n_keys
        )

    def _with_small_loads_merged(
        self, base: TableVersion, rollback: ExitStack
    ) -> TableVersion:
        *incremental_parts, oldest_part = base.parts
        compacted = replace(
            base, written=[oldest_part], kept=[], withdrawn={}, n_withdrawn=0
        )
        for keys in self._withdrawn_keys(base):
            latest_keys = aggregate(
                keys,
                keys.drop(_LOAD_COLUMN).columns,
                **{_LOAD_COLUMN: f"max({_LOAD_COLUMN})"},
            )
            compacted = self._without(compacted, latest_keys, rollback)
        return self._with_rows(
            compacted, self._rows(base, incremental_parts).drop(YEAR), rollback
        )

    def _rows(self, version: TableVersion, parts: Sequence[str]) -> DataFrame:
        """Read ``parts`` with their version column, excluding rows deleted by a later load.

        If there are too many tombstones to broadcast, only Bloom filter matches are shuffled.
        """
        df = self._scan(version, parts)
        tombstones = self._withdrawn_keys(version)
        if version.n_withdrawn <= MAX_BROADCAST_KEYS:
            return reduce(_apply_tombstones, map(broadcast, tombstones), df)
        filters = (
            bloom_filter(k, ", ".join(k.drop(_LOAD_COLUMN, FROM_DATE).columns))
            for k in tombstones
        )
        maybe_deleted = reduce(or_, filters)
        retained_df = reduce(_apply_tombstones, tombstones, df.filter(maybe_deleted))
        if version.n_buckets:
            retained_df = retained_df.repartition(version.n_buckets, version.key[0])
        return df.filter(~maybe_deleted).union(retained_df)

    def _withdrawn_keys(self, version: TableVersion) -> list[DataFrame]:
        """Return one tombstone DataFrame for each set of key columns used in deletes."""
        dtypes = version.columns | {FROM_DATE: "date", _LOAD_COLUMN: "int"}
        paths_by_schema = {}
        for folder, key_columns in version.withdrawn.items():
            ddl = TableSpec(
                folder,
                {column: dtypes[column] for column in (*key_columns, _LOAD_COLUMN)},
            ).ddl
            paths_by_schema.setdefault(ddl, []).append(f"{self.path}/{folder}")
        return [
            self.spark.read.schema(ddl).parquet(*paths)
            for ddl, paths in paths_by_schema.items()
        ]

    def _scan(self, version: TableVersion, parts: Sequence[str]) -> DataFrame:
        spec = TableSpec(self.name, version.columns | {_LOAD_COLUMN: "int"})
        paths = [f"{self.path}/{part}" for part in parts]
        if not parts:
            return with_columns(
                spec.empty(self.spark), **({} if version.years is None else {YEAR: "0"})
            )
        if version.years is not None:
            return layouts.read_by_year(self.spark, spec.ddl, paths)
        if not version.n_buckets or parts[-1] != version.parts[-1]:
            return self.spark.read.schema(spec.ddl).parquet(*paths)
        oldest_folder = Folder(self.spark, paths[-1])
        bucketed_df = layouts.read_bucketed(
            self.spark, spec.ddl, oldest_folder, version.key, version.n_buckets
        )
        if len(parts) == 1:
            return bucketed_df
        # A union preserves partitioning shared by all inputs, so only incremental rows are shuffled.
        incremental_df = self._scan(version, parts[:-1])
        return incremental_df.repartition(version.n_buckets, version.key[0]).union(
            bucketed_df
        )

    def _read_version(self, name: str) -> TableVersion:
        return TableVersion.parse(json.loads(self._versions.read_text(name)))

    def _publish(self, version: TableVersion) -> None:
        self._versions.publish_text(
            f"{version.number:010d}.json", json.dumps(asdict(version))
        )
        for listener in list(commit_listeners):
            listener(self)
        for folder in [
            tracked
            for tracked in self._expiring or ()
            if tracked.name not in version.folders
        ]:
            self._expiring.remove(folder)
            folder.discard()


class StagedTable(Table):
    """A table whose loads aren't visible to other readers until the transaction commits."""

    def __init__(
        self,
        parent: Table,
        name: str,
        version: TableVersion,
        staged_folders: list[UniqueFolder],
    ) -> None:
        self.spark = parent.spark
        self.name = name
        self.path = parent.path
        self._version = version
        self._made = staged_folders
        self._expiring = parent._expiring

    def exists(self) -> bool:
        return True

    def version(self) -> TableVersion:
        return self._version

    def patch(self, rows: DataFrame, *dropping: DataFrame) -> LoadResult:
        """Insert ``rows`` and delete existing rows that match any DataFrame in ``dropping``.

        Unlike an upsert, this reads no existing data, so the caller must supply every replaced key.
        """
        return self._load(
            rows, None, adds=True, keys_to_withdraw=lambda staged_df: dropping
        )

    def fold(self) -> bool:
        """Compact the data into one folder and return whether compaction was needed."""
        base = self._version
        if base.kept:
            compacted = self._with_rows(
                base.emptied(), self.read(), ExitStack(), base.n_buckets
            )
            self._publish(replace(compacted, number=base.number + 1))
        return bool(base.kept)

    def _new_folder(self, prefix: str, rollback: ExitStack) -> UniqueFolder:
        folder = super()._new_folder(prefix, rollback)
        self._made.append(folder)
        return folder

    def _publish(self, version: TableVersion) -> None:
        self._version = version


class AuxiliaryTable(StagedTable):
    """A table derived by the job itself, so keys aren't validated and empty loads are allowed."""

    def _audited_count(self, staged_df: DataFrame, key: Sequence[str]) -> None:
        return None

    def _new_folder(self, prefix: str, rollback: ExitStack) -> UniqueFolder:
        return super()._new_folder(f"{self.name}-{prefix}", rollback)


class Transaction(StagedTable):
    """Staged changes to a snapshot of a table and its auxiliary tables, discarded unless committed."""

    def __init__(self, parent: Table) -> None:
        self._owner, self._base = parent, parent.version()
        super().__init__(parent, parent.name, self._base, [])
        self.notes = dict(self._base.notes)
        self.companions = {
            name: AuxiliaryTable(parent, name, version, self._made)
            for name, version in self._base.companions.items()
        }

    def __enter__(self) -> Transaction:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for folder in self._made:
            folder.discard()

    def companion(self, spec: TableSpec) -> AuxiliaryTable:
        """Return the auxiliary table for ``spec``, creating an empty one if it doesn't exist."""
        empty_table = AuxiliaryTable(
            self._owner, spec.name, TableVersion.empty(spec), self._made
        )
        return self.companions.setdefault(spec.name, empty_table)

    def commit(self, run_id: str | None = None) -> None:
        """Publish all staged loads atomically. If ``run_id`` is omitted, keep the previous one."""
        if (
            self._expiring is not None
            and self._version.n_withdrawn > self._base.n_withdrawn
        ):
            with load_failures(self.name):
                self._shed_withdrawn_rows()
        version = replace(
            self._version,
            number=max(self._version.number, self._base.number + 1),
            run_id=run_id or self._base.run_id,
            companions={
                name: table.version() for name, table in self.companions.items()
            },
            notes=self.notes,
        )
        with load_failures(self.name):
            if self._owner.version().number != self._base.number:
                raise LoadError(f"another job has changed {self.name} in the meantime")
            # Disable rollback: from here the version may be published even if an error is raised.
            self._made.clear()
            self._owner._publish(version)

    def _shed_withdrawn_rows(self) -> None:
        """Purge deleted rows from earlier loads once they exceed ``MAX_DELETED_FRACTION``.

        Live rows keep their version numbers, and the latest load isn't rewritten.
        """
        base = self._version
        live_df = self._rows(base, base.kept).drop(YEAR)
        if (
            live_df.count()
            < (1 - MAX_DELETED_FRACTION) * self._scan(base, base.kept).count()
        ):
            rewritten_parts = self._with_rows(
                base, live_df, ExitStack(), base.n_buckets
            ).written
            self._publish(
                replace(base, kept=rewritten_parts, withdrawn={}, n_withdrawn=0)
            )


class Store:
    """A collection of tables under one root folder.

    If ``keep_history`` is false, folders written through this instance are deleted once the latest
    version stops referencing them. A DataFrame is then only valid until its table's next load.
    """

    def __init__(
        self, spark: SparkSession, path: str | None, keep_history: bool = True
    ) -> None:
        if not path:
            raise ConfigurationError(
                "no target is configured: name the folder of the store"
            )
        self.spark = spark
        self.path = path.rstrip("/")
        self._expiring: dict[str, list[UniqueFolder]] | None = (
            None if keep_history else {}
        )

    @classmethod
    def scratch(
        cls, spark: SparkSession, *specs: TableSpec, keep_history: bool = True
    ) -> Store:
        """Create a store of empty tables in the shared scratch folder, isolated from live stores."""
        store = cls(spark, create_scratch_folder(spark, "store").path, keep_history)
        for spec in specs:
            store.create(spec)
        return store

    def table(self, name: str) -> Table:
        tracked_folders = (
            None if self._expiring is None else self._expiring.setdefault(name, [])
        )
        return Table(self.spark, self.path, name, tracked_folders)

    def tables(self) -> list[Table]:
        candidates = map(self.table, Folder(self.spark, self.path).names())
        return [table for table in candidates if table.exists()]

    def create(self, spec: TableSpec) -> Table:
        return self.table(spec.name).create(spec)


def _apply_tombstones(rows: DataFrame, keys: DataFrame) -> DataFrame:
    join_conditions = [
        rows["date"] >= keys[c] if c == FROM_DATE else rows[c] == keys[c]
        for c in keys.drop(_LOAD_COLUMN).columns
    ]
    is_older = coalesce(rows[_LOAD_COLUMN], lit(0)) < keys[_LOAD_COLUMN]
    return rows.join(keys, [*join_conditions, is_older], "left_anti")
