"""Load results, error handling and schema alignment shared by all sinks."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Literal, Protocol

from pyspark.sql import DataFrame

from tickloom.errors import LoadError, summarise_error

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The result of a load. The table is only modified when ``outcome`` is ``loaded``.

    ``n_rows`` is the number of input rows. Loads that diff against the target before writing can
    provide a breakdown in ``changes``.
    """

    table_name: str
    outcome: Literal["loaded", "skipped", "failed"]
    n_rows: int = 0
    error: Exception | None = None
    changes: DataFrame | None = None


class LoadTarget(Protocol):
    """Any table that supports an atomic overwrite."""

    def replace(self, rows: DataFrame, run_id: str | None = None) -> LoadResult: ...


def loaded_result(table_name: str, n_rows: int) -> LoadResult:
    log.info("loaded %d rows into %s", n_rows, table_name)
    return LoadResult(table_name, "loaded", n_rows)


def skipped_result(
    table_name: str, reason: str = "there are no rows to load"
) -> LoadResult:
    log.info("left %s as it is: %s", table_name, reason)
    return LoadResult(table_name, "skipped")


@contextmanager
def load_failures(table_name: str) -> Iterator[None]:
    """Log any exception raised during a load and re-raise it as a ``LoadError``."""
    try:
        yield
    except Exception as error:
        log.error(
            "the load of %s failed and changed nothing: %s",
            table_name,
            summarise_error(error),
        )
        if isinstance(error, LoadError):
            raise
        raise LoadError(
            f"the load of {table_name} failed: {summarise_error(error)}"
        ) from error


def attempt(table_name: str, job: Callable[[], LoadResult]) -> LoadResult:
    """Run a load job, returning a failed result on error so that other jobs can continue."""
    try:
        return job()
    except Exception as error:
        if not isinstance(error, LoadError):
            log.error("%s was not refreshed: %s", table_name, summarise_error(error))
        return LoadResult(table_name, "failed", error=error)


def align_to_schema(rows: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Reorder and cast columns to the target ``schema``. The column names must match."""
    if sorted(rows.columns) != sorted(schema):
        raise LoadError(
            f"the columns {rows.columns} don't match the table's {list(schema)}"
        )
    return rows.selectExpr(
        *(f"CAST(`{c}` AS {dtype}) AS `{c}`" for c, dtype in schema.items())
    )
