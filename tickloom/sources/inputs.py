"""Locate and read a job's input tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from tickloom.dates import RunDates
from tickloom.errors import SourceError, summarise_error
from tickloom.folders import Folder, materialized
from tickloom.functions.calendar import timestamp_literal
from tickloom.schemas import (
    LIST_TABLES,
    MACRO_PAYLOADS,
    MARKETS,
    PRICE_BARS,
    STOCKS,
    TableSpec,
)
from tickloom.sinks.layouts import bucket_count
from tickloom.sources.bars import current_bars, get_current_bars_by_symbol
from tickloom.sources.manifest import build_manifest
from tickloom.sources.responses import get_current_observations
from tickloom.sources.splits import get_adjusted_bars
from tickloom.sources.symbols import semi_join_symbols, listings, prefilter_by_symbols

log = logging.getLogger(__name__)

BYTES_PER_LANDED_BAR = 30


@dataclass(frozen=True)
class Inputs:
    """Reads each table from the Parquet file or folder ``folder/NAME.parquet``.

    ``paths`` overrides the location of individual tables. ``known_at`` excludes deliveries fetched
    after that timestamp, so a past nightly run can be reproduced. ``list_reader`` loads the four
    list tables from another source, such as a database. ``adjust_splits`` adjusts each symbol's
    bars to its latest share basis.
    """

    spark: SparkSession
    folder: str
    paths: Mapping[str, str] = field(default_factory=dict)
    known_at: datetime | None = None
    list_reader: Callable[[TableSpec], DataFrame] | None = None
    adjust_splits: bool = False

    def read(self, spec: TableSpec) -> DataFrame:
        if self.list_reader is not None and spec in LIST_TABLES:
            return self.list_reader(spec)
        df = self._open(spec, self.spark.read.schema(spec.ddl).parquet)
        if self.known_at is not None and "fetched_at" in spec.columns:
            return df.filter(f"fetched_at <= {timestamp_literal(self.known_at)}")
        return df

    def files(self, spec: TableSpec) -> DataFrame:
        """Return a manifest of the table's current files."""
        return self._open(spec, lambda path: build_manifest(self.spark, path))

    def estimated_bars(self) -> int:
        """Estimate the number of raw bars from their total file size."""
        return Folder(self.spark, self._path(PRICE_BARS)).size() // BYTES_PER_LANDED_BAR

    def bars(self, dates: RunDates, symbols: DataFrame | None = None) -> DataFrame:
        """Return the current bars, optionally restricted to ``symbols``.

        A prefilter drops almost all rows for other symbols before the shuffle.
        """
        raw_bars = self.read(PRICE_BARS)
        if symbols is not None:
            raw_bars = prefilter_by_symbols(raw_bars, symbols)
        if self.adjust_splits:
            bars = get_adjusted_bars(raw_bars, dates).drop("factor", "n_splits")
        else:
            bars = current_bars(raw_bars, dates)
        return bars if symbols is None else semi_join_symbols(bars, symbols)

    def bars_by_symbol(self, dates: RunDates) -> DataFrame:
        """Return all current bars, partitioned by symbol to save a shuffle in per-symbol steps."""
        n_partitions = bucket_count(self.spark, self.estimated_bars())
        raw_bars = self.read(PRICE_BARS)
        if self.adjust_splits:
            return get_adjusted_bars(raw_bars, dates, n_partitions).drop(
                "factor", "n_splits"
            )
        return get_current_bars_by_symbol(raw_bars, dates, n_partitions)

    def observations(self, dates: RunDates) -> DataFrame:
        return get_current_observations(self.read(MACRO_PAYLOADS), dates)

    def listings(self) -> DataFrame:
        return listings(self.read(STOCKS), self.read(MARKETS))

    def readable_listings(self) -> DataFrame:
        """Return the listings, treating an unreadable symbol list as empty.

        Raises ``SourceError`` if neither list can be read.
        """
        symbol_lists, read_errors = [], []
        for spec in (STOCKS, MARKETS):
            try:
                # A corrupt file only fails when it is scanned, so materialize the list eagerly.
                symbol_lists.append(materialized(self.read(spec)))
            except (SourceError, PySparkException, Py4JJavaError) as error:
                log.error(
                    "can't read %s, so it counts as empty: %s",
                    spec.name,
                    summarise_error(error),
                )
                symbol_lists.append(spec.empty(self.spark))
                read_errors.append(error)
        if len(read_errors) == len(symbol_lists):
            raise SourceError("neither symbol list can be read") from read_errors[0]
        return listings(*symbol_lists)

    def _path(self, spec: TableSpec) -> str:
        return self.paths.get(spec.name, f"{self.folder}/{spec.name}.parquet")

    def _open(self, spec: TableSpec, reader: Callable[[str], DataFrame]) -> DataFrame:
        try:
            return reader(self._path(spec))
        except AnalysisException as error:
            raise SourceError(
                f"can't open {spec.name}: {summarise_error(error)}"
            ) from error
