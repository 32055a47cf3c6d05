"""The entry point for a shell or scheduler. The exit status is 0 only if every load succeeded."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import queries as analytics_queries
from tickloom.dates import RunDates
from tickloom.errors import ConfigurationError, TickloomError
from tickloom.features import queries as feature_queries
from tickloom.models import queries as model_queries
from tickloom.plans import catch_up, ingest, mirror, nightly, publish, setup
from tickloom.plans import queries as plan_queries
from tickloom.quality import queries as quality_queries
from tickloom.schemas import LIST_TABLES, MACRO_FACTS, PRICE_FACTS, SERIES_FACTS
from tickloom.sinks.database import Database
from tickloom.sinks.loads import LoadResult
from tickloom.sinks.store import Store
from tickloom.sinks.views import Views
from tickloom.sources import queries as source_queries
from tickloom.sources.inputs import Inputs
from tickloom.streaming import runner
from tickloom.streaming.bars import BarStream
from tickloom.streaming.board import BoardStream
from tickloom.streaming.facts import MacroFactStream, PriceFactStream
from tickloom.streaming.health import HealthStream

log = logging.getLogger(__name__)

STORE_ENV_VAR = "TICKLOOM_STORE"

LoadResults = list[LoadResult]


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"tickloom {options.command}").getOrCreate()
    try:
        results = options.run(spark, options)
    except TickloomError as error:
        log.error("%s", error)
        return 2 if isinstance(error, ConfigurationError) else 1
    return int(any(result.outcome == "failed" for result in results))


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = (
        source_queries,
        feature_queries,
        plan_queries,
        quality_queries,
        analytics_queries,
        model_queries,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _create_tables(spark: SparkSession, options: argparse.Namespace) -> LoadResults:
    """Create the store's missing tables and load the four list tables."""
    store = Store(spark, options.store)
    setup.create_missing_tables(store)
    return setup.load_list_tables(_get_inputs(spark, options), store)


def _nightly(spark: SparkSession, options: argparse.Namespace) -> LoadResults:
    """Recompute every feature and replace both fact tables."""
    return nightly.run_nightly(
        replace(_get_inputs(spark, options), adjust_splits=options.adjust_splits),
        Store(spark, options.store),
        _dates(options),
        price_table=options.price_table or PRICE_FACTS.name,
        macro_table=options.macro_table,
        run_id=options.run_id,
        with_checkpoints=options.checkpoints,
        tolerate_unreadable_list=options.tolerate_unreadable_list,
    )


def _catalogue(spark: SparkSession, options: argparse.Namespace) -> LoadResults:
    """Replace the facts of every catalogued macro series."""
    target = Store(spark, options.store).create(SERIES_FACTS)
    return [
        nightly.refresh_series_facts(
            _get_inputs(spark, options), target, _dates(options)
        )
    ]


def _catch_up(spark: SparkSession, options: argparse.Namespace) -> LoadResults:
    """Incrementally update the last nightly run's fact tables with new data and list changes."""
    inputs = _get_inputs(spark, options)
    store = Store(spark, options.store)
    tables = {
        "price_table": options.price_table or PRICE_FACTS.name,
        "macro_table": options.macro_table,
    }
    if options.database:
        return mirror.catch_up_database(
            inputs, store, Database.configured(spark), **tables
        )
    return catch_up.catch_up(inputs, store, **tables)


def _compact(spark: SparkSession, options: argparse.Namespace) -> LoadResults:
    """Compact a table written by many small loads into one folder."""
    Store(spark, options.store).table(options.table).compact()
    return []


def _ingest_bars(spark: SparkSession, options: argparse.Namespace) -> LoadResults:
    """Merge bars from landed CSV and JSON files into a typed table."""
    folder_options = {"csv": options.csv, "json": options.json}
    folders = {
        file_format: folder for file_format, folder in folder_options.items() if folder
    }
    if not folders:
        raise ConfigurationError("name a landing folder with --csv or --json")
    store = Store(spark, options.store)
    return [ingest.load_bar_files(folders, store, _dates(options), options.splittable)]


def _ingest_responses(spark: SparkSession, options: argparse.Namespace) -> LoadResults:
    """Load macro responses from a folder per series into a typed table."""
    return [ingest.load_response_files(options.landing, Store(spark, options.store))]


def _create_database(spark: SparkSession, options: argparse.Namespace) -> LoadResults:
    """Create the configured database's missing tables and load the four list tables."""
    inputs = _get_inputs(spark, options)
    database = Database.configured(spark)
    publish.create_missing_tables(database)
    return [database.replace(spec, inputs.read(spec)) for spec in LIST_TABLES]


def _publish(spark: SparkSession, options: argparse.Namespace) -> LoadResults:
    """Replace the fact tables of the configured database, for the symbols that it lists."""
    return publish.publish(
        _get_inputs(spark, options),
        Database.configured(spark),
        _dates(options),
        full_history=options.full,
        price_table=options.price_table,
        macro_table=options.macro_table,
        tolerate_unreadable_list=options.tolerate_unreadable_list,
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> LoadResults:
    """Stream Parquet files from a landing folder to update a table in STORE/as-of-DATE."""
    store = _get_incremental_store(spark, options)
    dates = _dates(options)
    listings_store = Store(spark, options.store)
    job_factories = {
        "price-facts": lambda: PriceFactStream(
            store, lambda: setup.read_stored_listings(listings_store), dates
        ),
        "macro-facts": lambda: MacroFactStream(store, dates),
        "bars": lambda: BarStream(store, dates),
        "board": lambda: BoardStream(store, dates),
        "health": lambda: HealthStream(store),
    }
    runner.run(
        spark,
        job_factories[options.job](),
        options.landing,
        f"{store.path}/_progress/{options.job}",
        files_per_batch=options.files_per_batch,
        interval=options.interval,
    )
    return []


def _query(spark: SparkSession, options: argparse.Namespace) -> LoadResults:
    """Run a built-in query, and show its first rows or write the full result."""
    query = discover_queries()[options.name]
    accepts_dates = "dates" in inspect.signature(query).parameters
    query_kwargs = (
        {"dates": RunDates(options.as_of)} if accepts_dates and options.as_of else {}
    )
    return _show_or_write(query(spark, options.inputs, **query_kwargs), options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> LoadResults:
    """Run a SQL query on the store's tables, and show its first rows or write the full result."""
    with Views(Store(spark, options.store), poll_seconds=None):
        return _show_or_write(spark.sql(options.statement), options)


def _show_or_write(df: DataFrame, options: argparse.Namespace) -> LoadResults:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show()
    return []


def _get_incremental_store(spark: SparkSession, options: argparse.Namespace) -> Store:
    """Return the store for this run date, since incremental tables are valid for one date only."""
    return Store(spark, f"{Store(spark, options.store).path}/as-of-{options.as_of}")


def _get_inputs(spark: SparkSession, options: argparse.Namespace) -> Inputs:
    return Inputs(spark, options.inputs, dict(options.source), options.known_at)


def _dates(options: argparse.Namespace) -> RunDates:
    return RunDates(options.as_of, options.history_years, options.retention_years)


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _build_parser() -> argparse.ArgumentParser:
    inputs_parser, store_parser, dates_parser, tables_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    inputs_parser.add_argument(
        "--inputs", required=True, help="folder that holds TABLE.parquet"
    )
    inputs_parser.add_argument(
        "--source",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "PATH"),
        help="read one table from somewhere else",
    )
    inputs_parser.add_argument(
        "--known-at", type=_instant, help="ignore later fetches (UTC by default)"
    )
    store_parser.add_argument(
        "--store",
        default=os.environ.get(STORE_ENV_VAR),
        help=f"folder of the target tables (default: ${STORE_ENV_VAR})",
    )
    dates_parser.add_argument(
        "--as-of", required=True, type=date.fromisoformat, help="the run date"
    )
    dates_parser.add_argument(
        "--history-years", type=int, default=RunDates.history_years
    )
    dates_parser.add_argument(
        "--retention-years", type=int, default=RunDates.retention_years
    )
    tables_parser.add_argument(
        "--price-table", help="another name for the table of price facts"
    )
    tables_parser.add_argument(
        "--macro-table", default=MACRO_FACTS.name, help="likewise for macro facts"
    )
    nightly_parser = argparse.ArgumentParser(add_help=False, parents=[tables_parser])
    nightly_parser.add_argument(
        "--tolerate-unreadable-list",
        action="store_true",
        help="count one such list as empty",
    )

    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_command("create-tables", _create_tables, inputs_parser, store_parser)
    add_argument = add_command(
        "nightly", _nightly, inputs_parser, store_parser, dates_parser, nightly_parser
    )
    add_argument(
        "--run-id", help="a restart under the same id skips the tables that are done"
    )
    add_argument(
        "--adjust-splits",
        action="store_true",
        help="put all bars on the newest share basis",
    )
    add_argument(
        "--checkpoints",
        action="store_true",
        help="save the averages that a catch-up resumes",
    )
    add_command("catalogue", _catalogue, inputs_parser, store_parser, dates_parser)
    add_argument = add_command(
        "catch-up", _catch_up, inputs_parser, store_parser, tables_parser
    )
    add_argument(
        "--database",
        action="store_true",
        help="carry the changes into the configured database",
    )
    add_argument = add_command("sql", _sql, store_parser)
    add_argument("statement")
    add_argument("--output", help="a new folder for the result as Parquet")
    add_argument = add_command("compact", _compact, store_parser)
    add_argument("table")
    add_argument = add_command("ingest-bars", _ingest_bars, store_parser, dates_parser)
    add_argument("--csv", help="folder of CSV files")
    add_argument("--json", help="folder of JSON lines files")
    add_argument(
        "--splittable",
        action="store_true",
        help="no CSV field spans lines: split large files",
    )
    add_argument = add_command("ingest-responses", _ingest_responses, store_parser)
    add_argument("--landing", required=True, help="folder that holds series-ID/FILE")
    add_command("create-database", _create_database, inputs_parser)
    add_argument = add_command(
        "publish", _publish, inputs_parser, dates_parser, nightly_parser
    )
    add_argument(
        "--full",
        action="store_true",
        help="every price fact, not just each series' newest",
    )
    add_argument = add_command("stream", _stream, store_parser, dates_parser)
    add_argument(
        "job", choices=["price-facts", "macro-facts", "bars", "board", "health"]
    )
    add_argument("--landing", required=True)
    add_argument("--files-per-batch", type=int, default=runner.FILES_PER_BATCH)
    add_argument(
        "--interval",
        help='such as "5 minutes"; without one the job ends once caught up',
    )
    add_argument = add_command("query", _query)
    add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    add_argument("--inputs", required=True, help="folder that holds TABLE.parquet")
    add_argument("--as-of", type=date.fromisoformat, help="the run date")
    add_argument("--output", help="a new folder for the result as Parquet")
    return parser
