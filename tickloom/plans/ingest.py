"""Load landed text files into typed tables and quarantine invalid data."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from tickloom.dates import RunDates
from tickloom.folders import COMPACT_CODEC, temporary
from tickloom.functions.clauses import aggregate
from tickloom.operators.latest import get_latest_rows
from tickloom.plans.incremental import merge_deliveries
from tickloom.schemas import BARS, PRICE_BARS, TableSpec
from tickloom.sinks.loads import LoadResult
from tickloom.sinks.store import Store
from tickloom.sources.landing import read_bar_files, read_response_files
from tickloom.sources.responses import SERIES_KEY, decode_responses

FILE_BARS = TableSpec("file_bars", {**BARS.columns, "file_format": "string"}, BARS.key)
RECORD_QUARANTINE = TableSpec(
    "record_quarantine",
    {"file": "string", "record": "string", "reason": "string"},
    key=("file", "record", "reason"),
)
OBSERVATIONS = TableSpec(
    "observations",
    {"series_id": "string", "date": "date", "value": "double"},
    key=("series_id", "date"),
)
DOCUMENT_QUARANTINE = TableSpec(
    "document_quarantine",
    {"file": "string", "series_id": "string", "status": "string"},
    key=("file",),
)


def load_bar_files(
    paths_by_format: Mapping[str, str],
    store: Store,
    dates: RunDates,
    splittable: bool = False,
) -> LoadResult:
    """Merge the files from each directory in ``paths_by_format`` into the ``file_bars`` table.

    Malformed and undated records go to ``record_quarantine`` with a rejection reason. Existing
    entries are replaced for every file read, so a corrected file is cleared from the quarantine.
    """
    dfs = [
        read_bar_files(store.spark, path, fmt, splittable)
        for fmt, path in paths_by_format.items()
    ]
    with temporary(reduce(DataFrame.unionByName, dfs), COMPACT_CODEC) as records_df:
        json_expr = (
            f"to_json(struct({', '.join(PRICE_BARS.columns)}), map('timeZone', 'UTC'))"
        )
        rejected_df = records_df.filter("reason IS NOT NULL").selectExpr(
            "file", f"coalesce(record, {json_expr}) AS record", "reason"
        )
        quarantine = store.create(RECORD_QUARANTINE)
        reprocessed_files_df = (
            quarantine.read().select("file").intersect(records_df.select("file"))
        )
        quarantine.upsert(
            rejected_df.distinct(), ["file"], dropping=reprocessed_files_df
        )
        valid_df = records_df.filter("reason IS NULL").select(
            *PRICE_BARS.columns, "file_format"
        )
        return merge_deliveries(valid_df, store.create(FILE_BARS), dates)


def load_response_files(path: str, store: Store) -> LoadResult:
    """Overwrite the ``observations`` table from the latest file in each series' landing folder.

    Invalid documents are excluded entirely. Afterwards, ``document_quarantine`` lists only the
    currently invalid documents, with their status.
    """
    latest_df = get_latest_rows(
        read_response_files(store.spark, path), SERIES_KEY, ["modified", "file"]
    )
    with temporary(decode_responses(latest_df)) as documents_df:
        invalid_df = documents_df.filter("status != 'ok'").select(
            *DOCUMENT_QUARANTINE.columns
        )
        quarantine = store.create(DOCUMENT_QUARANTINE)
        quarantine.upsert(invalid_df, ["file"], dropping=quarantine.read())
        valid_df = documents_df.filter("status = 'ok'").selectExpr(
            "series_id", "inline(observations)"
        )
        return store.create(OBSERVATIONS).replace(valid_df)


def build_document_report(store: Store) -> DataFrame:
    """Report each series' document status and, if valid, a summary of its stored observations."""
    summary_df = aggregate(
        store.table(OBSERVATIONS.name).read(),
        ["series_id"],
        status="'ok'",
        n_observations="count(*)",
        n_values="count(value)",
        first_date="min(date)",
        last_date="max(date)",
    )
    quarantined_df = store.table(DOCUMENT_QUARANTINE.name).read()
    invalid_df = quarantined_df.selectExpr(
        "series_id", "status", "0L AS n_observations", "0L AS n_values"
    )
    valid_df = summary_df.join(invalid_df, "series_id", "left_anti")
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)
