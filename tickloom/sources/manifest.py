"""Detect unprocessed input rows for incremental loads, using only file metadata.

A manifest records the path, size and modification time of each processed file. Unlike a watermark,
comparing it with the current listing detects late-arriving files regardless of their timestamps.
Rows may be returned more than once, so consumers must tolerate duplicates.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.calendar import timestamp_literal
from tickloom.functions.clauses import aggregate, with_columns
from tickloom.schemas import TableSpec

MANIFEST = TableSpec(
    "manifest", {"file": "string", "size": "bigint", "changed_ms": "bigint"}
)

# Maximum number of new files to select with IN lists. Above this, filter from their earliest
# modification time instead.
MAX_NAMED_FILES = 10_000

_SIZE = "_metadata.file_size"
_CHANGED = "unix_millis(_metadata.file_modification_time)"


@dataclass(frozen=True)
class IncrementalBatch:
    """The rows to process in an incremental load.

    ``is_everything`` signals a full refresh: previously processed rows may have been removed, so
    ``rows`` holds the complete current dataset.
    """

    rows: DataFrame
    is_everything: bool = False


def build_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Build a manifest of the files that a scan of ``path`` would read, without opening them."""
    files = spark.read.format("binaryFile").load(path)
    return files.selectExpr("_metadata.file_path", _SIZE, _CHANGED).toDF(
        *MANIFEST.columns
    )


def get_incremental_batch(
    source_df: DataFrame,
    current_files: DataFrame,
    processed_files: DataFrame,
    known_at: datetime | None = None,
    processed_until: datetime | None = None,
) -> IncrementalBatch | None:
    """Return the batch of ``source_df`` rows to process, or None if nothing has changed.

    ``source_df`` is a scan of ``current_files``, which is compared with ``processed_files``.
    ``known_at`` and ``processed_until`` are the fetched_at cutoffs of the current and previous
    runs; None means no cutoff. Spark prunes files by metadata predicates, so the files they
    exclude are not opened.
    """
    manifests = with_columns(current_files, change="1").union(
        with_columns(processed_files, change="-1")
    )
    changes = aggregate(manifests, list(MANIFEST.columns), change="sum(change)").filter(
        "change != 0"
    )
    files = (
        changes.drop("file").orderBy("change", "changed_ms").take(MAX_NAMED_FILES + 1)
    )
    cutoff_is_earlier = known_at is not None and (
        processed_until is None or known_at < processed_until
    )
    if (files and files[0].change < 0) or (
        cutoff_is_earlier and not processed_files.isEmpty()
    ):
        return IncrementalBatch(source_df, is_everything=True)
    increments = []
    if len(files) > MAX_NAMED_FILES:
        increments.append(source_df.filter(f"{_CHANGED} >= {files[0].changed_ms}L"))
    elif files:
        sizes, mtimes = (
            ", ".join({f"{f[c]}L" for f in files}) for c in ("size", "changed_ms")
        )
        increments.append(
            source_df.filter(f"{_SIZE} IN ({sizes}) AND {_CHANGED} IN ({mtimes})")
        )
    if processed_until is not None and processed_until != known_at:
        increments.append(
            source_df.filter(f"fetched_at > {timestamp_literal(processed_until)}")
        )
    return IncrementalBatch(reduce(DataFrame.union, increments)) if increments else None
