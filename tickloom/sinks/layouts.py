"""Partitioned and bucketed file layouts that let readers prune files or avoid a shuffle."""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickloom.folders import COMPACT_CODEC, Folder
from tickloom.functions.clauses import with_columns
from tickloom.settings import default_setting

YEAR = "year"

# Number of year partitions a task writes concurrently before Spark falls back to sorting its rows.
# Each open file buffers one row group, so row groups are kept small.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 32
ROW_GROUP_BYTES = 8 << 20

# Parquet compresses each page separately. At this size, values repeated across horizons share a page.
PAGE_ROWS = 1 << 17

# One task processes each bucket. Buckets are sized below the maximum only to keep all cores busy.
MIN_BUCKET_ROWS = 10_000
MAX_BUCKET_ROWS = 1_000_000


def write_by_year(rows: DataFrame, folder: Folder) -> list[int]:
    """Write rows partitioned by the year of ``date``, with no shuffle or sort. Return the years."""
    with default_setting(rows.sparkSession, OPEN_FILES_SETTING, OPEN_FILES):
        writer = with_columns(rows, **{YEAR: "year(date)"}).write.partitionBy(YEAR)
        writer.option("parquet.block.size", ROW_GROUP_BYTES)
        writer.option("parquet.page.row.count.limit", PAGE_ROWS)
        writer.parquet(folder.path, compression=COMPACT_CODEC)
    partition_values = (name.partition("=")[2] for name in folder.names())
    return [int(value) for value in partition_values if value.isdigit()]


def read_by_year(spark: SparkSession, ddl: str, paths: Sequence[str]) -> DataFrame:
    """Read year-partitioned folders in a single scan, including the year partition column."""
    reader = spark.read.schema(f"{ddl}, {YEAR} int")
    return reader.option("ignoreInvalidPartitionPaths", True).parquet(*paths)


def bucket_count(spark: SparkSession, n_rows: int) -> int:
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / MIN_BUCKET_ROWS)
    )
    return max(parallelism, math.ceil(n_rows / MAX_BUCKET_ROWS), 1)


def write_bucketed(
    rows: DataFrame, folder: Folder, key: Sequence[str], n_buckets: int
) -> None:
    """Write one file per bucket, hashed on the first key column and sorted by the full key."""
    writer = (
        rows.repartition(n_buckets, key[0])
        .write.bucketBy(n_buckets, key[0])
        .sortBy(*key)
    )
    with _temporary_table_name(rows.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", path=folder.uri, compression=COMPACT_CODEC
        )


def read_bucketed(
    spark: SparkSession, ddl: str, folder: Folder, key: Sequence[str], n_buckets: int
) -> DataFrame:
    """Read a folder as a bucketed table, so windows and joins on the bucket column don't shuffle."""
    location = folder.uri.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(f"""CREATE TABLE {table_name} ({ddl}) USING parquet
            CLUSTERED BY ({key[0]}) SORTED BY ({", ".join(key)}) INTO {n_buckets} BUCKETS
            LOCATION '{location}'""")
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only reads bucketing metadata from the catalog, but a resolved plan no longer needs the
    entry. The table is external, so dropping it doesn't delete the files.
    """
    table_name = f"tickloom_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
