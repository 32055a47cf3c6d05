"""Helpers for folders on Spark's configured file system and for shared scratch storage."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickloom.errors import ConfigurationError
from tickloom.settings import shuffle_cleanup_enabled

Materializer = Callable[[DataFrame], DataFrame]

# Used for the largest tables. Unlike Spark's default codec, zstd also applies entropy coding.
COMPACT_CODEC = "zstd"


class Folder:
    """Lists, reads and publishes small files through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The normalized, fully qualified URI of the folder."""
        return self._files.makeQualified(self._root).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files under the path, which may be a glob pattern."""
        matches = self._files.globStatus(self._root) or []
        return sum(
            self._files.getContentSummary(status.getPath()).getLength()
            for status in matches
        )

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder is missing."""
        if not self._files.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, without fetching the others."""
        matches = self._files.globStatus(self._hadoop_path(self._root, pattern))
        return matches[-1].getPath().getName() if matches else None

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self._root, name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing and renaming a temporary file. Never overwrites."""
        temp_path = self._hadoop_path(self._root, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._hadoop_path(self._root, name)
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")


class UniqueFolder(Folder):
    """A folder with a unique random name. Only folders of this type can be deleted.

    When used as a context manager, the folder is deleted if the block raises an exception.
    """

    def __init__(
        self,
        spark: SparkSession,
        parent: str,
        prefix: str,
        compression: str | None = None,
    ) -> None:
        self.compression = compression
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def __enter__(self) -> UniqueFolder:
        return self

    def __exit__(self, exc_type: type | None, *exc_details: object) -> None:
        if exc_type is not None:
            self.discard()

    def fill(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to this folder as Parquet, clean up shuffle files, and read the data back."""
        with shuffle_cleanup_enabled(rows.sparkSession):
            rows.write.parquet(self.path, compression=self.compression)
        return rows.sparkSession.read.schema(rows.schema).parquet(self.path)

    def discard(self) -> None:
        self._files.delete(self._root, True)


def get_scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session falls back on a temporary folder, since a cluster's machines wouldn't
    share it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder shared by the cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(
    spark: SparkSession, prefix: str, compression: str | None = None
) -> UniqueFolder:
    return UniqueFolder(spark, get_scratch_root(spark), prefix, compression)


def materialized(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in shared scratch storage, where the data survives executor loss.

    This truncates the lineage and gives the planner accurate size statistics, so downstream joins
    broadcast the result only if it is actually small.
    """
    return create_scratch_folder(rows.sparkSession, "rows").fill(rows)


def release_broadcasts(materialized_df: DataFrame) -> DataFrame:
    """Release the broadcasts used to build a table, which Spark retains until a JVM GC runs."""
    materialized_df.sparkSession._jvm.System.gc()
    return materialized_df


@contextmanager
def temporary(rows: DataFrame, compression: str | None = None) -> Iterator[DataFrame]:
    """Materialize ``rows`` like ``materialized``, and delete the files on exit."""
    folder = create_scratch_folder(rows.sparkSession, "rows", compression)
    try:
        yield folder.fill(rows)
    finally:
        folder.discard()


@contextmanager
def scratch_tables(compression: str | None = None) -> Iterator[Materializer]:
    """Yield a function like ``materialized`` whose tables are all deleted on exit."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(temporary(rows, compression))


@contextmanager
def chained_tables() -> Iterator[Materializer]:
    """Like ``scratch_tables``, but release broadcasts so they don't accumulate in long pipelines."""
    with scratch_tables() as materialize:
        yield lambda rows: release_broadcasts(materialize(rows))
