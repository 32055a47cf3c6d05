"""Helpers for detecting shuffle files that Spark jobs leave on local disk."""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = spark._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir.getPath()).glob("*/shuffle_*.data")
    }


@contextmanager
def leaving_no_shuffle(spark) -> Iterator[None]:
    """Assert that the block leaks no shuffle files, allowing time for Spark's asynchronous cleanup."""
    existing_files = list_shuffle_files(spark)
    yield
    deadline = time.monotonic() + 10
    while (
        leaked_files := list_shuffle_files(spark) - existing_files
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not leaked_files, [(file.name, file.stat().st_size) for file in leaked_files]
