"""Context managers that temporarily set Spark session configs the user has not already set."""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_active_context_counts: Counter[tuple[SparkSession, str]] = Counter()


@contextmanager
def default_setting(
    spark: SparkSession, name: str, value: int | bool
) -> Iterator[None]:
    """Temporarily set a session config if it is not already set.

    Contexts may nest or overlap across threads; the last one to exit unsets the config.
    """
    key = spark, name
    with _lock:
        if (
            is_default := key in _active_context_counts
            or spark.conf.get(name, None) is None
        ):
            spark.conf.set(name, value)
            _active_context_counts[key] += 1
    try:
        yield
    finally:
        if is_default:
            with _lock:
                _active_context_counts[key] -= 1
                if not _active_context_counts[key]:
                    del _active_context_counts[key]
                    spark.conf.unset(name)


def shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files when a query finishes instead of at garbage collection."""
    return default_setting(spark, SHUFFLE_CLEANUP_SETTING, True)
