"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, year

from tickloom.folders import materialized
from tickloom.functions.clauses import aggregate, with_columns

MAX_BROADCAST_KEYS = 500_000
MATCHES_PER_SALT = 1000
SALTS_PER_KEY = 1024
MAX_SPANS = 32

_COLLECT_SALTS = "collect_set(_share)"


def broadcast_if_small(
    stored: DataFrame, max_rows: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it has at most ``max_rows`` rows."""
    return broadcast(stored) if stored.count() <= max_rows else stored


def build_hot_key_lookup(keys_df: DataFrame) -> DataFrame:
    """Materialize a table of hot keys and add a broadcast hint if it is small enough.

    A shuffle join against the large side would send each hot key to one task. Above the broadcast
    threshold that shuffle does happen, and adaptive query execution is left to handle the skew.
    """
    return broadcast_if_small(materialized(keys_df))


def filter_to_range_of(
    df: DataFrame, reference_df: DataFrame, column: str
) -> DataFrame:
    """Filter ``df`` to the range of ``column`` in ``reference_df``, allowing predicate pushdown.

    Dates use one range per year, so a single very old date doesn't pull in every year since.
    """
    group_cols = (
        [year(column) % MAX_SPANS]
        if dict(reference_df.dtypes)[column] == "date"
        else []
    )
    ranges = (
        reference_df.groupBy(*group_cols).agg(F.min(column), F.max(column)).collect()
    )
    return df.filter(
        reduce(or_, (col(column).between(*r[-2:]) for r in ranges), lit(False))
    )


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, salt: str
) -> DataFrame:
    """Inner join ``df`` to a lookup table of any size that has one row per ``key``.

    The ``salt`` expression spreads each key's rows over buckets that are joined separately. Each
    lookup row is replicated only to the buckets that occur for its key.
    """
    salted_df = _with_salt(df, salt)
    return _join_on_salted_keys(
        salted_df,
        aggregate(salted_df, [key], _shares=_COLLECT_SALTS).join(lookup_df, key),
        [key],
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt: str, /, **aggregations: tuple[str, str]
) -> DataFrame:
    """Add aggregates over rows with the same non-null ``keys``, without sending them to one task.

    Each aggregation is a (function, argument) pair. Unlike a window, this can split a group of any
    size, because the ``salt`` expression spreads its rows over buckets.
    """
    salted_df = _with_salt(df, salt)
    agg_exprs = {
        name: f"{function}({argument})"
        for name, (function, argument) in aggregations.items()
    }
    return _join_on_salted_keys(
        salted_df, aggregate(salted_df, keys, _shares=_COLLECT_SALTS, **agg_exprs), keys
    )


def fan_out_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    partners_per_share: int = MATCHES_PER_SALT,
) -> DataFrame:
    """Inner join on ``key``, salting the keys that have many matches in ``right_df``.

    Adaptive query execution only splits a join whose inputs are skewed. It can't detect a key whose
    inputs are small but whose output is huge.
    """
    salt_counts_df = aggregate(
        right_df.dropna(subset=key),
        [key],
        _shares=f"ceil(count(*) / {partners_per_share})",
    )
    hot_keys = salt_counts_df.filter("_shares > 1")
    if hot_keys.isEmpty():
        return left_df.join(right_df, key)
    hot_keys = build_hot_key_lookup(hot_keys)
    n_salts = "coalesce(_shares, 1)"
    replicated_df = with_columns(
        left_df.join(hot_keys, key, "left"),
        _share=f"explode(sequence(0, {n_salts} - 1))",
    )
    salt = f"pmod(xxhash64({', '.join(right_df.columns)}), {n_salts})"
    salted_df = with_columns(right_df.join(hot_keys, key, "left"), _share=salt)
    return (
        replicated_df.drop("_shares")
        .join(salted_df.drop("_shares"), [key, "_share"])
        .drop("_share")
    )


def _with_salt(df: DataFrame, salt: str) -> DataFrame:
    return with_columns(df, _share=f"pmod(xxhash64({salt}), {SALTS_PER_KEY})")


def _join_on_salted_keys(
    salted_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    replicated_df = lookup_df.selectExpr(
        "* EXCEPT (_shares)", "explode(_shares) AS _share"
    )
    return salted_df.join(replicated_df, [*keys, "_share"]).drop("_share")
