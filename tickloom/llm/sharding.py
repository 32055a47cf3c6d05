"""Assign shards with jump consistent hashing (Lamping and Veach, 2014).

A key's shard depends only on the key and the shard count, so no hash ring is needed. Resharding
from n to n + 1 shards moves 1 / (n + 1) of the keys, all of them to the new shard.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, struct, xxhash64

from tickloom.folders import materialized
from tickloom.functions.clauses import (
    aggregate,
    with_columns,
    ordered_window,
    cumulative_window,
)
from tickloom.operators.joins import broadcast_if_small

# Multiplier of the 64-bit linear congruential generator specified by the algorithm.
LCG_MULTIPLIER = np.uint64(2862933555777941757)

RANGES_PER_SHARD = 4096
ROWS_PER_TASK = 2_000_000

_RANGE_KEYS = ["shard", "range"]


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key: its last pseudo-random jump below ``n_shards``."""
    states = keys.astype(np.uint64)
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        states = states * LCG_MULTIPLIER + np.uint64(1)
        next_shards = (shards[active_indices] + 1.0) * (
            2.0**31 / ((states >> np.uint64(33)) + 1.0)
        )
        in_range = next_shards < n_shards
        active_indices = active_indices[in_range]
        states = states[in_range]
        shards[active_indices] = next_shards[in_range]
    return shards


def shard_for_key(key_col: str, n_shards: int) -> Column:
    """Return the zero-based shard for a key column. Keys of any type are hashed as strings."""
    if not 1 <= n_shards < 2**31:
        raise ValueError(f"can't make {n_shards} shards")

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), n_shards))

    return jump_hash_udf(xxhash64(col(key_col).cast("string")))


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key_col: str = "doc_id",
    id_cols: Sequence[str] = ("doc_id",),
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add each row's shard and its slot, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of ``id_cols``, giving each shard a reproducible random order. They
    are numbered per hash range, so no single task handles a whole shard or hot key. A range with
    more than ``rows_per_task`` rows, as caused by a heavily duplicated ID, is split by salting.

    Null keys all go to the same shard. Rows with equal ``id_cols``, such as duplicates, are all kept
    and get adjacent slots in arbitrary order. Existing shard and slot columns are replaced. Texts
    pass through unchanged, and empty input returns no rows.
    """
    sharded = df.drop("shard", "slot").select(
        struct("*").alias("row"),
        shard_for_key(key_col, n_shards).alias("shard"),
        pmod(xxhash64(*id_cols), lit(RANGES_PER_SHARD)).alias("range"),
        struct(xxhash64(*id_cols).alias("draw"), *id_cols).alias("order"),
    )
    counts = aggregate(sharded, _RANGE_KEYS, n="count(*)")
    offsets = materialized(
        with_columns(
            counts, start=f"sum(n) {cumulative_window(['shard'], 'range')} - n"
        )
    )
    skewed_ranges = offsets.filter(f"n > {rows_per_task}").drop("n")
    if skewed_ranges.isEmpty():
        return _assign_slots(sharded, broadcast_if_small(offsets), _RANGE_KEYS)
    skewed_ranges = broadcast_if_small(skewed_ranges)
    unskewed = _assign_slots(
        sharded.join(skewed_ranges, _RANGE_KEYS, "left_anti"),
        broadcast_if_small(offsets),
        _RANGE_KEYS,
    )
    return unskewed.union(
        _assign_slots_salted(sharded.join(skewed_ranges, _RANGE_KEYS), rows_per_task)
    )


def find_moved_rows(
    df: DataFrame, n_shards: int, new_n_shards: int, key_col: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding to ``new_n_shards``, with shard and grown_shard."""
    shard_cols = {
        "shard": shard_for_key(key_col, n_shards),
        "grown_shard": shard_for_key(key_col, new_n_shards),
    }
    return df.withColumns(shard_cols).filter("shard != grown_shard")


def write_shards(
    df: DataFrame, path: str, n_shards: int, key_col: str = "doc_id"
) -> None:
    """Write Parquet to the new directory ``path``, with one ``shard=N`` partition per shard.

    Adaptive query execution splits large shards across several write tasks.
    """
    sharded = df.withColumn("shard", shard_for_key(key_col, n_shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _assign_slots(
    sharded: DataFrame, offsets: DataFrame, group_keys: list[str]
) -> DataFrame:
    slot_expr = (
        f"start + row_number() {ordered_window(group_keys, 'order')} - 1 AS slot"
    )
    return sharded.join(offsets, group_keys).selectExpr("row.*", "shard", slot_expr)


def _assign_slots_salted(sharded: DataFrame, rows_per_salt: int) -> DataFrame:
    """Assign slots in skewed ranges, salting by input position.

    Only input position distinguishes tied rows, so the salt is materialized to keep it stable
    across task retries.
    """
    row_id_expr = "monotonically_increasing_id()"
    salted = materialized(
        with_columns(sharded, share=f"{row_id_expr} div {rows_per_salt}")
    )
    salted_keys = [*_RANGE_KEYS, "order", "share"]
    offsets = aggregate(salted, [*salted_keys, "start"], n="count(*)").selectExpr(
        *salted_keys,
        f"start + sum(n) {cumulative_window(_RANGE_KEYS, 'order, share')} - n AS start",
    )
    return _assign_slots(salted.drop("start"), offsets, salted_keys)
