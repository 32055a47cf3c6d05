"""Test that shard assignment depends only on the key and that slots are contiguous."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents
from tickloom.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    shard_for_key,
    write_shards,
)

ROWS = [(doc_id, "same text") for doc_id in range(3000)] + EDGE_CASE_ROWS


def scalar_jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.integers(1, 2**31 - 1))
def test_vectorised_jump_hash_matches_scalar(keys, n_shards):
    actual = jump_hash(np.array(keys, np.int64), n_shards)
    assert actual.tolist() == [scalar_jump_hash(key, n_shards) for key in keys]


@pytest.mark.parametrize("key", ["doc_id", "text"])
def test_slots_are_contiguous_and_equal_keys_share_a_shard(spark, key):
    sharded_rows = assign_shards(documents(spark, ROWS), 7, key).collect()
    assert to_multiset((row.doc_id, row.text) for row in sharded_rows) == to_multiset(
        ROWS
    )
    slots_by_shard = defaultdict(list)
    shards_by_key = defaultdict(set)
    for row in sharded_rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_key[row[key]].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_key.values())
    assert {row.order for row in sharded_rows} == {"extra"}


def test_assignment_is_independent_of_input_partitioning(spark):
    docs = documents(spark, ROWS).select("doc_id")
    assert to_multiset(assign_shards(docs, 5)) == to_multiset(
        assign_shards(docs.repartition(11), 5)
    )


def test_slots_for_skewed_and_null_ids_are_independent_of_rows_per_task(spark):
    docs = documents(spark, ROWS + [(7, "again"), (None, None)] * 1500).select("doc_id")
    assert to_multiset(assign_shards(docs, 5, rows_per_task=100)) == to_multiset(
        assign_shards(docs, 5)
    )


def test_adding_a_shard_moves_proportional_share_to_new_shard_only(spark):
    moved_rows = find_moved_rows(documents(spark, ROWS), 9, 10).collect()
    assert {row.grown_shard for row in moved_rows} == {9}
    assert len(moved_rows) == pytest.approx(len(ROWS) / 10, rel=0.2)


def test_write_shards_preserves_all_rows(spark, tmp_path):
    docs = documents(spark, ROWS).select("doc_id", "text")
    path = str(tmp_path / "shards")
    write_shards(docs, path, 4)
    assert to_multiset(spark.read.parquet(path)) == to_multiset(
        assign_shards(docs, 4).drop("slot")
    )


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []
    with pytest.raises(ValueError):
        shard_for_key("doc_id", 0)
