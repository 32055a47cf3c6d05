"""Test SimHash clustering against per-bit majority voting and an all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    replace_random_words,
    find_connected_components,
    make_text,
)
from tickloom.folders import materialized, scratch_tables
from tickloom.llm import bitplanes, queries, simhash


def compute_reference_simhash(text: str | None, shingle_size: int) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42)
        for i in starts
    ]
    bit_counts = [column.count("1") for column in zip(*(f"{h:064b}" for h in hashes))]
    return int("0" + "".join("01"[2 * n > len(hashes)] for n in bit_counts), 2)


def cluster_by_hamming_distance(fingerprints, radius: int) -> dict[int, set[int]]:
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints, [(a, b) for a, b in pairs if (a ^ b).bit_count() <= radius]
    )


def brute_force(rows, shingle_size: int, radius: int) -> list[tuple]:
    hashed_rows = [
        (doc_id, compute_reference_simhash(text, shingle_size)) for doc_id, text in rows
    ]
    components = cluster_by_hamming_distance(
        [fingerprint for _, fingerprint in hashed_rows], radius
    )
    rows_with_id = [row for row in hashed_rows if row[0] is not None]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (i for i, v in rows_with_id if v in components[fingerprint]),
                default=None,
            ),
        )
        for doc_id, fingerprint in hashed_rows
    ]


def make_clustered_hashes(
    seed: int, n_hashes: int, bits: range = range(64)
) -> list[int]:
    """Generate three random hashes, then derive the rest by flipping a few bits of earlier ones."""
    rng = Random(seed)
    hashes = [rng.getrandbits(64) for _ in range(3)]
    while len(hashes) < n_hashes:
        flip_mask = sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 5)))
        hashes.append(rng.choice(hashes) ^ flip_mask)
    return hashes


@settings(deadline=None, max_examples=40)
@given(
    st.integers(0, 99),
    st.lists(st.integers(1, 150), min_size=3, max_size=4),
    st.integers(0, 9),
)
def test_bit_plane_components_match_brute_force_per_bucket(seed, sizes, radius):
    hashes = make_clustered_hashes(seed, sum(sizes))
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    pairs = ((i, j) for i in range(len(hashes)) for j in range(i + 1, bucket_ends[i]))
    edges = [(i, j) for i, j in pairs if (hashes[i] ^ hashes[j]).bit_count() <= radius]
    components = find_connected_components(range(len(hashes)), edges)
    roots = bitplanes.find_roots_within_radius(
        np.array(hashes, np.uint64), bucket_ends, radius
    )
    assert roots.tolist() == [min(component) for component in components.values()]


def test_blocks_of_unrelated_fingerprints_are_pruned_early(monkeypatch):
    n_words = []
    original_carry_save = bitplanes._carry_save
    monkeypatch.setattr(
        bitplanes,
        "_carry_save",
        lambda *words: n_words.append(len(words[0])) or original_carry_save(*words),
    )
    hashes = np.random.default_rng(0).integers(0, 2**64, 2000, np.uint64)
    assert (
        bitplanes.find_roots_within_radius(hashes, np.full(2000, 2000), 2)
        == np.arange(2000)
    ).all()
    assert sum(n_words) < 0.3 * 32 * n_words[0]


def test_splitting_oversized_buckets_preserves_components(spark):
    hashes = sorted(
        {
            *make_clustered_hashes(1, 500),
            *make_clustered_hashes(2, 500, range(0, 64, 9)),
            0,
            2**63,
            2**64 - 1,
        }
    )
    signed_hashes = np.array(hashes, np.uint64).view(np.int64)
    fingerprints_df = materialized(
        spark.createDataFrame(pa.table({"fingerprint": signed_hashes}))
    )
    with scratch_tables() as store_table:
        levels = list(simhash._assign_buckets(fingerprints_df, 2, 40, store_table))
        sizes = [
            row["count"]
            for df in levels
            for row in df.groupBy("bucket").count().collect()
        ]
    assert len(levels) > 2 and max(sizes) <= 40
    roots = simhash.hamming_components(fingerprints_df, 2, max_bucket=40).collect()
    edges = [(node % 2**64, root % 2**64) for node, root in roots]
    assert find_connected_components(hashes, edges) == cluster_by_hamming_distance(
        hashes, 2
    )


@pytest.mark.parametrize("width, radius", [(3, 2), (5, 4)])
def test_fingerprints_and_clusters_match_brute_force_on_edge_cases(
    spark, width, radius
):
    copies = [
        (7 * n % 211, replace_random_words(make_text(n % 4, 300), n, n % 5))
        for n in range(200)
    ]
    rows = [
        *copies,
        (300, "A b"),
        (301, "a\x0bB "),
        (302, "É b"),
        (303, "é b"),
        *EDGE_CASE_ROWS,
    ]
    actual = simhash.cluster_by_simhash(documents(spark, rows), width, radius).collect()
    expected = brute_force(rows, width, radius)
    assert to_multiset(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual
    ) == to_multiset(expected)
    assert len({row[2] for row in expected}) + 10 < len({row[1] for row in expected})


def test_deduplication_keeps_lowest_id_per_cluster_and_all_columns(spark):
    rows = [
        (3, make_text(1, 50)),
        (2, make_text(1, 50).upper()),
        (4, make_text(2, 50)),
        (6, None),
        (5, " "),
    ]
    docs = documents(spark, rows)
    deduplicated_df = simhash.drop_simhash_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 4, 5]


def test_simhash_components_query_matches_brute_force(spark, medium_tables):
    table = pq.read_table(f"{medium_tables}/documents.parquet").to_pydict()
    expected = brute_force(list(zip(table["doc_id"], table["text"])), 3, 2)
    result_df = queries.simhash_components(spark, medium_tables)
    assert to_multiset(result_df) == to_multiset(
        (doc_id, f"{fingerprint:016x}", root) for doc_id, fingerprint, root in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.cluster_by_simhash(documents(spark, [])).collect() == []
