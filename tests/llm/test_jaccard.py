"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    replace_random_words,
    find_connected_components,
    make_text,
    words,
)
from tickloom.folders import materialized
from tickloom.llm import parity
from tickloom.llm.jaccard import drop_near_duplicates, cluster_by_jaccard

NEAR_DUPLICATES = [
    replace_random_words(make_text(1, 120), seed, seed % 4) for seed in range(40)
]
OVERLAPPING_TEXTS = [
    " ".join(words(2, 200)[start : start + 100]) for start in range(0, 100, 4)
]
CROSS_BAND_TEXTS = [
    make_text(3, n_words) for n_words in (9, 11, 12, 14, 60, 64, 66, 67, 70, 74, 81, 82)
]
BOILERPLATE = [
    f"{make_text(4, 60)} {make_text(100 + seed, seed)}" for seed in range(20)
]
SHORT = ["a", "A", "a b", "a\tB\n", "a b c", "a a a a a a", "a a a a a a a", "É", "é"]
TEXTS = [
    *NEAR_DUPLICATES,
    *OVERLAPPING_TEXTS,
    *CROSS_BAND_TEXTS,
    *BOILERPLATE,
    *SHORT,
    replace_random_words(LONG_TEXT, 5, 200),
]
ROWS = [((37 * i) % 1000, text) for i, text in enumerate(TEXTS)] + EDGE_CASE_ROWS


def brute_force(rows, width: int, threshold: Fraction) -> Counter:
    shingle_sets = []
    for _, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - width + 1, bool(tokens)))
        shingle_sets.append({tuple(tokens[start : start + width]) for start in starts})
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and overlap >= threshold * (len(a) + len(b) - overlap)
    ]
    components = find_connected_components(range(len(rows)), edges)
    degrees = Counter(sum(edges, ()))
    component_ids = [
        min({rows[j][0] for j in component} - {None}, default=None)
        for component in components.values()
    ]
    return to_multiset(
        (row[0], len(shingle_sets[i]), component_ids[i], degrees[i])
        for i, row in enumerate(rows)
    )


@pytest.mark.parametrize(
    ("width", "threshold", "sets_per_side"), [(3, "0.9", 4), (5, "0.8", 768)]
)
def test_clusters_and_edge_counts_match_brute_force_at_any_tile_size(
    spark, width, threshold, sets_per_side
):
    clusters_df = cluster_by_jaccard(
        documents(spark, ROWS), width, float(threshold), sets_per_side
    )
    expected = brute_force(ROWS, width, Fraction(threshold))
    assert (
        to_multiset(
            clusters_df.select("doc_id", "n_shingles", "component_id", "n_links")
        )
        == expected
    )


@pytest.mark.parametrize(
    ("width", "threshold", "sets_per_side"), [(3, "0.9", 2), (5, "0.8", 768)]
)
def test_clusters_match_brute_force_without_edge_counts(
    spark, width, threshold, sets_per_side
):
    docs_df = documents(spark, ROWS)
    clusters_df = cluster_by_jaccard(
        docs_df, width, float(threshold), sets_per_side, count_links=False
    )
    reference_rows = brute_force(ROWS, width, Fraction(threshold)).elements()
    expected = to_multiset((*row[:3], row[3] > 0) for row in reference_rows)
    assert (
        to_multiset(
            clusters_df.select("doc_id", "n_shingles", "component_id", "is_linked")
        )
        == expected
    )


def test_comparisons_scale_roughly_linearly_with_near_duplicate_count(
    spark, monkeypatch
):
    accumulator = spark.sparkContext.accumulator(0)
    original_linked_pairs = parity.linked_pairs
    base_text = make_text(1, 300)

    def linked_pairs_spy(sets, candidate_mask, threshold):
        accumulator.add(int(candidate_mask.sum()))
        return original_linked_pairs(sets, candidate_mask, threshold)

    def count_comparisons(n_copies: int) -> int:
        accumulator.value = 0
        rows = [
            (n, f"{replace_random_words(base_text, n, 1)} copy{n}")
            for n in range(n_copies)
        ]
        clusters_df = cluster_by_jaccard(
            materialized(documents(spark, rows)), count_links=False
        )
        assert clusters_df.filter("component_id = 0").count() == n_copies
        return accumulator.value

    monkeypatch.setattr(parity, "linked_pairs", linked_pairs_spy)
    small_count = count_comparisons(500)
    large_count = count_comparisons(4000)
    assert large_count < 12 * small_count and large_count < 100 * 4000


def test_keeps_one_document_per_cluster(spark):
    duplicates = [
        (3, make_text(1, 200)),
        (2, replace_random_words(make_text(1, 200), 1, 2)),
        (4, make_text(1, 200)),
    ]
    docs_df = documents(spark, duplicates + EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [duplicates[1], *set(EDGE_CASE_ROWS)]
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_handles_empty_input(spark, count_links):
    assert (
        cluster_by_jaccard(documents(spark, []), count_links=count_links).collect()
        == []
    )


@settings(deadline=None)
@given(
    st.integers(1, 600), st.floats(0, 1), st.integers(50, 100), st.integers(0, 2**32)
)
def test_sets_at_threshold_stay_within_block_mismatch_limit(
    overlap, split_ratio, threshold_pct, seed
):
    threshold = Fraction(threshold_pct, 100)
    max_diff = parity.max_symmetric_difference(overlap, threshold)
    hashes = np.random.default_rng(seed).integers(
        2**64, size=overlap + max_diff, dtype=np.uint64
    )
    set_a = np.sort(hashes[: overlap + int(split_ratio * max_diff)])
    set_b = np.sort(hashes[int(split_ratio * max_diff) :])
    band = min(len(set_a), len(set_b)).bit_length()
    keys = [
        parity.compute_block_keys(shingles, band, threshold)
        for shingles in (set_a, set_b)
    ]
    for shingles in (set_a, set_b):
        max_mismatches = parity.get_size_bands(len(shingles), threshold)[band]
        assert (keys[0] != keys[1]).sum() <= max_mismatches < len(keys[0])
    left, right = parity.linked_pairs(
        [set_a, set_b], np.tri(2, k=-1, dtype=bool), threshold
    )
    assert (left.tolist(), right.tolist()) == ([1], [0])
