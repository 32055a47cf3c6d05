"""Test importance resampling against a pure-Python, per-document reference implementation."""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, make_text, words
from tickloom.llm import queries
from tickloom.llm.resampling import (
    CHUNK_CHARS,
    HashedNgrams,
    select_sampled_docs,
    resample,
)

OUTPUT_COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def make_topic_text(seed: int, topic: int, n_words: int = 40) -> str:
    return " ".join(Random(seed).choices(words(topic, 50), k=n_words))


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def hash_ngrams(text: str | None, features: HashedNgrams) -> list[int]:
    tokens = tokenize(text)
    return [
        zlib.crc32(b" ".join(tokens[start : start + ngram_size])) % features.n_buckets
        for ngram_size in range(features.shortest, features.longest + 1)
        for start in range(len(tokens) - ngram_size + 1)
    ]


def brute_force(
    rows, target, percent=10, features=HashedNgrams(), min_words=20
) -> list[tuple]:
    source_counts, target_counts = (
        Counter(bucket for _, text in table for bucket in hash_ngrams(text, features))
        for table in (rows, target)
    )
    n_source = source_counts.total() + features.n_buckets
    n_target = target_counts.total() + features.n_buckets
    scored = []
    for doc_id, text in rows:
        buckets = hash_ngrams(text, features)
        ratios = (
            (target_counts[b] + 1) * n_source / ((source_counts[b] + 1) * n_target)
            for b in buckets
        )
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios)
        id_hash = int(
            sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8],
            16,
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        scored.append(
            (len(tokenize(text)) >= min_words, doc_id, len(buckets), weight, score)
        )
    scored.sort(key=lambda row: (not row[0], -row[4], row[1] is not None, row[1] or 0))
    sample_size = sum(row[0] for row in scored) * percent // 100
    return [
        (*row[1:], rank if rank <= sample_size else None)
        for rank, row in enumerate(scored, 1)
    ]


@given(
    st.lists(st.text("aZ9 ,\n\x00é😀İ", max_size=30), max_size=5), st.integers(0, 40)
)
def test_features_are_independent_of_chunk_boundaries(texts, boundary_offset):
    texts, features = ["x" * (CHUNK_CHARS - boundary_offset), *texts], HashedNgrams(
        1, 3, 100_000
    )
    n_words, packed = features._describe(pa.array(texts))
    buckets, counts = features.unpacked(packed)
    assert n_words.tolist() == [len(tokenize(text)) for text in texts]
    assert counts.tolist() == [len(hash_ngrams(text, features)) for text in texts]
    assert buckets.tolist() == [
        b for text in texts for b in hash_ngrams(text, features)
    ]


@pytest.mark.parametrize(
    "settings",
    [{}, {"percent": 100, "features": HashedNgrams(2, 3, 7), "min_words": 0}],
)
def test_weights_and_ranks_match_brute_force_on_edge_cases(spark, settings):
    rows = [
        (n, make_topic_text(n, n % 3, 15 + n % 10)) for n in range(150)
    ] + EDGE_CASE_ROWS
    target = [(n, make_topic_text(-n, 1)) for n in range(1, 9)] + [(None, None)]
    result_df = resample(documents(spark, rows), documents(spark, target), **settings)
    assert to_multiset(result_df.select(OUTPUT_COLUMNS)) == to_multiset(
        brute_force(rows, target, **settings)
    )


def test_breaks_score_ties_by_lowest_id(spark):
    rows = [(n, make_text(0, 20)) for n in range(2000)]
    expected = brute_force(rows, [], percent=50)
    assert len({row[3] for row in expected[:1000]}) < 950
    result_df = resample(documents(spark, rows[::-1]), documents(spark, []), percent=50)
    assert to_multiset(result_df.select(OUTPUT_COLUMNS)) == to_multiset(expected)


def test_sample_matches_target_topic(spark):
    docs = documents(spark, [(n, make_topic_text(n, n % 5)) for n in range(300)])
    sampled_df = select_sampled_docs(
        docs, documents(spark, [(n, make_topic_text(1000 + n, 3)) for n in range(20)])
    )
    assert sampled_df.columns == docs.columns
    assert [row.doc_id % 5 for row in sampled_df.collect()] == [3] * 30


def test_benchmark_like_sample_query_matches_brute_force(spark, medium_tables):
    rows, target = (
        list(
            zip(*pq.read_table(f"{medium_tables}/{name}.parquet").to_pydict().values())
        )
        for name in ("documents", "benchmark")
    )
    result_df = queries.benchmark_like_sample(spark, medium_tables)
    assert result_df.dtypes == [(name, "bigint") for name in OUTPUT_COLUMNS]
    assert to_multiset(result_df) == to_multiset(
        brute_force([row[:2] for row in rows], target)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        resample(documents(spark, []), documents(spark, [(1, "word")])).collect() == []
    )
