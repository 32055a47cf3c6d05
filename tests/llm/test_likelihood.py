"""Test lattice marginals and document scores against brute-force enumeration and counting."""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_text
from tickloom.llm.corpus import get_tokenizer_path
from tickloom.llm.lattice import Lattice, read_pieces
from tickloom.llm.likelihood import PRIOR_PIECES, score_documents

ROWS = [
    (n, f"The cat sat on the mat and {make_text(n % 7, 5)} THE end") for n in range(30)
] + EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path("piece_bpe_32k.model")


def iter_segmentations(
    data: bytes, piece_to_id: dict[bytes, int]
) -> Iterator[list[int]]:
    if not data:
        yield []
    for end in range(1, len(data) + 1):
        if data[:end] in piece_to_id:
            yield from (
                [piece_to_id[data[:end]], *rest]
                for rest in iter_segmentations(data[end:], piece_to_id)
            )


def test_lattice_matches_sum_over_all_segmentations(path):
    pieces, probabilities = read_pieces(path)
    piece_to_id = {piece: piece_id for piece_id, piece in enumerate(pieces)}
    word_counts = {"a": 1, "the": 5, "unlikely,": 2, "größe": 1, "漢𐍈": 3, "\x00": 1}
    log_marginals = []
    piece_counts = np.zeros(len(pieces))
    for word, count in word_counts.items():
        segmentations = list(iter_segmentations(f" {word}".encode(), piece_to_id))
        weights = [probabilities[piece_ids].prod() for piece_ids in segmentations]
        log_marginals.append(math.log(sum(weights)))
        for piece_ids, weight in zip(segmentations, weights):
            np.add.at(piece_counts, piece_ids, count * weight / sum(weights))
    lattice = Lattice(pieces, probabilities)
    words = pa.array(list(word_counts))
    np.testing.assert_allclose(lattice.log_marginals(words), log_marginals)
    np.testing.assert_allclose(
        lattice.expected_uses(words, np.array([*word_counts.values()])), piece_counts
    )


def brute_force(rows, is_held_out, path: str) -> list[tuple]:
    tokenized_docs = [
        [*(text or "").encode().lower().split(), None] for _, text in rows
    ]
    word_counts = Counter(
        t
        for row, tokens in zip(rows, tokenized_docs)
        if not is_held_out(row[0])
        for t in tokens
    )
    words = sorted(set().union(*tokenized_docs) - {None})
    pieces, prior = read_pieces(path)
    prior_lattice = Lattice(pieces, prior * PRIOR_PIECES / (PRIOR_PIECES + 1))
    piece_counts = prior_lattice.expected_uses(
        pa.array(words), np.array([word_counts[word] for word in words])
    )
    piece_counts += prior * PRIOR_PIECES
    total = piece_counts.sum() + word_counts[None] + 1
    log_probs = dict(
        zip(words, Lattice(pieces, piece_counts / total).log_marginals(pa.array(words)))
    )
    log_probs[None] = math.log((word_counts[None] + 1) / total)
    smoothed_total = word_counts.total() + 0.1 * (len(word_counts) + 1)
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(word_counts[t] > 0 for t in tokens),
            word_counts.total(),
            sum(math.log10((word_counts[t] + 0.1) / smoothed_total) for t in tokens),
            sum(log_probs[t] for t in tokens) / math.log(10),
        )
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
    ]


@pytest.mark.parametrize(
    ("condition", "is_held_out", "max_frequent_words"),
    [
        ("doc_id % 3 = 0", lambda doc_id: doc_id is not None and doc_id % 3 == 0, 10),
        ("NULL", lambda doc_id: False, 100_000),
        ("true", lambda doc_id: True, 0),
    ],
)
def test_scores_match_brute_force(
    spark, path, condition, is_held_out, max_frequent_words
):
    scored_df = score_documents(
        documents(spark, ROWS), path, expr(condition), 1, max_frequent_words
    )
    actual, expected = (
        sorted(rows, key=lambda row: (str(row[:5]), row[-1]))
        for rows in (
            [row[:-1] for row in scored_df.collect()],
            brute_force(ROWS, is_held_out, path),
        )
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    np.testing.assert_allclose(
        [row[5:] for row in actual], [row[5:] for row in expected], 1e-9
    )


def test_held_out_in_domain_text_has_lower_perplexity_than_noise(spark, path):
    rows = [*ROWS[:30], (-1, "the mat sat on the cat"), (-2, "zqx vvk jjq xz qqz kxq")]
    scored_df = score_documents(documents(spark, rows), path, col("doc_id") < 0)
    perplexities = dict(scored_df.select("doc_id", "perplexity").collect())
    assert 100 * perplexities[-1] < perplexities[-2]


def test_handles_empty_input(spark, path):
    assert score_documents(documents(spark, []), path).collect() == []
