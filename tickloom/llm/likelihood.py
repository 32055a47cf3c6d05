"""Document likelihood under a subword unigram model and a word-count baseline.

The model samples pieces from an existing vocabulary until it emits an end-of-sequence (EOS) token.
A text's probability is the sum over all its segmentations. Training weights the segmentations of
each word by the vocabulary's original scores, then re-estimates the piece probabilities from their
expected counts. The vocabulary itself is fixed.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from tickloom.folders import materialized, scratch_tables
from tickloom.functions.clauses import aggregate, with_columns
from tickloom.llm.batches import (
    to_list_array,
    map_batch_slices,
    map_texts,
    cache_per_worker,
    slice_batches,
    split_words,
)
from tickloom.llm.corpus import TEXT
from tickloom.llm.lattice import Lattice, read_pieces

SMOOTHING = 0.1

# Prior strength: the vocabulary's original scores count as this many pieces of training text.
PRIOR_PIECES = 1000

# Size limits for the map-side lookup table of the most frequent words.
MAX_FREQUENT_WORDS = 200_000
MAX_FREQUENT_BYTES = 4 << 20

COUNTING_SLICE_BYTES = 8 << 20
LATTICE_SLICE_BYTES = 1 << 17


def score_documents(
    docs: DataFrame,
    pieces_path: str,
    held_out: Column | None = None,
    n_iterations: int = 1,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Train the subword and baseline models and score every document under both.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score and perplexity.

    Tokens are words split on ASCII whitespace, with A to Z lowercased, plus one EOS token. Both
    models train on all rows where ``held_out`` isn't true; n_known counts the tokens seen in
    training. ``score`` is the log10 probability under the subword model after ``n_iterations`` of
    expectation-maximisation, ``perplexity`` is the per-token inverse probability, and
    ``base_score`` is the log10 probability under word counts with additive smoothing of 0.1.

    Each distinct word is scored once. Frequent words use a map-side lookup and only rare words are
    joined, which avoids skewed join keys. The frequency cutoff doesn't affect the result.

    Null or empty text has only the EOS token. Duplicate rows are each scored and each used in
    training. With no training rows, the vocabulary's original scores apply. Texts are never
    truncated, other columns are ignored, and an empty table returns no rows.
    """
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = docs.select(
        "doc_id", expr(TEXT).alias("text"), is_held_out.alias("held_out")
    )
    n_train_docs = texts.filter("NOT held_out").count()
    with scratch_tables() as stored:
        word_counts = stored(_count_words(texts))
        n_words, n_distinct = word_counts.selectExpr(
            "coalesce(sum(n), 0)", "count_if(n > 0)"
        ).first()
        n_tokens = n_words + n_train_docs
        log_total = math.log10(
            n_tokens + SMOOTHING * (n_distinct + (n_train_docs > 0) + 1)
        )
        pieces, probabilities = _fit_piece_probabilities(
            word_counts, n_train_docs, pieces_path, n_iterations
        )
        baseline_exprs = {
            "known": "bigint(n > 0)",
            "base_score": f"log10(n + {SMOOTHING}D) - {log_total}D",
        }
        word_scores = stored(
            with_columns(
                _with_scores(word_counts, pieces, probabilities), **baseline_exprs
            )
        )
        cutoff = _find_frequency_cutoff(word_scores, max_frequent_words)
        frequent_sums = stored(
            _sum_frequent_word_scores(texts, word_scores.filter(f"uses >= {cutoff}"))
        )
        rare_words = frequent_sums.selectExpr("number", "explode(rare) AS word")
        sum_exprs = {name: f"sum({name})" for name in ("known", "base_score", "score")}
        rare_sums = aggregate(
            rare_words.join(word_scores.filter(f"uses < {cutoff}"), "word"),
            ["number"],
            **sum_exprs,
        )
        eos_scores = {
            "known": int(n_train_docs > 0),
            "base_score": math.log10(n_train_docs + SMOOTHING) - log_total,
            "score": math.log10(1 - probabilities.sum()),
        }
        totals = {
            name: frequent_sums[name]
            + coalesce(rare_sums[name], lit(0))
            + eos_scores[name]
            for name in eos_scores
        }
        scored = frequent_sums.join(rare_sums, "number", "left").select(
            "doc_id",
            "held_out",
            "n_tokens",
            totals["known"].cast("bigint").alias("n_known"),
            lit(n_tokens).cast("bigint").alias("train_tokens"),
            totals["base_score"].alias("base_score"),
            totals["score"].alias("score"),
        )
        return materialized(
            with_columns(scored, perplexity="power(10, -score / n_tokens)")
        )


def _count_words(texts: DataFrame) -> DataFrame:
    """Count each word's occurrences in all texts (``uses``) and in the training texts (``n``)."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch["text"])
        is_train = ~batch["held_out"].to_numpy(zero_copy_only=False)[words.owners]
        total_counts = np.bincount(words.codes, minlength=len(words.distinct))
        train_counts = np.bincount(words.codes[is_train], minlength=len(words.distinct))
        return pa.record_batch(
            {"word": words.distinct, "uses": total_counts, "n": train_counts}
        )

    schema = "word string, uses bigint, n bigint"
    partial_counts = map_batch_slices(
        texts.drop("doc_id"), "text", count_batch, schema, COUNTING_SLICE_BYTES
    )
    return aggregate(partial_counts, ["word"], uses="sum(uses)", n="sum(n)")


def _fit_piece_probabilities(
    word_counts: DataFrame, n_train_docs: int, path: str, n_iterations: int
) -> tuple[list[bytes], np.ndarray]:
    """Return the pieces and their EM-fitted probabilities. The remaining mass belongs to EOS."""
    pieces, prior = read_pieces(path)
    probabilities = prior * PRIOR_PIECES / (PRIOR_PIECES + 1)
    for _ in range(n_iterations):
        counts = (
            _compute_expected_counts(word_counts, pieces, probabilities)
            + prior * PRIOR_PIECES
        )
        probabilities = counts / (counts.sum() + n_train_docs + 1)
    return pieces, probabilities


def _compute_expected_counts(
    word_counts: DataFrame, pieces: list[bytes], probabilities: np.ndarray
) -> np.ndarray:
    get_lattice = cache_per_worker(
        word_counts.sparkSession, Lattice, pieces, probabilities
    )
    n_pieces = len(pieces)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_pieces)
        for batch in slice_batches(batches, "word", LATTICE_SLICE_BYTES):
            counts += get_lattice().expected_uses(batch["word"], batch["n"].to_numpy())
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["piece", "uses"]
        )

    partial_counts = word_counts.filter("n > 0").mapInArrow(
        count_partition, "piece bigint, uses double"
    )
    totals = aggregate(partial_counts, ["piece"], uses="sum(uses)").toArrow()
    return np.bincount(totals["piece"].to_numpy(), totals["uses"].to_numpy(), n_pieces)


def _with_scores(
    word_counts: DataFrame, pieces: list[bytes], probabilities: np.ndarray
) -> DataFrame:
    get_lattice = cache_per_worker(
        word_counts.sparkSession, Lattice, pieces, probabilities
    )

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.append_column(
            "score", get_lattice().log_marginals(batch["word"]) / math.log(10)
        )

    schema = "word string, uses bigint, n bigint, score double"
    return map_batch_slices(
        word_counts, "word", score_batch, schema, LATTICE_SLICE_BYTES
    )


def _find_frequency_cutoff(word_scores: DataFrame, max_words: int) -> int:
    """Return the smallest power of two such that words at least that frequent fit the size limits."""
    bucketed = with_columns(word_scores, level="length(bin(uses))")
    histogram = aggregate(
        bucketed, ["level"], n="count(*)", size="sum(octet_length(word))"
    )
    n_words = n_bytes = 0
    for bucket, count, size in sorted(histogram.collect(), reverse=True):
        n_words, n_bytes = n_words + count, n_bytes + size
        if n_words > max_words or n_bytes > MAX_FREQUENT_BYTES:
            return 1 << bucket
    return 1


def _sum_frequent_word_scores(texts: DataFrame, frequent_words: DataFrame) -> DataFrame:
    """Assign each text a row id, sum the scores of its frequent words and list its rare words."""
    score_cols = ["known", "base_score", "score"]

    def build_lookup(table: pa.Table) -> tuple[dict[str, int], np.ndarray]:
        scores = np.array(
            [np.append(table[name].to_numpy(), 0) for name in score_cols], float
        )
        return {
            word: index for index, word in enumerate(table["word"].to_pylist())
        }, scores

    get_lookup = cache_per_worker(
        texts.sparkSession,
        build_lookup,
        frequent_words.select("word", *score_cols).toArrow(),
    )

    def sum_scores(batch: pa.Array) -> list:
        (index_by_word, scores), words = get_lookup(), split_words(batch)
        distinct_words = words.distinct.to_numpy(zero_copy_only=False)
        indices = np.array(
            [index_by_word.get(word, -1) for word in distinct_words], np.int64
        )[words.codes]
        sums = [
            np.bincount(words.owners, row[indices], len(batch)).astype(float)
            for row in scores
        ]
        rare_words = words.distinct.take(words.codes[indices < 0])
        n_rare = np.bincount(words.owners[indices < 0], None, len(batch))
        return [
            np.bincount(words.owners, None, len(batch)) + 1,
            *sums,
            to_list_array(rare_words, n_rare),
        ]

    return map_texts(
        texts,
        sum_scores,
        "n_tokens bigint, known double, base_score double, score double, rare array<string>",
        ["monotonically_increasing_id() AS number", "doc_id", "held_out"],
    )
