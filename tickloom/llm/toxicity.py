"""Toxicity scoring with multiple-instance learning: train on document labels, score sentences.

A sentence's score is a logistic function of the weights of its words and their prefixes. Prefixes
act as stems and generalise to inflections not seen in training. A document is toxic if any of its
sentences is, so its score is the noisy-OR of the sentence scores. Fitting this to the labels
attributes each label to the sentences that best explain it, so their scores locate the toxic spans.
"""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.folders import scratch_tables
from tickloom.functions.clauses import aggregate, with_columns
from tickloom.llm.batches import (
    TokenizedTexts,
    to_list_array,
    map_batch_slices,
    map_texts,
    lengths_to_offsets,
    split_words,
)
from tickloom.llm.corpus import ROW_KEY, TEXT, anti_join_docs
from tickloom.llm.descent import LossEvaluation, minimise
from tickloom.operators.arrays import sum_over_batches
from tickloom.operators.joins import broadcast_if_small

THRESHOLD = 0.7
SENTENCE_THRESHOLD = 0.5

MAX_TRAINING_DOCUMENTS = 30_000
STEM_LENGTHS = (4, 5)

# Minimum log-likelihood ratio for a feature's association with toxic documents.
MIN_EVIDENCE = 6.0

# Baseline log odds of a sentence, L1 penalty, and prior for the noisy-OR leak.
BIAS = -6.0
PENALTY = 0.02
PRIOR_LEAK = 0.01

MAX_ITERATIONS = 30

# Terms are rounded to multiples of this so that Spark's sums are exact and order-independent.
_ROUNDING_STEP = 2.0**-24

_SENTENCE_RE = re.compile(r"[^.!?\n]+[.!?\s]*|[.!?\s]+")


class _SentenceBatch(NamedTuple):
    """Contiguous sentences covering a batch of texts, their words, and features per distinct word."""

    texts: pa.Array
    owners: np.ndarray
    words: TokenizedTexts
    features: pa.Array
    feature_words: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model with per-feature weights and ``leak``, the baseline hazard of a toxic label."""

    weights: dict[str, float]
    leak: float

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> ToxicityModel:
        return cls(**json.loads(text))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, row_key, a score from 0 to 1 and the ``offending`` sentences per document.

        ``offending`` lists start and end (in code points) and score for each sentence scoring at
        least 0.5. A sentence with no weighted features scores 0, so length alone never makes a text
        toxic. A null or empty text is scored on the leak alone. Each row's score depends only on
        its text, so no shuffle is needed. Texts are never truncated, other columns are ignored, and
        empty input returns no rows.
        """
        weights, leak = self.weights, self.leak

        def score_batch(texts: pa.Array) -> list:
            sentences = _featurise_sentences(texts)
            sentence_indices, feature_indices = _find_feature_occurrences(
                sentences, list(weights)
            )
            matched_weights = np.fromiter(weights.values(), float)[feature_indices]
            hazards = _hazard(
                np.bincount(sentence_indices, matched_weights, len(sentences.texts))
            )
            lengths = pc.utf8_length(sentences.texts).to_numpy()
            ends = (
                lengths_to_offsets(lengths)[1:]
                - lengths_to_offsets(pc.utf8_length(texts))[sentences.owners]
            )
            scores = -np.expm1(-hazards)
            is_toxic = scores >= SENTENCE_THRESHOLD
            spans = pa.StructArray.from_arrays(
                [(ends - lengths)[is_toxic], ends[is_toxic], scores[is_toxic]],
                ["start", "end", "score"],
            )
            doc_hazards = np.bincount(sentences.owners, hazards, len(texts)) + leak
            n_toxic = np.bincount(sentences.owners[is_toxic], minlength=len(texts))
            return [-np.expm1(-doc_hazards), to_list_array(spans, n_toxic)]

        schema = "score double, offending array<struct<start: bigint, end: bigint, score: double>>"
        return map_texts(docs, score_batch, schema, ["doc_id", f"{ROW_KEY} AS row_key"])

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Keep documents scoring below ``threshold``, preserving all columns and duplicate rows."""
        return anti_join_docs(docs, self.score(docs).filter(f"score >= {threshold}D"))


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_iterations: int = MAX_ITERATIONS,
) -> ToxicityModel:
    """Fit a model to ``labels``, which has the columns doc_id and toxic (0 or 1).

    Training uses at most ``max_documents`` labelled documents, sampled by a hash of doc_id. Spark
    selects the features associated with toxic documents and encodes each text as its occurrences of
    them. Each of up to ``max_iterations`` iterations then sums the gradient over those occurrences,
    and only the sums are collected to the driver.

    Null ids and null labels are ignored. Texts are deduplicated, an id with several texts uses
    max(text), and conflicting labels resolve to toxic. Without toxic examples, all scores are close
    to 0.
    """
    valid_labels = labels.filter("toxic IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    hashed_labels = with_columns(
        aggregate(valid_labels, ["doc_id"], toxic="max(toxic) = 1"),
        draw="xxhash64(doc_id)",
    )
    with scratch_tables() as stored:
        sampled_labels = broadcast_if_small(
            stored(hashed_labels.orderBy("draw").limit(max_documents))
        )
        texts = docs.selectExpr("doc_id", f"{TEXT} AS text").join(
            sampled_labels, "doc_id"
        )
        deduplicated = aggregate(texts, ["doc_id", "toxic"], text="max(text)")
        examples = stored(aggregate(deduplicated, ["text"], toxic="bool_or(toxic)"))
        features = _select_toxic_features(stored(_count_features(examples)))
        weights, leak = _fit(
            stored(_build_feature_bags(examples, features)),
            len(features),
            max_iterations,
        )
    return ToxicityModel(
        {name: w for name, w in zip(features, weights.tolist()) if w > 0}, leak
    )


def _featurise_sentences(texts: pa.Array) -> _SentenceBatch:
    sentences_by_text = list(map(_SENTENCE_RE.findall, texts.to_pylist()))
    sentences = pa.array(chain.from_iterable(sentences_by_text), pa.string())
    words = split_words(sentences)
    terms_by_word = pc.split_pattern_regex(
        pc.utf8_lower(words.distinct), r"[^\pL\pN\pM]+"
    )
    terms = terms_by_word.flatten()
    word_indices = pc.list_parent_indices(terms_by_word).to_numpy()
    lengths = pc.utf8_length(terms).to_numpy()
    features = [pc.binary_join_element_wise(terms.filter(lengths > 0), "$", "")]
    features += [
        pc.utf8_slice_codeunits(terms.filter(lengths >= n), 0, n) for n in STEM_LENGTHS
    ]
    return _SentenceBatch(
        sentences,
        np.repeat(np.arange(len(texts)), list(map(len, sentences_by_text))),
        words,
        pa.concat_arrays(features),
        np.concatenate([word_indices[lengths >= n] for n in (1, *STEM_LENGTHS)]),
    )


def _find_feature_occurrences(
    sentences: _SentenceBatch, features: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentence index and feature index of every occurrence of the given ``features``."""
    matches = pc.index_in(sentences.features, pa.array(features, pa.string()))
    words = sentences.words
    feature_indices = matches.fill_null(-1).to_numpy()
    matched_words = sentences.feature_words[feature_indices >= 0]
    sorted_features = feature_indices[feature_indices >= 0][
        np.argsort(matched_words, kind="stable")
    ]
    features_by_word = to_list_array(
        sorted_features, np.bincount(matched_words, minlength=len(words.distinct))
    )
    occurrences = features_by_word.take(words.codes)
    return (
        words.owners[pc.list_parent_indices(occurrences).to_numpy()],
        occurrences.flatten().to_numpy(),
    )


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Convert per-sentence weight sums to hazards, -ln(1 - score), which add up under noisy-OR."""
    return np.logaddexp(0, BIAS + weight_sums) - np.logaddexp(0, BIAS)


def _count_features(examples: DataFrame) -> DataFrame:
    """Count each feature in all examples and in toxic ones, counting a word once per example."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sentences = _featurise_sentences(batch["text"])
        words = sentences.words
        features = sentences.features.dictionary_encode()
        word_text_pairs = pc.unique(
            words.codes.astype(np.int64) * len(batch) + sentences.owners[words.owners]
        )
        word_codes, text_indices = np.divmod(word_text_pairs.to_numpy(), len(batch))
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_indices]
        word_counts = np.bincount(word_codes), np.bincount(word_codes, is_toxic)
        feature_counts = (
            np.bincount(features.indices, n[sentences.feature_words])
            for n in word_counts
        )
        columns = [
            features.dictionary,
            *(total.astype(np.int64) for total in feature_counts),
        ]
        return pa.record_batch(columns, ["feature", "n", "n_toxic"])

    partial_counts = map_batch_slices(
        examples, "text", count_batch, "feature string, n bigint, n_toxic bigint"
    )
    return aggregate(partial_counts, ["feature"], n="sum(n)", n_toxic="sum(n_toxic)")


def _select_toxic_features(counts: DataFrame) -> list[str]:
    """Return the features that occur mostly in toxic examples and reach ``MIN_EVIDENCE``.

    The collected result is bounded by the vocabulary of the training set, which is itself capped.
    """
    n, n_toxic = counts.selectExpr("sum(n)", "sum(n_toxic)").first()
    if not n_toxic or n_toxic == n:
        return []
    base_rate = n_toxic / n
    candidates = with_columns(counts, share="n_toxic / (n + 1e-9)").filter(
        f"share >= {(1 + base_rate) / 2}D"
    )
    selected = with_columns(
        candidates,
        evidence=f"n_toxic * ln(share / {base_rate}D) + (n - n_toxic) * ln((1 - share) / {1 - base_rate}D)",
    ).filter(f"evidence >= {MIN_EVIDENCE}")
    return sorted(row.feature for row in selected.select("feature").collect())


def _build_feature_bags(examples: DataFrame, features: list[str]) -> DataFrame:
    """Encode each example's feature occurrences as arrays of sentence position and feature index."""

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        sentences = _featurise_sentences(texts)
        sentence_indices, feature_indices = _find_feature_occurrences(
            sentences, features
        )
        text_indices = sentences.owners[sentence_indices]
        sentence_positions = (
            sentence_indices - np.searchsorted(sentences.owners, text_indices)
        ).astype(np.int32)
        counts = np.bincount(text_indices, minlength=len(texts))
        return [
            to_list_array(sentence_positions, counts),
            to_list_array(feature_indices, counts),
        ]

    schema = "sentences array<int>, features array<int>"
    return map_texts(examples, encode_batch, schema, ["toxic"])


def _fit(
    bags: DataFrame, n_features: int, max_iterations: int
) -> tuple[np.ndarray, float]:
    """Fit the non-negative weights and the leak by penalised maximum likelihood.

    The parameter vector holds the weights followed by -ln(leak).
    """
    initial_params = np.append(np.ones(n_features), -np.log(PRIOR_LEAK))
    best_params = minimise(
        lambda candidates: _evaluate_losses(bags, candidates),
        initial_params,
        max_iterations,
    )
    return best_params[:-1], float(np.exp(-best_params[-1]))


def _evaluate_losses(bags: DataFrame, candidates: np.ndarray) -> list[LossEvaluation]:
    """Evaluate the penalised loss of each candidate parameter vector in one pass over the bags."""
    n_candidates, n_params = candidates.shape
    totals = sum_over_batches(
        bags,
        lambda batch: _label_loss_terms(batch, candidates),
        (n_candidates, 1 + 2 * n_params),
    )
    penalised = (
        total + _prior_loss_terms(params) for params, total in zip(candidates, totals)
    )
    return [
        LossEvaluation(params, terms[0], *np.split(terms[1:], 2))
        for params, terms in zip(candidates, penalised)
    ]


def _label_loss_terms(bags: pa.RecordBatch, candidates: np.ndarray) -> np.ndarray:
    """Return the labels' negative log-likelihood, gradient and curvature per parameter vector.

    Each term is nearly exponential in its parameter, so its absolute gradient approximates its
    curvature.
    """
    is_toxic = bags["toxic"].to_numpy(zero_copy_only=False)
    sentence_positions = pc.list_flatten(bags["sentences"]).to_numpy()
    feature_indices = pc.list_flatten(bags["features"]).to_numpy()
    bag_indices = np.repeat(
        np.arange(len(bags)), pc.list_value_length(bags["features"]).to_numpy()
    )
    sentence_keys, sentence_indices = np.unique(
        bag_indices << 32 | sentence_positions, return_inverse=True
    )
    sentence_to_bag = sentence_keys >> 32

    def compute_terms(params: np.ndarray) -> np.ndarray:
        weights, leak = params[:-1], np.exp(-params[-1])
        weight_sums = np.bincount(
            sentence_indices, weights[feature_indices], len(sentence_keys)
        )
        hazards = np.bincount(sentence_to_bag, _hazard(weight_sums), len(bags)) + leak
        probabilities = -np.expm1(-hazards)
        hazard_grads = 1 - is_toxic / probabilities
        weight_grads = _round_terms(
            hazard_grads[sentence_to_bag] / (1 + np.exp(-BIAS - weight_sums))
        )[sentence_indices]
        leak_grads = _round_terms(-leak * hazard_grads)
        loss = _round_terms(np.where(is_toxic, -np.log(probabilities), hazards)).sum()
        gradient = (
            np.bincount(feature_indices, weight_grads, len(weights)),
            leak_grads.sum(),
        )
        curvature = (
            np.bincount(feature_indices, abs(weight_grads), len(weights)),
            abs(leak_grads).sum(),
        )
        return np.hstack([loss, *gradient, *curvature])

    return np.array(list(map(compute_terms, candidates)))


def _prior_loss_terms(params: np.ndarray) -> np.ndarray:
    """Return loss, gradient and curvature of the L1 penalty and leak prior (one pseudo-example)."""
    penalties = np.full(len(params) - 1, PENALTY)
    leak = np.exp(-params[-1])
    loss = penalties @ params[:-1] + leak + PRIOR_LEAK * params[-1]
    return np.hstack([loss, penalties, PRIOR_LEAK - leak, penalties, PRIOR_LEAK + leak])


def _round_terms(terms: np.ndarray) -> np.ndarray:
    return np.round(terms / _ROUNDING_STEP) * _ROUNDING_STEP
