"""Tests for learning sentence toxicity from document-level labels. The insults are synthetic."""

import math
from random import Random

import numpy as np
import pytest
import regex

from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, to_multiset, documents, words
from tickloom.llm import toxicity
from tickloom.llm.toxicity import BIAS, PENALTY, PRIOR_LEAK, ToxicityModel, train

INSULTS = ["Grumbaz", "grumbazen", "grumbazo", "ÖZZIK", "özziks"]


def make_sentences(seed: int, insult: str = "") -> list[str]:
    rng, vocabulary = Random(seed), words(0, 300)
    sentences = [" ".join(rng.choices(vocabulary, k=8)) + ". " for _ in range(6)]
    sentences[seed % 6] = f"é, {insult}, {sentences[seed % 6]}"
    return sentences


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


def compute_reference_score(
    weights: dict[str, float], leak: float, text: str | None
) -> float:
    """Return the noisy-OR of the leak and each sentence's probability above a neutral baseline."""
    non_toxic_prob = math.exp(-leak)
    for sentence in regex.split(r"[.!?\n]", (text or "").lower()):
        terms = regex.findall(r"[\p{L}\p{N}\p{M}]+", sentence)
        stems = [term[:n] for term in terms for n in (4, 5) if len(term) >= n]
        weight_sum = sum(
            weights.get(feature, 0) for feature in [*(t + "$" for t in terms), *stems]
        )
        non_toxic_prob *= (1 + math.exp(BIAS)) / (1 + math.exp(BIAS + weight_sum))
    return 1 - non_toxic_prob


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rows = [
        (n, "".join(make_sentences(n, "" if n % 7 else INSULTS[n % 5])))
        for n in range(280)
    ]
    labels = [(n, int(n % 7 == 0)) for n in range(280)]
    edge_case_labels = [
        (None, 1),
        (9001, 0),
        (9002, None),
        (9004, 0),
        (9005, 0),
        (0, 0),
        (777, 1),
    ]
    return train(
        documents(spark, rows + EDGE_CASE_ROWS),
        make_labels_df(spark, labels + edge_case_labels),
    )


def test_classifies_unseen_documents_and_locates_toxic_sentence(spark, model):
    insults = {
        1000 + n: insult
        for n, insult in enumerate([*INSULTS, "grumbazissimo", "", "", ""])
    }
    texts = {n: "".join(make_sentences(n, insult)) for n, insult in insults.items()}
    for row in model.score(documents(spark, list(texts.items()))).collect():
        insult = insults[row.doc_id]
        expected = (
            [make_sentences(row.doc_id, insult)[row.doc_id % 6]] if insult else []
        )
        assert [texts[row.doc_id][s.start : s.end] for s in row.offending] == expected
        assert row.score >= 0.7 if insult else row.score < 0.1


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    model = ToxicityModel({"bad$": 6.5}, leak=0.0)
    (row,) = model.score(documents(spark, [(1, "Bad! Fine.\nbad bad")])).collect()
    first, second = row.offending
    assert (first[:2], second[:2]) == ((0, 5), (11, 18))
    assert row.score == pytest.approx(1 - (1 - first.score) * (1 - second.score))


def test_scores_match_reference_noisy_or(spark, model):
    rows = [
        (n, "".join(make_sentences(n, " ".join(INSULTS[n % 6 :])))) for n in range(12)
    ] + EDGE_CASE_ROWS
    actual = [row.score for row in model.score(documents(spark, rows)).collect()]
    expected = [
        compute_reference_score(model.weights, model.leak, text) for _, text in rows
    ]
    assert sorted(actual) == pytest.approx(sorted(expected))


def test_perturbing_any_fitted_weight_increases_loss(spark):
    rng, insults = Random(0), ["zik", "zok", "zuk"]
    rows = [(n, ". ".join(rng.choices(insults, k=1 + n % 2))) for n in range(90)]
    rows += [(n, "".join(make_sentences(n))) for n in range(90, 120)]
    labels = [(n, int(n < 90 and n % 7 > 0)) for n, _ in rows]
    rows = [(n, f"{text}. {n}") for n, text in rows]
    fitted = train(documents(spark, rows), make_labels_df(spark, labels))

    def compute_loss(weights: dict[str, float]) -> float:
        scores = [
            compute_reference_score(weights, fitted.leak, text) for _, text in rows
        ]
        likelihoods = (
            score if toxic else 1 - score for score, (_, toxic) in zip(scores, labels)
        )
        return PENALTY * sum(weights.values()) - sum(map(math.log, likelihoods))

    assert sorted(fitted.weights) == [f"{insult}$" for insult in insults]
    for feature, weight in fitted.weights.items():
        for step in (-0.02, 0.02):
            assert compute_loss(
                fitted.weights | {feature: weight + step}
            ) > compute_loss(fitted.weights)


def test_aggregated_gradient_matches_finite_differences(spark):
    texts = [
        "zik zok. zik",
        "zok! Zok zok? fine",
        "fine",
        "",
        "grumbaz. zik zik",
        "zik",
    ]
    rows = [(text, n % 3 != 2) for n, text in enumerate(texts)]
    features = ["zik$", "zok$", "grum", "unused$"]
    point = np.array([2.5, 1.0, 7.0, 0.3, 3.0])

    def compute_loss(params: np.ndarray) -> float:
        weights = dict(zip(features, params))
        leak = math.exp(-params[-1])
        scores = (
            (compute_reference_score(weights, leak, text), toxic)
            for text, toxic in rows
        )
        log_likelihood = sum(
            math.log(score if toxic else 1 - score) for score, toxic in scores
        )
        return (
            PENALTY * sum(weights.values())
            + leak
            + PRIOR_LEAK * params[-1]
            - log_likelihood
        )

    examples = spark.createDataFrame(rows, "text string, toxic boolean")
    single_partition, multi_partition = (
        toxicity._evaluate_losses(
            toxicity._build_feature_bags(examples.repartition(n), features), point[None]
        )[0]
        for n in (1, 5)
    )
    numerical_gradient = [
        (compute_loss(point + step) - compute_loss(point - step)) / 2e-5
        for step in 1e-5 * np.eye(5)
    ]
    assert single_partition.loss == pytest.approx(compute_loss(point), abs=1e-5)
    assert single_partition.gradient == pytest.approx(numerical_gradient, abs=1e-5)
    assert (single_partition.loss, list(single_partition.gradient)) == (
        multi_partition.loss,
        list(multi_partition.gradient),
    )


def test_learns_every_predictive_word_in_large_vocabulary(spark):
    insults = [f"{chr(0x4E00 + n)}x" for n in range(4200)]
    rows = [(n, f"{insults[n // 6]} {'!' * (n % 6)}") for n in range(6 * len(insults))]
    rows += [(-n, f"fine {n}") for n in range(1, 60_000)]
    labels = documents(spark, rows).selectExpr("doc_id", "int(doc_id >= 0) AS toxic")
    fitted = train(documents(spark, rows), labels, max_documents=len(rows))
    assert set(fitted.weights) == {f"{word}$" for word in insults}


def test_drop_toxic_keeps_edge_cases_and_removes_long_text_with_one_insult(
    spark, model
):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (None, "grumbaz"), (9006, f"{LONG_TEXT} Grumbaz")]
    )
    filtered_docs = model.drop_toxic(docs)
    assert filtered_docs.columns == docs.columns
    assert to_multiset(filtered_docs.select("doc_id", "text")) == to_multiset(
        EDGE_CASE_ROWS
    )


def test_model_round_trips_through_json(model):
    assert ToxicityModel.from_json(model.to_json()) == model


@pytest.mark.parametrize("marks", [[], [(9004, 0), (9001, 0)]])
def test_scores_are_low_without_toxic_training_examples(spark, marks):
    docs = documents(spark, EDGE_CASE_ROWS)
    scores = [
        row.score
        for row in train(docs, make_labels_df(spark, marks)).score(docs).collect()
    ]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.05 for score in scores
    )


def test_empty_input_returns_no_scores(spark):
    docs = documents(spark, [])
    assert train(docs, make_labels_df(spark, [(1, 1)])).score(docs).collect() == []
