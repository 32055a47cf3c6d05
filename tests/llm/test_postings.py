"""Test that phrase search stays exact when there are too many terms to broadcast."""

from random import Random

from tests.llm.corpora import documents
from tickloom.folders import materialized
from tickloom.llm import postings


def test_matches_phrases_with_high_frequency_term_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(postings, "MAX_BROADCAST_KEYS", 0)
    rng = Random(0)
    vocabulary = [f"w{n}" for n in range(2000)] + ["the"] * 1000
    texts = [rng.choices(vocabulary, k=30) for _ in range(400)]
    phrases = [text[n % 20 : n % 20 + 3] for n, text in enumerate(texts)] + [
        ["the"],
        ["absent"],
    ]
    docs = documents(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    queries_df = spark.createDataFrame(
        enumerate(phrases), "query_id bigint, terms array<string>"
    )

    terms_df = queries_df.selectExpr("explode(terms) AS term")
    index = postings.PositionalIndex(materialized(postings.postings(docs, terms_df)))
    matches_df = index.phrase_matches(queries_df).join(index.documents(), "doc")

    expected = [
        (query_id, doc_id, start)
        for query_id, phrase in enumerate(phrases)
        for doc_id, text in enumerate(texts)
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert (
        sorted(map(tuple, matches_df.select("query_id", "doc_id", "start").collect()))
        == expected
    )
