"""Test positional index queries and contamination reports against a brute-force scan."""

import re

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    make_text,
    words,
)
from tickloom.llm.decontamination import detect_contamination, drop_contaminated
from tickloom.llm.postings import PositionalIndex

BENCHMARK_ITEMS = [
    (10, make_text(1, 30)),
    (9, make_text(1, 15)),
    (9, make_text(1, 15)),
    (2, "Short, item!"),
    (3, "ÇÖDE"),
    (4, " ".join(LONG_TEXT.split()[5000:5020])),
    (5, "la " * 14),
    (None, "without an id"),
    (6, None),
    (7, "?!"),
]
ROWS = [
    (1, f"{make_text(2, 10)} {make_text(1, 30).upper()}"),
    (2, "-\n".join(words(1, 30)[3:15])),
    (3, f"{make_text(1, 13)} gap {' '.join(words(1, 30)[14:])} short item short_item"),
    (4, f"{make_text(1, 13)} {make_text(3, 247)}"),
    (5, f"{make_text(1, 13)} {make_text(3, 248)}"),
    (6, "la " * 40),
    (7, "item short çöde"),
    *EDGE_CASE_ROWS,
]


def terms(text: str | None) -> tuple[str, ...]:
    lowercased = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force(text: str | None) -> tuple:
    doc_terms = terms(text)
    hits = set()
    matched_item_ids = set()
    for item_id, item_terms in (
        (item_id, terms(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        ngram_size = min(len(item_terms), 13)
        ngrams = {
            item_terms[start : start + ngram_size]
            for start in range(len(item_terms) - ngram_size + 1)
        } - {()}
        for start in range(len(doc_terms)):
            if doc_terms[start : start + ngram_size] in ngrams:
                hits.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    spans = zip(
        sorted(hits - {p + 1 for p in hits}), sorted({p + 1 for p in hits} - hits)
    )
    is_contaminated = bool(hits) and 20 * len(hits) >= len(doc_terms)
    return (
        len(doc_terms),
        len(hits),
        tuple(sorted(matched_item_ids - {None})),
        tuple(spans),
        is_contaminated,
    )


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def test_contamination_report_matches_brute_force(spark):
    report = detect_contamination(
        documents(spark, ROWS), benchmark(spark, BENCHMARK_ITEMS)
    ).collect()
    actual = [
        (
            r.doc_id,
            r.n_words,
            r.n_hit,
            tuple(r.item_ids),
            tuple(r.spans),
            r.contaminated,
        )
        for r in report
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, *brute_force(text)) for doc_id, text in ROWS
    )
    assert {r.doc_id for r in report if r.contaminated} == {1, 3, 4, 6, 9005, None}


def test_drops_only_contaminated_documents(spark, in_sql_alone):
    docs_df = documents(spark, ROWS)
    clean_df = drop_contaminated(docs_df, benchmark(spark, BENCHMARK_ITEMS))
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        r for r in ROWS if not brute_force(r[1])[-1]
    )


def test_handles_empty_inputs(spark):
    assert (
        detect_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    report_df = detect_contamination(documents(spark, ROWS), benchmark(spark, []))
    assert to_multiset(report_df.select("n_hit", "contaminated")) == {
        (0, False): len(ROWS)
    }


def test_persisted_index_supports_phrase_and_proximity_queries(spark, tmp_path):
    rows = [(n, " ".join(word[0] for word in words(n, 300))) for n in range(5)] + [
        (5, None)
    ]
    queries = dict(
        enumerate(map(terms, ["a b", "q", "e t e s", "a absent", rows[0][1][:11]]))
    )
    queries_df = spark.createDataFrame(
        queries.items(), "query_id int, terms array<string>"
    )
    index = PositionalIndex.write(documents(spark, rows), str(tmp_path / "index"))
    candidates = [
        (query_id, doc_id, start, query, terms(text)[start : start + 8])
        for query_id, query in queries.items()
        for doc_id, text in rows
        for start in range(len(terms(text)))
    ]

    def collect_locations(matches_df):
        return to_multiset(
            matches_df.join(index.documents(), "doc").select(
                "query_id", "doc_id", "start"
            )
        )

    expected_phrase = [
        location
        for *location, query, window in candidates
        if window[: len(query)] == query
    ]
    expected_proximity = [
        location
        for *location, query, window in candidates
        if {window[0]} <= set(query) <= set(window)
    ]
    assert collect_locations(index.phrase_matches(queries_df)) == to_multiset(
        expected_phrase
    )
    assert collect_locations(index.proximity_matches(queries_df, 8)) == to_multiset(
        expected_proximity
    )
