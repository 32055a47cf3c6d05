"""Test fuzzy line deduplication against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
import regex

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
from tickloom.llm import line_links, lines
from tickloom.llm.line_signatures import compute_signatures
from tickloom.llm.lines import drop_repeated_lines, deduplicate_lines
from tickloom.llm.word_edits import are_similar

VARIANTS = [
    replace_random_words(make_text(1, 80), seed, seed % 3) for seed in range(60)
]
# Lines with the same words in a different order are not similar by edit distance.
REORDERED = [" ".join(order(words(2, 40))) for order in (list, sorted, reversed)]
REORDERED += [f"{line} {words(2, 1)[0]}" for line in REORDERED]
LONG_LINES = [
    make_text(3, 2500),
    replace_random_words(make_text(3, 2500), 1, 2),
    make_text(3, 2500).partition(" ")[2],
]
ROWS = [
    *(
        (7 * n % 101, f"{make_text(99 + n, 9)}\n{v}\n\n---\nShare this")
        for n, v in enumerate(VARIANTS)
    ),
    *((200 + n, line) for n, line in enumerate(REORDERED + LONG_LINES)),
    (300, "SHARE, this!\r\nfirst\nsecond\nFirst.\n"),
    (
        9500,
        "\n".join(
            f"{line}\nown {n}" for n, line in enumerate(LONG_TEXT.split("\n")[:100])
        ),
    ),
    *EDGE_CASE_ROWS,
]


def normalise_line(line: str) -> tuple[str, ...]:
    return tuple(regex.findall(r"[\p{L}\p{N}\p{M}]+", line.lower()))


def edit_distance(left: tuple[str, ...], right: tuple[str, ...]) -> int:
    offsets = np.arange(len(right) + 1)
    right_words = np.array(right)
    row = offsets
    for word in left:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (right_words != word))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def brute_force(rows, similarity: float = 0.8) -> list[tuple]:
    distinct_rows = sorted(
        {row for row in rows if row[1]}, key=lambda row: (row[0] is not None, row[0])
    )
    forms = sorted(
        {normalise_line(line) for _, text in distinct_rows for line in text.split("\n")}
        - {()}
    )
    numerator, denominator = (1 - Fraction(str(similarity))).as_integer_ratio()
    # Skip pairs with no words in common, since their similarity is 0.
    edges = [
        (left, right)
        for (left, left_words), (right, right_words) in combinations(
            [(form, set(form)) for form in forms], 2
        )
        if not left_words.isdisjoint(right_words)
        and denominator * edit_distance(left, right)
        <= numerator * max(len(left), len(right))
    ]
    components = find_connected_components(forms, edges)
    seen = set()
    results = {}
    for row in distinct_rows:
        retained_lines = []
        for line in row[1].split("\n"):
            if normalise_line(line) not in seen:
                retained_lines.append(line)
                seen |= components.get(normalise_line(line), set())
        results[row] = (
            "\n".join(retained_lines),
            row[1].count("\n") + 1,
            row[1].count("\n") + 1 - len(retained_lines),
        )
    return [
        (row[0], *results.get(row, (row[1], int(row[1] is not None), 0)))
        for row in rows
    ]


def apply_random_edits(
    line: list[str], n_edits: int, vocabulary: list[str], rng: Random
) -> list[str]:
    """Return a copy of ``line`` with random word substitutions, insertions and deletions."""
    line = list(line)
    for _ in range(n_edits):
        position = rng.randrange(len(line) + 1)
        n_deleted, n_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        line[position : position + n_deleted] = rng.choices(vocabulary, k=n_inserted)
    return line


def count_removed_lines(spark, *doc_lines: list[str]) -> list[int]:
    docs = documents(spark, [*enumerate(map("\n".join, doc_lines))])
    return [
        row.n_removed
        for row in sorted(drop_repeated_lines(docs).drop("text").collect())
    ]


@pytest.mark.parametrize("max_strays", [10**6, 0])
def test_keeps_one_line_per_connected_component(spark, monkeypatch, max_strays):
    monkeypatch.setattr(line_links, "MAX_STRAYS", max_strays)
    result_df = drop_repeated_lines(documents(spark, ROWS), 0.8)
    expected = brute_force(ROWS)
    assert to_multiset(
        result_df.select("doc_id", "text", "n_lines", "n_removed")
    ) == to_multiset(expected)
    remaining = {line for _, text, *_ in expected for line in (text or "").split("\n")}
    assert len(remaining.intersection(VARIANTS)) < len(set(VARIANTS)) / 3
    assert len(remaining.intersection(REORDERED)) == 3
    assert len(remaining.intersection(LONG_LINES)) == 1


@pytest.mark.parametrize("similarity", [0.8, 0.5, 0.4])
def test_matches_brute_force_on_randomly_edited_lines(spark, similarity):
    rng, texts = Random(0), []
    for seed in range(70):
        vocabulary = words(seed, rng.choice([2, 6, 300]))
        line = rng.choices(vocabulary, k=rng.randint(2, 70))
        n_edits = int((1 - similarity) * len(line))
        texts += [
            line,
            *(
                apply_random_edits(line, n_edits + n_extra, vocabulary, rng)
                for n_extra in range(3)
            ),
        ]
    rows = [*enumerate(map(" ".join, texts))]
    result_df = drop_repeated_lines(documents(spark, rows), similarity)
    expected = brute_force(rows, similarity)
    assert to_multiset(
        result_df.select("doc_id", "text", "n_lines", "n_removed")
    ) == to_multiset(expected)


@pytest.mark.parametrize("max_strays", [10**6, 32])
def test_avoids_all_pairs_comparison_for_templated_lines(
    spark, monkeypatch, in_sql_alone, max_strays
):
    monkeypatch.setattr(line_links, "MAX_STRAYS", max_strays)
    template = words(0, 10)
    templated_lines = [template + words(seed, 10) for seed in range(1, 601)]
    at_threshold = [
        line[:16] + words(1000 + n, 4) for n, line in enumerate(templated_lines[:20])
    ]
    below_threshold = [
        line[:15] + words(2000 + n, 5) for n, line in enumerate(templated_lines[20:40])
    ]
    texts = [
        "\n".join(map(" ".join, group))
        for group in (templated_lines, at_threshold, below_threshold)
    ]
    original_verified = line_links._verified
    pair_counts = []

    def spy_verified(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(line_links, "_verified", spy_verified)
    result_df = drop_repeated_lines(documents(spark, [*enumerate(texts)] * 3))
    assert to_multiset(result_df.select("doc_id", "n_removed")) == to_multiset(
        [(0, 0), (1, 20), (2, 0)] * 3
    )
    assert sum(pair_counts) < 2 * len(templated_lines)


def test_deduplicate_lines_drops_only_documents_that_lose_all_words(
    spark, in_sql_alone
):
    rows = [
        (1, "one\ntwo"),
        (2, "One\n***\ntwo!"),
        (3, "two\nthree"),
        (4, None),
        (5, "***"),
    ]
    docs = documents(spark, rows)
    deduplicated_df = deduplicate_lines(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [rows[0], (3, "three"), *rows[3:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []


def test_detects_duplicates_of_twenty_or_more_words_with_one_substitution(spark):
    originals = [make_text(seed, 20 + seed) for seed in range(100)] + [
        make_text(100, 140_000)
    ]
    copies = [
        replace_random_words(line, seed, 1) for seed, line in enumerate(originals)
    ]
    docs = documents(spark, [(1, "\n".join(originals)), (2, "\n".join(copies))])
    assert dict(drop_repeated_lines(docs).select("doc_id", "n_removed").collect()) == {
        1: 0,
        2: 101,
    }


def test_detects_short_duplicates_with_one_edit(spark):
    originals, copies = [], []
    for n_words in range(5, 20):
        for position in range(n_words):
            for n_deleted, inserted in [(1, ["new0"]), (0, ["new0"]), (1, [])]:
                line = words(len(originals), n_words)
                originals.append(" ".join(line))
                copies.append(
                    " ".join(line[:position] + inserted + line[position + n_deleted :])
                )
    too_short = [make_text(9000, 4), replace_random_words(make_text(9000, 4), 1, 1)]
    assert count_removed_lines(spark, originals, copies, too_short) == [
        0,
        len(copies),
        0,
    ]


def test_detects_very_long_duplicate_with_one_insertion(spark):
    line = words(0, 99_999)
    longer = [*line[:70_000], "new0", *line[70_000:]]
    assert count_removed_lines(spark, [" ".join(line)], [" ".join(longer)]) == [0, 1]


def test_handles_hash_collisions_and_tied_doc_ids(spark):
    # The hashes of the first two numbers collide on 20 bits.
    totals = [
        (n, f"invoice total is {total}") for n, total in enumerate([4148, 5723, 17])
    ]
    tied_rows = [(7, "one id\nshared line"), (7, "shared line\ntwo texts")]
    result_df = drop_repeated_lines(documents(spark, totals + tied_rows)).select(
        "doc_id", "n_removed"
    )
    assert to_multiset(result_df) == to_multiset(
        [(0, 0), (1, 0), (2, 0), (7, 0), (7, 1)]
    )


def test_similarity_fast_paths_match_exact_edit_distance(spark):
    rng, pairs = Random(1), []
    for seed in range(150):
        vocabulary = words(seed, rng.choice([3, 500]))
        line = rng.choices(vocabulary, k=rng.choice([1, 5, 63, 64, 200]))
        n_edits = rng.randint(0, len(line) // 3)
        pairs.append((line, apply_random_edits(line, n_edits, vocabulary, rng)))
    pairs_df = spark.createDataFrame(
        pairs, "one array<string>, other array<string>"
    ).coalesce(1)
    actual = pairs_df.selectExpr(are_similar("one", "other", Fraction(4, 5))).collect()
    expected = [5 * edit_distance(*pair) <= max(map(len, pair)) for pair in pairs]
    assert [similar for (similar,) in actual] == expected and 10 < sum(expected) < 140


def test_one_substitution_preserves_at_least_one_simhash_block(spark):
    texts = [
        text
        for n in range(1, 40)
        for text in (make_text(n, 90), replace_random_words(make_text(n, 90), n, 1))
    ]
    forms_df = documents(spark, [*enumerate(texts)]).selectExpr(
        "doc_id AS node", "text AS form"
    )
    signatures = sorted(compute_signatures(forms_df).collect())
    candidate_pairs = [
        (a.node, b.node)
        for a, b in combinations(signatures, 2)
        if set(a.blocks) & set(b.blocks)
    ]
    assert candidate_pairs == [(n, n + 1) for n in range(0, len(texts), 2)]


def test_unique_lines_are_not_shuffled_even_with_many_duplicates(spark, capsys):
    counts_df = spark.range(600_000).selectExpr(
        "id AS node", "if(id < 510000, 2, 1) AS n_copies"
    )
    occurrences_df = counts_df.selectExpr(
        "node", "explode(array_repeat(string(node), n_copies)) form"
    )
    forms_df = lines._deduplicate_forms(occurrences_df, counts_df, materialized)
    forms_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert dict(forms_df.groupBy("n_copies").count().collect()) == {
        1: 90_000,
        2: 510_000,
    }


def test_counting_keys_in_slices_preserves_all_edges(spark, monkeypatch):
    monkeypatch.setattr(line_links, "KEYS_PER_SLICE", 700)
    monkeypatch.setattr(line_links, "MAX_FILTERED_KEYS", 0)
    # Simulate a saturated filter, which lets every row through.
    monkeypatch.setattr(line_links, "narrowed", lambda rows, keys, column: rows)
    original_ties = line_links._ties
    slice_key_counts = []

    def spy_ties(slice_df):
        slice_key_counts.append(dict(slice_df.groupBy("key").count().collect()))
        return original_ties(slice_df)

    monkeypatch.setattr(line_links, "_ties", spy_ties)
    texts = [make_text(seed, 30) for seed in range(60)]
    rows = [
        *enumerate(
            texts + [replace_random_words(texts[n], n, 1 + n % 8) for n in range(24)]
        )
    ]
    result_df = drop_repeated_lines(documents(spark, rows))
    assert to_multiset(
        result_df.select("doc_id", "text", "n_lines", "n_removed")
    ) == to_multiset(brute_force(rows))
    assert len(slice_key_counts) == 3 and sum(map(len, slice_key_counts)) == len(
        set().union(*slice_key_counts)
    )
    assert min(n for key_counts in slice_key_counts for n in key_counts.values()) > 1
