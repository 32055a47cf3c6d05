"""Test shuffle volume and candidate pruning in the line similarity search. All texts are synthetic."""

from fractions import Fraction
from itertools import combinations
from operator import ne

from tests.llm.corpora import (
    to_multiset,
    documents,
    replace_random_words,
    find_connected_components,
    make_text,
)
from tests.llm.test_lines import brute_force, normalise_line
from tests.shuffles import counting_shuffles
from tickloom.folders import UniqueFolder, materialized
from tickloom.llm import line_links, lines, shared_keys
from tickloom.llm.line_signatures import might_be_similar, compute_signatures

SIMILARITY_THRESHOLD = Fraction(4, 5)


def make_normalised_lines_df(spark, texts: list[str]):
    columns = ["xxhash64(text) AS node", "text AS form", "1L AS n_copies"]
    return materialized(documents(spark, [*enumerate(texts)]).selectExpr(*columns))


def test_ngrams_are_not_shuffled_individually(spark):
    texts = [make_text(seed, 200) for seed in range(500)]
    lines_df = make_normalised_lines_df(
        spark, [*texts, replace_random_words(texts[0], 0, 5)]
    )
    with counting_shuffles(spark) as shuffle_counts:
        assert (
            line_links._find_candidate_lines(
                lines_df, SIMILARITY_THRESHOLD, materialized
            ).count()
            == 2
        )
    assert sum(shuffle_counts) < 40 * len(texts)


def test_repeating_one_shared_phrase_does_not_produce_candidates(spark):
    phrase = "extraordinarily incomprehensible characterisations"
    texts = [f"{phrase} {make_text(seed, 100)} {phrase}" for seed in range(20)]
    assert line_links._find_candidate_lines(
        make_normalised_lines_df(spark, texts), SIMILARITY_THRESHOLD, materialized
    ).isEmpty()


def test_no_edges_lost_with_hot_keys_and_tag_collisions_across_sorted_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(shared_keys, "KEYS_PER_BUCKET", 50)
    monkeypatch.setattr(shared_keys, "MIN_SAMPLE_STEP", 2)
    monkeypatch.setattr(shared_keys, "MAX_KEYS_IN_MEMORY", 0)
    for module in (shared_keys, line_links):
        monkeypatch.setattr(module, "TAG", "int(shiftrightunsigned(node, 59))")
    texts = [make_text(seed, 30) for seed in range(60)]
    texts += [replace_random_words(texts[n], n, 1 + n % 8) for n in range(40)]
    rows = [
        *enumerate(
            texts + [replace_random_words(texts[59], n, 1 + n % 8) for n in range(60)]
        )
    ]
    deduplicated_df = lines.drop_repeated_lines(documents(spark, rows))
    assert to_multiset(
        deduplicated_df.select("doc_id", "text", "n_lines", "n_removed")
    ) == to_multiset(brute_force(rows))


def test_normalises_unicode_text_to_single_spaced_words(spark):
    characters = [
        chr(code_point)
        for code_point in range(0x500)
        if code_point not in (0x0A, 0x3A3)
    ]
    texts = [
        f"{c}a{c}{c}b {c} c{c}" for c in [*characters, "\U00020000", "\U0001f600", " "]
    ]
    texts += ["  a   b ,  c  ", "жé " * 50_000]
    normalised_df = lines._normalise_lines(
        lines._explode_lines(documents(spark, [*enumerate(texts)]))
    )
    expected = {n: " ".join(normalise_line(text)) for n, text in enumerate(texts)}
    assert dict(normalised_df.select("doc_id", "form").collect()) == expected


def make_near_duplicates(n_copies: int, n_edits: int) -> list[str]:
    """Build near-duplicates of a 50-word line, omitting the original so no leader matches them all."""
    return [
        replace_random_words(make_text(0, 50), seed, n_edits)
        for seed in range(1, n_copies + 1)
    ]


def assert_similar_lines_connected(edges_df, lines_df) -> None:
    """Check connected components against brute force. Lines must differ only by word substitutions."""
    tokens_by_node = {row.node: row.form.split(" ") for row in lines_df.collect()}
    expected_edges = [
        (a, b)
        for a, b in combinations(tokens_by_node, 2)
        if sum(map(ne, tokens_by_node[a], tokens_by_node[b])) <= 10
    ]
    assert expected_edges and find_connected_components(
        tokens_by_node, edges_df.collect()
    ) == find_connected_components(tokens_by_node, expected_edges)


def test_near_duplicates_unmatched_by_leader_avoid_pairwise_row_explosion(spark):
    lines_df = make_normalised_lines_df(spark, make_near_duplicates(400, 6))
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialized(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    assert_similar_lines_connected(
        line_links.find_similar_line_edges(
            lines_df, SIMILARITY_THRESHOLD, materialize_and_count
        ),
        lines_df,
    )
    assert max(row_counts) < 40 * 400


def test_splitting_group_across_tiles_preserves_connectivity(spark, monkeypatch):
    monkeypatch.setattr("tickloom.llm.line_tiles.LINES_PER_SHARE", 8)
    texts = make_near_duplicates(150, 8)
    texts += [
        replace_random_words(texts[0], seed, 1 + seed % 11)
        for seed in range(1000, 1060)
    ]
    lines_df = make_normalised_lines_df(spark, texts)
    assert_similar_lines_connected(
        line_links.find_similar_line_edges(
            lines_df, SIMILARITY_THRESHOLD, materialized
        ),
        lines_df,
    )


def test_sketches_distinguish_lines_with_different_repeated_words(spark):
    repetitive_texts = [
        " ".join([make_text(seed, 1 + seed % 3)] * 300) for seed in range(1, 13)
    ]
    near_duplicates = [
        replace_random_words(text, 1, len(text.split(" ")) // 5)
        for text in repetitive_texts
    ]
    docs_df = documents(spark, [*enumerate(repetitive_texts + near_duplicates)])
    signatures_df = materialized(
        compute_signatures(docs_df.selectExpr("doc_id AS node", "text AS form"))
    )
    pairs_df = signatures_df.crossJoin(
        signatures_df.selectExpr("node AS other", "sketch AS theirs")
    )
    candidates_df = pairs_df.filter(
        f"node < other AND {might_be_similar('sketch', 'theirs', SIMILARITY_THRESHOLD)}"
    )
    assert to_multiset(candidates_df.select("node", "other")) == to_multiset(
        (n, n + 12) for n in range(12)
    )


def test_does_not_force_broadcast_of_line_or_document_tables(
    spark, monkeypatch, capsys
):
    original_fill = UniqueFolder.fill
    monkeypatch.setattr(
        UniqueFolder,
        "fill",
        lambda folder, df: df.explain() or original_fill(folder, df),
    )
    with counting_shuffles(spark):
        lines.drop_repeated_lines(
            documents(spark, [*enumerate(make_near_duplicates(20, 2))])
        ).explain()
    broadcast_joins = [
        line
        for line in capsys.readouterr().out.split("\n")
        if "BroadcastHashJoin" in line
    ]
    assert broadcast_joins and not [
        join for join in broadcast_joins if "node#" in join or "doc_id#" in join
    ]
