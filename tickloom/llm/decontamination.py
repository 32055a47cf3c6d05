"""Detect and remove training documents that overlap with a benchmark, using only Spark SQL."""

from pyspark.sql import DataFrame

from tickloom.folders import materialized, scratch_tables
from tickloom.functions.clauses import (
    aggregate,
    with_columns,
    ordered_window,
    cumulative_window,
)
from tickloom.llm.corpus import anti_join_docs
from tickloom.llm.postings import TERMS, PositionalIndex, postings
from tickloom.operators.joins import broadcast_if_small
from tickloom.operators.reshape import add_columns_with_pushdown_barrier

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5


def detect_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Return doc_id, row_key, n_words, n_hit, item_ids, spans and contaminated for each document.

    ``benchmark_df`` has item_id and text. Each item is split into n-grams of ``ngram_size`` words;
    a shorter item forms a single n-gram. A document word is a hit if it lies within a matching
    n-gram. ``spans`` lists the runs of hits as zero-based, end-exclusive word positions, and
    ``item_ids`` lists the matched items in sorted order. A document is contaminated if it has hits
    and they make up at least ``min_hit_percent`` percent of its words.

    Only terms that occur in the benchmark are indexed. Null and empty texts have no words in either
    input. Duplicate documents each produce a row, duplicate items count once, and items with a null
    ID produce hits but are not listed. Text is never truncated, other columns are ignored, and an
    empty corpus produces no rows. An empty benchmark produces no hits.
    """
    with scratch_tables() as materialize:
        ngrams_df = materialize(_build_benchmark_ngrams(benchmark_df, ngram_size))
        terms_df = ngrams_df.selectExpr("explode(terms) AS term")
        index = PositionalIndex(materialize(postings(docs_df, terms_df)))
        matches_df = index.phrase_matches(
            ngrams_df.select("query_id", "terms").distinct()
        )
        item_matches_df = matches_df.join(
            broadcast_if_small(ngrams_df.drop("terms")), "query_id"
        )
        item_ids_df = aggregate(
            item_matches_df, ["doc"], item_ids="sort_array(collect_set(item_id))"
        )
        doc_hits_df = (
            index.documents()
            .join(_merge_match_spans(matches_df), "doc", "left")
            .join(item_ids_df, "doc", "left")
        )
        report_df = doc_hits_df.selectExpr(
            "doc_id",
            "row_key",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(spans, array()) AS spans",
            f"coalesce(100 * n_hit >= {min_hit_percent} * n_words, false) AS contaminated",
        )
        return materialized(report_df)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop documents flagged by ``detect_contamination``, preserving all columns and duplicates."""
    report_df = detect_contamination(docs_df, benchmark_df, ngram_size, min_hit_percent)
    return anti_join_docs(docs_df, report_df.filter("contaminated"))


def _build_benchmark_ngrams(benchmark_df: DataFrame, ngram_size: int) -> DataFrame:
    """Return item_id, terms and query_id for each item's n-grams. Equal n-grams share a query_id."""
    items_df = add_columns_with_pushdown_barrier(
        benchmark_df.select("item_id", "text"), words=TERMS
    ).filter("size(words) > 0")
    starts_df = with_columns(
        items_df,
        start=f"explode(sequence(1, greatest(size(words) - {ngram_size - 1}, 1)))",
    )
    ngrams_df = starts_df.selectExpr(
        "item_id", f"slice(words, start, {ngram_size}) AS terms"
    ).distinct()
    return with_columns(ngrams_df, query_id="unhex(md5(array_join(terms, ' ')))")


def _merge_match_spans(matches_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches in each document and count the words they cover."""
    intervals_df = aggregate(matches_df, ["doc", "start"], end="start + max(length)")
    running_max_df = with_columns(
        intervals_df, reach=f"max(end) {cumulative_window(['doc'], 'start')}"
    )
    start_flags_df = with_columns(
        running_max_df,
        opens=f"int(start > lag(reach, 1, -1) {ordered_window(['doc'], 'start')})",
    )
    span_ids_df = with_columns(
        start_flags_df, run=f"sum(opens) {cumulative_window(['doc'], 'start')}"
    )
    spans_df = aggregate(
        span_ids_df, ["doc", "run"], start="min(start)", end="max(end)"
    )
    sorted_spans = "sort_array(collect_list(struct(start, end)))"
    return aggregate(spans_df, ["doc"], n_hit="sum(end - start)", spans=sorted_spans)
