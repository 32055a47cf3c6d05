"""Test the built-in corpus queries against DuckDB SQL, held-out labels and synthetic documents."""

import zlib
from hashlib import sha256

import duckdb
import pytest
import tiktoken
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, words
from tickloom.llm import duckdb_sql, queries
from tickloom.llm.__main__ import main
from tickloom.llm.corpus import read_table


@pytest.mark.parametrize(
    "name", ["near_duplicate_groups", "near_duplicate_links", "benchmark_contamination"]
)
def test_queries_match_duckdb(spark, medium_tables, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{medium_tables}/{table}.parquet'"
            )
        expected = connection.sql(getattr(duckdb_sql, name.upper())).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, medium_tables), expected)


def test_detects_toxicity_in_held_out_documents(spark, medium_tables):
    scored_df = queries.toxicity_scores(spark, medium_tables).filter("held_out")
    labelled_df = scored_df.join(read_table(spark, medium_tables, "labels"), "doc_id")
    confusion_matrix = to_multiset(labelled_df.select("toxic", "predicted"))
    assert confusion_matrix[1, 1] >= 0.8 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_token_round_trip_matches_counts_and_original_text(spark, medium_tables):
    encoded_df = queries.token_round_trips(spark, medium_tables)
    digests_df = read_table(spark, medium_tables, "documents").selectExpr(
        "doc_id", "sha2(text, 256)"
    )
    counts_df = queries.token_counts(spark, medium_tables).select("doc_id", "n_tokens")
    assert to_multiset(encoded_df.drop("ids_sha256")) == to_multiset(
        counts_df.join(digests_df, "doc_id")
    )


def test_cli_writes_shard_report(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, EDGE_CASE_ROWS, [], [])
    main(
        ["document_shards", "--inputs", corpus_dir, "--output", f"{corpus_dir}/shards"]
    )
    report_df = spark.read.parquet(f"{corpus_dir}/shards")
    texts = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "key") for doc_id, text in texts
    ]
    assert to_multiset(row[:4] for row in report_df.collect()) == to_multiset(expected)
    assert report_df.filter("grown_shard NOT IN (shard, 16)").isEmpty()


def test_personal_data_spans_are_sorted_by_kind_then_offset(spark, tmp_path):
    # The addresses are made up for the test.
    text = "é 10.0.0.1 a@example.org 10.0.0.256 b@example.org"
    corpus_dir = write_corpus(spark, tmp_path, [(1, text), (2, None)], [], [])
    spans = "email:11:24,email:36:49,ip:2:10"
    assert sorted(queries.personal_data_spans(spark, corpus_dir).collect()) == [
        (1, 2, 1, 0, 0, sha256(spans.encode()).hexdigest(), spans),
        (2, 0, 0, 0, 0, sha256(b"").hexdigest(), ""),
    ]


def write_corpus(spark, corpus_dir, rows, labels, benchmark_items) -> str:
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    tables = {
        "documents": docs,
        "labels": spark.createDataFrame(labels, "doc_id bigint, toxic int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)
