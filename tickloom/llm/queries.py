"""Predefined jobs over a directory with the documents, labels, benchmark and embeddings tables.

Vocabulary files are read from ``tokenizer_dir``, which defaults to TOKENIZER_DIR.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tickloom.folders import materialized
from tickloom.functions.clauses import with_columns
from tickloom.llm import bpe, quantization, toxicity
from tickloom.llm.corpus import TEXT, in_fold, read_table, get_tokenizer_path
from tickloom.llm.decontamination import detect_contamination
from tickloom.llm.jaccard import cluster_by_jaccard
from tickloom.llm.likelihood import score_documents
from tickloom.llm.lines import drop_repeated_lines
from tickloom.llm.mentions import PII_KINDS
from tickloom.llm.personal_data import find_personal_data
from tickloom.llm.resampling import resample
from tickloom.llm.sharding import assign_shards, shard_for_key
from tickloom.llm.simhash import cluster_by_simhash
from tickloom.llm.token_counts import count_tokens
from tickloom.operators.joins import with_group_aggregates

N_SHARDS = 16
TOKEN_LIMIT = 1024


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, and its shard after adding one more."""
    docs = _read_documents(spark, folder).selectExpr(
        "doc_id",
        f"octet_length({TEXT}) + 1L AS size",
        f"crc32({TEXT}) AS text_crc32",
        "'key' AS law",
    )
    with_grown_shard = docs.withColumn(
        "grown_shard", shard_for_key("doc_id", N_SHARDS + 1)
    )
    return assign_shards(with_grown_shard, N_SHARDS).select(
        *docs.columns, "shard", "slot", "grown_shard"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at 0.9 Jaccard similarity over three-word shingles."""
    docs = _read_documents(spark, folder)
    clusters = cluster_by_jaccard(
        docs, shingle_words=3, threshold=0.9, count_links=False
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def near_duplicate_links(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates and count links per document, which needs all pairs in a cluster."""
    clusters = cluster_by_jaccard(
        _read_documents(spark, folder), shingle_words=3, threshold=0.9
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return drop_repeated_lines(_read_documents(spark, folder).select("doc_id", "text"))


def document_likelihoods(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each text's likelihood under models trained on 90% of the documents."""
    tokenizer_path = get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    scored = score_documents(
        _read_documents(spark, folder), tokenizer_path, held_out=in_fold(0, 10)
    )
    return scored.drop("perplexity")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item IDs."""
    report = detect_contamination(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return report.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def token_round_trips(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token IDs and decoded text, for auditing an encoding."""
    ranks_path = get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    return bpe.encode(
        _read_documents(spark, folder), ranks_path, decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's well-formed PII counts by kind, and all its spans as kind:start:end."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    seeds_expr = "filter(spans, s -> s.is_seed)"
    return find_personal_data(_read_documents(spark, folder)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter({seeds_expr}, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in PII_KINDS
        ),
        f"sha2({format_spans(seeds_expr)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 1,024-token context limit."""
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    counts = count_tokens(_read_documents(spark, folder), tokenizer_path)
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs = _read_documents(spark, folder)
    held_out = in_fold(1, 3)
    model = toxicity.train(docs, read_table(spark, folder, "labels").filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        expr(
            "array_join(transform(offending, s -> s.start || ':' || s.end), ',') AS offending"
        ),
    )


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight against the benchmark and its rank in a 10% sample."""
    resampled = resample(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return resampled.select("doc_id", "n_features", "weight", "score", "rank")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its cluster (Hamming distance <= 2)."""
    clusters = cluster_by_simhash(
        _read_documents(spark, folder), shingle_words=3, radius=2
    )
    fingerprint_expr = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return clusters.selectExpr("doc_id", fingerprint_expr, "component_id")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's 8-byte code, its quantization error, and its label's total error."""
    vectors = read_table(spark, folder, "embeddings")
    codebooks = quantization.train(vectors)
    # Wrap the label in a struct so that null labels compare equal.
    codes = with_columns(
        materialized(codebooks.encode(vectors, ["vec_id", "label"])),
        kind="struct(label)",
    )
    return with_group_aggregates(
        codes, ["kind"], "vec_id", label_error=("sum", "error")
    ).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{codebooks.digest}' AS codebooks_sha256",
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")
