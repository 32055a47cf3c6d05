"""Helpers for reading a corpus and filtering it against a narrow table of document keys."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, xxhash64

from tickloom.errors import ConfigurationError
from tickloom.operators.joins import build_hot_key_lookup

TEXT = "coalesce(text, '')"

# Combined with doc_id, this distinguishes documents even when IDs are null or duplicated.
ROW_KEY = f"xxhash64(doc_id, {TEXT})"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError(
            "set TOKENIZER_DIR to the folder of the vocabulary files"
        )
    return os.path.join(folder, name)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of doc_id as a string, modulo ``n_folds``, equals ``fold``.

    Null IDs belong to no fold.
    """
    return expr(f"crc32(cast(doc_id AS string)) % {n_folds} <=> {fold}")


def doc_join_condition(docs_df: DataFrame, keys_df: DataFrame) -> Column:
    """Build the null-safe condition for joining documents to a table with doc_id and row_key."""
    row_key = xxhash64(docs_df["doc_id"], coalesce(docs_df["text"], lit("")))
    return docs_df["doc_id"].eqNullSafe(keys_df["doc_id"]) & (
        row_key == keys_df["row_key"]
    )


def semi_join_docs(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents that match ``keys_df`` on doc_id and row_key, with all their columns."""
    return _join_on_doc_keys(docs_df, keys_df, "left_semi")


def anti_join_docs(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents that have no match in ``keys_df`` on doc_id and row_key."""
    return _join_on_doc_keys(docs_df, keys_df, "left_anti")


def _join_on_doc_keys(docs_df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    lookup_df = build_hot_key_lookup(keys_df.select("doc_id", "row_key"))
    return docs_df.join(lookup_df, doc_join_condition(docs_df, lookup_df), how)
