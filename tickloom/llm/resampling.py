"""Sample a corpus to match a target corpus using importance resampling.

Both corpora are reduced to histograms of hashed word n-grams. Each bucket gets the log ratio of its
target and source frequencies, and a document's weight is the sum of its features' log ratios. Adding
Gumbel noise and taking the top k is equivalent to weighted sampling without replacement (Xie et al.,
"Data Selection for Language Models via Importance Resampling", 2023).

Logarithms are floored to integer thousandths so that sums don't depend on summation order. Texts
are tokenized once and never shuffled.
"""

import math
import zlib
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Regex, pre_tokenizers

from tickloom.folders import scratch_tables
from tickloom.functions.clauses import with_columns
from tickloom.llm.batches import map_batch_slices, map_texts, lengths_to_offsets
from tickloom.llm.corpus import ROW_KEY, semi_join_docs
from tickloom.llm.windows import to_lowercase_bytes, pack_words
from tickloom.operators.arrays import sum_over_batches
from tickloom.operators.groups import SlicedGroups

# A word is a run of lowercase ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

SAMPLE_PERCENT = 10
MIN_WORDS = 20
SEED = 2024

# Fixed-point scale: log ratios, weights and scores are natural logs multiplied by this factor.
RESOLUTION = 1000

# The pre-tokenizer allocates tables for every input byte, so text is passed in chunks of this size.
CHUNK_CHARS = 1000


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that buckets space-joined ``shortest``- to ``longest``-word n-grams by CRC-32."""

    shortest: int = 1
    longest: int = 1
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if not 1 <= self.shortest <= self.longest or not 1 <= self.n_buckets <= 1 << 22:
            raise ValueError(
                "runs need a word or more, and there can be 1 to 2^22 buckets"
            )

    def of(self, docs: DataFrame, *keep_exprs: str) -> DataFrame:
        """Return ``keep_exprs``, n_words and the packed feature ``buckets`` for each text."""
        return map_texts(
            docs, self._describe, "n_words bigint, buckets binary", keep_exprs
        )

    def histogram(self, featurized: DataFrame) -> np.ndarray:
        """Count the features in each bucket across all documents."""

        def count_buckets(batch: pa.RecordBatch) -> np.ndarray:
            return np.bincount(
                self.unpacked(batch["buckets"])[0], minlength=self.n_buckets
            )

        return sum_over_batches(
            featurized.select("buckets"), count_buckets, (self.n_buckets,)
        )

    def unpacked(self, buckets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Unpack ``buckets`` into a flat array of bucket IDs and a feature count per text."""
        bucket_ids = np.frombuffer(b"".join(buckets.to_pylist()), self._packing)
        return (
            bucket_ids,
            pc.binary_length(buckets).to_numpy().astype(np.int64)
            // bucket_ids.itemsize,
        )

    @property
    def _packing(self) -> str:
        return "<u2" if self.n_buckets <= 1 << 16 else "<u4"

    def _describe(self, texts: pa.Array) -> list:
        text_bytes, text_starts = to_lowercase_bytes(texts)
        words = pack_words(text_bytes, text_starts, *_word_offsets(text_bytes))
        buckets_by_size = []
        for ngram_size in range(self.shortest, self.longest + 1):
            ngrams, counts = words.windows(np.full(len(texts), ngram_size))
            buckets = np.fromiter(map(zlib.crc32, ngrams), np.uint32) % self.n_buckets
            buckets_by_size.append(
                np.split(buckets.astype(self._packing), lengths_to_offsets(counts)[1:])[
                    :-1
                ]
            )
        return [
            words.n_words,
            pa.array(map(b"".join, zip(*buckets_by_size)), pa.binary()),
        ]


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: float = SAMPLE_PERCENT,
    features: HashedNgrams = HashedNgrams(),
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Return doc_id, row_key, n_words, n_features, weight, score and rank for every document.

    ``target`` only needs a text column. Among documents with at least ``min_words`` words, the top
    ``percent`` by score (rounded down) are sampled and ranked from 1. All others have a null rank.
    The score is the weight plus noise that depends only on ``seed`` and doc_id.

    Null or empty texts have no features and weight 0. Ties go to the smallest doc_id; a null ID
    sorts first and gets the same noise as an empty one. Duplicate rows each count and receive
    consecutive ranks. Texts are never truncated and other columns are ignored. Empty input returns
    no rows, and an empty target is treated as a uniform distribution over the buckets.
    """
    if not 0 <= percent <= 100:
        raise ValueError("the share to draw must lie between 0 and 100 percent")
    with scratch_tables() as stored:
        featurized = stored(features.of(docs, "doc_id", f"{ROW_KEY} AS row_key"))
        log_ratios = compute_bucket_log_ratios(
            features.histogram(featurized), features.histogram(features.of(target))
        )
        scored = stored(
            with_columns(
                _with_importance_weights(featurized, features, log_ratios),
                score=f"weight + {_gumbel_noise(seed)}",
                is_eligible=f"n_words >= {min_words}",
                number="monotonically_increasing_id()",
            )
        )
        sample_size = (
            scored.filter("is_eligible").count() * Fraction(str(percent)) // 100
        )
        ranking = SlicedGroups(
            ["is_eligible"], ["shortfall", "doc_id", "row_key", "number"]
        )
        ranked = ranking.with_position(
            ranking.slice(with_columns(scored, shortfall="-score")), "place"
        )
    rank_expr = (
        f"CASE WHEN is_eligible AND place <= {sample_size} THEN place END AS rank"
    )
    return ranked.selectExpr(
        "doc_id", "row_key", "n_words", "n_features", "weight", "score", rank_expr
    )


def select_sampled_docs(
    docs: DataFrame, target: DataFrame, **resample_kwargs
) -> DataFrame:
    """Return the documents sampled by ``resample``, with all their columns.

    Duplicates of a row are either all kept or all dropped.
    """
    return semi_join_docs(
        docs, resample(docs, target, **resample_kwargs).filter("rank IS NOT NULL")
    )


def compute_bucket_log_ratios(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's log ratio of ``target`` to ``source`` frequency, with add-one smoothing."""
    n_source = source.sum() + len(source)
    n_target = target.sum() + len(target)
    ratios = (target + 1) * n_source / ((source + 1) * n_target)
    return np.array(
        [math.floor(RESOLUTION * math.log(ratio)) for ratio in ratios], np.int64
    )


def _word_offsets(text_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word, merging words split across chunks."""
    splitter = pre_tokenizers.Split(Regex(WORD_PATTERN), "removed", invert=True)
    text = text_bytes.tobytes().decode()
    char_offsets = [np.empty(0, np.int64)]
    for start in range(0, len(text), CHUNK_CHARS):
        spans = map(
            itemgetter(1), splitter.pre_tokenize_str(text[start : start + CHUNK_CHARS])
        )
        char_offsets.append(np.fromiter(chain.from_iterable(spans), np.int64) + start)
    char_to_byte = np.flatnonzero(text_bytes & 0xC0 != 0x80)
    starts, ends = char_to_byte[np.concatenate(char_offsets)].reshape(-1, 2).T
    split_indices = np.flatnonzero(ends[:-1] == starts[1:])
    return np.delete(starts, split_indices + 1), np.delete(ends, split_indices)


def _with_importance_weights(
    featurized: DataFrame, features: HashedNgrams, log_ratios: np.ndarray
) -> DataFrame:
    weight_fields = StructType.fromDDL("n_features bigint, weight bigint")
    schema = StructType([*featurized.drop("buckets").schema, *weight_fields])
    column_names = schema.names

    def compute_weights(batch: pa.RecordBatch) -> pa.RecordBatch:
        buckets, counts = features.unpacked(batch["buckets"])
        weights = np.diff(
            lengths_to_offsets(log_ratios[buckets])[lengths_to_offsets(counts)]
        )
        return pa.record_batch(
            [*batch.drop_columns("buckets").columns, counts, weights], column_names
        )

    return map_batch_slices(featurized, "buckets", compute_weights, schema)


def _gumbel_noise(seed: int) -> str:
    digest_expr = f"sha2('{seed}:' || coalesce(string(doc_id), ''), 256)"
    uniform_expr = f"(bigint(conv(left({digest_expr}, 8), 16, 10)) + 0.5D) / {1 << 32}D"
    return f"floor(-{RESOLUTION} * ln(-ln({uniform_expr})))"
