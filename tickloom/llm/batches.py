"""Python worker helpers for splitting Arrow batches into size-bounded slices and tokenizing text."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.llm.corpus import TEXT

SLICE_BYTES = 1 << 20

# At Spark's default size, a batch of texts uses hundreds of megabytes of executor off-heap memory.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

Built = TypeVar("Built")


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words from a batch of texts, in their original order.

    For each word, ``codes`` holds its index in ``distinct`` and ``owners`` the index of its text.
    """

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_nonempty = pc.not_equal(pc.binary_length(words), 0)
    encoded_words = words.filter(is_nonempty).dictionary_encode()
    text_indices = pc.list_parent_indices(word_lists).filter(is_nonempty)
    return TokenizedTexts(
        encoded_words.dictionary,
        encoded_words.indices.to_numpy(),
        text_indices.to_numpy(),
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(
    values: pa.Array | np.ndarray, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that ``column`` holds about ``target_bytes`` per slice."""
    for batch in batches:
        end_offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[1:]
        split_indices = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
        for start, stop in pairwise([0, *split_indices, len(batch)]):
            yield batch.slice(start, stop - start)


def map_batch_slices(
    df: DataFrame,
    column: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` produced by ``slice_batches``.

    Also sets the session's Arrow batch byte limit if it is not already configured.
    """
    if df.sparkSession.conf.get(BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    return df.mapInArrow(
        lambda batches: map(func, slice_batches(batches, column, target_bytes)), schema
    )


def map_texts(
    docs_df: DataFrame,
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    output_ddl: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per document: the ``keep`` expressions followed by the output of ``func``.

    ``func`` takes a slice of non-null texts and returns one array per column in ``output_ddl``.
    """
    input_df = docs_df.selectExpr(*keep, f"{TEXT} AS _text")
    schema = StructType([*input_df.schema.fields[:-1], *StructType.fromDDL(output_ddl)])
    column_names = schema.names

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            [*batch.columns[:-1], *func(batch["_text"])], column_names
        )

    return map_batch_slices(input_df, "_text", process_batch, schema)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter for use in tasks that evaluates ``factory(*args)`` once per Python worker.

    ``args`` are broadcast, so they must be plain values of bounded size, such as a vocabulary.
    """
    broadcast_state = spark.sparkContext.broadcast({"parts": args})

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["parts"])
        return state["built"]

    return get_or_create
