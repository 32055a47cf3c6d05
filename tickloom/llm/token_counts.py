"""Exact token counts for very large documents, using independently encoded overlapping chunks.

Splitting a text changes the tokens near the split, so adjacent chunks overlap and are merged where
they agree. Away from a split, both chunks produce the same pre-tokens. Within a pre-token, BPE has
only one encoding in which all adjacent tokens are compatible, so two chunks that share two token
boundaries have the same tokens between them. Every adjacent pair in the merged sequence then occurs
in one of the chunks, which proves that it equals the encoding of the whole text. A document with an
overlap that can't be verified this way is re-chunked with a larger overlap.
"""

import json
from collections.abc import Callable
from functools import cached_property, reduce
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame

from tickloom.folders import materialized, scratch_tables
from tickloom.functions.clauses import aggregate, with_columns
from tickloom.llm.batches import map_batch_slices, lengths_to_offsets, cache_per_worker
from tickloom.llm.bpe import PRETOKENIZE_PATTERN
from tickloom.llm.corpus import TEXT
from tickloom.operators.joins import broadcast_if_small

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 256
OVERLAP_GROWTH_FACTOR = 8

# A chunk boundary only affects pre-tokenization within this many characters. This covers
# contractions, the lookahead after whitespace and special token strings.
GUARD_CHARS = 32

# Above this length, tiktoken's regex engine can overflow its stack on a run of whitespace.
MAX_FAST_CHARS = 1 << 17

_BOUNDARY_MAP_TYPE = pa.map_(pa.int32(), pa.int32())


class JsonTokenizer:
    """BPE tokenizer for a ``tokenizers`` JSON file, matching that library's special token handling.

    Plain byte-level vocabularies use tiktoken, which produces the same tokens several times
    faster.
    """

    def __init__(self, file: bytes) -> None:
        self._file = file
        self._fast = _as_tiktoken(json.loads(file))
        if self._fast:
            tokens = self._fast.decode_tokens_bytes(range(self._fast.n_vocab))
            self._lengths = np.array(list(map(len, tokens)))

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(self._file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def starts(self, text: str) -> np.ndarray:
        """Return each token's start offset in code points, or -1 if it starts mid-character."""
        if not self._fast or len(text) > MAX_FAST_CHARS:
            return _non_overlapping_starts(
                self._library.encode(text, add_special_tokens=False).offsets
            )
        token_ids = self._fast.encode_to_numpy(text, allowed_special="all")
        byte_starts = lengths_to_offsets(self._lengths[token_ids])[:-1]
        if text.isascii():
            return byte_starts
        is_lead_byte = np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        return np.where(
            is_lead_byte[byte_starts], np.cumsum(is_lead_byte)[byte_starts] - 1, -1
        )


class SentencePieceTokenizer:
    """BPE tokenizer for a SentencePiece model file."""

    def __init__(self, file: bytes) -> None:
        self._library = sentencepiece.SentencePieceProcessor(model_proto=file)

    def starts(self, text: str) -> np.ndarray:
        return _non_overlapping_starts(
            self._library.encode(text, out_type="offset_mapping")["offsets"]
        )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return doc_id, n_bytes, n_tokens and n_chunks, using a .json or .model BPE tokenizer.

    No BOS or EOS token is added, and texts are never truncated. Single-chunk texts are encoded
    without a shuffle, while chunks of longer texts are repartitioned across the cluster. Null and
    empty texts have zero tokens. Each row is counted independently regardless of its doc_id, whose
    type is preserved. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    tokenizer_cls = (
        SentencePieceTokenizer if tokenizer_path.endswith(".model") else JsonTokenizer
    )
    get_tokenizer = cache_per_worker(
        docs.sparkSession, tokenizer_cls, Path(tokenizer_path).read_bytes()
    )
    texts = docs.selectExpr(
        "monotonically_increasing_id() AS number", "doc_id", f"{TEXT} AS text"
    )
    is_long = f"octet_length(text) > {chunk_chars + overlap_chars}"
    short_texts = with_columns(texts.filter(f"NOT {is_long}"), part="0", is_last="true")
    columns = ["doc_id", "n_bytes", "n_tokens", "n_chunks"]
    counts = [
        with_columns(
            _encode_chunks(short_texts, get_tokenizer, overlap_chars), n_chunks="1L"
        ).select(columns)
    ]
    with scratch_tables() as stored:
        pending = long_texts = stored(texts.filter(is_long))
        while True:
            chunks = _split_into_chunks(
                pending, chunk_chars, overlap_chars
            ).repartition("number", "part")
            merged = materialized(
                _merge_chunk_counts(
                    stored(_encode_chunks(chunks, get_tokenizer, overlap_chars))
                )
            )
            counts.append(merged.filter("is_proven").select(columns))
            unverified = merged.filter("NOT is_proven").select("number")
            if unverified.count() == 0:
                return reduce(DataFrame.union, counts)
            pending = long_texts.join(
                broadcast_if_small(unverified), "number", "left_semi"
            )
            overlap_chars *= OVERLAP_GROWTH_FACTOR
            chunk_chars = max(chunk_chars, 2 * overlap_chars)


def _split_into_chunks(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split texts into chunks that start every ``stride`` code points and overlap by ``overlap``."""

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        chunks = []
        for row in batch.to_pylist():
            starts = range(0, max(len(row["text"]) - overlap, 1), stride)
            for chunk_index, start in enumerate(starts):
                text = row["text"][start : start + stride + overlap]
                is_last = start == starts[-1]
                chunks.append(
                    row | {"part": chunk_index, "is_last": is_last, "text": text}
                )
        schema = pa.schema(
            [*batch.schema, ("part", pa.int32()), ("is_last", pa.bool_())]
        )
        return pa.RecordBatch.from_pylist(chunks, schema)

    return map_batch_slices(
        texts, "text", split_batch, f"{texts.schema.toDDL()}, part int, is_last boolean"
    )


def _encode_chunks(
    chunks: DataFrame, get_tokenizer: Callable, overlap: int
) -> DataFrame:
    """Return each chunk's byte and token counts, plus ``head`` and ``tail`` maps for its overlaps.

    Both map each token boundary in the overlap to the number of tokens dropped by merging there.
    """

    def build_boundary_map(
        starts: np.ndarray, count_dropped: Callable
    ) -> list[tuple[int, int]]:
        indices = np.flatnonzero(
            (starts >= GUARD_CHARS) & (starts <= overlap - GUARD_CHARS)
        )
        return list(zip(starts[indices].tolist(), count_dropped(indices).tolist()))

    def encode_chunk(text: str, chunk_index: int, is_last: bool) -> tuple:
        starts = get_tokenizer().starts(text)
        head = build_boundary_map(starts, lambda k: k) if chunk_index else None
        if is_last:
            return len(text.encode()), len(starts), head, None
        tail = build_boundary_map(
            starts - (len(text) - overlap), lambda k: len(starts) - k
        )
        return len(text[:-overlap].encode()), len(starts), head, tail

    key_columns = ["number", "doc_id", "part"]
    result_types = {
        "n_bytes": pa.int64(),
        "n_tokens": pa.int64(),
        "head": _BOUNDARY_MAP_TYPE,
        "tail": _BOUNDARY_MAP_TYPE,
    }

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        inputs = batch.select(["text", "part", "is_last"]).to_pydict()
        arrays = map(
            pa.array, zip(*map(encode_chunk, *inputs.values())), result_types.values()
        )
        return pa.record_batch(
            [*batch.select(key_columns).columns, *arrays], [*key_columns, *result_types]
        )

    return map_batch_slices(
        chunks,
        "text",
        encode_batch,
        f"{chunks.select(key_columns).schema.toDDL()}, n_bytes bigint, n_tokens bigint,"
        " head map<int, int>, tail map<int, int>",
    )


def _merge_chunk_counts(encoded: DataFrame) -> DataFrame:
    """Aggregate chunk counts per document and flag whether all of its overlaps are verified."""
    next_heads = encoded.filter("part > 0").selectExpr(
        "number", "part - 1 AS part", "head"
    )
    overlaps = encoded.drop("head").join(next_heads, ["number", "part"], "left")
    return aggregate(
        with_columns(
            overlaps, common="array_intersect(map_keys(tail), map_keys(head))"
        ),
        ["number", "doc_id"],
        n_bytes="sum(n_bytes)",
        n_tokens="sum(n_tokens - coalesce(tail[get(common, 0)] + head[get(common, 0)], 0))",
        n_chunks="count(*)",
        is_proven="bool_and(tail IS NULL OR size(common) >= 2)",
    )


def _non_overlapping_starts(offsets: list[tuple[int, int]]) -> np.ndarray:
    """Return each token span's start, or -1 if it overlaps the previous span or shares its start."""
    starts, ends = np.array(offsets, np.int64).reshape(-1, 2).T
    overlapping = (
        np.flatnonzero((starts[1:] < ends[:-1]) | (starts[1:] == starts[:-1])) + 1
    )
    starts[overlapping] = -1
    return starts


def _as_tiktoken(spec: dict) -> tiktoken.Encoding | None:
    """Convert a byte-level BPE spec with ids in merge order to tiktoken; otherwise return None."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex"),
    ]
    unsupported += map(
        model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    for token in spec["added_tokens"]:
        unsupported += map(token.get, ("single_word", "lstrip", "rstrip"))
    if pre_tokenizer.get("type") != "ByteLevel" or any(unsupported):
        return None
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if any(prev_id >= next_id for prev_id, next_id in pairwise(merge_ids)):
        return None
    # The vocabulary stores printable non-space bytes as their own characters and remaps the rest to
    # code points starting at 256.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    return tiktoken.Encoding(
        "file",
        pat_str=PRETOKENIZE_PATTERN.pattern,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
