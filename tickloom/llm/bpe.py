"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is unchanged
when re-encoded in isolation. So among the tokens that end a byte prefix, exactly one can follow the
last token of the preceding prefix. A table of these last tokens gives the encoding of every prefix.
Later bytes never change an entry, which makes appends exact and keeps edits local.
"""

import base64
import math
import sys
from array import array
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import pairwise
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, greatest, lit

from tickloom.llm.batches import (
    to_list_array,
    map_texts,
    lengths_to_offsets,
    cache_per_worker,
)

# Pre-tokenization pattern for the 50k vocabularies. Each matched piece is encoded independently.
PRETOKENIZE_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The start of a whitespace run is always a piece boundary, regardless of the surrounding text.
_NEXT_WORD_BOUNDARY = regex.compile(r"\S\s")
_LAST_WORD_BOUNDARY = regex.compile(r"\S\s", regex.REVERSE)

MAX_CACHE_ENTRIES = 340_000

_NO_TOKEN = -1


class _BoundedCache(dict):
    """A memoization cache that is cleared when the total weight of its entries reaches the limit."""

    def __init__(
        self, func: Callable, weight_func: Callable[..., int] = lambda _: 1
    ) -> None:
        self._function = func
        self._weigh = weight_func
        self._weight = 0

    def __missing__(self, key: object) -> object:
        if self._weight >= MAX_CACHE_ENTRIES:
            self.clear()
            self._weight = 0
        self._weight += self._weigh(key)
        result = self[key] = self._function(key)
        return result


class Encoder:
    """A prefix-table BPE encoder for a vocabulary that maps token bytes to ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._by_rank = pa.array(
            map(self._bytes.get, range(max(self._bytes) + 1)), pa.binary()
        )
        self._merges = _BoundedCache(self._merge_history)
        self._can_follow = _BoundedCache(
            lambda pair: self._stay_apart(*divmod(pair, 1 << 32))
        )
        self._packed_ids = _BoundedCache(
            self._encode_piece, lambda piece: 1 + len(piece) // 32
        ).__getitem__

    @cached_property
    def _newer(self) -> frozenset[str]:
        return _get_newer_unicode_chars()

    def split_pieces(self, text: str) -> list[str]:
        """Split text with ``PRETOKENIZE_PATTERN``, classifying letters and numbers as tiktoken does."""
        if text.isascii() or self._newer.isdisjoint(text):
            return PRETOKENIZE_PATTERN.findall(text, concurrent=False)
        masked_text = text.translate(
            dict.fromkeys(map(ord, self._newer.intersection(text)), "?")
        )
        return [
            text[match.start() : match.end()]
            for match in PRETOKENIZE_PATTERN.finditer(masked_text)
        ]

    def last_tokens(self, piece: bytes, initial_table: Sequence[int] = ()) -> list[int]:
        """Return the last token of each non-empty prefix, resuming from ``initial_table``."""
        get_rank = self._ranks.get
        can_follow = self._can_follow
        prefix_table = [_NO_TOKEN, *initial_table]
        start = len(initial_table)
        for end in range(len(prefix_table), len(piece) + 1):
            # Only one token is valid, so try the likeliest first: the previous token plus one byte.
            token = get_rank(piece[start:end])
            search_start = end
            while token is None or not can_follow[prefix_table[start] << 32 | token]:
                start = search_start = search_start - 1
                token = get_rank(piece[start:end])
            prefix_table.append(token)
        return prefix_table[1:]

    def encode(self, text: str) -> tuple[np.ndarray, list[int]]:
        """Return the token IDs of ``text`` and the prefix table of its last piece."""
        pieces = self.split_pieces(text)
        ids = np.frombuffer(b"".join(map(self._packed_ids, pieces)), np.int32)
        return ids, self.last_tokens(pieces[-1].encode()) if pieces else []

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of IDs to bytes, or to null if it contains a null or unknown ID."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._by_rank))
        )
        tokens = self._by_rank.take(pc.if_else(in_range, flat_ids, None))
        return pc.binary_join(
            to_list_array(tokens, ids.value_lengths().fill_null(0).to_numpy()), b""
        )

    def replace(
        self,
        ids: list[int],
        prefix_table: list[int],
        start: int,
        end: int,
        inserted: str,
    ) -> tuple[list[int], list[int]]:
        """Return the ``encode`` result after replacing code points ``[start, end)`` with ``inserted``.

        Only words that overlap or border the edit are re-encoded.
        """
        tokens = [self._bytes[token] for token in ids]
        text = b"".join(tokens).decode()
        prev_boundary = _LAST_WORD_BOUNDARY.search(text, 0, start)
        next_boundary = _NEXT_WORD_BOUNDARY.search(text, end)
        left = prev_boundary.start() + 1 if prev_boundary else 0
        right = next_boundary.start() + 1 if next_boundary else len(text)
        byte_offsets = [len(text[:left].encode()), len(text[:right].encode())]
        token_start, token_end = np.searchsorted(
            lengths_to_offsets(list(map(len, tokens))), byte_offsets
        )
        pieces = self.split_pieces(text[left:start] + inserted + text[end:right])
        last_piece_ids = b""
        if not next_boundary:
            last_piece = pieces.pop() if pieces else ""
            old_piece_bytes = b"".join(
                self._bytes[token][-1:] for token in prefix_table
            )
            common_prefix_len = len(
                commonprefix([old_piece_bytes, last_piece.encode()])
            )
            prefix_table = self.last_tokens(
                last_piece.encode(), prefix_table[:common_prefix_len]
            )
            last_piece_ids = self._encode_piece(last_piece, prefix_table)
        replacement_ids = array(
            "i", b"".join([*map(self._packed_ids, pieces), last_piece_ids])
        )
        return [*ids[:token_start], *replacement_ids, *ids[token_end:]], prefix_table

    def _encode_piece(self, text: str, initial_table: Sequence[int] = ()) -> bytes:
        """Encode a piece as packed 32-bit token IDs by backtracking through its prefix table."""
        piece = text.encode()
        if piece in self._ranks:
            return array("i", [self._ranks[piece]]).tobytes()
        prefix_table = self.last_tokens(piece, initial_table)
        ids = array("i")
        end = len(piece)
        while end:
            ids.append(prefix_table[end - 1])
            end -= len(self._bytes[prefix_table[end - 1]])
        ids.reverse()
        return ids.tobytes()

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether merging two tokens' bytes, lowest rank first, yields the same two tokens.

        Each side merges as it would in isolation, so only the pair at the boundary needs checking.
        """
        if left == _NO_TOKEN or not self._merges[right]:
            return bool(self._merges[right])
        left_merges = iter(self._merges[left])
        right_merges = iter(self._merges[right])
        (left_rank, _, left_suffix), (right_rank, right_prefix, _) = next(
            left_merges
        ), next(right_merges)
        while (
            boundary_rank := self._ranks.get(left_suffix + right_prefix, math.inf)
        ) >= left_rank or boundary_rank > right_rank:
            if right_rank < left_rank:
                right_rank, right_prefix, _ = next(right_merges)
            elif left_rank < math.inf:
                left_rank, _, left_suffix = next(left_merges)
            else:
                return True
        return False

    def _merge_history(self, token: int) -> list[tuple[float, bytes, bytes]]:
        """Return (next merge rank, first part, last part) for each step of merging a token's bytes.

        The result is empty if the token cannot be produced by merging.
        """
        parts = [bytes([byte]) for byte in self._bytes[token]]
        history = []
        while len(parts) > 1:
            ranks = [self._ranks.get(a + b, math.inf) for a, b in pairwise(parts)]
            if (rank := min(ranks)) == math.inf:
                return []
            history.append((rank, parts[0], parts[-1]))
            merge_index = ranks.index(rank)
            parts[merge_index : merge_index + 2] = [
                parts[merge_index] + parts[merge_index + 1]
            ]
        return [*history, (math.inf, parts[0], parts[0])]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a .tiktoken file, which has one Base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some byte")
    return ranks


def encode(docs_df: DataFrame, ranks_path: str, decoded: bool = False) -> DataFrame:
    """Tokenize documents, returning doc_id, token_ids and last_tokens.

    ``last_tokens`` is the prefix table of the last piece, used by ``append``. If ``decoded`` is
    true, a column of that name holds the decoded bytes. Special token strings are treated as
    ordinary text, and null or empty text yields no tokens. Rows are encoded independently,
    regardless of ID and without a shuffle; runtime is linear even for a single long piece. Text is
    never truncated, other columns are ignored, and empty input produces no rows.
    """
    get_encoder = _make_encoder_factory(docs_df, ranks_path)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids, prefix_tables = zip(*map(get_encoder().encode, texts.to_pylist()))
        token_ids = to_list_array(np.concatenate(ids), list(map(len, ids)))
        columns = [token_ids, pa.array(prefix_tables, pa.list_(pa.int32()))]
        return [*columns, get_encoder().decode(token_ids)] if decoded else columns

    output_ddl = "token_ids array<int>, last_tokens array<int>"
    return map_texts(
        docs_df,
        encode_batch,
        f"{output_ddl}, decoded binary" if decoded else output_ddl,
    )


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode token_ids into a binary ``decoded`` column.

    A null list yields empty bytes, and a list with a null or unknown ID yields null.
    """
    get_encoder = _make_encoder_factory(encoded_df, ranks_path)

    @arrow_udf("binary")
    def to_bytes(ids: pa.Array) -> pa.Array:
        return get_encoder().decode(ids)

    return encoded_df.withColumn("decoded", to_bytes("token_ids"))


def apply_edit(
    encoded_df: DataFrame, ranks_path: str, start: Column, end: Column, inserted: Column
) -> DataFrame:
    """Update the output of ``encode`` by replacing code points ``[start, end)`` with ``inserted``.

    The result is identical to re-encoding the edited text. Positions are zero-based and clamped to
    the text bounds. A null ``start`` means the end of the text, a null ``end`` deletes nothing, and
    a null ``inserted`` inserts nothing.
    """
    get_encoder = _make_encoder_factory(encoded_df, ranks_path)

    @arrow_udf("array<array<int>>")
    def edit_batch(*columns: pa.Array) -> pa.Array:
        edited = map(get_encoder().replace, *(column.to_pylist() for column in columns))
        return pa.array(list(edited), pa.list_(pa.list_(pa.int32())))

    start = greatest(coalesce(start, lit(2**31 - 1)), lit(0))
    state_columns = [coalesce(name, F.array()) for name in ("token_ids", "last_tokens")]
    updated_state = edit_batch(
        *state_columns, start, greatest(start, end), coalesce(inserted, lit(""))
    )
    return encoded_df.withColumns(
        {"token_ids": updated_state[0], "last_tokens": updated_state[1]}
    )


def append(encoded_df: DataFrame, ranks_path: str, text: Column) -> DataFrame:
    """Append ``text`` to the output of ``encode``, resuming from the stored prefix table."""
    end_of_text = lit(None).cast("int")
    return apply_edit(encoded_df, ranks_path, end_of_text, end_of_text, text)


def _get_newer_unicode_chars() -> frozenset[str]:
    """Return the letters and numbers added to Unicode since the version that tiktoken uses."""
    alphanumeric_pattern = r"[\p{L}\p{N}]"
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alphanumeric_chars = "".join(regex.findall(f"{alphanumeric_pattern}+", all_chars))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe_encoding = tiktoken.Encoding(
        "", pat_str=alphanumeric_pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return frozenset(alphanumeric_chars).difference(
        bytes(probe_encoding.encode_ordinary(alphanumeric_chars)).decode()
    )


def _make_encoder_factory(df: DataFrame, ranks_path: str) -> Callable[[], Encoder]:
    return cache_per_worker(df.sparkSession, Encoder, read_ranks(ranks_path))
