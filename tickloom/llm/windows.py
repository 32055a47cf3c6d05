"""Extract word n-grams as slices of a single buffer, avoiding a string join per n-gram."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.batches import lengths_to_offsets

_SPACE = ord(" ")


class SpacedWords(NamedTuple):
    """A buffer of space-terminated words, with word offsets and the word count of each text."""

    buffer: bytes
    offsets: np.ndarray
    n_words: np.ndarray

    def windows(self, widths: np.ndarray) -> tuple[Iterator[bytes], np.ndarray]:
        """Return all n-grams in text order and their count per text; ``widths`` is n per text."""
        n_windows = np.where(widths > 0, np.maximum(self.n_words - widths + 1, 0), 0)
        skipped_words = lengths_to_offsets(self.n_words - n_windows)[:-1]
        first_words = np.arange(n_windows.sum()) + np.repeat(skipped_words, n_windows)
        starts = self.offsets[first_words]
        ends = self.offsets[first_words + np.repeat(widths, n_windows)] - 1
        return (
            map(self.buffer.__getitem__, map(slice, starts.tolist(), ends.tolist())),
            n_windows,
        )


def to_lowercase_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one UTF-8 buffer of ASCII-lowercased, space-terminated texts, and their offsets."""
    lowercased = pc.binary_join_element_wise(pc.ascii_lower(texts), "", " ").cast(
        pa.binary()
    )
    text_bytes = np.frombuffer(b"".join(lowercased.to_pylist()), np.uint8)
    return text_bytes, lengths_to_offsets(pc.binary_length(lowercased).to_numpy())


def pack_words(
    text_bytes: np.ndarray,
    text_starts: np.ndarray,
    word_starts: np.ndarray,
    word_ends: np.ndarray,
) -> SpacedWords:
    """Pack the words at these byte offsets in a ``to_lowercase_bytes`` buffer, one space apart."""
    offsets = lengths_to_offsets(word_ends - word_starts + 1)
    mask_deltas = np.zeros(len(text_bytes) + 1, np.int8)
    mask_deltas[word_starts] += 1
    mask_deltas[word_ends + 1] -= 1
    packed = text_bytes[np.cumsum(mask_deltas[:-1], dtype=np.int8).view(bool)]
    packed[offsets[1:] - 1] = _SPACE
    return SpacedWords(
        packed.tobytes(), offsets, np.diff(np.searchsorted(word_starts, text_starts))
    )
