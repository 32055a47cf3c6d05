"""Build shingle sets and parity sketches, and find similar pairs among a bounded number of sets.

In a parity sketch, each shingle flips one bit selected by its hash. Shared shingles flip the
same bits, so the Hamming distance of two sketches never exceeds the size of the sets' symmetric
difference. Sets are sorted arrays of 64-bit shingle hashes.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from tickloom.llm.batches import lengths_to_offsets, split_words

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIXERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Hash collisions only add candidates, and shorter keys compress better in a shuffle.
KEY_BITS = 48

WORDS_PER_STEP = 1 << 18

_HALF = np.uint64(32)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles. Shorter non-empty texts yield one."""
    words = split_words(texts)
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    word_counts = np.bincount(words.owners, minlength=len(texts))
    starts = lengths_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[np.arange(len(words.codes)) + words.owners * width] = word_hashes[
        words.codes
    ]
    shingle_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        shingle_hashes = (
            shingle_hashes * GOLDEN + padded[offset : offset + len(shingle_hashes)]
        )
    shingle_hashes = _mix_bits(shingle_hashes)
    stops = starts[:-1] + np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        _sorted_unique(shingle_hashes[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]


def max_symmetric_difference(size: int, threshold: Fraction) -> int:
    """Return the largest symmetric difference between a set of this size and any similar set."""
    return size * (threshold.denominator - threshold.numerator) // threshold.numerator


def get_size_bands(size: int, threshold: Fraction) -> dict[int, int]:
    """Map the size bands of a set and its smaller matches to the symmetric difference each allows.

    Band b covers sizes with bit length b, and a pair is compared in the band of its smaller set.
    """
    min_size = -(-size * threshold.numerator // threshold.denominator)
    bands = range(max(min_size.bit_length(), 1), size.bit_length() + 1)
    return {
        band: max_symmetric_difference(min(size, 1 << band), threshold)
        for band in bands
    }


def compute_block_keys(
    shingles: np.ndarray, band: int, threshold: Fraction
) -> np.ndarray:
    """Return one key per block of a set's sketch in the given band. Equal blocks have equal keys.

    There are more blocks than similar sets can differ in, so by the pigeonhole principle some match.
    Extra blocks compensate for those that are empty or contain only boilerplate. A block is 2^32
    bits wide and never materialized: its key is the XOR of a random word for each set bit.
    """
    max_diff = max_symmetric_difference(1 << band, threshold)
    n_blocks = max_diff + max_diff // 8 + 2 * math.isqrt(max_diff) + 4
    block_ids = (shingles >> _HALF) * np.uint64(n_blocks) >> _HALF
    keys = _mix_bits(
        np.arange(n_blocks, dtype=np.uint64) * np.uint64(64) + np.uint64(band)
    )
    np.bitwise_xor.at(keys, block_ids.astype(np.intp), _mix_bits(shingles << _HALF))
    return (keys << np.uint64(64 - KEY_BITS)).view(np.int64)


def linked_pairs(
    sets: Sequence[np.ndarray], wanted: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs in the boolean matrix ``wanted`` whose Jaccard similarity meets the threshold.

    Pairs are pruned by size, then by the Hamming distance of folded sketches, then verified exactly.
    """
    sizes = np.array(list(map(len, sets)))
    diff_numerator, diff_denominator = (
        (1 - threshold) / (1 + threshold)
    ).as_integer_ratio()
    left, right = np.nonzero(wanted)

    def filter_pairs(differences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        within_bound = (
            differences * diff_denominator
            <= (sizes[left] + sizes[right]) * diff_numerator
        )
        return left[within_bound], right[within_bound]

    left, right = filter_pairs(np.abs(sizes[left] - sizes[right]))
    if not len(left):
        return left, right
    shingles = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    n_bits = 1 << int(2 * sizes.mean()).bit_length()
    sketches = _build_parity_bitmaps(
        set_ids, (shingles % np.uint64(n_bits)).astype(np.intp), len(sets)
    )
    left, right = filter_pairs(
        _pairwise_popcount(np.bitwise_xor, sketches, left, right)
    )
    if not len(left):
        return left, right
    _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = counts[codes] > 1
    membership_bitmaps = _build_parity_bitmaps(
        set_ids[is_shared], np.cumsum(counts > 1)[codes[is_shared]], len(sets)
    )
    overlaps = _pairwise_popcount(np.bitwise_and, membership_bitmaps, left, right)
    return filter_pairs(sizes[left] + sizes[right] - 2 * overlaps)


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node ID in each node's connected component. IDs start at 0."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values + GOLDEN
    values = (values ^ values >> np.uint64(30)) * MIXERS[0]
    values = (values ^ values >> np.uint64(27)) * MIXERS[1]
    return values ^ values >> np.uint64(31)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _build_parity_bitmaps(
    row_ids: np.ndarray, bits: np.ndarray, n_rows: int
) -> np.ndarray:
    """Build one bitmap of 64-bit words per row, flipping each given bit once per occurrence."""
    bitmaps = np.zeros((n_rows, bits.max(initial=0) // 64 + 1), np.uint64)
    bit_masks = np.uint64(1) << (bits % 64).astype(np.uint64)
    np.bitwise_xor.at(
        bitmaps.ravel(), row_ids * bitmaps.shape[1] + bits // 64, bit_masks
    )
    return bitmaps


def _pairwise_popcount(
    bitwise_op: Callable, bitmaps: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    batch_size = max(WORDS_PER_STEP // bitmaps.shape[1], 1)
    batches = (
        slice(start, start + batch_size) for start in range(0, len(left), batch_size)
    )
    combined = (
        bitwise_op(bitmaps[left[batch]], bitmaps[right[batch]]) for batch in batches
    )
    return np.concatenate(
        [np.bitwise_count(words).sum(1, np.int64) for words in combined]
    )
