"""Bit-sliced Hamming distance comparisons against 64 fingerprints at a time.

A block of 64 fingerprints is transposed into 64 words (bit planes), one per bit position, with one
lane per fingerprint. The distance counters are also bit-sliced, with one word per counter bit, so
a few bitwise operations update all 64 counters.
"""

import numpy as np

from tickloom.llm.batches import lengths_to_offsets
from tickloom.llm.parity import find_component_roots

N_BITS = LANES = 64

# Interval, in bit planes, for pruning blocks that have no lanes left within the radius.
PLANES_PER_CHECK = 8

ROWS_PER_STEP = 2048

_ONE, _ALL = np.uint64(1), ~np.uint64(0)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes.

    Bit ``lane`` of the word at ``[bit, block]`` is bit ``bit`` of fingerprint ``64 * block + lane``.
    """
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES)).astype("<u8")
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, N_BITS)
    return np.packbits(bits.T.copy(), axis=1, bitorder="little").view("<u8")


def match_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the lanes of its block selected by ``lane_masks``.

    Returns the indices of the comparisons with a match within ``radius``, and masks of the matching
    lanes. Counters are initialized to overflow exactly when a distance exceeds the radius.
    """
    n_counter_bits = max(radius.bit_length(), 1)
    initial_count = (1 << n_counter_bits) - 1 - radius
    counter_bits = [
        np.full(len(probes), _ALL * (initial_count >> i & 1))
        for i in range(n_counter_bits)
    ]
    active_indices = np.arange(len(probes))
    for bit in range(0, N_BITS, 2):
        diff_a, diff_b = (
            planes[b, blocks] ^ (probes >> b & _ONE) * _ALL for b in (bit, bit + 1)
        )
        counter_bits[0], carry = _carry_save(counter_bits[0], diff_a, diff_b)
        for i in range(1, n_counter_bits):
            counter_bits[i], carry = counter_bits[i] ^ carry, counter_bits[i] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % PLANES_PER_CHECK == 0:
            remaining = np.flatnonzero(lane_masks)
            active_indices, probes, blocks, lane_masks, *counter_bits = (
                column[remaining]
                for column in (
                    active_indices,
                    probes,
                    blocks,
                    lane_masks,
                    *counter_bits,
                )
            )
            if not len(remaining):
                break
    return active_indices, lane_masks


def find_roots_within_radius(
    fingerprints: np.ndarray, group_ends: np.ndarray, radius: int
) -> np.ndarray:
    """Return the smallest row index in each row's connected component.

    Row ``i`` is compared with rows ``i + 1`` through ``group_ends[i] - 1`` and linked to those
    within ``radius``.
    """
    planes = to_bit_planes(fingerprints)
    roots = np.arange(len(fingerprints))
    for rows in np.split(roots, range(ROWS_PER_STEP, len(roots), ROWS_PER_STEP)):
        rows, blocks, lane_masks = _build_block_comparisons(rows, group_ends)
        matches, lane_masks = match_lanes_within_radius(
            planes, fingerprints[rows], blocks, lane_masks, radius
        )
        match_bits = np.unpackbits(
            lane_masks.astype("<u8").view(np.uint8), bitorder="little"
        )
        match_indices, lane_indices = np.divmod(np.flatnonzero(match_bits), LANES)
        left = rows[matches][match_indices]
        right = blocks[matches][match_indices] * LANES + lane_indices
        roots = find_component_roots(len(roots), roots[left], roots[right])[roots]
    return roots


def _carry_save(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bits in each lane and return the sum and carry bits."""
    partial_sum = a ^ b
    return partial_sum ^ c, a & b | partial_sum & c


def _build_block_comparisons(
    rows: np.ndarray, group_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each row with every block containing later rows of its group, and their lane mask."""
    rows = rows[group_ends[rows] > rows + 1]
    first_block = (rows + 1) // LANES
    n_blocks = (group_ends[rows] - 1) // LANES - first_block + 1
    blocks = np.arange(n_blocks.sum()) + np.repeat(
        first_block - lengths_to_offsets(n_blocks)[:-1], n_blocks
    )
    rows = np.repeat(rows, n_blocks)
    n_lanes_before = np.maximum(rows + 1 - blocks * LANES, 0).astype(np.uint64)
    n_lanes_after = np.maximum((blocks + 1) * LANES - group_ends[rows], 0).astype(
        np.uint64
    )
    return rows, blocks, _ALL << n_lanes_before & _ALL >> n_lanes_after
