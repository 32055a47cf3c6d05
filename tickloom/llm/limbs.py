"""Fast, exact integer matrix multiplication using floating-point BLAS.

A double represents integers exactly up to 2^53. Each integer is split into limbs (fixed-width
groups of bits) small enough that a dot product of limbs stays within that limit, regardless of
summation order. The partial products are then shifted and accumulated as 64-bit integers.
"""

import numpy as np

_EXACT_BITS = 53


def max_limb_bits(n_terms: int) -> int:
    """Return the maximum limb width that keeps a sum of ``n_terms`` products below 2^53."""
    return (_EXACT_BITS - n_terms.bit_length()) // 2


def split(values: np.ndarray, limb_bits: int) -> list[np.ndarray]:
    """Split values into the fewest float64 limbs, least significant first. The last is signed."""
    n_bits = max(int(values.max(initial=0)), -int(values.min(initial=0))).bit_length()
    *lower_shifts, top_shift = range(0, max(n_bits, 1), limb_bits)
    limbs = [
        *(values >> shift & (1 << limb_bits) - 1 for shift in lower_shifts),
        values >> top_shift,
    ]
    return [limb.astype(np.float64) for limb in limbs]


def exact_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the dot product of every row of ``left`` with every row of ``right``, modulo 2^64."""
    limb_bits = max_limb_bits(left.shape[1])
    products = np.zeros((len(left), len(right)), np.int64)
    right_limbs = split(right, limb_bits)
    for i, left_limb in enumerate(split(left, limb_bits)):
        for j, right_limb in enumerate(right_limbs):
            if (shift := (i + j) * limb_bits) < 64:
                products += (left_limb @ right_limb.T).astype(np.int64) << shift
    return products


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest entry and the squared distance to it.

    Ties go to the lowest index. Results are exact as long as every squared distance fits in 63 bits.
    """
    point_sq_norms, entry_sq_norms = (
        np.einsum("ij,ij->i", vectors, vectors) for vectors in (points, entries)
    )
    sq_distances = (
        point_sq_norms[:, None]
        - 2 * exact_dot_products(points, entries)
        + entry_sq_norms
    )
    nearest_indices = sq_distances.argmin(axis=1)
    return nearest_indices, sq_distances[np.arange(len(points)), nearest_indices]
