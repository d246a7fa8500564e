"""Bit-sliced arithmetic on a block of rows (Rinfret, O'Neil and O'Neil, 2001).

An integer column is stored as one bitmap per bit position, least significant first, with 64 rows
per word. Sums and comparisons then become bitwise operations on all rows at once.
"""

import numpy as np


def to_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack boolean flags along the last axis into 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    ).view(np.uint64)


def to_slices(values: np.ndarray) -> np.ndarray:
    """Convert a (row, attribute) matrix of non-negative integers to bit slices of shape (bit, attribute, word)."""
    num_bits = max(int(values.max(initial=0)).bit_length(), 1)
    return np.stack(
        [to_bitmaps((values.T >> bit & 1).astype(bool)) for bit in range(num_bits)]
    )


def add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two bit-sliced integers. The result is one bit wider than the longer operand."""
    shorter, longer = sorted((left, right), key=len)
    total = np.zeros((len(longer) + 1, *longer.shape[1:]), np.uint64)
    carry = total[-1]
    for bit, (a, b) in enumerate(zip(shorter, longer)):
        half_sum = a ^ b
        np.bitwise_xor(half_sum, carry, out=total[bit])
        carry &= half_sum
        carry |= a & b
    for bit in range(len(shorter), len(longer)):
        np.bitwise_xor(longer[bit], carry, out=total[bit])
        carry &= longer[bit]
    return total


def _sum_terms(terms: np.ndarray) -> np.ndarray:
    """Sum over the second axis by pairwise reduction."""
    unpaired_terms = []
    while terms.shape[1] > 1:
        half = terms.shape[1] // 2
        unpaired_terms += [terms[:, -1]] * (terms.shape[1] % 2)
        terms = add(terms[:, :half], terms[:, half : 2 * half])
    total = terms[:, 0]
    for term in unpaired_terms:
        total = add(total, term)
    return total


def weighted_sums(
    slices: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, list[int]]:
    """Return the weighted sums (bit, query, word) for weights (query, attribute), and each query's bias to subtract.

    A negative weight uses the complement of its attribute, which adds the same bias to every row's sum.
    """
    num_bits, num_attributes, num_words = slices.shape
    operands = np.concatenate(
        [slices, ~slices, np.zeros((num_bits, 1, num_words), np.uint64)], axis=1
    )
    operand_indices = np.arange(num_attributes) + num_attributes * (weights < 0)
    zero_index = 2 * num_attributes
    abs_weights = np.abs(weights)
    zero = total = np.zeros((1, len(weights), num_words), np.uint64)
    for bit in reversed(range(int(abs_weights.max(initial=0)).bit_length())):
        total = np.concatenate([zero, total])
        is_set = (abs_weights >> bit & 1).astype(bool)
        if is_set.any():
            term_indices = np.sort(
                np.where(is_set, operand_indices, zero_index), axis=1
            )[:, : is_set.sum(axis=1).max()]
            total = add(total, _sum_terms(operands.take(term_indices.T, axis=1)))
        while len(total) > 1 and not total[-1].any():
            total = total[:-1]
    return total, [
        (2**num_bits - 1) * magnitude
        for magnitude in np.where(weights < 0, abs_weights, 0).sum(axis=1).tolist()
    ]


def top_k_rows(sums: np.ndarray, eligible: np.ndarray, k: int) -> list[np.ndarray]:
    """Return the indices of the `k` eligible rows with the largest sums per query, breaking ties by lowest index."""
    selected, candidates = np.zeros_like(eligible), eligible
    for bit_slice in sums[::-1]:
        with_bit_set = candidates & bit_slice
        exceeds_k = (np.bitwise_count(selected | with_bit_set).sum(axis=1) > k)[:, None]
        selected = np.where(exceeds_k, selected, selected | with_bit_set)
        candidates = np.where(exceeds_k, with_bit_set, candidates & ~bit_slice)
    return [
        np.concatenate([_bitmap_to_indices(top), _bitmap_to_indices(tied)])[:k]
        for top, tied in zip(selected, candidates)
    ]


def _bitmap_to_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
    )


def values_at(slices: np.ndarray, row_indices: np.ndarray) -> list[int]:
    """Decode the integers at the given row indices from bit slices of shape (bit, word)."""
    bits = (
        slices[:, row_indices // 64] >> (row_indices % 64).astype(np.uint64)
        & np.uint64(1)
    ).astype(bool)
    return [
        int.from_bytes(row.tobytes(), "little")
        for row in np.packbits(bits.T, axis=1, bitorder="little")
    ]
