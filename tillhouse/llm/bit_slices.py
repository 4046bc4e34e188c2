"""Bit-sliced Hamming distance search over 64-bit fingerprints, 64 comparisons at a time.

Fingerprints are transposed into bit planes, in blocks of 64: word p of a block holds bit p of each fingerprint, one per
*lane*. A single bitwise operation on these words therefore updates 64 distance counters in parallel.
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import sizes_to_segment_ids, concat_ranges

BITS = 64

_ALL_LANES = ~np.uint64(0)
_PLANES_BETWEEN_CHECKS = 8


def find_near_pairs(
    fingerprints: np.ndarray, first_candidate: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs (i, j), with ``first_candidate[i] <= j < i``, within Hamming distance ``radius``."""
    planes = _to_bit_planes(fingerprints)
    index = np.arange(len(fingerprints))
    n_blocks = np.where(
        first_candidate < index, (index - 1) // BITS - first_candidate // BITS + 1, 0
    )
    query, block = sizes_to_segment_ids(n_blocks), concat_ranges(
        first_candidate // BITS, n_blocks
    )
    active_lanes = _lane_mask_from(
        first_candidate[query] - block * BITS
    ) & ~_lane_mask_from(query - block * BITS)

    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    bias = (1 << width) - 1 - radius
    counters = [
        np.full(len(query), _ALL_LANES if bias >> bit & 1 else 0, np.uint64)
        for bit in range(width)
    ]
    for first_plane in range(0, BITS, _PLANES_BETWEEN_CHECKS):
        query_bits = fingerprints[query]
        for plane in range(first_plane, first_plane + _PLANES_BETWEEN_CHECKS, 2):
            a, b = (
                planes[p][block] ^ -(query_bits >> np.uint64(p) & np.uint64(1))
                for p in (plane, plane + 1)
            )
            counters[0], carry = _carry_save_add(counters[0], a, b)
            for bit in range(1, width):
                counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
            active_lanes &= ~carry
        active_idx = np.flatnonzero(active_lanes)
        query, block, active_lanes = (
            query[active_idx],
            block[active_idx],
            active_lanes[active_idx],
        )
        counters = [counter[active_idx] for counter in counters]

    match_idx, lane = np.nonzero(_unpack_bits(active_lanes))
    return query[match_idx], block[match_idx] * BITS + lane


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bits in each lane and return the sum and the carry."""
    partial_sum = a ^ b
    return partial_sum ^ c, a & b | partial_sum & c


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, indexed as ``planes[p][block]``."""
    padded = np.append(fingerprints, np.zeros(-len(fingerprints) % BITS, np.uint64))
    return np.ascontiguousarray(
        np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    ).view("<u8")


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane < BITS,
        _ALL_LANES << np.clip(first_lane, 0, BITS - 1).astype(np.uint64),
        np.uint64(0),
    )
