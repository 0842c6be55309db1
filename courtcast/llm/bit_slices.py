"""Task-local, bit-sliced Hamming comparison of one fingerprint against 64 others at a time.

Fingerprints are transposed into bit planes: a block of 64 becomes 64 machine words, each holding one bit position of
every fingerprint in the block. Distance counters are bit-sliced too, with one word per binary digit.
"""

from __future__ import annotations

import numpy as np

from courtcast.core.components import find_component_roots
from courtcast.llm.batches import get_run_positions

BITS = LANES = 64

_PLANES_PER_CHECK = 8
_LOWER_LANE_MASKS = np.array(
    [(1 << lanes) - 1 for lanes in range(LANES + 1)], np.uint64
)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, where lane j of `planes[b, k]` is bit b of fingerprint 64 * k + j."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES)).astype("<u8")
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, BITS)
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_lanes_within_radius(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare each fingerprint i with those in the index range `[i + 1, ends[i])`.

    Returns fingerprint indices, block indices, and masks of the block's lanes within Hamming distance `radius`.
    """
    starts = np.arange(1, len(fingerprints) + 1)
    query, block_offset = get_run_positions(
        np.where(starts < ends, (ends - 1) // LANES - starts // LANES + 1, 0)
    )
    block = starts[query] // LANES + block_offset
    start_lane, end_lane = (
        np.clip(bound[query] - block * LANES, 0, LANES) for bound in (starts, ends)
    )
    lane_masks = _LOWER_LANE_MASKS[end_lane] & ~_LOWER_LANE_MASKS[start_lane]
    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    digits = range(radius.bit_length())
    counters = [
        np.full(len(query), _LOWER_LANE_MASKS[0 if radius >> digit & 1 else LANES])
        for digit in digits
    ]
    for bit, plane in enumerate(to_bit_planes(fingerprints)):
        broadcast_bits = -(fingerprints >> np.uint64(bit) & np.uint64(1))
        carry = plane[block] ^ broadcast_bits[query]
        for digit in digits:
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks &= ~carry
        if (bit + 1) % _PLANES_PER_CHECK == 0:
            candidates = np.flatnonzero(lane_masks)
            query, block, lane_masks, *counters = (
                values[candidates] for values in (query, block, lane_masks, *counters)
            )
            if not candidates.size:
                break
    return query, block, lane_masks


def find_fingerprint_roots(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component, with edges from `find_lanes_within_radius`."""
    query, block, lane_masks = find_lanes_within_radius(fingerprints, ends, radius)
    roots = np.arange(len(fingerprints))
    for lane in range(LANES):
        matches = np.flatnonzero(lane_masks >> np.uint64(lane) & np.uint64(1))
        edges = np.column_stack([query[matches], block[matches] * LANES + lane])
        roots = find_component_roots(roots[edges], len(fingerprints))[roots]
    return roots
