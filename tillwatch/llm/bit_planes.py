"""Bit-sliced Hamming distance comparison of 64-bit fingerprints.

Fingerprints are transposed into bit planes: plane ``p`` holds bit ``p`` of every fingerprint, 64
per machine word. One XOR therefore compares one bit of a query with a block of 64 fingerprints.
Distances accumulate in bit-sliced counters, and a block is pruned early once all 64 distances
exceed the radius.
"""

from __future__ import annotations

import numpy as np

from tillwatch.llm.batches import ranges, weighted_slices
from tillwatch.llm.components import union_components

BITS = 64

_LANES = 64
_ALL_LANES = ~np.uint64(0)
_PLANES_BETWEEN_CHECKS = 8
_BLOCKS_PER_BATCH = 16_384


def link_within_buckets(
    fingerprints: np.ndarray, bucket_offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Link same-bucket fingerprints within ``radius``. Return each one's lowest connected index.

    Args:
        fingerprints: unsigned values, stored contiguously by bucket.
        bucket_offsets: the start offset of each bucket, followed by the final end offset.
    """
    planes = to_planes(fingerprints)
    roots = np.arange(len(fingerprints))
    # Compare each fingerprint only with those that follow it in its bucket.
    starts = roots + 1
    ends = np.repeat(bucket_offsets[1:], np.diff(bucket_offsets))
    block_counts = np.where(
        starts < ends, (ends - 1) // _LANES - starts // _LANES + 1, 0
    )
    for chunk in weighted_slices(block_counts, _BLOCKS_PER_BATCH):
        query_idx = np.repeat(np.arange(chunk.start, chunk.stop), block_counts[chunk])
        blocks = ranges(starts[chunk] // _LANES, block_counts[chunk])
        block_starts = blocks * _LANES
        masks = _lane_mask_from(starts[query_idx] - block_starts) & ~_lane_mask_from(
            ends[query_idx] - block_starts
        )
        match_masks = lanes_within_radius(
            planes, blocks, fingerprints[query_idx], masks, radius
        )
        match_idx = np.flatnonzero(match_masks)
        row_idx, lane_idx = np.nonzero(to_bits(match_masks[match_idx]))
        union_components(
            roots,
            query_idx[match_idx][row_idx],
            block_starts[match_idx][row_idx] + lane_idx,
        )
    return roots


def to_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    raw_bytes = np.ascontiguousarray(values, "<u8").view(np.uint8)
    return np.unpackbits(raw_bytes, bitorder="little").reshape(-1, BITS)


def to_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose: bit ``i % 64`` of ``planes[p, i // 64]`` is bit ``p`` of fingerprint ``i``."""
    bits = to_bits(np.pad(fingerprints, (0, -len(fingerprints) % _LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def lanes_within_radius(
    planes: np.ndarray,
    blocks: np.ndarray,
    queries: np.ndarray,
    masks: np.ndarray,
    radius: int,
) -> np.ndarray:
    """Compare each query with its block's selected lanes. Return masks of those within ``radius``."""
    counter_bits = max(1, radius.bit_length())
    # Initialise the counters so that they overflow exactly when a distance exceeds the radius.
    initial_count = (1 << counter_bits) - 1 - radius
    counters = np.zeros((counter_bits, len(blocks)), np.uint64)
    counters[[bit for bit in range(counter_bits) if initial_count >> bit & 1]] = (
        _ALL_LANES
    )
    match_masks, active_idx = np.zeros_like(masks), np.arange(len(blocks))

    for first_plane in range(0, BITS, _PLANES_BETWEEN_CHECKS):
        for plane in range(first_plane, first_plane + _PLANES_BETWEEN_CHECKS, 2):
            diff_a, diff_b = (
                planes[p][blocks] ^ -(queries >> p & 1) for p in (plane, plane + 1)
            )
            masks = masks & ~_carry_save_add(counters, diff_a, diff_b)
        remaining_idx = np.flatnonzero(masks)
        active_idx, blocks, queries, masks = (
            x[remaining_idx] for x in (active_idx, blocks, queries, masks)
        )
        counters = counters[:, remaining_idx]
    match_masks[active_idx] = masks
    return match_masks


def _carry_save_add(counters: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add two bits to each lane's counter in place with a full adder. Return the overflow masks."""
    partial_sum = a ^ b
    carry = a & b | counters[0] & partial_sum
    counters[0] ^= partial_sum
    for counter_plane in counters[1:]:
        counter_plane ^= carry
        carry &= ~counter_plane
    return carry


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    shifted = _ALL_LANES << np.clip(first_lane, 0, _LANES - 1).astype(np.uint64)
    return np.where(first_lane < _LANES, shifted, np.uint64(0))
