"""Vectorised bit-sliced operations on 64-bit hashes."""

from collections.abc import Iterator

import numpy as np

from trendlake.llm.workers import slice_by_size

_ALL_BITS = np.uint64(2**64 - 1)
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
# Fingerprint-to-block comparisons per batch, sized so that the counters fit in the CPU cache.
_BLOCKS_PER_BATCH = 2**13
_PLANES_BETWEEN_CHECKS = 8


def _bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        words.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def _words(bits: np.ndarray) -> np.ndarray:
    return np.packbits(np.ascontiguousarray(bits), axis=1, bitorder="little").view(
        "<u8"
    )


def majority_bits(hashes: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """Return, for each group of consecutive hashes, the bits that are set in more than half of them."""
    votes = np.zeros((len(group_sizes), 64), np.int64)
    non_empty = np.flatnonzero(group_sizes)
    if len(non_empty):
        group_starts = (np.cumsum(group_sizes) - group_sizes)[non_empty]
        # Each addition counts eight bit positions in one-byte counters, so cap chunks at 255 to avoid overflow.
        chunk_starts = np.union1d(group_starts, np.arange(0, len(hashes), 255))
        first_chunks = np.searchsorted(chunk_starts, group_starts)
        for bit in range(8):
            counts = (
                np.add.reduceat((hashes >> bit) & _LOW_BIT_OF_EACH_BYTE, chunk_starts)
                .astype("<u8")
                .view(np.uint8)
            )
            votes[non_empty, bit::8] = np.add.reduceat(
                counts.reshape(-1, 8), first_chunks, dtype=np.int64
            )
    return _words(2 * votes > group_sizes[:, None]).ravel()


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes: bit `i` of `planes[b, k]` is bit `b` of fingerprint `64 * k + i`."""
    return _words(_bits(np.pad(fingerprints, (0, -len(fingerprints) % 64))).T)


def _find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the selected lanes of its block. Return matching comparison indices and lane masks.

    A block's 64 Hamming distances accumulate in bit-sliced counters, one word per counter bit. The counters are biased
    so that a lane overflows exactly when it exceeds the radius. A block is pruned once all of its lanes overflow.
    """
    counter_bits = max(radius.bit_length(), 1)
    bias = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(blocks), _ALL_BITS if bias >> digit & 1 else 0, np.uint64)
        for digit in range(counter_bits)
    ]
    indices = np.arange(len(blocks))
    for plane in range(0, 64, 2):
        diff_a, diff_b = (
            planes[bit][blocks] ^ -((queries >> bit) & 1) for bit in (plane, plane + 1)
        )
        # A carry-save adder sums two planes at once, and only its carry propagates to the higher bits.
        partial_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (counters[0] & partial_sum)
        counters[0] ^= partial_sum
        for digit in range(1, counter_bits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            indices, queries, blocks, lane_masks, *counters = (
                values[active]
                for values in (indices, queries, blocks, lane_masks, *counters)
            )
            if not len(active):
                break
    return indices, lane_masks


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane < 64, _ALL_BITS << np.clip(first_lane, 0, 63).astype(np.uint64), 0
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs `i < j < ends[i]` within Hamming distance `radius`, in bounded batches."""
    planes = to_bit_planes(fingerprints)
    rows = np.flatnonzero(ends > np.arange(1, len(ends) + 1))
    first_blocks = (rows + 1) // 64
    blocks_per_row = (ends[rows] - 1) // 64 - first_blocks + 1
    for batch in slice_by_size(blocks_per_row, _BLOCKS_PER_BATCH):
        counts = blocks_per_row[batch]
        left = np.repeat(rows[batch], counts)
        blocks = np.repeat(
            first_blocks[batch] - (np.cumsum(counts) - counts), counts
        ) + np.arange(len(left))
        lane_masks = _lane_mask_from(left + 1 - 64 * blocks) & ~_lane_mask_from(
            ends[left] - 64 * blocks
        )
        matches, lane_masks = _find_lanes_within_radius(
            planes, fingerprints[left], blocks, lane_masks, radius
        )
        comparison, lane = np.nonzero(_bits(lane_masks))
        yield left[matches[comparison]], 64 * blocks[matches[comparison]] + lane
