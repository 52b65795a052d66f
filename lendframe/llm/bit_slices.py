"""Bit-sliced Hamming distance search that compares a fingerprint with 64 others per machine word.

Fingerprints are transposed into bit planes: plane ``b`` holds bit ``b`` of every fingerprint, 64 per block. Distances
from a query to a block accumulate in bit-sliced counters (one word per bit) that overflow when the radius is exceeded.
"""

from collections.abc import Iterator

import numpy as np

from lendframe.llm import ragged

_LANES = 64
_BLOCKS_PER_BATCH = 8192
_PLANES_BETWEEN_CHECKS = 8
_LOWER_LANE_MASKS = np.array([2**lanes - 1 for lanes in range(_LANES + 1)], np.uint64)


def cluster_fingerprints(
    fingerprints: np.ndarray, is_group_start: np.ndarray, radius: int
) -> np.ndarray:
    """Label each fingerprint with its component's smallest index, linking same-group pairs within ``radius`` bits."""
    roots = np.arange(len(fingerprints))
    for left, right in find_pairs_within_radius(fingerprints, is_group_start, radius):
        while (needs_merge := roots[left] != roots[right]).any():
            left = roots[left[needs_merge]]
            right = roots[right[needs_merge]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    return roots


def find_pairs_within_radius(
    fingerprints: np.ndarray, is_group_start: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, in bounded batches, the indices of all same-group pairs with Hamming distance at most ``radius``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    planes = np.ascontiguousarray(
        np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    ).view("<u8")

    group_offsets = ragged.run_offsets(is_group_start)
    starts = np.arange(len(fingerprints)) + 1
    ends = np.repeat(group_offsets[1:], np.diff(group_offsets))
    block_counts = np.where(
        starts < ends, (ends - 1) // _LANES - starts // _LANES + 1, 0
    )
    for rows in ragged.iter_batch_slices(block_counts, _BLOCKS_PER_BATCH):
        query_idx = rows.start + ragged.parent_indices(block_counts[rows])
        block_idx = ragged.range_indices(starts[rows] // _LANES, block_counts[rows])
        low, high = (
            np.clip(bound[query_idx] - _LANES * block_idx, 0, _LANES)
            for bound in (starts, ends)
        )
        lane_masks = _LOWER_LANE_MASKS[high] & ~_LOWER_LANE_MASKS[low]
        match_idx, match_masks = _find_lanes_within_radius(
            planes, fingerprints[query_idx], block_idx, lane_masks, radius
        )
        hit, lane = np.nonzero(_unpack_bits(match_masks))
        yield query_idx[match_idx[hit]], _LANES * block_idx[match_idx[hit]] + lane


def _find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and matching-lane masks of query/block pairs that have a candidate lane within the radius."""
    num_digits = max(radius.bit_length(), 1)
    bias = 2**num_digits - 1 - radius
    counters = [
        np.full(len(lane_masks), _LOWER_LANE_MASKS[_LANES * (bias >> digit & 1)])
        for digit in range(num_digits)
    ]
    candidate_idx = np.arange(len(lane_masks))
    for bit in range(0, len(planes), 2):
        diff_a, diff_b = (
            planes[i][blocks] ^ -(queries >> np.uint64(i) & np.uint64(1))
            for i in (bit, bit + 1)
        )
        # A carry-save adder processes two planes at once and propagates a single carry to the higher digits.
        half_sum = diff_a ^ diff_b
        counters[0], carry = counters[0] ^ half_sum, (diff_a & diff_b) | (
            counters[0] & half_sum
        )
        for digit in range(1, num_digits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active_idx = np.flatnonzero(lane_masks)
            candidate_idx, queries, blocks, lane_masks, *counters = (
                values[active_idx]
                for values in (candidate_idx, queries, blocks, lane_masks, *counters)
            )
    return candidate_idx, lane_masks


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        words.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
