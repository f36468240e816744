"""Bit-sliced Hamming distance search, comparing a 64-bit fingerprint with 64 others per word.

Fingerprints are transposed into bit planes: plane ``b`` holds bit ``b`` of every fingerprint, so
each word of a plane is a *block* of 64 *lanes*. The distance counters are bit-sliced too, with one
word per counter bit, and carry-save adders update all lanes at once. A block exits early once all
its lanes exceed the radius, which for unrelated fingerprints takes about a third of the planes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import zip_longest

import numpy as np

BITS = LANES = 64
PLANES_PER_STEP = 8
# Fingerprint-to-block comparisons per batch, sized so that their words fit in the CPU cache.
BLOCKS_PER_BATCH = 2**13

ALL_LANES_MASK = np.iinfo(np.uint64).max
LOWER_LANE_MASKS = np.array([2**lane - 1 for lane in range(LANES + 1)], np.uint64)


def find_pairs_within_radius(
    fingerprints: np.ndarray, group_ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j < group_ends[i]`` with Hamming distance <= `radius`."""
    fingerprints = fingerprints.view(np.uint64)
    planes = to_bit_planes(fingerprints)
    probes = np.flatnonzero(np.arange(1, len(fingerprints) + 1) < group_ends)
    n_blocks = (group_ends[probes] - 1) // LANES - (probes + 1) // LANES + 1
    split_points = np.flatnonzero(np.diff(n_blocks.cumsum() // BLOCKS_PER_BATCH)) + 1

    for batch_probes, counts in zip(
        np.split(probes, split_points), np.split(n_blocks, split_points)
    ):
        probe = np.repeat(batch_probes, counts)
        block_offset = np.arange(len(probe)) - np.repeat(
            counts.cumsum() - counts, counts
        )
        block = (probe + 1) // LANES + block_offset
        first_lane = np.maximum(probe + 1 - block * LANES, 0)
        end_lane = np.minimum(group_ends[probe] - block * LANES, LANES)
        lane_masks = LOWER_LANE_MASKS[end_lane] & ~LOWER_LANE_MASKS[first_lane]

        matched, lane_masks = _filter_within_radius(
            planes, fingerprints[probe], block, lane_masks, radius
        )
        hit, lane = np.nonzero(_unpack_bits(lane_masks))
        yield probe[matched][hit], block[matched][hit] * LANES + lane


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: ``[b, w]`` holds bit ``b`` of 64 fingerprints from ``64 * w`` on."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def _filter_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of probe-block comparisons with a match, and their matching lane masks."""
    # Initialize the counters so that they overflow as soon as the distance exceeds the radius.
    n_bits = radius.bit_length()
    initial_count = 2**n_bits - 1 - radius
    counter_bits = [
        np.full_like(lane_masks, ALL_LANES_MASK * (initial_count >> i & 1))
        for i in range(n_bits)
    ]
    indices = np.arange(len(lane_masks))
    for first_plane in range(0, BITS, PLANES_PER_STEP):
        carries = [
            planes[bit].take(blocks) ^ -(probes >> bit & 1)
            for bit in range(first_plane, first_plane + PLANES_PER_STEP)
        ]
        for counter_bit in counter_bits:
            carries = [
                _carry_save_add(counter_bit, a, b) for a, b in _iter_pairs(carries)
            ]
        lane_masks = lane_masks & ~np.bitwise_or.reduce(carries)
        if not lane_masks.all():
            active = np.flatnonzero(lane_masks)
            indices, probes, blocks, lane_masks, *counter_bits = (
                column[active]
                for column in (indices, probes, blocks, lane_masks, *counter_bits)
            )
    return indices, lane_masks


def _carry_save_add(
    counter_bit: np.ndarray, a: np.ndarray, b: np.ndarray | int
) -> np.ndarray:
    """Add two bits to each lane of `counter_bit` in place, and return the carries."""
    half_sum = counter_bit ^ a
    carry = (counter_bit & a) | (half_sum & b)
    np.bitwise_xor(half_sum, b, out=counter_bit)
    return carry


def _iter_pairs(words: list[np.ndarray]) -> Iterator[tuple]:
    return zip_longest(words[::2], words[1::2], fillvalue=0)


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )
