"""Simple-8b packing of ids into 64-bit words, with escapes and independently decodable blocks.

The top four bits of a word select how the remaining 60 are divided into slots. An all-ones slot
is an escape: the id is stored in a separate list, so one large id does not force wide slots on
its neighbours. Words never span block boundaries, and each block's word and escape offsets are
recorded, so any range of ids can be decoded without decoding the preceding blocks.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Slot count and bits per slot, indexed by selector.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
SELECTOR_SHIFT = 60
IDS_PER_BLOCK = 1024

# Id count, word count, escape count and bytes per escape.
HEADER_FORMAT = "<4I"


@dataclass(frozen=True)
class PackedIds:
    """A sequence of unsigned 32-bit ids in packed form."""

    n_ids: int
    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray

    @classmethod
    def pack(cls, ids: np.ndarray) -> PackedIds:
        """Pack ids greedily, escaping those that are cheaper to store separately."""
        if ids.min(initial=0) < 0 or ids.max(initial=0) >= 2**32:
            raise ValueError("ids must be unsigned 32-bit integers")
        escape_dtype = np.dtype("<u2" if ids.max(initial=0) < 2**16 else "<u4")
        # Use the bit length of id + 1 so no id collides with the escape marker. Zeros need no bits.
        bit_widths = np.frexp(ids + 1.0)[1] - (ids == 0)
        is_escape = bit_widths > _choose_max_slot_width(
            bit_widths, 8 * escape_dtype.itemsize
        )
        bit_widths[is_escape] = 1

        starts, selectors = _plan_word_layout(bit_widths)
        codes = np.where(is_escape, np.iinfo(np.uint64).max, ids.astype(np.uint64))
        words = selectors.astype("<u8") << SELECTOR_SHIFT
        for word_indices, positions, shifts, mask in _slots_by_selector(
            selectors, starts
        ):
            words[word_indices] |= np.bitwise_or.reduce(
                np.minimum(codes[positions], mask) << shifts
            )

        escape_indices = np.flatnonzero(is_escape)
        block_starts = np.arange(0, len(ids) + IDS_PER_BLOCK, IDS_PER_BLOCK)
        offsets = (
            np.searchsorted(indices, block_starts).astype("<u4")
            for indices in (starts, escape_indices)
        )
        return cls(len(ids), *offsets, words, ids[escape_indices].astype(escape_dtype))

    def unpack(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the ids at positions ``[start, stop)``, decoding only the blocks that hold them."""
        stop = self.n_ids if stop is None else stop
        start_block = start // IDS_PER_BLOCK
        stop_block = -(-stop // IDS_PER_BLOCK)
        words = self.words[
            self.word_offsets[start_block] : self.word_offsets[stop_block]
        ]
        selectors = (words >> SELECTOR_SHIFT).astype(np.uint8)
        counts = SLOTS[selectors]

        ids = np.zeros(counts.sum(), "<u4")
        is_escape = np.zeros(counts.sum(), bool)
        for word_indices, positions, shifts, mask in _slots_by_selector(
            selectors, counts.cumsum() - counts
        ):
            values = (words[word_indices] >> shifts) & mask
            ids[positions], is_escape[positions] = values, values == mask
        ids[is_escape] = self.escapes[
            self.escape_offsets[start_block] : self.escape_offsets[stop_block]
        ]
        return ids[
            start - start_block * IDS_PER_BLOCK : stop - start_block * IDS_PER_BLOCK
        ]

    def to_bytes(self) -> bytes:
        """Serialise the header, both offset arrays, the words and the escapes, all little-endian."""
        sizes = self.n_ids, len(self.words), len(self.escapes), self.escapes.itemsize
        arrays = self.word_offsets, self.escape_offsets, self.words, self.escapes
        return b"".join([struct.pack(HEADER_FORMAT, *sizes), *arrays])

    @classmethod
    def from_bytes(cls, data: bytes) -> PackedIds:
        """Deserialise the output of `to_bytes`."""
        n_ids, n_words, n_escapes, escape_bytes = struct.unpack_from(
            HEADER_FORMAT, data
        )
        n_blocks = -(-n_ids // IDS_PER_BLOCK)
        header_size = struct.calcsize(HEADER_FORMAT)
        offsets = np.frombuffer(data, "<u4", 2 * (n_blocks + 1), header_size)
        words_start = header_size + offsets.nbytes
        words = np.frombuffer(data, "<u8", n_words, words_start)
        escapes = np.frombuffer(
            data, f"<u{escape_bytes}", n_escapes, words_start + words.nbytes
        )
        return cls(n_ids, *offsets.reshape(2, -1), words, escapes)


def _choose_max_slot_width(bit_widths: np.ndarray, escape_bits: int) -> int:
    """Return the slot width that minimises the encoded size when all wider ids are escaped."""
    n_wider = (
        len(bit_widths) - np.bincount(bit_widths, minlength=SELECTOR_SHIFT + 1).cumsum()
    )
    cost = 64 * len(bit_widths) / SLOTS + escape_bits * n_wider[WIDTHS]
    return WIDTHS[np.where(WIDTHS > 0, cost, np.inf).argmin()]


def _plan_word_layout(bit_widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start position and selector, advancing all blocks one word per step."""
    selectors = _densest_selectors(bit_widths)
    is_start = np.zeros(len(bit_widths), bool)
    cursors = np.arange(0, len(bit_widths), IDS_PER_BLOCK)
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + SLOTS[selectors[cursors]]
        cursors = cursors[(cursors % IDS_PER_BLOCK != 0) & (cursors < len(bit_widths))]
    starts = np.flatnonzero(is_start)
    return starts, selectors[starts]


def _densest_selectors(bit_widths: np.ndarray) -> np.ndarray:
    """For each position, return the densest selector that the next ids in its block can fill."""
    slots_by_width = SLOTS[
        np.searchsorted(WIDTHS, np.arange(SELECTOR_SHIFT + 1))
    ].astype(np.uint8)
    # The maximum slot count allowed by every id in a window. The window grows with each selector.
    max_slots = np.pad(
        slots_by_width[bit_widths], (0, -len(bit_widths) % IDS_PER_BLOCK)
    ).reshape(-1, IDS_PER_BLOCK)
    selectors = np.full(max_slots.shape, len(SLOTS) - 1, np.uint8)
    for window, next_window in pairwise(SLOTS[::-1].tolist()):
        step = next_window - window
        max_slots[:, :-step] = np.minimum(max_slots[:, :-step], max_slots[:, step:])
        max_slots[:, -step:] = 0
        selectors -= max_slots >= next_window
    return selectors.ravel()


def _slots_by_selector(selectors: np.ndarray, starts: np.ndarray) -> Iterator[tuple]:
    """Yield word indices, id positions, bit shifts and the slot mask for each selector in use."""
    for selector in np.flatnonzero(np.bincount(selectors)):
        if width := int(WIDTHS[selector]):
            word_indices = np.flatnonzero(selectors == selector)
            slots = np.arange(SLOTS[selector])[:, None]
            shifts = (slots * width).astype(np.uint64)
            yield word_indices, starts[word_indices] + slots, shifts, np.uint64(
                2**width - 1
            )
