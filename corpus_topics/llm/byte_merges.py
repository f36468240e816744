"""A byte-level BPE vocabulary that encodes pieces by merge rank and decodes ids to bytes."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from corpus_topics.batches import index_in, group_into_lists
from corpus_topics.llm.piece_cache import PieceCache
from corpus_topics.llm.texts import list_offsets, to_raw_bytes

NO_MERGE = 2**31 - 1
# Marks a pair that needs a rank lookup: initially all pairs, then the two adjacent to each merge.
STALE = -1
# Vectorized merging takes up to one pass per byte, so longer pieces are each merged with a heap.
LONG_PIECE_BYTES = 64


class ByteVocabulary:
    """Maps token bytes to ranks. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = dict(ranks)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs, self._merged = np.array(
            [*sorted(merges), (2**63 - 1, NO_MERGE)]
        ).T.copy()
        self._cache = PieceCache()

    @classmethod
    def read(cls, path: str) -> ByteVocabulary:
        """Read a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
        lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, piece_lists: pa.ListArray) -> pa.ListArray:
        """Encode each list of pieces into token ids. Merges never cross piece boundaries."""
        return self._cache.encode(piece_lists, self._encode_pieces)

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to concatenated bytes, or null if it has a null or unknown id."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(list_offsets(id_lists), tokens), b""
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Map in-vocabulary pieces directly to their ids, and apply BPE merges to the rest."""
        data, offsets = to_raw_bytes(pieces)
        lengths = np.diff(offsets)
        direct_ids = index_in(pieces.cast(pa.binary()), self._tokens)
        is_token = direct_ids >= 0
        is_long = lengths > LONG_PIECE_BYTES

        parts = [(np.flatnonzero(is_token), direct_ids[is_token])]
        piece_indices = np.repeat(np.arange(len(pieces)), lengths)
        in_short_piece = (~is_token & ~is_long)[piece_indices]
        parts += self._merge_in_step(
            piece_indices[in_short_piece], self._byte_ids[data[in_short_piece]]
        )
        for piece_index in np.flatnonzero(~is_token & is_long):
            ids = self._merge_by_heap(
                data[offsets[piece_index] : offsets[piece_index + 1]].tobytes()
            )
            parts.append((np.full(len(ids), piece_index), ids))

        piece_indices, ids = map(np.concatenate, zip(*parts))
        order = np.argsort(piece_indices, kind="stable")
        return group_into_lists(
            ids[order].astype(np.int32), piece_indices[order], len(pieces)
        )

    def _merge_in_step(self, piece_indices: np.ndarray, ids: np.ndarray) -> list[tuple]:
        """Run vectorized BPE, merging the leftmost lowest-rank pair of every piece in each pass.

        Returns a list of ``(piece_indices, ids)`` tuples.
        """
        finished, ranks = [], np.full(len(ids), STALE)
        while len(ids):
            starts = np.flatnonzero(np.diff(piece_indices, prepend=-1))
            stale = np.flatnonzero(ranks == STALE)
            pairs = ids[stale] << 32 | ids.take(stale + 1, mode="clip")
            pair_indices = np.searchsorted(self._pairs, pairs)
            ranks[stale] = np.where(
                self._pairs[pair_indices] == pairs, self._merged[pair_indices], NO_MERGE
            )
            ranks[starts - 1] = NO_MERGE
            best = (
                np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts)
                & 0xFFFFFFFF
            )

            is_done = ranks[best] == NO_MERGE
            drop_mask = np.repeat(is_done, np.diff(starts, append=len(ids)))
            finished.append((piece_indices[drop_mask], ids[drop_mask]))
            merge_positions = best[~is_done]
            ids[merge_positions], drop_mask[merge_positions + 1] = (
                ranks[merge_positions],
                True,
            )
            ranks[merge_positions - 1] = ranks[merge_positions] = STALE
            remaining = np.flatnonzero(~drop_mask)
            piece_indices = piece_indices[remaining]
            ids = ids[remaining]
            ranks = ranks[remaining]
        return finished

    def _merge_by_heap(self, piece: bytes) -> list[int]:
        """Apply BPE merges to a single long piece in O(n log n) time, using a min-heap."""
        n = len(piece)
        # Indexed by token start offset: its end (0 once merged away) and the previous token's start.
        ends = list(range(1, n + 2))
        prev_starts = list(range(-1, n))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and (end := ends[ends[start]]) <= n:
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(n):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            if (middle := ends[start]) and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [
            self._ranks[piece[start:end]] for start, end in enumerate(ends[:n]) if end
        ]
