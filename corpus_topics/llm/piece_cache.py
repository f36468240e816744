"""Cache of token IDs that avoids re-encoding repeated pieces of text."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from corpus_topics.llm.texts import list_offsets, index_in_large_array

ID_LIST_TYPE = pa.list_(pa.int32())
CACHE_BYTES = 16 * 2**20


class PieceCache:
    """Size-bounded cache of token IDs. Never evicts, since frequent pieces are seen early."""

    def __init__(self) -> None:
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], ID_LIST_TYPE)

    def encode(
        self,
        piece_lists: pa.ListArray,
        encode_pieces: Callable[[pa.Array], pa.ListArray],
    ) -> pa.ListArray:
        """Return each list's concatenated token IDs, calling `encode_pieces` only on cache misses."""
        pieces = piece_lists.flatten().cast(pa.string()).dictionary_encode()
        cache_indices = index_in_large_array(pieces.dictionary, self._pieces)
        is_miss = cache_indices < 0
        cache_indices = np.where(
            is_miss, len(self._pieces) + is_miss.cumsum() - 1, cache_indices
        )

        misses = pieces.dictionary.filter(is_miss)
        ids = (
            pa.concat_arrays([self._ids, encode_pieces(misses)])
            if len(misses)
            else self._ids
        )
        if self._pieces.nbytes + misses.nbytes + ids.nbytes <= CACHE_BYTES:
            self._pieces, self._ids = pa.concat_arrays([self._pieces, misses]), ids

        encoded = ids.take(cache_indices[pieces.indices.to_numpy()])
        offsets = list_offsets(encoded)[list_offsets(piece_lists)]
        return pa.ListArray.from_arrays(offsets, encoded.flatten())
