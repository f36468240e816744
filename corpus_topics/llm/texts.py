"""What the operators share for handling texts, as columns and as Arrow arrays."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from corpus_topics.batches import list_parent_indices, index_in, split_batches

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The amount of text that a Python task works on at a time.
SLICE_BYTES = 2 * 2**20


def sanitize_text(name: str = "text") -> Column:
    """A text column, with null as the empty text and invalid UTF-8 as U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit("")))


def is_held_out(n_folds: int) -> Column:
    """Whether a row is kept from training: the CRC-32 of its id is in fold 0, or it has no id."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    return F.coalesce(fold == 0, F.lit(True))


def map_texts(
    text: Column, compute: Callable[[pa.Array], pa.Array], result_type: DataType | str
) -> Column:
    """One value per text, computed on slices of bounded size. The texts are not sent back."""

    def run(texts: pa.Array) -> pa.Array:
        parts = split_batches([pa.record_batch({"text": texts})], "text", SLICE_BYTES)
        return pa.concat_arrays([compute(part["text"]) for part in parts])

    return F.arrow_udf(run, result_type)(text)


def to_raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets at which they start and end."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_raw_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """The inverse of `raw_bytes`."""
    offsets = offsets.astype(np.int32)
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def split_texts(texts: pa.Array, is_start: np.ndarray) -> pa.ListArray:
    """Cut each text into non-empty parts before the marked `raw_bytes`, without copying it."""
    data, offsets = to_raw_bytes(texts)
    is_start = np.append(is_start, True)
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    first_parts = np.searchsorted(starts, offsets).astype(np.int32)
    return pa.ListArray.from_arrays(first_parts, from_raw_bytes(data, starts))


def part_spans(parts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Where each part that `cut_texts` gives starts and ends in its text, in code points."""
    edges = np.append(
        0, pc.utf8_length(parts.flatten()).to_numpy().cumsum(dtype=np.int64)
    )
    text_starts = edges[list_offsets(parts)][list_parent_indices(parts)]
    return edges[:-1] - text_starts, edges[1:] - text_starts


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Where each list starts and ends in ``lists.flatten()``."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def index_in_large_array(few: pa.Array, many: pa.Array) -> np.ndarray:
    """`positions` of a few distinct values among many, with a hash table of only the few."""
    found = index_in(many, few)
    places = np.full(len(few), -1)
    places[found[found >= 0]] = np.flatnonzero(found >= 0)
    return places


def byte_lookup_table(members: bytes | range) -> np.ndarray:
    """A table that tells for each byte whether it is one of `members`."""
    return np.isin(np.arange(256), list(members))
