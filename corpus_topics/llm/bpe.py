"""Byte-level BPE encoding over overlapping chunks, and decoding.

Texts are split into overlapping chunks, which are pre-tokenized in parallel. A chunk may start in
the middle of a pre-token (a *piece*), but once it shares a piece boundary with the previous chunk,
all later boundaries agree too. Chunks are stitched at the first shared boundary before the pieces
are encoded, so the token ids are identical to those from a single pass over the whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpus_topics.batches import (
    list_parent_indices,
    map_columns_in_batches,
    split_batches,
    group_into_lists,
)
from corpus_topics.llm.broadcasts import broadcast_with_code
from corpus_topics.llm.byte_merges import ByteVocabulary
from corpus_topics.llm.pre_tokens import PreTokenizer
from corpus_topics.llm.texts import SLICE_BYTES, list_offsets, part_spans, sanitize_text
from corpus_topics.runtime import ScratchTable, materialize

# The last pieces of a chunk may split differently depending on the text that follows.
UNSTABLE_PIECES = 2
RETRY_GROWTH_FACTOR = 16
PIECES_PER_SLICE = 2**19
TASKS_PER_TEXT = 1024


@dataclass(frozen=True)
class ChunkingSettings:
    """Settings for splitting texts into chunks.

    Attributes:
        pre_tokenizer: Splits a chunk into pieces.
        size: Number of characters between the starts of consecutive chunks.
        overlap: Number of characters shared by consecutive chunks.
    """

    pre_tokenizer: PreTokenizer = PreTokenizer()
    size: int = 32_768
    overlap: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.overlap <= self.size:
            raise ValueError(
                "the overlap must be positive and no larger than the chunk size"
            )


def encode_texts(
    docs: DataFrame,
    vocabulary: ByteVocabulary,
    chunking: ChunkingSettings = ChunkingSettings(),
    round_trip: bool = False,
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, without adding special tokens.

    Null or empty texts produce no ids. Single-chunk texts need no stitching and are encoded without
    a shuffle. Longer texts are distributed across the cluster and deduplicated before encoding.
    The result has one row per input row, including duplicates.

    Args:
        round_trip: Also decode the ids into the binary column ``decoded``.
    """
    vocab_broadcast = broadcast_with_code(docs.sparkSession, vocabulary)
    output_cols = ["token_ids", "decoded"] if round_trip else ["token_ids"]
    passthrough = F.struct("*").dropFields("text", *output_cols).alias("row")
    columns = passthrough, sanitize_text().alias("text")
    is_long = F.zeroifnull(F.octet_length("text")) > chunking.size + chunking.overlap

    short_df = docs.filter(~is_long).select(*columns)
    long_df = docs.filter(is_long).select(*columns)
    short_df = _encode(
        short_df, "text", vocab_broadcast, chunking.pre_tokenizer.split, round_trip
    )
    long_df = _encode_long_texts(long_df, vocab_broadcast, chunking)
    if round_trip:
        long_df = _decode(long_df, vocab_broadcast)
    return short_df.unionByName(long_df).select("row.*", *output_cols)


def decode_ids(encoded: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Add a ``decoded`` column with the concatenated raw bytes of ``token_ids``.

    The bytes are not decoded as UTF-8, since a token may hold part of a character. A null list is
    treated as empty, and a list containing a null or unknown id decodes to null.
    """
    vocab_broadcast = broadcast_with_code(encoded.sparkSession, vocabulary)
    ids = F.coalesce("token_ids", F.array()).alias("token_ids")
    df = encoded.select(F.struct("*").dropFields("decoded").alias("row"), ids)
    return _decode(df, vocab_broadcast).select("row.*", "decoded")


def _encode(
    df: DataFrame,
    column: str,
    vocabulary: Broadcast,
    split: Callable[[pa.Array], pa.ListArray] | None = None,
    round_trip: bool = False,
) -> DataFrame:
    """Replace a column of pieces, or of texts to pre-tokenize with `split`, with token ids."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches(
            batches, column, SLICE_BYTES if split else PIECES_PER_SLICE
        ):
            ids = vocabulary.value.encode(
                split(batch[column]) if split else batch[column]
            )
            yield batch, [ids, vocabulary.value.decode(ids)] if round_trip else [ids]

    output_schema = "token_ids array<int>" + (", decoded binary" if round_trip else "")
    return map_columns_in_batches(df, [column], output_schema, encode_batches)


def _decode(df: DataFrame, vocabulary: Broadcast) -> DataFrame:
    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches(batches, "token_ids", PIECES_PER_SLICE):
            yield batch, [vocabulary.value.decode(batch["token_ids"])]

    return map_columns_in_batches(df, [], "decoded binary", decode_batches)


def _encode_long_texts(
    df: DataFrame, vocabulary: Broadcast, chunking: ChunkingSettings
) -> DataFrame:
    keyed = df.withColumn("digest", F.sha2("text", 256))
    chunks = _encode(
        _stitch_chunks(keyed.select("digest", "text"), chunking), "pieces", vocabulary
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk_no", "token_ids")))
    encoded = chunks.groupBy("digest").agg(
        F.flatten(sorted_chunks["token_ids"]).alias("token_ids")
    )

    # Salt the join key to spread duplicate texts across tasks; ids are replicated once per salt.
    salt = F.pmod(F.xxhash64("row.doc_id"), F.lit(TASKS_PER_TEXT))
    salted = materialize(keyed.select("row", "digest", salt.alias("salt")))
    replicated = encoded.join(
        salted.select("digest", "salt").distinct().hint("merge"), "digest"
    )
    return salted.join(replicated.hint("merge"), ["digest", "salt"]).select(
        "row", "token_ids"
    )


def _stitch_chunks(texts: DataFrame, chunking: ChunkingSettings) -> DataFrame:
    """Return the ``pieces`` for each ``digest`` and ``chunk_no``, with no gaps or duplicates.

    If a pre-token spans the whole overlap, adjacent chunks share no boundary. Such texts are
    retried with larger chunks, until in the worst case the text fits in a single chunk.
    """
    chunks = ScratchTable(
        _pre_tokenize_chunks(_split_into_chunks(texts, chunking).distinct(), chunking)
    ).rows
    boundaries = materialize(_align_chunk_boundaries(chunks))
    trimmed_pieces = F.slice(
        "pieces", F.col("first") + 1, F.col("stop") - F.col("first")
    ).alias("pieces")
    stitched = chunks.join(
        boundaries.filter("in_step").hint("merge"), ["digest", "chunk_no"]
    )
    stitched = stitched.select("digest", "chunk_no", trimmed_pieces)

    unaligned = boundaries.filter(~F.col("in_step"))
    if unaligned.isEmpty():
        return stitched
    size = min(chunking.size * RETRY_GROWTH_FACTOR, 2**30)
    retry_chunking = replace(
        chunking, size=size, overlap=min(chunking.overlap * RETRY_GROWTH_FACTOR, size)
    )
    return stitched.union(
        _stitch_chunks(texts.join(unaligned, "digest", "semi"), retry_chunking)
    )


def _split_into_chunks(texts: DataFrame, chunking: ChunkingSettings) -> DataFrame:
    """Chunk texts in one pass, dropping a final chunk that the previous overlap already covers."""
    segments = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunking.size}}}+"), 0)

    def append_overlap(segment: Column, index: Column) -> Column:
        return F.concat_ws(
            "", segment, F.left(F.get("cores", index + 1), F.lit(chunking.overlap))
        )

    exploded = F.posexplode(F.transform("cores", append_overlap)).alias(
        "chunk_no", "chunk"
    )
    chunks = texts.select("digest", segments.alias("cores")).select("digest", exploded)
    return chunks.filter(
        (F.col("chunk_no") == 0) | (F.length("chunk") > chunking.overlap)
    )


def _pre_tokenize_chunks(chunks: DataFrame, chunking: ChunkingSettings) -> DataFrame:
    """Pre-tokenize chunks and record piece start offsets in the leading and trailing overlaps.

    The ``head`` and ``tail`` offsets are relative to the start of their overlap. ``n_before_tail``
    is the number of pieces that start before the trailing overlap.
    """

    def build_output_columns(pieces: pa.ListArray) -> list[pa.Array]:
        chunk_indices = list_parent_indices(pieces)
        n_chunks = len(pieces)
        starts = part_spans(pieces)[0].astype(np.int32)
        in_head = starts < chunking.overlap
        before_tail = starts < chunking.size
        n_after = (
            list_offsets(pieces)[chunk_indices + 1] - np.arange(len(chunk_indices)) - 1
        )
        in_tail = ~before_tail & (n_after >= UNSTABLE_PIECES)
        return [
            pieces,
            group_into_lists(starts[in_head], chunk_indices[in_head], n_chunks),
            group_into_lists(
                starts[in_tail] - chunking.size, chunk_indices[in_tail], n_chunks
            ),
            pa.array(
                np.bincount(chunk_indices[before_tail], minlength=n_chunks), pa.int32()
            ),
            pieces.value_lengths(),
        ]

    def pre_tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches(batches, "chunk", SLICE_BYTES):
            yield batch, build_output_columns(
                chunking.pre_tokenizer.split(batch["chunk"])
            )

    output_schema = "pieces array<string>, head array<int>, tail array<int>, n_before_tail int, n int"
    return map_columns_in_batches(
        chunks, ["chunk"], output_schema, pre_tokenize_batches
    )


def _align_chunk_boundaries(chunks: DataFrame) -> DataFrame:
    """Return each chunk's piece range ``[first, stop)`` and whether its whole text is aligned."""
    text_window = Window.partitionBy("digest")
    ordered_window = text_window.orderBy("chunk_no")
    prev_tail = F.lag("tail").over(ordered_window)
    next_head = F.lead("head").over(ordered_window)

    def find_shared_boundary(column: str, neighbor: Column) -> Column:
        return (
            F.array_position(
                column, F.array_min(F.array_intersect(column, neighbor))
            ).cast("int")
            - 1
        )

    first = F.when(prev_tail.isNull(), 0).otherwise(
        find_shared_boundary("head", prev_tail)
    )
    stop = F.when(next_head.isNull(), F.col("n")).otherwise(
        F.col("n_before_tail") + find_shared_boundary("tail", next_head)
    )
    boundaries = chunks.select(
        "digest", "chunk_no", first.alias("first"), stop.alias("stop")
    )
    return boundaries.withColumn(
        "in_step", F.every(F.col("first").isNotNull()).over(text_window)
    )
