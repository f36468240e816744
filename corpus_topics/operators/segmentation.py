"""Dictionary-based word segmentation of Chinese and mixed-script documents.

Text is lowercased and full-width forms are normalized to ASCII. A run of non-Han letters and
numbers forms one segment. A run of Han characters is split into dictionary words and single
characters. All other characters are separators, so raw and cleaned text produce the same segments.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_topics.batches import (
    map_columns_in_batches,
    split_batches,
    group_into_lists,
)
from corpus_topics.config import TermFilter
from corpus_topics.operators.lexicon import Lexicon, passes
from corpus_topics.operators.word_cutting import (
    FULL_WIDTH_FORMS,
    FULL_WIDTH_OFFSET,
    HAN_RANGES,
    WordTrie,
    cut,
)
from corpus_topics.runtime import materialize

TEXT_BYTES_PER_SLICE = 2**20


class Segmenter:
    """Segments a text column into words, filtering and counting them in the same pass.

    A lexicon within the broadcast threshold is broadcast once, and no text is shuffled. For a
    larger lexicon, each document is joined to only the words that occur in it.

    Args:
        lexicon: The dictionary words to match.
        term_filter: Determines which segments `terms` and `bags` keep.
        weigh_readings: If true, resolve overlapping words by best-path scoring and merge numbers
            with their measure words. By default, Han text uses forward maximum matching
            (greedy longest match).
    """

    def __init__(
        self,
        lexicon: Lexicon,
        term_filter: TermFilter = TermFilter(),
        weigh_readings: bool = False,
    ) -> None:
        words = lexicon.entries.table.select(
            "term", passes(term_filter).alias("is_term")
        )
        self._words = lexicon.entries.narrowed(words)
        self._options = (term_filter, weigh_readings)
        self._shared_words = None
        if self._words.is_small:
            self._shared_words = words.sparkSession.sparkContext.broadcast(
                words.toArrow()
            )

    def segments(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Replace the text column with all of its ``segments``, in order."""
        return self._apply(
            df, text_col, "segments array<string>", _BatchSegmenter.segments
        )

    def terms(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Replace the text column with its ``terms``, preserving order and duplicates."""
        return self._apply(df, text_col, "terms array<string>", _BatchSegmenter.terms)

    def bags(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Replace the text column with a bag of words: distinct ``terms`` and ``term_counts``."""
        output_schema = "terms array<string>, term_counts array<bigint>"
        return self._apply(df, text_col, output_schema, _BatchSegmenter.bags)

    def _apply(
        self,
        df: DataFrame,
        text_col: str,
        output_schema: str,
        segment_fn: Callable[[_BatchSegmenter, pa.Array], list[pa.Array]],
    ) -> DataFrame:
        broadcast_words = self._shared_words
        options = self._options

        def segment_with_broadcast_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple]:
            segmenter = None
            for batch in split_batches(batches, text_col, TEXT_BYTES_PER_SLICE):
                segmenter = segmenter or _BatchSegmenter(
                    broadcast_words.value, *options
                )
                yield batch, segment_fn(segmenter, batch[text_col])

        def segment_with_joined_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple]:
            for batch in split_batches(batches, text_col, TEXT_BYTES_PER_SLICE):
                words = pa.Table.from_struct_array(batch["_words"].flatten())
                yield batch, segment_fn(
                    _BatchSegmenter(words, *options), batch[text_col]
                )

        if broadcast_words is not None:
            return map_columns_in_batches(
                df, [text_col], output_schema, segment_with_broadcast_words
            )
        materialized_df = materialize(df)
        joined_df = materialized_df.join(
            self._words_by_document(materialized_df, text_col), "doc_id", "left"
        )
        return map_columns_in_batches(
            joined_df, [text_col, "_words"], output_schema, segment_with_joined_words
        )

    def _words_by_document(self, df: DataFrame, text_col: str) -> DataFrame:
        """Join candidate substrings to the lexicon and collect the matches for each document."""
        han_ranges = "".join(
            rf"\x{{{low:X}}}-\x{{{high:X}}}" for low, high in HAN_RANGES
        )
        han_words = self._words.table.filter(
            F.col("term").rlike(rf"\A[{han_ranges}]+\z")
        )
        lengths = [
            row[0] for row in han_words.select(F.length("term")).distinct().collect()
        ]
        patterns = [
            rf"([\p{{L}}\p{{N}}&&[^{han_ranges}]]+)",
            *(f"(?=([{han_ranges}]{{{n}}}))" for n in lengths),
        ]

        full_width = "".join(map(chr, FULL_WIDTH_FORMS))
        half_width = "".join(
            chr(code_point - FULL_WIDTH_OFFSET) for code_point in FULL_WIDTH_FORMS
        )
        normalized_df = df.select(
            "doc_id",
            F.lower(F.translate(text_col, full_width, half_width)).alias("text"),
        )
        substrings = F.concat(
            *[F.regexp_extract_all("text", F.lit(pattern)) for pattern in patterns]
        )
        candidates = normalized_df.select(
            "doc_id", F.explode(F.array_distinct(substrings)).alias("term")
        )
        matches_by_doc = self._words.join(candidates).groupBy("doc_id")
        return matches_by_doc.agg(
            F.collect_list(F.struct("term", "is_term")).alias("_words")
        )


class _BatchSegmenter:
    """Computes the `Segmenter` output columns for one batch of texts."""

    def __init__(
        self, words: pa.Table, term_filter: TermFilter, weigh_readings: bool
    ) -> None:
        self._words = words["term"].combine_chunks()
        self._is_term = words["is_term"].combine_chunks()
        self._trie = WordTrie(self._words.to_pylist())
        self._term_filter = term_filter
        self._weigh_readings = weigh_readings

    def segments(self, texts: pa.Array) -> list[pa.Array]:
        segments, row_indices = cut(texts.to_pylist(), self._trie, self._weigh_readings)
        return [group_into_lists(segments, row_indices, len(texts))]

    def terms(self, texts: pa.Array) -> list[pa.Array]:
        dictionary, codes, row_indices = self._coded_terms(texts)
        return [group_into_lists(dictionary.take(codes), row_indices, len(texts))]

    def bags(self, texts: pa.Array) -> list[pa.Array]:
        dictionary, codes, row_indices = self._coded_terms(texts)
        pair_keys, counts = np.unique(
            row_indices * len(dictionary) + codes, return_counts=True
        )
        row_indices, codes = np.divmod(pair_keys, len(dictionary))
        return [
            group_into_lists(values, row_indices, len(texts))
            for values in (dictionary.take(codes), counts)
        ]

    def _coded_terms(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct segments, plus each term's dictionary code and source row index."""
        segments, row_indices = cut(texts.to_pylist(), self._trie, self._weigh_readings)
        encoded = segments.dictionary_encode()
        dictionary = encoded.dictionary
        codes = encoded.indices.to_numpy()
        is_term_if_unknown = pc.and_(
            pc.greater_equal(pc.utf8_length(dictionary), self._term_filter.min_length),
            self._term_filter.pos_classes is None,
        )
        is_term = pc.coalesce(
            self._is_term.take(pc.index_in(dictionary, self._words)), is_term_if_unknown
        )
        term_mask = is_term.to_numpy(zero_copy_only=False)[codes]
        return dictionary, codes[term_mask], row_indices[term_mask]
