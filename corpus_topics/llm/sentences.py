"""Sentence splitting and word feature extraction."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from corpus_topics.batches import list_parent_indices
from corpus_topics.llm.texts import (
    byte_lookup_table,
    split_texts,
    from_raw_bytes,
    to_raw_bytes,
)

SENTENCE_TERMINATORS = ("\n", ". ", "! ", "? ", "。", "！", "？")
# Non-ASCII punctuation is trimmed from both ends of a word. ASCII punctuation always splits words.
UNICODE_PUNCTUATION = "¡¿«»‹›„“”‚‘’–—…、，。：；！？（）"
IS_PUNCTUATION = byte_lookup_table(string.punctuation.encode())
PUNCTUATION_TO_SPACE = np.where(IS_PUNCTUATION, ord(" "), np.arange(256)).astype(
    np.uint8
)

# Prefixes of these lengths are also features, so that inflections of a word share evidence.
STEM_LENGTHS = range(3, 8)
# Longer words are represented only by their stems, which bounds the model size.
MAX_WORD_LENGTH = 64


@dataclass(frozen=True)
class Sentences:
    """The sentences and word features of a batch of texts.

    Attributes:
        lists: The sentences of each text. Concatenating them reproduces the text.
        word_sentences: The sentence index of each word, numbered across all texts.
        word_kinds: The index of each word in the dictionary of distinct words.
        features: Arrays with one entry per distinct word. The first holds the lowercase word and
            the rest hold its stems, such as ``stup*``. Stems longer than the word are null.
    """

    lists: pa.ListArray
    word_sentences: np.ndarray
    word_kinds: np.ndarray
    features: list[pa.StringArray]

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        """Split non-null texts into sentences and extract their word features."""
        sentence_lists = split_texts(texts, _find_sentence_starts(texts))
        data, offsets = to_raw_bytes(sentence_lists.flatten())
        unpunctuated = from_raw_bytes(PUNCTUATION_TO_SPACE.take(data), offsets)
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(unpunctuated))
        words = word_lists.flatten().dictionary_encode()

        terms = pc.utf8_trim(pc.utf8_lower(words.dictionary), UNICODE_PUNCTUATION)
        lengths = pc.utf8_length(terms).to_numpy()
        features = [
            pc.if_else((lengths > 0) & (lengths <= MAX_WORD_LENGTH), terms, None)
        ]
        for length in STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(terms, 0, length)
            stem_features = pc.binary_join_element_wise(stems, "*", "")
            features.append(pc.if_else(lengths >= length, stem_features, None))
        return cls(
            sentence_lists,
            list_parent_indices(word_lists),
            words.indices.to_numpy(),
            features,
        )


def _find_sentence_starts(texts: pa.Array) -> np.ndarray:
    data, offsets = to_raw_bytes(texts)
    is_start = np.zeros(len(data), bool)
    in_same_text = np.ones(len(data) + 1, bool)
    in_same_text[offsets] = False
    for terminator in map(str.encode, SENTENCE_TERMINATORS):
        matches = np.flatnonzero(data[: -len(terminator)] == terminator[0])
        for i, byte in enumerate(terminator[1:], 1):
            matches = matches[(data[matches + i] == byte) & in_same_text[matches + i]]
        is_start[matches + len(terminator)] = True
    return is_start
