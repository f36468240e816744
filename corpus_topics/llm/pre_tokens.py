"""Pre-tokenization for byte-level BPE, which only merges within a pre-token.

Which characters a regex treats as letters or digits depends on the engine's Unicode version. To
keep token IDs stable, characters newer than the vocabulary's reference encoder count as symbols.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex

from corpus_topics.llm.texts import split_texts, from_raw_bytes, to_raw_bytes

# GPT-2 family split pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
SIGN, LETTER, DIGIT, WHITE = range(4)
CHAR_CLASS_PATTERNS = {LETTER: r"\p{L}+", DIGIT: r"\p{N}+", WHITE: r"\s+"}

# Letters and digits that ``regex`` recognizes but are not in Unicode 16, the version tiktoken uses.
POST_UNICODE_16_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
# A code point that no version of Unicode will ever assign.
NONCHARACTER = chr(0xFFFF)

PIECE_LIST_TYPE = pa.list_(pa.string())


@dataclass(frozen=True)
class PreTokenizer:
    """Splits texts into pre-tokens.

    The boundaries of `SPLIT_PATTERN` depend on only a few neighboring characters, so they are
    computed with a vectorized pass over the whole array. Other patterns are matched per text.

    Attributes:
        pattern: Regex for pre-tokens, whose matches must cover the whole text. It must not use
            lookbehind, or look ahead past the next two pre-tokens.
        unassigned: Hex code points and ranges to exclude from the pattern's character classes.
    """

    pattern: str = SPLIT_PATTERN
    unassigned: str = POST_UNICODE_16_RANGES

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into pre-tokens. Texts must be non-null; empty text gives an empty list."""
        if self.pattern != SPLIT_PATTERN:
            return pa.array(map(self._match, texts.to_pylist()), PIECE_LIST_TYPE)
        data, offsets = to_raw_bytes(texts)
        is_start = _find_run_starts(data, offsets, self._byte_classes(data))
        _split_contractions(data, offsets, is_start)
        return split_texts(texts, is_start[:-1])

    @cached_property
    def _unassigned(self) -> regex.Pattern:
        ranges = (entry.split("-") for entry in self.unassigned.split())
        char_ranges = "".join(
            "-".join(chr(int(bound, 16)) for bound in bounds) for bounds in ranges
        )
        return regex.compile(f"[{NONCHARACTER}{char_ranges}]")

    def _match(self, text: str) -> list[str]:
        masked = self._unassigned.sub(NONCHARACTER, text)
        matches = regex.finditer(self.pattern, masked, concurrent=False)
        return [text[match.start() : match.end()] for match in matches]

    def _classes(self, characters: str) -> np.ndarray:
        classes = np.full(len(characters), SIGN, np.uint8)
        masked = self._unassigned.sub(NONCHARACTER, characters)
        for char_class, pattern in CHAR_CLASS_PATTERNS.items():
            for run in regex.finditer(pattern, masked):
                classes[run.start() : run.end()] = char_class
        return classes

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        """Label each UTF-8 byte with the class of the character it belongs to."""
        classes = self._classes(bytes(range(128)).decode()).take(data, mode="clip")
        non_ascii = np.flatnonzero(data >= 0x80)
        char_offsets = np.append(
            np.flatnonzero(~_is_continuation_byte(data[non_ascii])), len(non_ascii)
        )
        characters = from_raw_bytes(data[non_ascii], char_offsets).dictionary_encode()
        dictionary_classes = self._classes("".join(characters.dictionary.to_pylist()))
        classes[non_ascii] = dictionary_classes[characters.indices.to_numpy()].repeat(
            np.diff(char_offsets)
        )
        return classes


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def _find_run_starts(
    data: np.ndarray, offsets: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return a mask marking the start of each run of one character class, and the end of the data.

    When a whitespace run precedes another run, its last character is split off. That character is
    attached to the next run if it is a space, and otherwise becomes its own pre-token.
    """
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = classes[1:] != classes[:-1]
    is_start[offsets] = False
    last_whitespace = np.flatnonzero(is_start[1:] & (classes == WHITE))
    is_start[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    while (is_continuation := _is_continuation_byte(data[last_whitespace])).any():
        last_whitespace -= is_continuation
    is_start[last_whitespace] = is_start[offsets] = True
    return is_start


def _split_contractions(
    data: np.ndarray, offsets: np.ndarray, is_start: np.ndarray
) -> None:
    """Update `is_start` in place so that a contraction starting a run is its own pre-token."""
    suffix_starts = np.flatnonzero(is_start[:-1] & (data == ord("'"))) + 1
    remaining_bytes = offsets[offsets.searchsorted(suffix_starts)] - suffix_starts
    for suffix in CONTRACTIONS:
        matches = suffix_starts[remaining_bytes >= len(suffix)]
        for i, letter in enumerate(suffix):
            matches = matches[data[matches + i] == letter]
        is_start[matches], is_start[matches + len(suffix)] = False, True
