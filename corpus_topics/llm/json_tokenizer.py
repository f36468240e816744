"""A tokenizer of the ``tokenizers`` library, applied to Arrow arrays of texts."""

from __future__ import annotations

import json
import os
import string
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from corpus_topics.llm.piece_cache import ID_LIST_TYPE, PieceCache
from corpus_topics.llm.texts import (
    byte_lookup_table,
    split_texts,
    from_raw_bytes,
    to_raw_bytes,
)

IS_VISIBLE = byte_lookup_table(range(0x21, 0x7F))
IS_LETTER = byte_lookup_table(string.ascii_letters.encode())
IS_PUNCTUATION = byte_lookup_table(string.punctuation.encode())
TEXTS_PER_CALL = 1024
WORDS_PER_RUN = 64


class JsonTokenizer:
    """Encodes without adding special tokens; their names in a text are ordinary text.

    A plain byte-level tokenizer never merges across words. For such a one the library sees each
    distinct word once, which gives the same ids several times faster. Any other gets whole texts.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_words = _is_plain_byte_level(json.loads(self._definition))
        self._cache = PieceCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        if self._by_words:
            return self._cache.encode(
                split_texts(texts, _find_word_starts(texts)), self._encode_words
            )
        return self._encode_each(texts)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, whereas the library would start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The length of each id's token. A byte-level token has one character per byte."""
        tokens = self._tokenizer.get_vocab()
        return np.bincount(list(tokens.values()), list(map(len, tokens))).astype(
            np.int64
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in runs, which the library cuts as before, and tell the ids apart again."""
        data, offsets = to_raw_bytes(words)
        first = data[offsets[:-1]]
        second = np.append(data, 0)[offsets[:-1] + 1]
        may_follow = (first == ord(" ")) & IS_VISIBLE[second] & (np.diff(offsets) > 1)
        may_follow[::WORDS_PER_RUN] = False
        runs = from_raw_bytes(data, offsets[np.append(~may_follow, True)])
        ids = self._encode_each(runs).flatten()
        ends = self._token_bytes[ids.to_numpy()].cumsum()
        return pa.ListArray.from_arrays(
            ends.searchsorted(offsets, "right").astype(np.int32), ids
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        parts = []
        for some in batched(texts.to_numpy(zero_copy_only=False), TEXTS_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                list(some), add_special_tokens=False
            )
            parts.append(
                pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)
            )
        return pa.concat_arrays(parts)


def _is_plain_byte_level(definition: dict) -> bool:
    splitter = definition.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "unk_token",
    )
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(map(definition["model"].get, options))
        and all(byte in definition["model"]["vocab"] for byte in ByteLevel.alphabet())
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _find_word_starts(texts: pa.Array) -> np.ndarray:
    """The bytes before which the byte-level split pattern cuts, whatever stands further away.

    They are a space next to a visible ASCII character, and punctuation after an ASCII letter.
    """
    data, offsets = to_raw_bytes(texts)
    visible = np.pad(IS_VISIBLE.take(data), 1)
    # A text's first character is no neighbour of the previous text's last one.
    visible[offsets + 1] = False
    starts = (data == ord(" ")) & (visible[:-2] | visible[2:])
    starts[1:] |= IS_LETTER.take(data[:-1]) & IS_PUNCTUATION.take(data[1:])
    return starts
