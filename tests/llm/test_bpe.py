"""Tests for chunked byte-level BPE, using tiktoken as the reference."""

import random
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from corpus_topics.llm.bpe import ChunkingSettings, decode_ids, encode_texts
from corpus_topics.llm.byte_merges import ByteVocabulary
from corpus_topics.llm.pre_tokens import SPLIT_PATTERN, PreTokenizer
from corpus_topics.llm.queries import RANKS_FILE, bpe_round_trip
from corpus_topics.llm.tables import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
)
from tests.support.compare import assert_rows_equal

# Equivalent to the default pattern, but written differently to force the per-text regex path.
REGEX_PRE_TOKENIZER = PreTokenizer(f"(?:{SPLIT_PATTERN})")


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary.read(resolve_tokenizer_path(RANKS_FILE))


@given(
    text=EDGE_CASE_TEXTS | st.text("aethsn", max_size=200) | st.text("=-", max_size=200)
)
@example(text="a" * 64 + " " + "a" * 301)
@settings(deadline=None, max_examples=300)
def test_encode_matches_tiktoken_and_round_trips(vocabulary, tiktoken_ids, text):
    ids = vocabulary.encode(PreTokenizer().split(pa.array([text])))
    assert ids.to_pylist() == [tiktoken_ids(text)]
    assert vocabulary.decode(ids).to_pylist() == [text.encode()]


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(pattern):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    (matched_chars,) = PreTokenizer(pattern).split(pa.array([text])).to_pylist()
    assert not set(matched_chars) ^ set(bytes(encoding.encode_ordinary(text)).decode())


@given(
    st.lists(
        EDGE_CASE_TEXTS | st.text("' \n\xa0strevmld7.", max_size=12) | st.text(),
        max_size=6,
    )
)
@example(["it'", "s", "a ", "b", "", "we'r", "e", "'"])
@settings(deadline=None, max_examples=500)
def test_vectorized_split_matches_regex_split(texts):
    sliced = pa.array(["left out ", *texts])[1:]
    assert (
        PreTokenizer().split(sliced).to_pylist()
        == REGEX_PRE_TOKENIZER.split(sliced).to_pylist()
    )


def test_vectorized_split_matches_regex_split_for_all_code_points():
    texts = pa.array(["".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))])
    assert PreTokenizer().split(texts).equals(REGEX_PRE_TOKENIZER.split(texts))


def test_chunked_encoding_matches_tiktoken_across_chunk_boundaries(
    spark, vocabulary, tiktoken_ids
):
    fragments = [
        " ",
        " ",
        "\n",
        "'",
        "'ll",
        "'re",
        "l",
        "a",
        "😀",
        "税",
        "7",
        ".",
        "\xa0",
        "long" * 6,
    ]
    choices = random.Random(1).choices
    texts = [
        "".join(choices(fragments, [20] * 13 + [1], k=length))
        for length in range(1, 400)
    ]
    docs = documents(spark, enumerate(texts))
    encoded = encode_texts(docs, vocabulary, ChunkingSettings(size=16, overlap=12))
    assert_rows_equal(
        encoded.select("doc_id", "token_ids"), enumerate(map(tiktoken_ids, texts))
    )


def test_encode_handles_edge_cases_and_duplicate_long_texts(
    spark, odd_docs, vocabulary, tiktoken_ids
):
    encoded = encode_texts(odd_docs.union(odd_docs), vocabulary, round_trip=True)
    expected = [
        (doc_id, tiktoken_ids(text), (text or "").encode())
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_rows_equal(encoded.select("doc_id", "token_ids", "decoded"), expected * 2)
    assert_extra_columns_preserved(encoded, "token_ids", "decoded")


@pytest.mark.parametrize(
    "chunking", [ChunkingSettings(), ChunkingSettings(size=32, overlap=16)]
)
def test_recent_unicode_letters_and_digits_split_as_symbols(
    spark, vocabulary, tiktoken_ids, chunking
):
    texts = [
        f"a{char}'s 7{char}'ll {char}. " * 9 for char in "\u088f\U00011de0\U000323b0"
    ] + ["it's"]
    encoded = encode_texts(documents(spark, enumerate(texts)), vocabulary, chunking)
    assert_rows_equal(
        encoded.select("doc_id", "token_ids"), enumerate(map(tiktoken_ids, texts))
    )


def test_encode_handles_empty_input(no_docs, vocabulary):
    assert encode_texts(no_docs, vocabulary).isEmpty()


def test_decode_preserves_raw_bytes_and_returns_null_for_unknown_ids(
    spark, vocabulary, tiktoken_ids
):
    id_lists = [tiktoken_ids("税")[:1], [], None, [50_256], [-1], [None]]
    encoded = spark.createDataFrame(
        enumerate(id_lists), "doc_id long, token_ids array<int>"
    )
    partial_char, *others = (
        row.decoded for row in decode_ids(encoded, vocabulary).collect()
    )
    assert "税".encode().startswith(partial_char) and 0 < len(partial_char) < 3
    assert others == [b"", b"", None, None, None]


def test_round_trip_digests_match_reference_on_sample_data(
    spark, small_archive, tiktoken_ids
):
    expected = []
    for row in pq.read_table(f"{small_archive}/documents.parquet").to_pylist():
        ids = tiktoken_ids(row["text"])
        joined_ids = " ".join(map(str, ids))
        digests = (
            sha256(text.encode()).hexdigest() for text in (joined_ids, row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows_equal(bpe_round_trip(spark, small_archive), expected)
