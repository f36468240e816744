"""Tests for Simple-8b encoding and token files, using round trips and the tokenizers library."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from corpus_topics.llm.json_tokenizer import JsonTokenizer
from corpus_topics.llm.queries import TOKENIZER_FILE, token_file_checksums
from corpus_topics.llm.simple8b import PackedIds
from corpus_topics.llm.tables import resolve_tokenizer_path
from corpus_topics.llm.task_files import create_file
from corpus_topics.llm.token_files import read_token_files, write_token_files
from corpus_topics.runtime import default_settings
from tests.llm.support import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents
from tests.support.compare import assert_rows_equal, sort_rows

TOKEN_IDS = st.integers(0, 32).flatmap(
    lambda bits: st.integers(max(2**bits - 3, 0), 2**bits - 1)
)
TOKEN_RUNS = st.lists(
    st.tuples(TOKEN_IDS, st.sampled_from([1, 2, 7, 130, 700])), max_size=12
)


@given(TOKEN_RUNS, st.data())
@settings(deadline=None)
def test_packed_ids_round_trip_for_any_slice(runs, data):
    ids = np.array([value for value, length in runs for _ in range(length)], np.uint32)
    packed = PackedIds.from_bytes(PackedIds.pack(ids).to_bytes())
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert packed.unpack().tolist() == ids.tolist()
    assert packed.unpack(start, stop).tolist() == ids[start:stop].tolist()


def test_pack_fills_words_and_escapes_outliers():
    assert len(PackedIds.pack(np.zeros(240, int)).words) == 1
    packed = PackedIds.pack(np.array([5] * 10 + [50_000] + [5] * 9))
    slots = [5] * 10 + [7] + [5] * 9
    assert packed.words.tolist() == [
        4 << 60 | sum(slot << 3 * i for i, slot in enumerate(slots))
    ]
    assert packed.escapes.tolist() == [50_000]
    with pytest.raises(ValueError):
        PackedIds.pack(np.array([-1]))


@pytest.fixture(scope="module")
def tokenizer():
    return JsonTokenizer(resolve_tokenizer_path(TOKENIZER_FILE))


@given(texts=st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=4))
@settings(deadline=None, max_examples=400)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, library_ids, texts):
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    text = "Hello,  World's end."
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert JsonTokenizer(path).encode(pa.array([text])).to_pylist() == [expected]


def test_checksums_match_reference_on_sample_data(spark, tiny_archive, library_ids):
    table = (
        pq.read_table(f"{tiny_archive}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    ids = [np.array([*library_ids(text), 0], "<u4") for text in table["text"]]
    lengths = list(map(len, ids))
    expected = zip(
        table["doc_id"], accumulate(lengths, initial=0), lengths, map(zlib.crc32, ids)
    )
    assert_rows_equal(token_file_checksums(spark, tiny_archive), expected)


def test_edge_case_rows_round_trip_across_multiple_files(
    spark, odd_docs, library_ids, tmp_path
):
    output_dir = str(tmp_path / "100% tokens")
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            odd_docs, output_dir, resolve_tokenizer_path(TOKENIZER_FILE), end_id=50_256
        )
    assert len(list(tmp_path.rglob("*.s8b"))) > 1

    rows = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(r[0] for r in EDGE_CASE_ROWS if r[0]),
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    actual = [(row.doc_id, np.frombuffer(row.tokens, "<u4").tolist()) for row in rows]
    assert sort_rows(actual) == sort_rows(
        (r[0], [*library_ids(r[1]), 50_256]) for r in EDGE_CASE_ROWS
    )
    assert_rows_equal(
        read_token_files(spark, output_dir, (0, 5)),
        [r for r in rows if r.doc_id in range(6)],
    )
    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, output_dir, resolve_tokenizer_path(TOKENIZER_FILE))


def test_empty_table_round_trips(spark, no_docs, tmp_path):
    write_token_files(
        no_docs, f"{tmp_path}/tokens", resolve_tokenizer_path(TOKENIZER_FILE)
    )
    assert read_token_files(spark, f"{tmp_path}/tokens").isEmpty()


def test_reading_corrupt_file_raises(spark, tmp_path):
    docs_df = documents(spark, [(1, "some text")])
    write_token_files(
        docs_df, f"{tmp_path}/tokens", resolve_tokenizer_path(TOKENIZER_FILE)
    )
    (path,) = tmp_path.rglob("*.s8b")
    # Simulate corruption by overwriting the last byte.
    path.write_bytes(path.read_bytes()[:-1] + b"\xff")
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, f"{tmp_path}/tokens").collect()


def test_create_file_is_atomic_and_idempotent(tmp_path):
    uri = f"file:{tmp_path}/part.s8b"
    with pytest.raises(InterruptedError), create_file(uri) as file:
        file.write(b"half")
        raise InterruptedError
    assert not list(tmp_path.glob("[!.]*"))
    for _ in range(2):
        with create_file(uri) as file:
            file.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.glob("[!.]*")] == [b"whole"]
