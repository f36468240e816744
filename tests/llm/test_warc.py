"""Tests for WARC round trips and hand-built archives. All pages and corruption are synthetic."""

import gzip
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from corpus_topics.llm.queries import warc_round_trip
from corpus_topics.llm.queries_sql import ARCHIVED_PAGES_SQL
from corpus_topics.llm.warc_format import (
    MalformedError,
    encode_chunked,
    extract_http_payload,
    serialize_record,
)
from corpus_topics.llm.warc_reader import read_warc
from corpus_topics.llm.warc_writer import HTTP_RESPONSE_HEADER, WarcLayout, write_warc
from tests.llm.support import generate_random_text, table, add_conflicting_columns
from tests.support.compare import assert_matches_sql, assert_rows_equal

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


@given(st.binary(max_size=200), st.integers(1, 40))
def test_chunked_encoding_round_trips(payload, chunk_size):
    assert (
        extract_http_payload(HTTP_RESPONSE_HEADER + encode_chunked(payload, chunk_size))
        == payload
    )


def test_parses_chunk_extensions_trailers_and_unchunked_bodies():
    assert (
        extract_http_payload(
            HTTP_RESPONSE_HEADER + b"A;x=1\r\n0123456789\r\n0\r\nEnd: 1\r\n\r\n"
        )
        == b"0123456789"
    )
    assert extract_http_payload(b"HTTP/1.0 200 OK\n\n1\r\na") == b"1\r\na"


@pytest.mark.parametrize(
    "body", [b"5\r\nabc", b"3\r\nabc\r\n", b"x\r\n", b"2\r\nabc\r\n0\r\n"]
)
def test_rejects_malformed_chunks(body):
    with pytest.raises(MalformedError):
        extract_http_payload(HTTP_RESPONSE_HEADER + body)


def test_round_trip_matches_sql_on_sample_data(spark, small_archive):
    assert_matches_sql(
        warc_round_trip(spark, small_archive), ARCHIVED_PAGES_SQL, small_archive
    )


def test_edge_case_pages_round_trip(spark, tmp_path, either_strategy):
    long_text = generate_random_text(1, 20_000)
    warc_like_text = "税\r\n\r\nWARC/1.1\r\n0\r\n\r\n" * 9
    # Pairs of (page, expected original_page_id); the ID is set only for revisit records.
    pages = [
        ((9, "http://a.invalid/", long_text), 2),
        ((2, "http://b.invalid/", long_text), None),
        ((2, "http://b.invalid/", long_text), None),
        ((None, None, long_text), 2),
        ((3, "http://c.invalid/a b\r\nWARC-Type: x", warc_like_text), None),
        *(((page_id, "u", warc_like_text), 3) for page_id in range(100, 400)),
        *(
            ((page_id, "", html), None)
            for page_id, html in enumerate([None, "", "x" * 99, "x" * 99])
        ),
        ((5, "u", "é" * 50), None),
        ((6, "u", "é" * 50), 5),
    ]
    pages_df = add_conflicting_columns(
        table(spark, PAGE_SCHEMA, [page for page, _ in pages])
    )
    output_dir = f"{tmp_path}/100% archive"
    assert write_warc(
        pages_df, output_dir, WarcLayout(segment_bytes=150, chunk_bytes=64)
    ) == len(pages)
    assert_rows_equal(
        read_warc(spark, output_dir).select(
            "page_id", "payload", "original_page_id", "fault"
        ),
        [
            (page_id, (html or "").encode(), original_id, None)
            for (page_id, _, html), original_id in pages
        ],
    )
    warc_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("*.warc.gz")
    )
    assert (
        warc_bytes.count(b"WARC-Type: revisit") == 303
        and b"/a%20b%0D%0AWARC" in warc_bytes
    )


def test_empty_table_round_trips(spark, tmp_path):
    assert write_warc(table(spark, PAGE_SCHEMA, []), f"{tmp_path}/archive") == 0
    assert read_warc(spark, f"{tmp_path}/archive").collect() == []


def segments(record_id, blocks_by_number, total_length):
    for number, block in blocks_by_number.items():
        headers = {
            "WARC-Type": "resource" if number == 1 else "continuation",
            "warc-record-id": record_id if number == 1 else f"{record_id}-{number}",
            "WARC-Segment-Origin-ID": None if number == 1 else f"\r\n {record_id}",
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                total_length if number == max(blocks_by_number) else None
            ),
        }
        yield serialize_record(headers, block)


def test_reassembles_segments_across_files_and_reports_errors(spark, tmp_path):
    http_record_headers = {
        "WARC-Record-ID": "framing",
        "Content-Type": "application/http",
    }
    revisit_headers = {
        "WARC-Record-ID": "lost",
        "WARC-Type": "revisit",
        "WARC-Refers-To": "x",
    }
    records = [
        *segments("whole", {number: b"%d," % number for number in range(1, 12)}, 24),
        *segments("gap", {1: b"a", 3: b"c"}, 2),
        *segments("unfinished", {1: b"a", 2: b"b"}, None),
        *segments("headless", {2: b"b"}, 2),
        *segments("short", {1: b"a", 2: b"b"}, 3),
        serialize_record(http_record_headers, HTTP_RESPONSE_HEADER + b"5\r\nab"),
        serialize_record(revisit_headers, b""),
    ]
    random.Random(1).shuffle(records)
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]))
    truncated_record = gzip.compress(
        serialize_record({}, generate_random_text(1, 500).encode())
    )[:200]
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join([*map(gzip.compress, records[1::2]), truncated_record])
    )
    assert_rows_equal(
        read_warc(spark, str(tmp_path)).select("record_id", "payload", "fault"),
        [
            ("whole", b"1,2,3,4,5,6,7,8,9,10,11,", None),
            *(
                (record_id, None, "missing_segment")
                for record_id in ("gap", "unfinished", "headless")
            ),
            ("short", None, "wrong_length"),
            ("framing", None, "bad_framing"),
            ("lost", None, "missing_original"),
            (None, None, "damaged_file"),
        ],
    )
