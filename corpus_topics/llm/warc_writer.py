"""WARC writer for web pages, with support for revisit records, segments and chunked bodies."""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_topics.batches import split_batches
from corpus_topics.filesystem import SharedPath
from corpus_topics.llm.task_files import (
    create_file,
    resolve_new_folder_uri,
    partition_file_name,
)
from corpus_topics.llm.texts import SLICE_BYTES, sanitize_text
from corpus_topics.llm.warc_format import Fields, encode_chunked, serialize_record
from corpus_topics.operators.lookup import LookupTable

HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"


@dataclass(frozen=True)
class WarcLayout:
    """Options for serializing pages as WARC records.

    Attributes:
        min_revisit_bytes: Minimum payload size to deduplicate. Smaller ones are always stored.
        segment_bytes: Maximum block size. Longer blocks are split into continuation records.
        chunk_bytes: Chunk size for HTTP chunked transfer encoding.
        gzip_level: Compression level. Each record is compressed as a separate gzip member.
    """

    min_revisit_bytes: int = 100
    segment_bytes: int = 16 * 2**10
    chunk_bytes: int = 4 * 2**10
    gzip_level: int = 4

    def __post_init__(self) -> None:
        if min(self.segment_bytes, self.chunk_bytes) < 1:
            raise ValueError("segments and chunks must have a positive size")


def write_warc(
    pages: DataFrame,
    folder: str,
    layout: WarcLayout = WarcLayout(),
    captured_at: datetime | None = None,
) -> int:
    """Write ``page_id``, ``url`` and ``html`` to a new shared folder and return the page count.

    Each task writes one ``.warc.gz`` file, and a ``_SUCCESS`` marker is added on completion. Among
    pages with identical payloads, the one with the smallest id is written as a response and the
    rest as revisits. Null ids sort last, and ties are broken by a hash of the URL. Rows that match
    in all three columns produce identical records. Null HTML becomes an empty payload, a null URL
    becomes ``about:blank``, and spaces and control characters in URLs are percent-encoded.

    Args:
        captured_at: Capture timestamp for all records. Defaults to the current time.
    """
    spark = pages.sparkSession
    folder = resolve_new_folder_uri(spark, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = split_batches(batches, "payload", SLICE_BYTES)
        if (first_slice := next(slices, None)) is None:
            return
        with create_file(f"{folder}/{partition_file_name('.warc.gz')}") as file:
            for batch in chain([first_slice], slices):
                for page in batch.to_pylist():
                    for record in _records(page, date, layout):
                        file.write(gzip.compress(record, layout.gzip_level, mtime=0))
                yield pa.record_batch({"n_pages": [len(batch)]})

    page_counts = _with_originals(pages, layout).mapInArrow(
        write_partition, "n_pages bigint"
    )
    n_pages = page_counts.agg(F.sum("n_pages")).first()[0] or 0
    SharedPath(spark, f"{folder}/_SUCCESS").create_text("")
    return n_pages


def _with_originals(pages: DataFrame, layout: WarcLayout) -> DataFrame:
    """Add each page's ``key`` and, for duplicate payloads, the first page's key as ``original``."""
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.coalesce("url", F.lit(UNKNOWN_URL)).alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    pages = pages.withColumn(
        "key", F.sha2(F.to_json(F.struct("page_id", "url", "digest")), 256)
    )

    first_key = F.min(F.struct(F.isnull("page_id"), "page_id", "key"))["key"]
    by_digest = pages.filter(F.length("payload") >= layout.min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = by_digest.agg(
        first_key.alias("original"), F.count("*").alias("n")
    ).filter("n > 1")
    return LookupTable.build(duplicates, "digest").join(pages, "left").drop("n")


def _records(page: dict, date: str, layout: WarcLayout) -> Iterator[bytes]:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["key"]),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7F]", lambda match: quote(match[0]), page["url"]
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original"] not in (None, page["key"]):
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["original"]),
        }
        yield serialize_record(fields | revisit_fields, HTTP_RESPONSE_HEADER)
        return
    block = HTTP_RESPONSE_HEADER + encode_chunked(page["payload"], layout.chunk_bytes)
    if len(block) <= layout.segment_bytes:
        yield serialize_record(fields, block)
    else:
        yield from _serialize_segments(fields, block, layout.segment_bytes)


def _serialize_segments(
    fields: Fields, block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    origin_id = fields["WARC-Record-ID"]
    yield serialize_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for segment_no, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(f"{origin_id} {segment_no}"),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_no,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield serialize_record(
            continuation_fields, block[start : start + segment_bytes]
        )


def _record_id(key: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, key).urn}>"
