"""WARC reader that reassembles segments, decodes chunked bodies and resolves revisit records.

Files are streamed on the executors, one record at a time. A record's segments may be spread across
files in any order, as may a revisit and its original. A first pass materializes all headers, but
keeps content blocks only for segments. Unsegmented records are decoded directly from the files
without a shuffle.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from corpus_topics.batches import map_columns_in_batches, split_batches
from corpus_topics.filesystem import open_in_task
from corpus_topics.llm.warc_format import (
    MalformedError,
    extract_http_payload,
    read_records,
    parse_long,
)
from corpus_topics.operators.lookup import LookupTable
from corpus_topics.operators.ranking import first_per_group
from corpus_topics.runtime import ScratchTable

# Mappings from column name to WARC header field name.
TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "original_id": "warc-refers-to",
    "origin_id": "warc-segment-origin-id",
}
NUMBER_FIELDS = {
    "page_id": "page-id",
    "segment_no": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
RECORD_SCHEMA = pa.schema(
    dict.fromkeys(["file", "fault", *TEXT_FIELDS], pa.string())
    | dict.fromkeys(NUMBER_FIELDS, pa.int64())
    | {"is_segment": pa.bool_(), "block": pa.binary(), "payload": pa.binary()}
)
METADATA_COLUMNS = [
    "file",
    "record_id",
    "record_type",
    "url",
    "date",
    "page_id",
    "original_id",
]

GZIP_MAGIC = b"\x1f\x8b"
BATCH_BYTES = 4 * 2**20
HEADER_BYTES = 512
BLOCKS_PER_BATCH = 512


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in a folder or glob, one row per logical record.

    A record stored twice produces two rows, but duplicate segments are counted once. A folder with
    no archives produces an empty DataFrame.

    Returns:
        A DataFrame with ``file``, ``record_id``, ``record_type``, ``url``, ``date`` and
        ``page_id``; ``original_id`` and ``original_page_id`` for revisits; ``n_segments``; the full
        ``payload`` (the original's, for a revisit); and ``fault``. The fault is null on success.
        Otherwise the payload is null and the fault is one of:

        - ``missing_segment``: segment numbers are not exactly 1 to n, or the last one is missing;
        - ``wrong_length``: the segment lengths do not sum to the declared total length;
        - ``bad_framing``: the HTTP message or its chunked encoding is malformed;
        - ``missing_original``: a revisit's original is not in any of the files;
        - ``damaged_file``: a placeholder row for the unreadable remainder of a corrupt file.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files = reader.load(path).select(F.col("path").alias("file"))
    headers = ScratchTable(_scan_files(files, _drop_block_unless_segment)).rows
    segmented = _reassemble_segments(headers.where("is_segment"))
    records = _with_payloads(files, segmented).unionByName(
        _resolve_revisits(headers, segmented), allowMissingColumns=True
    )
    return records.select(
        *METADATA_COLUMNS, "original_page_id", "n_segments", "payload", "fault"
    )


def _reassemble_segments(segment_rows: DataFrame) -> DataFrame:
    """Collect each segmented record's ``blocks`` in order and validate that they are complete."""
    is_continuation = F.col("record_type").eqNullSafe("continuation")
    first_segments = segment_rows.where(~is_continuation)
    segment = F.struct("segment_no", "total_length", "block")
    origin_id = F.coalesce("origin_id", "record_id").alias("record_id")
    continuations = (
        segment_rows.where(is_continuation)
        .select(origin_id, segment.alias("segment"))
        .distinct()
    )
    continuations = continuations.groupBy("record_id").agg(
        F.sort_array(F.collect_list("segment")).alias("later")
    )
    # Materializing forces a shuffle on this side of the join, so Spark can split a skewed record id.
    continuations = ScratchTable(continuations).rows
    joined = first_segments.join(
        continuations.hint("merge"), "record_id", "left"
    ).withColumn("segments", F.concat(F.array(segment), F.coalesce("later", F.array())))

    segments = F.col("segments")
    declared_length = F.element_at(segments, -1)["total_length"]
    expected_numbers = F.sequence(F.lit(1).cast("bigint"), F.size(segments))
    actual_length = F.aggregate(
        segments["block"], F.lit(0).cast("bigint"), lambda acc, x: acc + F.length(x)
    )
    fault = F.when(
        (segments["segment_no"] != expected_numbers) | declared_length.isNull(),
        "missing_segment",
    )
    fault = fault.when(actual_length != declared_length, "wrong_length")
    joined = joined.withColumns({"blocks": segments["block"], "fault": fault})

    orphans = continuations.join(
        first_segments.select("record_id").distinct(), "record_id", "anti"
    ).select("record_id", F.lit("missing_segment").alias("fault"))
    records = joined.select(*METADATA_COLUMNS, "content_type", "blocks", "fault")
    return records.unionByName(orphans, allowMissingColumns=True)


def _with_payloads(files: DataFrame, segmented: DataFrame) -> DataFrame:
    """Decode the unsegmented records in `files` and the reassembled records in `segmented`."""
    input_columns = ["blocks", "content_type", "fault"]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches(batches, "blocks", BLOCKS_PER_BATCH):
            payloads, faults = zip(
                *map(
                    _decode_payload,
                    *(batch[name].to_pylist() for name in input_columns),
                )
            )
            yield batch, [
                pa.array(payloads, pa.binary()),
                pa.array(faults, pa.string()),
            ]

    with_counts = segmented.withColumn("n_segments", F.array_size("blocks"))
    decoded = map_columns_in_batches(
        with_counts, input_columns, "payload binary, fault string", decode_batches
    )
    unsegmented = _scan_files(files, _decode_unsegmented_record).withColumn(
        "n_segments", F.lit(1)
    )
    return unsegmented.select(decoded.columns).union(decoded)


def _decode_payload(
    blocks: list[bytes], content_type: str | None, fault: str | None
) -> tuple:
    if fault:
        return None, fault
    is_http = (content_type or "").lower().startswith("application/http")
    try:
        return (
            extract_http_payload(b"".join(blocks)) if is_http else b"".join(blocks)
        ), None
    except MalformedError:
        return None, "bad_framing"


def _resolve_revisits(headers: DataFrame, segmented: DataFrame) -> DataFrame:
    """Join revisits to their originals' payloads, rereading only files that contain an original."""
    is_revisit = (F.col("record_type") == "revisit") & ~F.col("is_segment")
    revisits = headers.where(is_revisit).select(*METADATA_COLUMNS)
    original_ids = revisits.select(F.col("original_id").alias("record_id")).distinct()
    id_lookup = LookupTable.build(original_ids, "record_id")
    parallelism = headers.sparkSession.sparkContext.defaultParallelism
    files = (
        id_lookup.join(headers, "semi")
        .select("file")
        .distinct()
        .repartition(parallelism)
    )

    candidates = id_lookup.join(
        _with_payloads(files, id_lookup.join(segmented, "semi")), "semi"
    )
    originals = first_per_group(candidates, "record_id", ["fault", "file"]).select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("original_page_id"),
        "payload",
        "fault",
    )
    resolved = LookupTable.build(originals, "original_id").join(revisits, "left")
    fault = F.when(F.isnull("payload"), F.coalesce("fault", F.lit("missing_original")))
    return resolved.withColumns({"n_segments": F.lit(1), "fault": fault})


def _drop_block_unless_segment(record: dict) -> dict:
    return record if record["is_segment"] else record | {"block": None}


def _decode_unsegmented_record(record: dict) -> dict | None:
    if record["is_segment"] or record["record_type"] == "revisit":
        return None
    payload, fault = _decode_payload(
        [record["block"]], record["content_type"], record["fault"]
    )
    return record | {"block": None, "payload": payload, "fault": fault}


def _scan_files(files: DataFrame, to_row: Callable[[dict], dict | None]) -> DataFrame:
    """Apply `to_row` to every record of every ``file``, dropping None results."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["file"].to_pylist()):
            for row in filter(None, map(to_row, _parse_file(uri))):
                rows.append(row)
                n_bytes += len(row["block"] or row["payload"] or b"") + HEADER_BYTES
                if n_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    return files.mapInArrow(scan_partition, from_arrow_schema(RECORD_SCHEMA))


def _parse_file(uri: str) -> Iterator[dict]:
    """Yield a file's records. Corruption yields a fault row; storage errors trigger a task retry."""
    base_row = dict.fromkeys(RECORD_SCHEMA.names) | {"file": uri}
    with open_in_task(uri) as file:
        stream = io.BufferedReader(file, BATCH_BYTES)
        is_gzipped = stream.peek(len(GZIP_MAGIC)).startswith(GZIP_MAGIC)
        try:
            for fields, block in read_records(
                gzip.open(stream) if is_gzipped else stream
            ):
                text_values = {
                    column: fields.get(name) for column, name in TEXT_FIELDS.items()
                }
                numeric_values = {
                    column: parse_long(fields.get(name))
                    for column, name in NUMBER_FIELDS.items()
                }
                is_segment = numeric_values["segment_no"] is not None
                yield base_row | text_values | numeric_values | {
                    "is_segment": is_segment,
                    "block": block,
                }
        except (MalformedError, EOFError, gzip.BadGzipFile, zlib.error):
            yield base_row | {"fault": "damaged_file"}
