"""Read and write a tokenised corpus as Simple-8b binary files, sorted by ascending ``doc_id``.

A folder contains ``part-*.s8b`` files, whose names sort in document order, and a Parquet table
``index`` with one row per file. A file is `MAGIC` followed by frames of about a million token ids:

    header    document count, byte size of the packed ids, and a CRC-32 (`FRAME_HEADER_FORMAT`)
    entries   each document's id, token count and null-id flag (`ENTRY_DTYPE`)
    ids       the concatenated token ids of all documents, as `simple8b.PackedIds`
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_topics.batches import split_batches
from corpus_topics.filesystem import SharedPath, open_in_task
from corpus_topics.llm.broadcasts import broadcast_with_code
from corpus_topics.llm.json_tokenizer import JsonTokenizer
from corpus_topics.llm.simple8b import PackedIds
from corpus_topics.llm.task_files import (
    create_file,
    resolve_new_folder_uri,
    partition_file_name,
)
from corpus_topics.llm.texts import SLICE_BYTES, list_offsets, sanitize_text
from corpus_topics.operators.ranking import number_rows

MAGIC = b"S8BTOK01"
FRAME_HEADER_FORMAT = "<IQI"
ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("id_is_null", "<u4")])

DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, tokens binary"

IdRange = tuple[int, int]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0
) -> None:
    """Tokenise all texts, append `end_id` to each, and write the ids to a new shared folder.

    A null or empty text produces only `end_id`. Rows with a null id sort first, and rows with
    duplicate ids are all written, ordered by text hash. An empty table produces only the index.
    The index is committed last, so a folder without a committed index is incomplete.

    Args:
        tokenizer_path: A JSON file of the ``tokenizers`` library, on the submitting machine.
    """
    spark = docs.sparkSession
    folder = resolve_new_folder_uri(spark, folder)
    tokenizer = broadcast_with_code(spark, JsonTokenizer(tokenizer_path))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = split_batches(batches, "text", SLICE_BYTES)
        if (first_chunk := next(chunks, None)) is None:
            return
        file_name = partition_file_name(".s8b")
        with create_file(f"{folder}/{file_name}") as file:
            file.write(MAGIC)
            for chunk in chain([first_chunk], chunks):
                encoded = tokenizer.value.encode(chunk["text"])
                offsets = list_offsets(encoded)
                token_ids = np.insert(
                    encoded.flatten().to_numpy().view(np.uint32), offsets[1:], end_id
                )
                lengths = np.diff(offsets).astype(np.int64) + 1
                file.write(_encode_frame(chunk["doc_id"], lengths, token_ids))
                file_names = pa.repeat(file_name, len(chunk))
                yield pa.record_batch(
                    {"file": file_names, "doc_id": chunk["doc_id"], "n": lengths}
                )

    # Shuffle before tokenising, since the texts are smaller than their token ids.
    sort_keys = ["doc_id", F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_texts.mapInArrow(
        write_partition, "file string, doc_id bigint, n bigint"
    ).groupBy("file").agg(
        F.count("*").alias("n_docs"),
        F.sum("n").alias("n_tokens"),
        F.min("doc_id").alias("min_doc_id"),
        F.max("doc_id").alias("max_doc_id"),
    ).write.parquet(
        f"{folder}/index"
    )
    tokenizer.destroy()


def read_token_files(
    spark: SparkSession, folder: str, id_range: IdRange | None = None
) -> DataFrame:
    """Read the documents in a folder of token files. A corrupt or truncated file fails the job.

    Args:
        id_range: The inclusive ``doc_id`` range to read. Other files, frames and blocks are skipped.

    Returns:
        ``doc_id``; ``start``, the total token count of all preceding documents; ``n_tokens``; and
        ``tokens``, the token ids as little-endian unsigned 32-bit integers, ready for a tensor.
    """
    index = spark.read.parquet(f"{folder}/index")
    files = number_rows(index, ["file"], "file_no", running_sum_of="n_tokens")
    if id_range:
        files = files.filter(
            (files.max_doc_id >= id_range[0]) & (files.min_doc_id <= id_range[1])
        )
    uri = SharedPath(spark, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            stop = entry["running_sum"]
            yield from _read_file(
                f"{uri}/{entry['file']}", stop - entry["n_tokens"], stop, id_range
            )

    partitioned_by_file = files.repartitionById(
        max(index.count(), 1), F.col("file_no").cast("int")
    )
    return partitioned_by_file.mapInArrow(read_partition, DOCUMENT_SCHEMA)


def _encode_frame(
    doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
) -> bytes:
    entries = np.empty(len(doc_ids), ENTRY_DTYPE)
    entries["doc_id"], entries["n_tokens"] = doc_ids.fill_null(0), lengths
    entries["id_is_null"] = doc_ids.is_null()
    packed = PackedIds.pack(token_ids).to_bytes()
    checksum = zlib.crc32(packed, zlib.crc32(entries))
    header = struct.pack(FRAME_HEADER_FORMAT, len(entries), len(packed), checksum)
    return header + entries.tobytes() + packed


def _read_file(
    uri: str, start: int, stop: int, id_range: IdRange | None
) -> Iterator[pa.RecordBatch]:
    """Yield the documents of the file that covers corpus token offsets ``[start, stop)``."""
    with open_in_task(uri) as file:
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{uri} is not a token file")
        while header := file.read(struct.calcsize(FRAME_HEADER_FORMAT)):
            n_docs, n_bytes, checksum = struct.unpack(FRAME_HEADER_FORMAT, header)
            entries = np.frombuffer(
                file.read(n_docs * ENTRY_DTYPE.itemsize), ENTRY_DTYPE
            )
            if len(rows := _rows_in_id_range(entries, id_range)):
                packed = file.read(n_bytes)
                if zlib.crc32(packed, zlib.crc32(entries)) != checksum:
                    raise ValueError(f"{uri} is damaged")
                yield _decode_documents(
                    entries, rows, PackedIds.from_bytes(packed), start
                )
            else:
                file.seek(file.tell() + n_bytes)
            start += int(entries["n_tokens"].sum())
    if start != stop:
        raise ValueError(f"{uri} does not hold the number of ids that the index gives")


def _rows_in_id_range(entries: np.ndarray, id_range: IdRange | None) -> np.ndarray:
    if id_range is None:
        return np.arange(len(entries))
    doc_ids = entries["doc_id"]
    return np.flatnonzero(
        (entries["id_is_null"] == 0)
        & (doc_ids >= id_range[0])
        & (doc_ids <= id_range[1])
    )


def _decode_documents(
    entries: np.ndarray, rows: np.ndarray, packed: PackedIds, start: int
) -> pa.RecordBatch:
    """Decode a contiguous range of rows from a frame."""
    offsets = np.append(0, entries["n_tokens"].cumsum(dtype=np.int64))[
        rows[0] : rows[-1] + 2
    ]
    token_ids = packed.unpack(int(offsets[0]), int(offsets[-1]))
    byte_offsets = ((offsets - offsets[0]) * token_ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
    columns = {
        "doc_id": pa.array(
            entries["doc_id"][rows], mask=entries["id_is_null"][rows] != 0
        ),
        "start": start + offsets[:-1],
        "n_tokens": np.diff(offsets),
        "tokens": pa.Array.from_buffers(pa.binary(), len(rows), buffers),
    }
    return pa.record_batch(columns)
