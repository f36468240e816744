"""Extract text from a DataFrame of files in a single pass, without a shuffle."""

from __future__ import annotations

import codecs
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpus_topics.batches import map_columns_in_batches
from corpus_topics.functions.paths import file_extension, is_hidden
from corpus_topics.functions.text import has_text
from corpus_topics.sources.folders import read_file_bytes
from corpus_topics.sources.formats import (
    SPARK_VALUE_BYTES,
    ReaderTimeoutError,
    ReaderUnavailableError,
    TextTooLargeError,
    UnsupportedContentError,
)
from corpus_topics.sources.formats.office import read_docx, read_pptx, read_xlsx
from corpus_topics.sources.formats.pdf import read_pdf

Reader = Callable[[bytes], str]

PLAIN_TEXT = "txt"
READERS: Mapping[str, Reader] = {
    "docx": read_docx,
    "xlsx": read_xlsx,
    "pptx": read_pptx,
    "pdf": read_pdf,
}
TEXT_BYTES_PER_BATCH = 8 * 2**20


@dataclass(frozen=True)
class FileFormats:
    """Options that control which files are read and how they are parsed.

    Attributes:
        readers: Maps each extension other than txt to a function that converts bytes to text. Add
            a custom function or a `Converter` to support other formats such as doc, xls and ppt.
        encodings: Encodings to try in order on txt files. The first to decode the whole file is
            used.
        ignore_case: Lowercase the extension before looking up its reader.
        read_hidden: Also read files whose name starts with '.' or '_'.
    """

    readers: Mapping[str, Reader] = field(default_factory=lambda: READERS)
    encodings: tuple[str, ...] = ("GBK", "UTF-8")
    ignore_case: bool = False
    read_hidden: bool = False

    def __post_init__(self) -> None:
        for encoding in self.encodings:
            try:
                codecs.lookup(encoding)
            except LookupError as error:
                raise ValueError(str(error)) from error

    def signature(self) -> str:
        """Return a string representation of these options that is stable across processes."""
        reader_names = {
            extension: getattr(reader, "__qualname__", reader)
            for extension, reader in sorted(self.readers.items())
        }
        return repr(replace(self, readers=reader_names))


def extract_texts(files: DataFrame, formats: FileFormats = FileFormats()) -> DataFrame:
    """Add ``extension``, ``encoding``, ``status`` and ``text`` to a batch or stream of files.

    Bytes are read from ``content`` if that column exists (it is then dropped), otherwise from
    ``path``. Bad files neither fail the job nor get filtered out. On success, ``status`` is 'ok' or
    'empty' (no text would remain after cleaning). Otherwise ``text`` is '' and ``status`` is
    'corrupt' (including files that cannot be opened), 'unsupported', 'hidden', 'timed_out' or
    'too_large' (exceeds executor memory or Spark's 2 GiB string limit).
    """
    path, status = F.col("path"), F.col("status")
    extension = (
        F.lower(file_extension(path)) if formats.ignore_case else file_extension(path)
    )
    skip_reason = F.when(
        is_hidden(path) & F.lit(not formats.read_hidden), "hidden"
    ).when(~F.col("extension").isin(PLAIN_TEXT, *formats.readers), "unsupported")
    classified = files.withColumn("extension", extension).withColumn(
        "_refusal", skip_reason
    )
    # Null out the content of skipped files so their bytes are neither fetched nor sent to Python.
    classified = classified.withColumn(
        "content", F.when(F.col("_refusal").isNull(), _source_column(files))
    )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            pairs = zip(batch["extension"].to_pylist(), batch["content"])
            yield from _slice_by_size(
                batch, (_read_file(*pair, formats) for pair in pairs)
            )

    output_schema = "encoding string, status string, text string"
    extracted = map_columns_in_batches(
        classified, ["content"], output_schema, read_files
    )
    success_status = F.when(has_text(F.col("text")), "ok").otherwise("empty")
    return extracted.withColumn(
        "status", F.coalesce("_refusal", status, success_status)
    ).drop("_refusal")


def build_loss_report(extracted: DataFrame) -> DataFrame:
    """Count files, bytes and extracted characters by extension and status."""
    return extracted.groupBy("extension", "status").agg(
        F.count("*").alias("n_files"),
        F.sum("size_bytes").alias("n_bytes"),
        F.sum(F.length("text")).alias("n_chars"),
    )


def audit_encodings(files: DataFrame) -> DataFrame:
    """Find txt files that are 'ambiguous' between GBK and UTF-8, or 'invalid' in both.

    Ambiguous files include both decoded texts for manual review.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            contents = (
                _read_source_bytes(source) or b"" for source in batch["content"]
            )
            decoded = (
                (_decode(content, "GBK"), _decode(content, "UTF-8"))
                for content in contents
            )
            yield from _slice_by_size(batch, decoded)

    txt_files = files.filter(F.col("path").endswith(f".{PLAIN_TEXT}"))
    txt_files = txt_files.select("path", _source_column(files).alias("content"))
    decoded_df = map_columns_in_batches(
        txt_files, ["content"], "gbk_text string, utf8_text string", decode_batches
    )
    gbk, utf8 = F.col("gbk_text"), F.col("utf8_text")
    problem = F.when(gbk != utf8, "ambiguous").when(
        gbk.isNull() & utf8.isNull(), "invalid"
    )
    return decoded_df.select("path", problem.alias("problem"), gbk, utf8).dropna(
        subset="problem"
    )


def _source_column(files: DataFrame) -> Column:
    """Return the column that locates a file's bytes: ``content`` if present, otherwise ``path``."""
    return F.col("content" if "content" in files.columns else "path")


def _read_source_bytes(source: pa.Scalar) -> bytes | None:
    """Resolve a `_source_column` value to the file's bytes."""
    value = source.as_py()
    try:
        return read_file_bytes(value) if isinstance(value, str) else value
    except OSError as error:
        raise ReaderUnavailableError(f"the storage failed on {value}") from error


def _slice_by_size(batch: pa.RecordBatch, results: Iterable[tuple]) -> Iterator[tuple]:
    """Split a batch by result size, yielding each slice with its results as string columns."""
    start, rows, size = 0, [], 0
    for row in results:
        rows.append(row)
        size += sum(len(value or "") for value in row)
        if size >= TEXT_BYTES_PER_BATCH or start + len(rows) == len(batch):
            columns = [pa.array(column, pa.string()) for column in zip(*rows)]
            yield batch.slice(start, len(rows)), columns
            start, rows, size = start + len(rows), [], 0


def _read_file(
    extension: str, source: pa.Scalar, formats: FileFormats
) -> tuple[str | None, str | None, bytes]:
    """Return a file's encoding (plain text only), status (failures only) and UTF-8 text."""
    try:
        encoding, text = _read_text(extension, _read_source_bytes(source), formats)
        encoded = text.encode()
        if len(encoded) > SPARK_VALUE_BYTES - TEXT_BYTES_PER_BATCH:
            raise TextTooLargeError
        return encoding, None, encoded
    except UnsupportedContentError:
        return None, "unsupported", b""
    except (TextTooLargeError, MemoryError):
        return None, "too_large", b""
    except ReaderTimeoutError:
        return None, "timed_out", b""
    except (ReaderUnavailableError, ImportError):
        # These indicate a problem with the executor rather than the file, so fail the task.
        raise
    except Exception:
        # Corrupt input can cause a reader to raise any exception type.
        return None, "corrupt", b""


def _read_text(extension: str, content: bytes | None, formats: FileFormats) -> tuple:
    if content is None:
        raise ValueError("the file could not be read")
    if extension in formats.readers:
        return None, formats.readers[extension](content)
    for encoding in formats.encodings:
        if (text := _decode(content, encoding)) is not None:
            return encoding, text
    raise ValueError("no encoding fits")


def _decode(content: bytes, encoding: str) -> str | None:
    try:
        return content.decode(encoding)
    except UnicodeError:
        return None
