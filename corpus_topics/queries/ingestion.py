"""Queries that extract text from the archive's files and report extraction failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_topics.runtime import new_scratch_path
from corpus_topics.sinks.snapshots import publish
from corpus_topics.sources.archive import Archive
from corpus_topics.sources.extraction import (
    FileFormats,
    audit_encodings,
    extract_texts,
    build_loss_report,
)


def ingest_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode txt files as GBK, falling back to UTF-8, without replacing any character."""
    return _extract_by_extension(spark, data_dir, "txt").select(
        "path", "encoding", "status", "text"
    )


def ingest_docx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the body paragraphs of docx files, with tracked changes accepted."""
    return _extract_by_extension(spark, data_dir, "docx").select(
        "path", "status", "text"
    )


def ingest_xlsx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the sheet names and stored cell values of xlsx files, in workbook order."""
    return _extract_by_extension(spark, data_dir, "xlsx").select(
        "path", "status", "text"
    )


def ingest_pptx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the slide paragraphs of pptx files, in presentation order."""
    return _extract_by_extension(spark, data_dir, "pptx").select(
        "path", "status", "text"
    )


def ingest_pdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text layer of PDF files, marking those that would be garbled as 'unsupported'."""
    return _extract_by_extension(spark, data_dir, "pdf").select(
        "path", "status", "text"
    )


def ingest_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a table with the status and text of every file, including unreadable files."""
    extracted = extract_texts(
        Archive(spark, data_dir).spread("source_files", "path", "content")
    )
    texts = extracted.select("path", "extension", "status", "text")
    return publish(texts, output or new_scratch_path(spark, "extracted"))


def ingest_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ingested and dropped files and bytes per file type, with the drop reasons."""
    files = Archive(spark, data_dir).spread(
        "source_files", "path", "size_bytes", "content"
    )
    return build_loss_report(extract_texts(files))


def encoding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the txt files that are undecodable or may be garbled by trying GBK first."""
    return audit_encodings(Archive(spark, data_dir).table("source_files"))


def _extract_by_extension(
    spark: SparkSession, data_dir: str, extension: str
) -> DataFrame:
    files = Archive(spark, data_dir).spread("source_files", "path", "content")
    matching_files = files.filter(F.col("path").endswith(f".{extension}"))
    return extract_texts(matching_files, FileFormats(read_hidden=True))
