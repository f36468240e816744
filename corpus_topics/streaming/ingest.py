"""Extract text and titles from files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corpus_topics.functions.text import clean_text, flatten_lines
from corpus_topics.operators.documents import with_titles
from corpus_topics.sources.extraction import extract_texts
from corpus_topics.streaming.launch import start_stream

INGESTED_SCHEMA = "path string, status string, title string, content string"


def extract_titles_and_content(files: DataFrame) -> DataFrame:
    """Return each file's status, title and single-line content.

    The title and content are empty strings unless the status is 'ok'.
    """
    content = flatten_lines(clean_text(F.col("text")))
    extracted = extract_texts(files).withColumn("content", content)
    return with_titles(extracted).select("path", "status", "title", "content")


def start_ingest(
    files: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append each incoming file to a table exactly once, using the file sink's commit log."""
    writer = (
        extract_titles_and_content(files)
        .writeStream.format("parquet")
        .option("path", f"{folder}/files")
    )
    return start_stream(writer, folder, interval)


def read_ingested(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows that `start_ingest` has committed so far."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(f"{folder}/files")
