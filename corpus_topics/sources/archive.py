"""Read a document archive's tables from a single folder using explicit schemas."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from corpus_topics.filesystem import SharedPath
from corpus_topics.operators.lexicon import Lexicon
from corpus_topics.sinks.snapshots import MANIFEST
from corpus_topics.sources.folders import MAX_FILE_AGE
from corpus_topics.topics.model import TopicModel

SCHEMAS = {
    "source_files": "path string, modified_at timestamp, size_bytes bigint, content binary",
    "doc_texts": "doc_id bigint, path string, office string, modified_at timestamp, text string",
    "doc_changes": (
        "change_id bigint, path string, change_kind string, changed_at timestamp, "
        "received_at timestamp, text string"
    ),
    "doc_tokens": "doc_id bigint, token_no int, token string",
    "documents": "doc_id bigint, text string",
    "lexicon_lines": "line_no bigint, line string",
    "word_lists": "list_name string, line_no bigint, line string",
    "model_terms": "term string, topic_counts array<double>",
    "model_docs": "doc_id bigint, topic_counts array<double>",
}

UNKNOWN_OFFICE = "unknown"

# Below this size per core, a table is likely to have fewer row groups than there are cores.
SMALL_TABLE_BYTES_PER_CORE = 16 * 2**20
MIN_BYTES_PER_TASK = 2**19


@dataclass(frozen=True)
class Archive:
    """A folder that stores each table as a ``<name>.parquet`` file or subfolder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table using its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def spread(self, name: str, key: str, *columns: str) -> DataFrame:
        """Read `key` and the given columns, partitioned for expensive per-row processing.

        Small tables are repartitioned by `key` to increase parallelism. Large tables already have
        enough input splits and are not shuffled.
        """
        df = self.table(name).select(key, *columns)
        n_cores = self.spark.sparkContext.defaultParallelism
        threshold = n_cores * SMALL_TABLE_BYTES_PER_CORE
        n_bytes = SharedPath(self.spark, self._path(name)).total_bytes(enough=threshold)
        n_partitions = min(n_cores, n_bytes // MIN_BYTES_PER_TASK)
        return (
            df.repartition(n_partitions, key)
            if n_partitions > 1 and n_bytes < threshold
            else df
        )

    def texts(self, *columns: str) -> DataFrame:
        """Read ``doc_id``, ``text`` and any additional columns from the document registry."""
        return self.spread("doc_texts", "doc_id", "text", *columns)

    def tokens(self) -> DataFrame:
        """Read the tokens produced by the external segmenter."""
        return self.table("doc_tokens")

    def lexicon(self) -> Lexicon:
        """Load the lexicon, including the stop words and the user dictionary."""
        return Lexicon.parse(self.table("lexicon_lines"), self.table("word_lists"))

    def saved_model(self) -> TopicModel:
        """Load the archive's topic model, using its saved priors if present."""
        manifest = SharedPath(self.spark, f"{self.folder}/{MANIFEST}")
        metadata = (
            json.loads(manifest.read_text())["notes"] if manifest.exists() else {}
        )
        return TopicModel.of_tables(
            self.table("model_terms"), self.table("model_docs"), metadata
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def read_table_stream(
    spark: SparkSession, name: str, input_folder: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream an archive table's rows from Parquet files as they arrive in `input_folder`."""
    reader = spark.readStream.schema(SCHEMAS[name])
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": MAX_FILE_AGE}
    return reader.options(**options).parquet(input_folder)
