"""Read and write search records in the Elasticsearch/OpenSearch bulk file format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_topics.sinks.snapshots import SnapshotStore, Snapshot

DEFAULT_INDEX = "documents"
BULK_FOLDER = "bulk"

# The fields of a search record. All are indexed as strings.
RECORD_FIELDS = ("document", "title", "keywords", "topic", "rate", "content")

# Quotes inside JSON strings are escaped, so this delimiter only occurs at the start of a record.
_RECORD_START = '{"index":'


def bulk_entry(index: str) -> Column:
    """Build a record's action and source lines, keyed by ``record_id`` for idempotent reloads."""
    metadata = F.struct(F.lit(index).alias("_index"), F.col("record_id").alias("_id"))
    source = F.struct(
        *[F.col(name).cast("string").alias(name) for name in RECORD_FIELDS]
    )
    return F.concat_ws(
        "\n", F.to_json(F.struct(metadata.alias("index"))), F.to_json(source)
    )


def write_bulk_files(
    records: DataFrame, snapshot: Snapshot, index: str = DEFAULT_INDEX
) -> None:
    """Write records to a snapshot. A record's two lines are never split across files."""
    records.select(bulk_entry(index)).write.text(snapshot.table_path(BULK_FOLDER))


def export_bulk_files(
    records: DataFrame, folder: str, index: str = DEFAULT_INDEX
) -> None:
    """Export records as a new snapshot in `folder`, creating the folder if needed."""
    with SnapshotStore(records.sparkSession, folder).new() as snapshot:
        write_bulk_files(records, snapshot, index)


def read_bulk_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current export, casting ``topic`` and ``rate`` to numeric types.

    Files are split on record boundaries, which keeps a record's lines together without a shuffle.
    """
    path = SnapshotStore(spark, folder).current().table_path(BULK_FOLDER)
    entries = spark.read.text(path, lineSep=_RECORD_START).filter(F.col("value") != "")
    action = F.concat(F.lit(_RECORD_START), F.substring_index("value", "\n", 1))
    source = F.substring_index("value", "\n", -2)
    parsed = entries.select(
        F.from_json(action, "index struct<_id: string>")["index"]["_id"].alias(
            "record_id"
        ),
        F.from_json(
            source, ", ".join(f"{name} string" for name in RECORD_FIELDS)
        ).alias("source"),
    )
    numeric_cols = {
        "topic": F.col("topic").cast("int"),
        "rate": F.col("rate").cast("double"),
    }
    return parsed.select("record_id", "source.*").withColumns(numeric_cols)
