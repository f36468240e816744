"""Helpers for reading training corpus tables and locating tokenizer files."""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from corpus_topics.filesystem import SharedPath
from corpus_topics.sources.archive import MIN_BYTES_PER_TASK, SMALL_TABLE_BYTES_PER_CORE


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a table of a few small files across the cores. Other tables are not shuffled."""
    # Keep the array in the JVM, since fetching a large table's file names would take minutes.
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if len(files) >= cores:
        return df
    total_bytes = sum(SharedPath(spark, unquote(file)).total_bytes() for file in files)
    n_tasks = min(cores, total_bytes // MIN_BYTES_PER_TASK)
    is_small = total_bytes < cores * SMALL_TABLE_BYTES_PER_CORE
    return df.repartition(n_tasks) if is_small and n_tasks > len(files) else df


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)
