"""Sync search records with a folder, using a saved topic model.

Each run rescans the folder, tags new and modified files, and deletes the records of removed
files.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import SparkSession

from corpus_topics.cli import folder_options, text_options
from corpus_topics.config import TaggingConfig
from corpus_topics.plans.arrivals import validate_incremental_config
from corpus_topics.plans.folder_sync import FolderSync
from corpus_topics.sinks.snapshots import SnapshotStore
from corpus_topics.topics.model import TopicModel


def add_arguments(parser: argparse.ArgumentParser) -> None:
    """Add the input, model and output options."""
    folder_options.add_arguments(parser)
    text_options.add_arguments(parser)
    parser.add_argument(
        "--model", required=True, help="the folder 'model' of a tag-folder run"
    )
    parser.add_argument(
        "--output", required=True, help="a shared folder for the stored records"
    )


def prepare(options: argparse.Namespace) -> Callable[[SparkSession], None]:
    """Validate the CLI options and build the sync job."""
    config = text_options.apply_text_options(TaggingConfig(), options)
    validate_incremental_config(config)
    formats = folder_options.build_file_formats(options)

    def job(spark: SparkSession) -> None:
        lexicon = folder_options.read_lexicon(spark, options)
        model = TopicModel.load(SnapshotStore(spark, options.model).current())
        sync = FolderSync(spark, options.output, lexicon, model, config, formats)
        sync.apply(options.input).groupBy("file_change").count().show()

    return job
