"""Watch a folder for new files and update the output incrementally.

A stream restarted with the same output resumes from its checkpoint.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from corpus_topics.cli import text_options
from corpus_topics.config import TaggingConfig
from corpus_topics.operators.segmentation import Segmenter
from corpus_topics.plans.saved_model import SavedModelTagger
from corpus_topics.plans.stores import RecordStore
from corpus_topics.sources.archive import Archive, read_table_stream
from corpus_topics.sources.folders import read_file_stream
from corpus_topics.streaming.daily_topics import start_daily_topics
from corpus_topics.streaming.index_updates import start_index_updates
from corpus_topics.streaming.ingest import start_ingest
from corpus_topics.streaming.term_stats import start_term_stats
from corpus_topics.topics.inference import TopicInference


def add_arguments(parser: argparse.ArgumentParser) -> None:
    """Add one subcommand per stream."""
    subparsers = parser.add_subparsers(metavar="STREAM", required=True)
    for name, start_fn, needs_tables in [
        ("ingest", _ingest, False),
        ("term-stats", _term_stats, False),
        ("index-updates", _index_updates, True),
        ("daily-topics", _daily_topics, True),
    ]:
        subparser = subparsers.add_parser(
            name, help=start_fn.__doc__, description=start_fn.__doc__
        )
        subparser.set_defaults(start=start_fn)
        add = subparser.add_argument
        add("--inbox", required=True, help="the folder in which the input arrives")
        add(
            "--output",
            required=True,
            help="a shared folder for the output and the progress",
        )
        add(
            "--interval",
            help="between batches, such as '1 minute'; default: catch up and stop",
        )
        if start_fn is not _ingest:
            add(
                "--prune",
                action="store_true",
                help="remove this run's own superseded layers",
            )
        if start_fn is _index_updates:
            text_options.add_arguments(subparser)
        if needs_tables:
            add(
                "--tables",
                required=True,
                help="the archive with the word lists and the model",
            )


def prepare(options: argparse.Namespace) -> Callable[[SparkSession], None]:
    """Build the streaming job from the CLI options."""
    return lambda spark: options.start(spark, options).awaitTermination()


def _ingest(spark: SparkSession, options: argparse.Namespace) -> StreamingQuery:
    """Extract content and titles from incoming text, Office and PDF files."""
    return start_ingest(
        read_file_stream(spark, options.inbox), options.output, options.interval
    )


def _term_stats(spark: SparkSession, options: argparse.Namespace) -> StreamingQuery:
    """Compute term and document frequencies from incoming Parquet token files."""
    tokens_df = read_table_stream(spark, "doc_tokens", options.inbox)
    return start_term_stats(tokens_df, options.output, options.interval, options.prune)


def _index_updates(spark: SparkSession, options: argparse.Namespace) -> StreamingQuery:
    """Update the stored search records from incoming Parquet change files."""
    config = text_options.apply_text_options(TaggingConfig(), options)
    tagger = SavedModelTagger.of_archive(Archive(spark, options.tables), config=config)
    store = RecordStore(spark, options.output, tagger, options.prune)
    changes_df = read_table_stream(spark, "doc_changes", options.inbox)
    return start_index_updates(changes_df, store, options.interval)


def _daily_topics(spark: SparkSession, options: argparse.Namespace) -> StreamingQuery:
    """Count document saves per day and topic from incoming Parquet change files."""
    archive = Archive(spark, options.tables)
    segmenter = Segmenter(archive.lexicon())
    inference = TopicInference(archive.saved_model())
    changes_df = read_table_stream(spark, "doc_changes", options.inbox)
    return start_daily_topics(
        changes_df,
        segmenter,
        inference,
        options.output,
        options.interval,
        options.prune,
    )
