"""Tag every document in a folder with a title, keywords and a topic.

Rerunning the same command resumes an interrupted run, and is a no-op after a completed one.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession

from corpus_topics.cli import folder_options, text_options
from corpus_topics.config import (
    DEFAULT_NUM_BUCKETS,
    KeywordSettings,
    TaggingConfig,
    TermFilter,
    TopicSettings,
    VocabularySettings,
)
from corpus_topics.plans.folder_run import FolderPipeline
from corpus_topics.sinks.bulk_files import DEFAULT_INDEX
from corpus_topics.sinks.search_server import SearchServer, load_index, require_accepted
from corpus_topics.sources.extraction import FileFormats

AUTOMATIC = -1


def add_arguments(parser: argparse.ArgumentParser) -> None:
    """Add the input, term, topic and output options."""
    folder_options.add_arguments(parser)
    text_options.add_arguments(parser)
    add = parser.add_argument_group("terms").add_argument
    add(
        "--pos-classes",
        default="na",
        help="first letters of the tags to keep; '' keeps all words",
    )
    add(
        "--vocabulary-size",
        type=int,
        default=VocabularySettings.size,
        help="-1 takes all terms",
    )
    add(
        "--min-count",
        type=int,
        default=VocabularySettings.min_count,
        help="of a vocabulary term",
    )
    add(
        "--exact-terms",
        action="store_true",
        help="score terms themselves, not hash buckets",
    )

    add = parser.add_argument_group("topics").add_argument
    add(
        "--topics",
        type=int,
        default=TopicSettings.n_topics,
        help="default: %(default)s",
    )
    add(
        "--iterations",
        type=int,
        default=TopicSettings.iterations,
        help="default: %(default)s",
    )
    add(
        "--optimizer",
        default=TopicSettings.optimizer,
        help="em (the default) or online",
    )
    add(
        "--doc-prior",
        type=float,
        default=AUTOMATIC,
        help="-1 chooses it by the optimizer",
    )
    add(
        "--topic-prior",
        type=float,
        default=AUTOMATIC,
        help="-1 chooses it by the optimizer",
    )
    add("--seed", type=int, default=TopicSettings.seed, help="fixes the random start")
    add(
        "--checkpoint-dir", help="a shared folder from which a stopped training resumes"
    )
    add(
        "--checkpoint-interval",
        type=int,
        default=TopicSettings.checkpoint_interval,
        help="iterations between checkpoints; default: %(default)s",
    )

    add = parser.add_argument_group("output").add_argument
    add("--output", required=True, help="a shared folder for all results")
    add("--keep-untagged", action="store_true", help="keep documents that get no topic")
    add("--index", default=DEFAULT_INDEX, help="the search index; default: %(default)s")
    add("--search-host", help="also send the records to this search server")
    add(
        "--search-port",
        type=int,
        default=SearchServer.port,
        help="default: %(default)s",
    )


def prepare(options: argparse.Namespace) -> Callable[[SparkSession], None]:
    """Build the tagging job from the CLI options."""
    formats = folder_options.build_file_formats(options)
    return partial(
        _run, options=options, config=_build_config(options), formats=formats
    )


def _run(
    spark: SparkSession,
    options: argparse.Namespace,
    config: TaggingConfig,
    formats: FileFormats,
) -> None:
    lexicon = folder_options.read_lexicon(spark, options)
    pipeline = FolderPipeline(
        spark, options.input, lexicon, options.output, config, formats, options.index
    )
    records_df = pipeline.finish()
    pipeline.report().read("summary").show()
    pipeline.report().read("labels").orderBy("topic").show(
        options.topics, truncate=False
    )
    if options.search_host:
        server = SearchServer(options.search_host, options.search_port)
        outcomes_df = require_accepted(load_index(records_df, server, options.index))
        outcomes_df.groupBy("outcome").count().show()


def _build_config(options: argparse.Namespace) -> TaggingConfig:
    def none_if_automatic(value: float) -> float | None:
        return None if value == AUTOMATIC else value

    config = TaggingConfig(
        terms=TermFilter(pos_classes=tuple(options.pos_classes) or None),
        vocabulary=VocabularySettings(
            none_if_automatic(options.vocabulary_size), options.min_count
        ),
        topics=TopicSettings(
            n_topics=options.topics,
            iterations=options.iterations,
            optimizer=options.optimizer,
            doc_prior=none_if_automatic(options.doc_prior),
            topic_prior=none_if_automatic(options.topic_prior),
            seed=options.seed,
            checkpoint_dir=options.checkpoint_dir,
            checkpoint_interval=options.checkpoint_interval,
        ),
        keywords=KeywordSettings(
            hash_width=None if options.exact_terms else DEFAULT_NUM_BUCKETS
        ),
        keep_untagged=options.keep_untagged,
    )
    return text_options.apply_text_options(config, options)
