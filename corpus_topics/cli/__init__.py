"""Extract titles, keywords and topics from document archives.

The cluster and its shared directory are set through the Spark configuration passed to spark-submit.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from corpus_topics.cli import query, stream, sync_folder, tag_folder
from corpus_topics.sinks.search_server import RecordsRejectedError

# Each module defines `add_arguments` and `prepare`, which validates options and returns the job.
COMMANDS = {
    "tag-folder": tag_folder,
    "sync-folder": sync_folder,
    "query": query,
    "stream": stream,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Invalid options are rejected before the SparkSession starts."""
    parser = argparse.ArgumentParser(prog="corpus-topics", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, module in COMMANDS.items():
        summary = module.__doc__.partition("\n")[0]
        module.add_arguments(
            subparsers.add_parser(name, help=summary, description=module.__doc__)
        )
    options = parser.parse_args(argv)
    try:
        job = COMMANDS[options.command].prepare(options)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("corpus_topics").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"corpus-topics {options.command}")
    try:
        job(
            builder.config(
                "spark.cleaner.referenceTracking.cleanCheckpoints", True
            ).getOrCreate()
        )
    except RecordsRejectedError as error:
        parser.exit(1, f"the search index is incomplete: {error}\n")
