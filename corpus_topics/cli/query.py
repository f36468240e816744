"""Run a built-in query on an archive's tables and write the result as a table."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from corpus_topics import queries
from corpus_topics.cli import text_options
from corpus_topics.runtime import releasing_intermediates
from corpus_topics.sinks.snapshots import publish

# Query parameters exposed as CLI options of the same name, for the queries that accept them.
SCALAR_OPTION_HELP = {
    "host": "the search server",
    "port": "the search server's port",
    "index": "the name of the search index",
    "n_topics": "how many topics to learn",
    "vocabulary_size": "how many terms to learn them from; -1 takes all",
}


def add_arguments(parser: argparse.ArgumentParser) -> None:
    """Add one subcommand per query, using the query's docstring as its help text."""
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query_fn in discover_queries():
        summary = query_fn.__doc__.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            query_fn.__name__, help=summary, description=query_fn.__doc__
        )
        subparser.add_argument(
            "--tables", required=True, help="the folder of the archive's tables"
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="a shared folder, for the 'result' and whatever else the query has 'stored'",
        )
        parameters = inspect.signature(query_fn).parameters
        for name in filter(SCALAR_OPTION_HELP.get, parameters):
            _add_scalar_option(subparser, parameters[name])
        if "config" in parameters:
            text_options.add_arguments(subparser, parameters["config"].default)
        if "titles" in parameters:
            text_options.add_title_arguments(subparser)
        subparser.set_defaults(query=query_fn)


def prepare(options: argparse.Namespace) -> Callable[[SparkSession], None]:
    """Build the query job from the CLI options."""
    parameters = inspect.signature(options.query).parameters
    kwargs = {
        name: vars(options)[name] for name in parameters.keys() & SCALAR_OPTION_HELP
    }
    if "output" in parameters:
        kwargs["output"] = f"{options.output}/stored"
    if "config" in parameters:
        kwargs["config"] = text_options.apply_text_options(
            parameters["config"].default, options
        )
    if "titles" in parameters:
        kwargs["titles"] = text_options.apply_title_options(
            parameters["titles"].default, options
        )

    @releasing_intermediates()
    def job(spark: SparkSession) -> None:
        result_df = options.query(spark, options.tables, **kwargs)
        publish(result_df, f"{options.output}/result").show()

    return job


def discover_queries() -> Iterator[Callable[..., DataFrame]]:
    """Yield the public functions defined in `corpus_topics.queries`, skipping ``*_sql`` modules."""
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if not module_info.name.endswith("_sql"):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module_info.name
                    and name[0] != "_"
                ):
                    yield member


def _add_scalar_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    help_text = SCALAR_OPTION_HELP[parameter.name]
    if (default := parameter.default) is parameter.empty:
        parser.add_argument(flag, required=True, help=help_text)
    else:
        parser.add_argument(flag, type=type(default), default=default, help=help_text)
