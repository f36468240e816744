"""Input file and word list options shared by the commands that read a folder."""

from __future__ import annotations

import argparse
import shlex

from pyspark.sql import SparkSession

from corpus_topics.operators.lexicon import Lexicon
from corpus_topics.sources.extraction import READERS, FileFormats
from corpus_topics.sources.formats.converter import Converter
from corpus_topics.sources.word_files import read_lexicon_files


def add_arguments(parser: argparse.ArgumentParser) -> None:
    """Add the input argument group."""
    add = parser.add_argument_group("input").add_argument
    add("--input", required=True, help="a glob of files, or of folders that hold them")
    add(
        "--lexicon",
        required=True,
        help="a file with a word and its part of speech per line",
    )
    add(
        "--stop-words",
        nargs="+",
        default=(),
        help="stop list files; default: a built-in list",
    )
    add(
        "--user-words",
        nargs="+",
        default=(),
        help="files of further words to segment by",
    )
    add(
        "--encodings",
        nargs="+",
        default=FileFormats.encodings,
        help="tried in order on txt files",
    )
    add(
        "--ignore-case",
        action="store_true",
        help="also read extensions such as TXT or Pdf",
    )
    add(
        "--convert",
        nargs=2,
        action="append",
        default=[],
        metavar=("EXTENSION", "COMMAND"),
        help="pipe such files through a program on the executors, as in: doc 'catdoc -w -d utf-8'",
    )
    add(
        "--convert-timeout",
        type=float,
        help="seconds after which such a file is 'timed_out'",
    )


def build_file_formats(options: argparse.Namespace) -> FileFormats:
    """Build the file reader and encoding configuration from the CLI options."""
    converters = {
        extension: Converter(tuple(shlex.split(command)), options.convert_timeout)
        for extension, command in options.convert
    }
    return FileFormats(
        {**READERS, **converters}, tuple(options.encodings), options.ignore_case
    )


def read_lexicon(spark: SparkSession, options: argparse.Namespace) -> Lexicon:
    """Read the lexicon and word lists specified in the CLI options."""
    return read_lexicon_files(
        spark, options.lexicon, options.stop_words, options.user_words
    )
