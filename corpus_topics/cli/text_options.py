"""Segmentation, stop word and title options shared by all tagging commands."""

from __future__ import annotations

import argparse
from dataclasses import replace

from corpus_topics.config import TaggingConfig, TitleSettings
from corpus_topics.functions.titles import FILE_NAME, TitleRule


def add_arguments(
    parser: argparse.ArgumentParser, default_config: TaggingConfig = TaggingConfig()
) -> None:
    """Add the word and title argument groups."""
    add = parser.add_argument_group("words").add_argument
    add(
        "--coarse",
        action=argparse.BooleanOptionalAction,
        default=default_config.weigh_readings,
        help="weigh overlapping words against each other",
    )
    add(
        "--stop-percent",
        type=int,
        default=default_config.stop_percent,
        help="drop the terms that this share of the documents holds",
    )
    add_title_arguments(parser)


def add_title_arguments(parser: argparse.ArgumentParser) -> None:
    """Add only the title argument group."""
    add = parser.add_argument_group("titles").add_argument
    repeatable = {"action": "append", "default": []}
    add(
        "--title-rule",
        **repeatable,
        help="a Java pattern to try before the built-in rules",
    )
    add("--title-noise", **repeatable, help="a further string to delete from titles")
    add(
        "--title-from-name",
        action="store_true",
        help="if no rule matches, take the file's name",
    )
    add(
        "--no-built-in-titles",
        action="store_true",
        help="use only the given rules and strings",
    )


def apply_text_options(
    config: TaggingConfig, options: argparse.Namespace
) -> TaggingConfig:
    """Return a copy of `config` with the word and title options applied."""
    titles = apply_title_options(config.titles, options)
    return replace(
        config,
        titles=titles,
        weigh_readings=options.coarse,
        stop_percent=options.stop_percent,
    )


def apply_title_options(
    defaults: TitleSettings, options: argparse.Namespace
) -> TitleSettings:
    """Return a copy of `defaults` with the title options applied."""
    if options.no_built_in_titles:
        defaults = TitleSettings((), ())
    fallback_rules = (FILE_NAME,) if options.title_from_name else ()
    return TitleSettings(
        (*map(TitleRule, options.title_rule), *defaults.rules, *fallback_rules),
        (*defaults.noise, *options.title_noise),
    )
