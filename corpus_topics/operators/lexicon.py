"""Combine the part-of-speech lexicon, stop word list and user dictionary into one lookup table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpus_topics.config import TermFilter
from corpus_topics.functions.text import strip_whitespace
from corpus_topics.operators.lookup import LookupTable

STOP_LIST = "stop"
USER_LIST = "user"


def parse_lexicon(lines: DataFrame) -> DataFrame:
    """Parse ``line_no`` and ``line`` rows into one ``term`` and ``pos`` row per word.

    A valid line contains a word, one whitespace character and a tag. Trailing fields are ignored
    and malformed lines are skipped. Duplicate words take the tag from their last line.
    """
    return _parse_tagged_lines(lines).groupBy("term").agg(_last_pos_tag())


def parse_word_lists(lines: DataFrame) -> DataFrame:
    """Parse lines of one word each into distinct ``list_name`` and ``word`` pairs."""
    return _parse_word_lines(lines).distinct()


def _parse_tagged_lines(lines: DataFrame) -> DataFrame:
    fields = F.split("line", r"\s", 3)
    return lines.filter(F.col("line").rlike(r"\A\S+\s\S")).select(
        "line_no", fields[0].alias("term"), fields[1].alias("pos")
    )


def _last_pos_tag() -> Column:
    return F.max_by("pos", "line_no").alias("pos")


def _parse_word_lines(lines: DataFrame) -> DataFrame:
    words = lines.select("list_name", strip_whitespace(F.col("line")).alias("word"))
    return words.filter(F.col("word") != "")


@dataclass(frozen=True)
class Lexicon:
    """Word lookup table with ``term``, ``pos``, ``is_stop``, ``is_user`` and ``is_user_only``.

    All entries are used for segmentation. ``pos`` is null for words found only in a word list.
    """

    entries: LookupTable

    @classmethod
    def parse(
        cls, lexicon_lines: DataFrame | None = None, list_lines: DataFrame | None = None
    ) -> Lexicon:
        """Build a lexicon from raw lexicon lines, word list lines or both, in a single shuffle."""
        null_col = F.lit(None)
        source_dfs = []
        if lexicon_lines is not None:
            source_dfs.append(
                _parse_tagged_lines(lexicon_lines).withColumn("list_name", null_col)
            )
        if list_lines is not None:
            list_words = _parse_word_lines(list_lines).withColumnRenamed("word", "term")
            source_dfs.append(
                list_words.withColumns(
                    {"line_no": null_col, "pos": null_col.cast("string")}
                )
            )
        words = reduce(DataFrame.unionByName, source_dfs)
        entries = words.groupBy("term").agg(
            _last_pos_tag(),
            F.bool_or(F.col("list_name").eqNullSafe(STOP_LIST)).alias("is_stop"),
            F.bool_or(F.col("list_name").eqNullSafe(USER_LIST)).alias("is_user"),
            F.bool_and(F.col("list_name").eqNullSafe(USER_LIST)).alias("is_user_only"),
        )
        return cls(LookupTable.build(entries, "term"))

    def without_user_words(self) -> Lexicon:
        """Return a lexicon excluding words that appear only in the user dictionary."""
        return Lexicon(
            self.entries.narrowed(self.entries.table.filter(~F.col("is_user_only")))
        )

    def annotate(self, df: DataFrame) -> DataFrame:
        """Left join the lexicon columns on ``term``. Unknown words get nulls."""
        return self.entries.join(df, "left")


def is_stop_word() -> Column:
    """Return a non-null predicate for whether an annotated row's word is a stop word."""
    return F.col("is_stop").eqNullSafe(True)


def passes(term_filter: TermFilter) -> Column:
    """Return a non-null predicate for whether an annotated row's word passes the term filter."""
    term, pos = F.col("term"), F.col("pos")
    predicate = (
        term.isNotNull() & (F.length(term) >= term_filter.min_length) & ~is_stop_word()
    )
    if term_filter.pos_classes is None:
        return predicate
    return predicate & pos.isNotNull() & pos.substr(1, 1).isin(*term_filter.pos_classes)
