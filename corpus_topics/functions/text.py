"""Text cleaning expressions. Whitespace here means only space, TAB, LF, VT, FF and CR."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\f\r"


def clean_text(text: Column) -> Column:
    """Remove blank lines and trailing whitespace before each LF, preserving indentation."""
    body = F.regexp_replace(F.coalesce(text, F.lit("")), r"\A\s*\n", "")
    # The lookbehind anchors each match to the start of a whitespace run. Without it, a long run
    # that does not end in LF takes quadratic time.
    return F.regexp_replace(body, r"\s(?<!\s\s)\s*\n", "\n")


def has_text(text: Column) -> Column:
    """Return whether the result of `clean_text` is non-empty, without computing it. Never null."""
    return text.isNotNull() & (text != "") & (~text.endswith("\n") | text.rlike(r"\S"))


def first_line(text: Column) -> Column:
    """Return the text before the first LF, or '' if there is no LF."""
    return F.when(text.contains("\n"), F.substring_index(text, "\n", 1)).otherwise("")


def flatten_lines(text: Column) -> Column:
    """Replace each LF and each CR with a space."""
    return F.replace(F.replace(text, F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" "))


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def tokenize_words(text: Column, min_length: int) -> Column:
    """Extract lowercase Unicode alphanumeric tokens of at least `min_length` code points."""
    return F.regexp_extract_all(
        F.lower(text), F.lit(rf"[\p{{L}}\p{{N}}]{{{min_length},}}"), 0
    )
