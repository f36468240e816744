"""Rule-based title extraction for Chinese official documents."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TitleRule:
    """A Java regular expression whose leftmost match is the title.

    Attributes:
        pattern: Regular expression that matches a title.
        opener: The literal prefix (possibly '') of a pattern of the form ``opener.*rest``. If such
            a pattern fails at the first opener on a line, it fails at all later ones, so it is
            tried only once per line. This avoids quadratic time on long texts with no match.
        column: Column to search: ``content`` for the record's text, or ``document`` for its
            file path.
    """

    pattern: str
    opener: str | None = None
    column: str = "content"

    @property
    def search(self) -> str:
        """A regular expression that captures the title in group 1."""
        if self.opener is None:
            return f"({self.pattern})"
        return f"(?m:^)(?>.*?(?={re.escape(self.opener)}))({self.pattern})"

    def matches(self) -> Column:
        """Return whether the pattern matches anywhere, skipping texts that lack the opener."""
        text = F.col(self.column)
        return text.contains(self.opener or "") & text.rlike(self.search)


# Title patterns in priority order: a bracketed notice; "regarding" through "notice", "request",
# "opinion" or "letter"; everything through the last document-type keyword; any bracketed name;
# the first word.
BRACKETED_NOTICE = TitleRule("《.*?[^》]通知》", opener="《")
SUBJECT_LINE = TitleRule("关于.*?(通知|请示|意见|函)", opener="关于")
UP_TO_LAST_DOC_TYPE = TitleRule(
    ".*(通知|请示|意见|函|号|纪要|安排表|处理表|编发)", opener=""
)
BRACKETED_NAME = TitleRule("《.*?》", opener="《")
FIRST_WORD = TitleRule(".*? ", opener="")
TITLE_RULES = (
    BRACKETED_NOTICE,
    SUBJECT_LINE,
    UP_TO_LAST_DOC_TYPE,
    BRACKETED_NAME,
    FIRST_WORD,
)

# Matches the file name without its extension. Files with no extension do not match.
FILE_NAME = TitleRule(r"(?<=/)[^/]+(?=\.[A-Za-z0-9_]+\z)", column="document")

# Document handling markings and title brackets, in the order they are removed from a title.
HANDLING_MARKINGS = ("内部资料", "注意保管", "特急", "缓 急", "紧急程度", "密级")
TITLE_NOISE = (*HANDLING_MARKINGS, "《", "》")


def first_matching_rule(rules: Sequence[TitleRule] = TITLE_RULES) -> Column:
    """Return the 1-based index of the first rule that matches its column, or 0 if none does."""
    rule_cases = [F.when(rule.matches(), index) for index, rule in enumerate(rules, 1)]
    return F.coalesce(*rule_cases, F.lit(0))


def extract_title(
    rule_index: Column, rules: Sequence[TitleRule] = TITLE_RULES
) -> Column:
    """Return the leftmost match of the rule at the 1-based `rule_index`, or '' for index 0."""
    matches = [
        F.when(rule_index == index, F.regexp_extract(rule.column, rule.search, 1))
        for index, rule in enumerate(rules, 1)
    ]
    return F.coalesce(*matches, F.lit(""))


def strip_noise(title: Column, noise: Sequence[str] = TITLE_NOISE) -> Column:
    """Remove each noise string in order. One removal can create a match for a later string."""
    for substring in noise:
        title = F.replace(title, F.lit(substring))
    return title
