"""Column expressions for selecting non-overlapping keywords."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_term_array() -> Column:
    """Return an empty array of terms."""
    return F.array().cast("array<string>")


def join_with_commas(terms: Column | str) -> Column:
    """Format terms as the comma-separated string used in labels and search records."""
    return F.array_join(terms, ",")


def overlaps_any_keyword(keywords: Column, term: Column) -> Column:
    """Return whether any keyword contains the term or is a substring of it."""
    return F.exists(
        keywords, lambda keyword: keyword.contains(term) | term.contains(keyword)
    )


def select_keywords(candidates: Column, limit: int) -> Column:
    """Select the first `limit` candidates that do not overlap a previously selected keyword.

    When two terms overlap, the earlier one is kept regardless of length. Rejected terms do not
    affect later candidates.
    """

    def append_if_eligible(selected: Column, term: Column) -> Column:
        is_rejected = (F.size(selected) >= limit) | overlaps_any_keyword(selected, term)
        return F.when(is_rejected, selected).otherwise(
            F.concat(selected, F.array(term))
        )

    return F.aggregate(candidates, empty_term_array(), append_if_eligible)
