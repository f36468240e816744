"""Filters for tokens from an external segmenter, and reports for tuning those filters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpus_topics.config import TermFilter
from corpus_topics.operators.lexicon import Lexicon, is_stop_word, passes

UNKNOWN_POS = "-"

# Part-of-speech filters to compare: nouns and adjectives; plus morphemes and idioms; no filter.
FILTER_VARIANTS = {
    "n_a": TermFilter(pos_classes=("n", "a")),
    "n_a_g_i": TermFilter(pos_classes=("n", "a", "g", "i")),
    "any": TermFilter(pos_classes=None),
}


def tag_parts_of_speech(tokens: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each non-null token with its ``pos`` tag, or '-' if the lexicon has no tag for it."""
    return _annotate_tokens(tokens.filter(F.col("token").isNotNull()), lexicon).select(
        "doc_id",
        "token_no",
        F.col("term").alias("token"),
        F.coalesce("pos", F.lit(UNKNOWN_POS)).alias("pos"),
    )


def remove_stop_words(tokens: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each document's ``tokens`` in order, excluding stop words and null or empty tokens."""
    predicate = (F.col("term") != "") & ~is_stop_word()
    return _collect_ordered_tokens(
        _annotate_tokens(tokens, lexicon), predicate, "tokens"
    )


def filter_terms(
    tokens: DataFrame, lexicon: Lexicon, term_filter: TermFilter = TermFilter()
) -> DataFrame:
    """Return each document's ``terms`` in order, keeping duplicates and documents with no terms."""
    return _collect_ordered_tokens(
        _annotate_tokens(tokens, lexicon), passes(term_filter), "terms"
    )


def extract_occurrences(
    tokens: DataFrame,
    lexicon: Lexicon | None = None,
    term_filter: TermFilter = TermFilter(),
) -> DataFrame:
    """Return a row with ``doc_id``, ``term`` and ``tf`` = 1 for each token that passes the filter.

    Without a lexicon, only the filter's minimum length applies.
    """
    if lexicon is None:
        valid_tokens = tokens.filter(F.length("token") >= term_filter.min_length)
        terms = valid_tokens.withColumnRenamed("token", "term")
    else:
        terms = _annotate_tokens(tokens, lexicon).filter(passes(term_filter))
    return terms.select("doc_id", "term", F.lit(1).cast("bigint").alias("tf"))


def extract_occurrences_with_nulls(
    tokens: DataFrame, min_length: int = TermFilter.min_length
) -> DataFrame:
    """Like `extract_occurrences` without a lexicon, but keep rejected tokens as null terms.

    Every document retains at least one row, which avoids a separate scan for document IDs.
    """
    term = F.when(F.length("token") >= min_length, F.col("token")).alias("term")
    return tokens.select("doc_id", term, F.lit(1).cast("bigint").alias("tf"))


def compare_filters(
    tokens: DataFrame,
    lexicon: Lexicon,
    variants: Mapping[str, TermFilter] = FILTER_VARIANTS,
) -> DataFrame:
    """Count retained tokens, distinct terms and documents left empty for each ``variant``."""
    predicates = {name: passes(term_filter) for name, term_filter in variants.items()}

    word_counts = _annotate_tokens(
        tokens.groupBy("token").agg(F.count("*").alias("n")), lexicon
    )
    term_aggs = {
        name: F.struct(
            F.coalesce(F.sum(F.when(predicate, F.col("n"))), F.lit(0)).alias(
                "n_tokens"
            ),
            F.count_if(predicate).alias("n_terms"),
        )
        for name, predicate in predicates.items()
    }

    has_terms = [
        F.bool_or(predicate).alias(name) for name, predicate in predicates.items()
    ]
    documents = _annotate_tokens(tokens, lexicon).groupBy("doc_id").agg(*has_terms)
    empty_doc_aggs = {
        name: F.struct(F.count_if(~F.col(name)).alias("n_empty_docs"))
        for name in variants
    }

    return _unpivot_variants(word_counts, term_aggs).join(
        _unpivot_variants(documents, empty_doc_aggs), "variant"
    )


def find_unknown_words(term_stats: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return terms with no part-of-speech tag, excluding stop words and digit-only terms."""
    is_unknown = F.col("pos").isNull() & ~is_stop_word() & F.col("term").rlike("[^0-9]")
    is_user_word = F.col("is_user").eqNullSafe(True).alias("is_user_word")
    return (
        lexicon.annotate(term_stats)
        .filter(is_unknown)
        .select(*term_stats.columns, is_user_word)
    )


def _annotate_tokens(tokens: DataFrame, lexicon: Lexicon) -> DataFrame:
    return lexicon.annotate(tokens.withColumnRenamed("token", "term"))


def _collect_ordered_tokens(
    tokens: DataFrame, predicate: Column, output_col: str
) -> DataFrame:
    # A projection gets codegen for the predicate; inside the aggregate it would be interpreted.
    entries = tokens.select(
        "doc_id", F.when(predicate, F.struct("token_no", "term")).alias("entry")
    )
    ordered_terms = F.sort_array(F.collect_list("entry"))["term"]
    return entries.groupBy("doc_id").agg(ordered_terms.alias(output_col))


def _unpivot_variants(df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    wide_df = df.agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
    return wide_df.unpivot([], list(aggregates), "variant", "figures").select(
        "variant", "figures.*"
    )
