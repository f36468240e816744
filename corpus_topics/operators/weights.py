"""TF-IDF scoring and top term selection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpus_topics.config import KeywordSettings
from corpus_topics.functions.ordering import to_nine_decimals
from corpus_topics.operators.corpus import Corpus, term_stats
from corpus_topics.operators.lookup import LookupTable
from corpus_topics.operators.ranking import top_per_group


def idf(doc_freq: Column, n_docs: int) -> Column:
    """Return the smoothed inverse document frequency, which is 0 for a term in every document."""
    return F.log((n_docs + 1) / (doc_freq + 1))


@dataclass(frozen=True)
class TfIdf:
    """Document frequencies fitted on one corpus, used to score its own or any other documents."""

    frequencies: LookupTable
    n_docs: int

    @classmethod
    def fit(cls, counts: DataFrame, n_docs: int, key: str = "term") -> TfIdf:
        """Compute the document frequency of each `key`. Expects one row per document and key."""
        frequencies = term_stats(counts, key).select(key, "df")
        return cls(LookupTable.build(frequencies, key, frequency="df"), n_docs)

    def score(self, counts: DataFrame) -> DataFrame:
        """Add ``score`` as ``tf`` times IDF. Unseen terms have a document frequency of 0."""
        score = F.col("tf") * idf(F.coalesce("df", F.lit(0)), self.n_docs)
        return self.frequencies.join(counts, "left").select(
            *counts.columns, score.alias("score")
        )


def tfidf_scores(corpus: Corpus) -> DataFrame:
    """Return the corpus term counts with a TF-IDF ``score`` for each document and term."""
    return TfIdf.fit(corpus.counts, corpus.n_docs).score(corpus.counts)


def top_terms(
    scores: DataFrame,
    n: int = KeywordSettings.own_terms,
    group_col: str = "doc_id",
    key: str = "term",
) -> DataFrame:
    """Return each group's top `n` rows by ``score``, with ``term_rank``. Break ties by `key`."""
    order_by = [to_nine_decimals(F.col("score")).desc(), F.asc(key)]
    return top_per_group(scores, group_col, order_by, n, "term_rank")


def collapse_ties(ranked_terms: DataFrame) -> DataFrame:
    """Deduplicate each document's top terms by score, keeping the last, and renumber the ranks."""
    rank_window = Window.partitionBy("doc_id").orderBy("term_rank")
    score = to_nine_decimals(F.col("score"))
    flagged_df = ranked_terms.withColumn(
        "_tied", score.eqNullSafe(F.lead(score).over(rank_window))
    )
    deduplicated_df = flagged_df.filter(~F.col("_tied")).drop("_tied")
    return deduplicated_df.withColumn("term_rank", F.row_number().over(rank_window))


def group_top_terms(corpus: Corpus, group_col: str, n: int) -> DataFrame:
    """Return the top `n` terms by TF-IDF for each group of documents, using corpus-wide IDF."""
    group_counts = corpus.counts.groupBy(group_col, "term").agg(F.sum("tf").alias("tf"))
    return top_terms(
        TfIdf.fit(corpus.counts, corpus.n_docs).score(group_counts), n, group_col
    )
