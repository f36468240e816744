"""Compare every exact query with an independent reference SQL implementation."""

import re

import pytest

from corpus_topics.queries import (
    frequencies,
    frequencies_sql,
    records,
    records_sql,
    saved_model,
    saved_model_sql,
    texts,
    texts_sql,
    token_filters,
    token_filters_sql,
    weights,
    weights_sql,
    words,
    words_sql,
)
from tests.support.compare import assert_matches_sql, get_query_plan

REFERENCE_SQL_BY_QUERY = {
    texts.clean_texts: texts_sql.CLEAN_TEXTS_SQL,
    texts.prepare_documents: texts_sql.PREPARED_DOCUMENTS_SQL,
    texts.extract_titles: texts_sql.TITLES_SQL,
    texts.title_rule_report: texts_sql.TITLE_RULE_REPORT_SQL,
    words.read_lexicon: words_sql.LEXICON_SQL,
    words.read_word_lists: words_sql.WORD_LISTS_SQL,
    words.segment_texts: words_sql.SEGMENTS_SQL,
    words.kept_terms: words_sql.KEPT_TERMS_SQL,
    words.user_dictionary_impact: words_sql.USER_DICTIONARY_IMPACT_SQL,
    token_filters.remove_stopwords: token_filters_sql.WITHOUT_STOPWORDS_SQL,
    token_filters.tag_parts_of_speech: token_filters_sql.PARTS_OF_SPEECH_SQL,
    token_filters.filter_terms: token_filters_sql.FILTERED_TERMS_SQL,
    token_filters.term_filter_variants: token_filters_sql.FILTER_VARIANTS_SQL,
    token_filters.unknown_words: token_filters_sql.UNKNOWN_WORDS_SQL,
    token_filters.stopword_candidates: token_filters_sql.STOPWORD_CANDIDATES_SQL,
    frequencies.term_counts: frequencies_sql.TERM_COUNTS_SQL,
    frequencies.vocabulary: frequencies_sql.VOCABULARY_SQL,
    frequencies.full_vocabulary: frequencies_sql.FULL_VOCABULARY_SQL,
    frequencies.count_vectors: frequencies_sql.COUNT_VECTORS_SQL,
    frequencies.corpus_summary: frequencies_sql.CORPUS_SUMMARY_SQL,
    weights.term_idf: weights_sql.TERM_IDF_SQL,
    weights.tfidf_scores: weights_sql.TFIDF_SCORES_SQL,
    weights.top_terms: weights_sql.TOP_TERMS_SQL,
    weights.text_top_terms: weights_sql.TEXT_TOP_TERMS_SQL,
    weights.spaced_top_terms: weights_sql.SPACED_TOP_TERMS_SQL,
    weights.office_top_terms: weights_sql.OFFICE_TOP_TERMS_SQL,
    weights.hashed_tfidf: weights_sql.HASHED_TFIDF_SQL,
    weights.bucket_dictionary: weights_sql.BUCKET_DICTIONARY_SQL,
    weights.hashed_top_terms: weights_sql.HASHED_TOP_TERMS_SQL,
    weights.collapsed_top_terms: weights_sql.COLLAPSED_TOP_TERMS_SQL,
    weights.hash_width_report: weights_sql.HASH_WIDTH_REPORT_SQL,
    saved_model.describe_topics: saved_model_sql.TOPIC_TERMS_SQL,
    saved_model.dominant_topics: saved_model_sql.DOMINANT_TOPICS_SQL,
    saved_model.topic_labels: saved_model_sql.TOPIC_LABELS_SQL,
    saved_model.topic_top_documents: saved_model_sql.TOPIC_TOP_DOCUMENTS_SQL,
    saved_model.office_topic_trends: saved_model_sql.OFFICE_TOPIC_TRENDS_SQL,
    saved_model.untagged_documents: saved_model_sql.UNTAGGED_DOCUMENTS_SQL,
    saved_model.model_likelihood: saved_model_sql.MODEL_LIKELIHOOD_SQL,
    saved_model.topic_coherence: saved_model_sql.TOPIC_COHERENCE_SQL,
    saved_model.infer_mixtures: saved_model_sql.INFERRED_MIXTURES_SQL,
    records.merge_keywords: records_sql.MERGED_KEYWORDS_SQL,
    records.keyword_facets: records_sql.KEYWORD_FACETS_SQL,
    records.tag_with_saved_model: records_sql.SAVED_MODEL_RECORDS_SQL,
    records.index_export: records_sql.SEARCH_RECORDS_SQL,
    records.apply_changes: records_sql.CHANGED_TEXTS_SQL,
    records.invalid_changes: records_sql.INVALID_CHANGES_SQL,
    records.tag_changes: records_sql.TAGGED_CHANGES_SQL,
    records.index_upsert: records_sql.UPSERTED_RECORDS_SQL,
    records.retitle_records: records_sql.RETITLED_RECORDS_SQL,
    records.update_term_stats: records_sql.UPDATED_TERM_STATS_SQL,
}

# Together, these queries cover every kind of lookup table.
LOOKUP_QUERIES = [
    token_filters.filter_terms,
    frequencies.count_vectors,
    weights.hashed_top_terms,
    saved_model.model_likelihood,
    saved_model.topic_coherence,
    records.tag_changes,
    saved_model.infer_mixtures,
]

# These queries return rows or need a corpus-level statistic even when the input is empty.
SUMMARY_QUERIES = [
    texts.prepare_documents,
    token_filters.term_filter_variants,
    token_filters.stopword_candidates,
    frequencies.full_vocabulary,
    frequencies.corpus_summary,
    weights.hash_width_report,
    saved_model.model_likelihood,
    records.index_export,
    records.update_term_stats,
]


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_matches_sql_on_sample_archive(spark, tiny_archive, query):
    result = query(spark, tiny_archive)
    plan = get_query_plan(result)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    assert_matches_sql(result, REFERENCE_SQL_BY_QUERY[query], tiny_archive)


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_matches_sql_on_edge_cases(spark, odd_archive, query):
    assert_matches_sql(
        query(spark, odd_archive), REFERENCE_SQL_BY_QUERY[query], odd_archive
    )


@pytest.mark.parametrize("query", LOOKUP_QUERIES)
def test_matches_sql_above_broadcast_limit(spark, odd_archive, no_broadcast, query):
    assert_matches_sql(
        query(spark, odd_archive), REFERENCE_SQL_BY_QUERY[query], odd_archive
    )


@pytest.mark.parametrize("query", SUMMARY_QUERIES)
def test_matches_sql_on_empty_tables(spark, empty_archive, query):
    assert_matches_sql(
        query(spark, empty_archive), REFERENCE_SQL_BY_QUERY[query], empty_archive
    )


@pytest.mark.parametrize(
    "query", [token_filters.filter_terms, token_filters.remove_stopwords]
)
def test_token_filters_use_one_scan_and_one_shuffle(spark, odd_archive, query):
    nodes = re.findall(
        r"(?m)^\(\d+\) (Scan parquet|Exchange)",
        get_query_plan(query(spark, odd_archive)),
    )
    assert nodes == ["Scan parquet", "Exchange"]
