"""DuckDB reference SQL for the `records` queries."""

from corpus_topics.queries.saved_model_sql import (
    DOMINANT_TOPICS_SQL,
    TOPIC_TERMS_SQL,
    topic_inference_sql,
)
from corpus_topics.queries.texts_sql import (
    clean_text_sql,
    extract_strict_titles_sql,
    extract_titles_sql,
)
from corpus_topics.queries.weights_sql import (
    N_TEXT_DOCS_SQL,
    TEXT_TOP_TERMS_SQL,
    top_four_terms_sql,
)
from corpus_topics.queries.words_sql import TEXT_COUNTS_SQL, count_terms_sql


def keywords_sql(topics_query: str, top_terms_query: str) -> str:
    """Return SQL that adds a ``keywords`` list to a query of documents and their topics."""
    return f"""
    SELECT topics.*, list_reduce(
        [[term] FOR term IN list_concat(own.terms, topical.terms)],
        lambda kept, next: if(
            list_bool_or([contains(word, next[1]) OR contains(next[1], word) FOR word IN kept]),
            kept,
            kept || next
        ),
        []::VARCHAR[]
    )[1:8] AS keywords
    FROM ({topics_query}) AS topics
    LEFT JOIN (
        SELECT doc_id, list(term ORDER BY term_rank) AS terms FROM ({top_terms_query}) GROUP BY doc_id
    ) AS own USING (doc_id)
    LEFT JOIN (
        SELECT topic, list(term ORDER BY term_rank) AS terms FROM ({TOPIC_TERMS_SQL}) GROUP BY topic
    ) AS topical USING (topic)
    """


def records(texts_table: str, tags_query: str) -> str:
    """Return SQL that selects ``doc_id``, ``path`` and the record fields of each tagged text."""
    return f"""
    SELECT doc_id, path, document, title, coalesce(array_to_string(keywords, ','), '') AS keywords,
           topic, rate, content
    FROM ({extract_titles_sql(texts_table)}) JOIN ({tags_query}) USING (doc_id)
    """


SAVED_TAGS_SQL = keywords_sql(
    f"SELECT * FROM ({DOMINANT_TOPICS_SQL}) SEMI JOIN ({clean_text_sql('doc_texts')}) USING (doc_id)",
    TEXT_TOP_TERMS_SQL,
)

MERGED_KEYWORDS_SQL = f"""
SELECT doc_id, topic, coalesce(array_to_string(keywords, ','), '') AS keywords
FROM ({SAVED_TAGS_SQL})
"""

KEYWORD_FACETS_SQL = f"""
SELECT keyword, count(*) AS n_docs, count(DISTINCT office) AS n_offices,
       first(topic ORDER BY n_in_topic DESC, topic DESC) AS main_topic
FROM (
    SELECT *, count(*) OVER (PARTITION BY keyword, topic) AS n_in_topic
    FROM (
        SELECT unnest(keywords) AS keyword, topic, office
        FROM ({SAVED_TAGS_SQL}) JOIN doc_texts USING (doc_id)
    )
)
GROUP BY keyword
"""

SAVED_MODEL_RECORDS_SQL = (
    f"SELECT * EXCLUDE (path) FROM ({records('doc_texts', SAVED_TAGS_SQL)})"
)

SEARCH_RECORDS_SQL = f"""
SELECT path AS record_id, * EXCLUDE (doc_id, path) FROM ({records("doc_texts", SAVED_TAGS_SQL)})
QUALIFY doc_id = max(doc_id) OVER (PARTITION BY path)
"""

RETITLED_RECORDS_SQL = f"""
WITH stored AS MATERIALIZED (SELECT * RENAME (title AS old_title) FROM ({SEARCH_RECORDS_SQL}))
SELECT record_id, document, rule_no, old_title, title, keywords, topic, rate, content
FROM ({extract_strict_titles_sql("stored")})
"""

VALID_CHANGES_SQL = """
SELECT DISTINCT * FROM doc_changes
WHERE path IS NOT NULL AND changed_at IS NOT NULL AND change_kind IN ('save', 'delete')
"""

INVALID_CHANGES_SQL = f"""
SELECT DISTINCT change_id, path, change_kind,
       if(path IS NULL, 'no_path', if(changed_at IS NULL, 'no_time', 'unknown_kind')) AS reason
FROM doc_changes ANTI JOIN ({VALID_CHANGES_SQL}) USING (change_id)
"""

LATEST_CHANGES_SQL = f"""
SELECT * FROM ({VALID_CHANGES_SQL})
QUALIFY row_number() OVER (PARTITION BY path ORDER BY changed_at DESC, change_id DESC) = 1
"""

LATEST_SAVES_SQL = f"""
SELECT change_id AS doc_id, path, text FROM ({LATEST_CHANGES_SQL}) WHERE change_kind = 'save'
"""

LATEST_TEXTS_SQL = """
SELECT doc_id, path, text FROM doc_texts QUALIFY doc_id = max(doc_id) OVER (PARTITION BY path)
"""

CHANGED_TEXTS_SQL = f"""
SELECT path, doc_id, NULL::BIGINT AS change_id, text
FROM ({LATEST_TEXTS_SQL}) ANTI JOIN ({LATEST_CHANGES_SQL}) USING (path)
UNION ALL
SELECT path, NULL, doc_id, text FROM ({LATEST_SAVES_SQL})
"""

_WEIGHTED_SAVES_SQL = f"""
SELECT doc_id, term, tf, ln((({N_TEXT_DOCS_SQL}) + 1) / (coalesce(df, 0) + 1)) AS idf
FROM save_counts
LEFT JOIN (SELECT term, count(*) AS df FROM ({TEXT_COUNTS_SQL}) GROUP BY term) USING (term)
"""

_SAVE_TAGS_SQL = keywords_sql(
    topic_inference_sql("FROM save_counts"), top_four_terms_sql(_WEIGHTED_SAVES_SQL)
)

_SAVES_CTE = f"""
WITH saves AS ({LATEST_SAVES_SQL}), save_counts AS MATERIALIZED ({count_terms_sql("FROM saves")})
"""

SAVE_COUNTS_SQL = f"{_SAVES_CTE} SELECT doc_id, term, tf FROM save_counts"

SAVE_TOP_TERMS_SQL = f"{_SAVES_CTE} FROM ({top_four_terms_sql(_WEIGHTED_SAVES_SQL)})"

SAVE_TITLES_SQL = f"{_SAVES_CTE} SELECT doc_id, path, title, content FROM ({extract_titles_sql('saves')})"

CHANGE_RECORDS_SQL = f"{_SAVES_CTE} {records('saves', _SAVE_TAGS_SQL)}"

TAGGED_CHANGES_SQL = f"""
SELECT path, doc_id AS change_id, title, keywords, topic, rate FROM ({CHANGE_RECORDS_SQL})
"""

UPSERTED_RECORDS_SQL = f"""
SELECT * FROM ({SEARCH_RECORDS_SQL}) WHERE record_id NOT IN (SELECT path FROM ({VALID_CHANGES_SQL}))
UNION ALL
SELECT * EXCLUDE (doc_id) FROM ({CHANGE_RECORDS_SQL})
"""

UPDATED_TERM_STATS_SQL = f"""
WITH changed AS (SELECT path AS doc_id, text FROM ({CHANGED_TEXTS_SQL}))
SELECT term, n, df, coalesce(old_df, 0) AS old_df,
       ln(((SELECT count(*) FROM ({clean_text_sql("changed")})) + 1) / (df + 1)) AS idf
FROM (
    SELECT term, sum(tf)::BIGINT AS n, count(*) AS df
    FROM ({count_terms_sql("FROM changed")}) GROUP BY term
)
LEFT JOIN (
    SELECT term, count(*) AS old_df FROM ({count_terms_sql(LATEST_TEXTS_SQL)}) GROUP BY term
) USING (term)
"""
