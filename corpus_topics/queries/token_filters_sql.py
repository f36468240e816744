"""DuckDB reference SQL for the `token_filters` queries."""

from corpus_topics.queries.frequencies_sql import (
    N_TOKEN_DOCS_SQL,
    TERM_STATS_SQL,
    TOKEN_COUNTS_SQL,
)
from corpus_topics.queries.words_sql import (
    LEXICON_SQL,
    STOP_WORDS_SQL,
    TERM_WORDS_SQL,
    USER_WORDS_SQL,
)

WITHOUT_STOPWORDS_SQL = f"""
SELECT doc_id, coalesce(
    list(token ORDER BY token_no) FILTER (token <> '' AND token NOT IN ({STOP_WORDS_SQL})), []
) AS tokens
FROM doc_tokens
GROUP BY doc_id
"""

PARTS_OF_SPEECH_SQL = f"""
SELECT doc_id, token_no, token, coalesce(pos, '-') AS pos
FROM doc_tokens LEFT JOIN ({LEXICON_SQL}) ON token = term
WHERE token IS NOT NULL
"""

FILTERED_TERMS_SQL = f"""
SELECT doc_id,
       coalesce(list(token ORDER BY token_no) FILTER (token IN ({TERM_WORDS_SQL})), []) AS terms
FROM doc_tokens
GROUP BY doc_id
"""

FILTER_VARIANTS_SQL = f"""
WITH tagged AS (
    SELECT * FROM ({TOKEN_COUNTS_SQL}) LEFT JOIN ({LEXICON_SQL}) USING (term)
    WHERE term NOT IN ({STOP_WORDS_SQL})
)
SELECT variant,
       coalesce(sum(tf), 0)::BIGINT AS n_tokens,
       count(DISTINCT term) AS n_terms,
       ({N_TOKEN_DOCS_SQL}) - count(DISTINCT doc_id) AS n_empty_docs
FROM (VALUES ('n_a', '^[na]'), ('n_a_g_i', '^[nagi]'), ('any', '')) AS variants(variant, tags)
LEFT JOIN tagged ON regexp_matches(coalesce(pos, ''), tags)
GROUP BY variant
"""

UNKNOWN_WORDS_SQL = f"""
SELECT term, n, df, term IN ({USER_WORDS_SQL}) AS is_user_word
FROM ({TERM_STATS_SQL}) ANTI JOIN ({LEXICON_SQL}) USING (term)
WHERE term NOT IN ({STOP_WORDS_SQL}) AND NOT regexp_full_match(term, '[0-9]+')
"""

STOPWORD_CANDIDATES_SQL = f"""
SELECT term, n, df, df / ({N_TOKEN_DOCS_SQL}) AS doc_share
FROM ({TERM_STATS_SQL})
WHERE term IN ({TERM_WORDS_SQL}) AND 20 * df >= ({N_TOKEN_DOCS_SQL})
"""
