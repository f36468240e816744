"""DuckDB reference SQL for the `frequencies` queries with exact results."""

N_TOKEN_DOCS_SQL = "SELECT count(DISTINCT doc_id) FROM doc_tokens"

TOKEN_COUNTS_SQL = """
SELECT doc_id, token AS term, count(*) AS tf FROM doc_tokens WHERE length(token) >= 2 GROUP BY ALL
"""

TERM_STATS_SQL = f"""
SELECT term, sum(tf)::BIGINT AS n, count(*) AS df FROM ({TOKEN_COUNTS_SQL}) GROUP BY term
"""

TERM_COUNTS_SQL = f"SELECT term, n FROM ({TERM_STATS_SQL})"

FULL_VOCABULARY_SQL = f"""
SELECT term,
       row_number() OVER by_frequency - 1 AS term_id,
       n,
       sum(n) OVER by_frequency / sum(n) OVER () AS coverage
FROM ({TERM_COUNTS_SQL})
WINDOW by_frequency AS (ORDER BY n DESC, term)
"""

VOCABULARY_SQL = f"""
SELECT term, term_id::INT AS term_id, n FROM ({FULL_VOCABULARY_SQL}) WHERE term_id < 30000
"""

COUNT_VECTORS_SQL = f"""
WITH vectors AS (
    SELECT doc_id, list(term_id ORDER BY term_id) AS ids, list(tf ORDER BY term_id) AS counts
    FROM ({TOKEN_COUNTS_SQL}) JOIN ({VOCABULARY_SQL}) USING (term)
    GROUP BY doc_id
)
SELECT doc_id,
       (SELECT count(*) FROM ({VOCABULARY_SQL}))::INT AS width,
       coalesce(ids, []) AS term_ids,
       coalesce(counts, []) AS term_counts
FROM (SELECT DISTINCT doc_id FROM doc_tokens) LEFT JOIN vectors USING (doc_id)
"""

CORPUS_SUMMARY_SQL = f"""
SELECT ({N_TOKEN_DOCS_SQL}) AS n_docs,
       (SELECT count(*) FROM ({TERM_COUNTS_SQL})) AS n_distinct_terms,
       count(*) AS n_terms,
       coalesce(sum(n), 0)::BIGINT AS n_tokens
FROM ({VOCABULARY_SQL})
"""
