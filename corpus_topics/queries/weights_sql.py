"""DuckDB reference SQL for the `weights` queries."""

from corpus_topics.queries.frequencies_sql import (
    N_TOKEN_DOCS_SQL,
    TERM_COUNTS_SQL,
    TERM_STATS_SQL,
    TOKEN_COUNTS_SQL,
)
from corpus_topics.queries.texts_sql import CLEAN_TEXTS_SQL, clean_text_sql
from corpus_topics.queries.words_sql import TEXT_COUNTS_SQL

N_TEXT_DOCS_SQL = f"SELECT count(*) FROM ({CLEAN_TEXTS_SQL})"


def idf_sql(counts_query: str, n_docs_query: str, key: str = "term") -> str:
    """Return SQL that adds an ``idf`` column to a query of per-document counts."""
    return f"""
    SELECT *, ln((({n_docs_query}) + 1) / (count(*) OVER (PARTITION BY {key}) + 1)) AS idf
    FROM ({counts_query})
    """


def top_four_terms_sql(tf_idf_query: str, key: str = "term") -> str:
    """Return SQL that selects each document's top four rows by ``tf * idf``."""
    return f"""
    SELECT doc_id,
           row_number() OVER (PARTITION BY doc_id ORDER BY round(tf * idf, 9) DESC, {key})::INT
               AS term_rank,
           {key},
           tf * idf AS score
    FROM ({tf_idf_query})
    QUALIFY term_rank <= 4
    """


TERM_IDF_SQL = f"""
SELECT term, df, ln((({N_TOKEN_DOCS_SQL}) + 1) / (df + 1)) AS idf FROM ({TERM_STATS_SQL})
"""

TFIDF_SCORES_SQL = f"""
SELECT doc_id, term, tf, tf * idf AS score FROM ({idf_sql(TOKEN_COUNTS_SQL, N_TOKEN_DOCS_SQL)})
"""

TOP_TERMS_SQL = top_four_terms_sql(idf_sql(TOKEN_COUNTS_SQL, N_TOKEN_DOCS_SQL))

TEXT_TOP_TERMS_SQL = top_four_terms_sql(idf_sql(TEXT_COUNTS_SQL, N_TEXT_DOCS_SQL))

SPACED_COUNTS_SQL = r"""
SELECT doc_id, term, count(*) AS tf
FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\pL\pN]+')) AS term FROM documents)
WHERE length(term) >= 2
GROUP BY ALL
"""

SPACED_TOP_TERMS_SQL = top_four_terms_sql(
    idf_sql(SPACED_COUNTS_SQL, f"SELECT count(*) FROM ({clean_text_sql('documents')})")
)

OFFICE_TOP_TERMS_SQL = f"""
SELECT office,
       row_number() OVER (PARTITION BY office ORDER BY round(n * idf, 9) DESC, term)::INT
           AS term_rank,
       term, n, n * idf AS score
FROM (
    SELECT coalesce(office, 'unknown') AS office, term, idf, sum(tf)::BIGINT AS n
    FROM ({idf_sql(TEXT_COUNTS_SQL, N_TEXT_DOCS_SQL)}) JOIN doc_texts USING (doc_id)
    GROUP BY 1, 2, 3
)
QUALIFY term_rank <= 15
"""

TERM_BUCKETS_SQL = f"""
SELECT width, term, n, list_reduce(units, lambda h, unit: (31 * h + unit) % width, 0)::INT AS bucket
FROM (
    SELECT term, n, unnest([65536, 262144, 1048576, 4194304]) AS width, flatten([
        if(point < 65536, [point], [55296 + (point - 65536) // 1024, 56320 + point % 1024])
        FOR point IN [unicode(term[place]) FOR place IN range(1, length(term) + 1)]
    ]) AS units
    FROM ({TERM_COUNTS_SQL})
)
"""

BUCKET_COUNTS_SQL = f"""
SELECT doc_id, bucket, sum(tf)::BIGINT AS tf
FROM ({TOKEN_COUNTS_SQL}) JOIN ({TERM_BUCKETS_SQL}) USING (term)
WHERE width = 262144
GROUP BY doc_id, bucket
"""

BUCKET_DICTIONARY_SQL = f"""
SELECT bucket, min(term) AS term, count(*) AS n_terms
FROM ({TERM_BUCKETS_SQL}) WHERE width = 262144 GROUP BY bucket
"""

HASHED_TFIDF_SQL = f"""
SELECT doc_id, bucket, tf, tf * idf AS score
FROM ({idf_sql(BUCKET_COUNTS_SQL, N_TOKEN_DOCS_SQL, "bucket")})
"""

HASHED_TOP_TERMS_SQL = f"""
SELECT doc_id, term_rank, bucket, term, score
FROM ({top_four_terms_sql(idf_sql(BUCKET_COUNTS_SQL, N_TOKEN_DOCS_SQL, "bucket"), "bucket")})
JOIN ({BUCKET_DICTIONARY_SQL}) USING (bucket)
"""

COLLAPSED_TOP_TERMS_SQL = f"""
SELECT * REPLACE (row_number() OVER (PARTITION BY doc_id ORDER BY term_rank)::INT AS term_rank)
FROM (
    SELECT * FROM ({HASHED_TOP_TERMS_SQL})
    QUALIFY term_rank = max(term_rank) OVER (PARTITION BY doc_id, round(score, 9))
)
"""

HASH_WIDTH_REPORT_SQL = f"""
SELECT width,
       count(*) FILTER (NOT hidden) AS n_buckets,
       count(*) FILTER (hidden) AS n_hidden_terms,
       coalesce(sum(n) FILTER (hidden), 0)::BIGINT AS n_hidden_tokens
FROM (SELECT unnest([65536, 262144, 1048576, 4194304]) AS width)
LEFT JOIN (
    SELECT width, n, term <> min(term) OVER (PARTITION BY width, bucket) AS hidden
    FROM ({TERM_BUCKETS_SQL})
) USING (width)
GROUP BY width
"""
