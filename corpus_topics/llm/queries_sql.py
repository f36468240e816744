"""DuckDB SQL equivalents of `queries`, covering the full result or its exact portion."""

_LOWERED_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), originals AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
       refers_to
FROM originals
"""

BASE_NOTICES_SQL = rf"""
WITH phrases(phrase, label, n) AS (
    VALUES ('under the mit license', 'mit', 4),
           ('apache license version 2', 'apache-2', 4),
           ('cc by nc', 'cc-by-nc', 3)
), texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all({_LOWERED_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (
    SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), runs AS (
    SELECT row_no, place,
           list(word) OVER (PARTITION BY row_no ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS run
    FROM words
), found AS (
    SELECT row_no, place, label FROM runs JOIN phrases ON array_to_string(run[:n], ' ') = phrase
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN found USING (row_no)
GROUP BY row_no, doc_id, n_words
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT queries.vec_id AS query_id, others.vec_id,
           list_dot_product(queries.vector, others.vector)::BIGINT AS score
    FROM vectors AS queries JOIN vectors AS others ON queries.vec_id <> others.vec_id
    WHERE queries.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
"""
