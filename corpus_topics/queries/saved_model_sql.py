"""DuckDB reference SQL for the `saved_model` queries with exact results, assuming 20 topics."""

from corpus_topics.queries.texts_sql import CLEAN_TEXTS_SQL, TITLES_SQL
from corpus_topics.queries.weights_sql import N_TEXT_DOCS_SQL
from corpus_topics.queries.words_sql import TEXT_COUNTS_SQL

TERM_TOPIC_COUNTS_SQL = """
SELECT term, (generate_subscripts(topic_counts, 1) - 1)::INT AS topic, unnest(topic_counts) AS n
FROM model_terms
"""

DOCUMENT_TOPIC_COUNTS_SQL = """
SELECT doc_id, (generate_subscripts(topic_counts, 1) - 1)::INT AS topic, unnest(topic_counts) AS n
FROM model_docs
"""

TERM_PROBABILITIES_SQL = f"""
SELECT term, topic, (n + 0.1) / sum(n + 0.1) OVER (PARTITION BY topic) AS probability
FROM ({TERM_TOPIC_COUNTS_SQL})
"""

TOPIC_TERMS_SQL = f"""
SELECT topic,
       row_number() OVER (PARTITION BY topic ORDER BY n DESC, term)::INT AS term_rank,
       term,
       n / sum(n) OVER (PARTITION BY topic) AS weight
FROM ({TERM_TOPIC_COUNTS_SQL})
WHERE n > 0
QUALIFY term_rank <= 15
"""

DOMINANT_TOPICS_SQL = f"""
SELECT doc_id, first(topic ORDER BY n DESC, topic DESC) AS topic,
       max(n) / sum(n ORDER BY topic) AS rate
FROM ({DOCUMENT_TOPIC_COUNTS_SQL})
GROUP BY doc_id
HAVING sum(n) > 0
"""

TOPIC_LABELS_SQL = f"""
SELECT topic, label, count(doc_id) AS n_docs, avg(rate) AS mean_rate
FROM (
    SELECT topic, string_agg(term, ',' ORDER BY term_rank) AS label
    FROM ({TOPIC_TERMS_SQL}) GROUP BY topic
)
LEFT JOIN ({DOMINANT_TOPICS_SQL}) USING (topic)
GROUP BY topic, label
"""

TOPIC_TOP_DOCUMENTS_SQL = f"""
SELECT topic,
       row_number() OVER (PARTITION BY topic ORDER BY round(rate, 9) DESC, doc_id)::INT AS doc_rank,
       doc_id, rate, title
FROM ({DOMINANT_TOPICS_SQL}) JOIN ({TITLES_SQL}) USING (doc_id)
QUALIFY doc_rank <= 10
"""

OFFICE_TOPIC_TRENDS_SQL = f"""
SELECT office, doc_year, topic, count(*) AS n_docs,
       count(*) / sum(count(*)) OVER (PARTITION BY office, doc_year) AS doc_share,
       avg(rate) AS mean_rate
FROM (
    SELECT doc_id,
           coalesce(office, 'unknown') AS office,
           coalesce(year(make_timestamp(epoch_us(modified_at))), 0)::INT AS doc_year
    FROM doc_texts
)
JOIN ({DOMINANT_TOPICS_SQL}) USING (doc_id)
GROUP BY office, doc_year, topic
"""

UNTAGGED_DOCUMENTS_SQL = f"""
SELECT * FROM (
    SELECT doc_id, CASE
        WHEN path IS NULL THEN 'no_document'
        WHEN doc_id NOT IN (SELECT doc_id FROM ({CLEAN_TEXTS_SQL})) THEN 'empty_text'
        WHEN topic_counts IS NULL THEN 'not_in_model'
        WHEN list_sum(topic_counts) = 0 THEN 'zero_counts'
    END AS reason
    FROM doc_texts FULL JOIN model_docs USING (doc_id)
)
WHERE reason IS NOT NULL
"""

MODEL_LIKELIHOOD_SQL = f"""
WITH chances AS (
    SELECT tf, sum(
        probability * (coalesce(topic_counts[topic + 1], 0) + 2.5)
        / (coalesce(list_sum(topic_counts), 0) + 50)
    ) AS chance
    FROM ({TEXT_COUNTS_SQL})
    LEFT JOIN model_docs USING (doc_id)
    LEFT JOIN ({TERM_PROBABILITIES_SQL}) USING (term)
    GROUP BY doc_id, term, tf
)
SELECT ({N_TEXT_DOCS_SQL}) AS n_docs,
       coalesce(sum(tf) FILTER (chance IS NOT NULL), 0)::BIGINT AS n_tokens,
       coalesce(sum(tf) FILTER (chance IS NULL), 0)::BIGINT AS n_unknown_tokens,
       coalesce(sum(tf * ln(chance)), 0) / nullif(({N_TEXT_DOCS_SQL}), 0) AS avg_log_likelihood
FROM chances
"""

TOPIC_COHERENCE_SQL = f"""
WITH described AS ({TOPIC_TERMS_SQL}),
holders AS (
    SELECT topic, term_rank, coalesce(list(doc_id) FILTER (doc_id IS NOT NULL), []) AS doc_ids
    FROM described LEFT JOIN ({TEXT_COUNTS_SQL}) USING (term)
    GROUP BY topic, term_rank
),
pairs AS (
    SELECT topic, ln((len(list_intersect(a.doc_ids, b.doc_ids)) + 1) / len(a.doc_ids)) AS score
    FROM holders AS a JOIN holders AS b USING (topic)
    WHERE a.term_rank < b.term_rank AND len(a.doc_ids) > 0
)
SELECT topic, count(score) AS n_pairs, avg(score) AS coherence
FROM (SELECT DISTINCT topic FROM described) LEFT JOIN pairs USING (topic)
GROUP BY topic
"""


def topic_inference_sql(counts_query: str) -> str:
    """Return SQL for each document's ``n_tokens``, ``topic`` and ``rate`` given its term counts."""
    return f"""
    WITH RECURSIVE
    cells AS MATERIALIZED (SELECT * FROM ({counts_query}) JOIN ({TERM_PROBABILITIES_SQL}) USING (term)),
    steps AS (
        SELECT DISTINCT 0 AS step, doc_id, topic, 0::DOUBLE AS n FROM cells
        UNION ALL
        SELECT step + 1, doc_id, topic, sum(split)
        FROM (
            SELECT step, doc_id, topic, (n + 2.5) * probability AS weight,
                   tf * weight / sum(weight) OVER (PARTITION BY doc_id, term) AS split
            FROM steps JOIN cells USING (doc_id, topic)
            WHERE step < 20
        )
        GROUP BY step, doc_id, topic
    )
    SELECT doc_id, n_tokens, topic, n / n_tokens AS rate
    FROM steps
    JOIN (SELECT doc_id, sum(tf)::BIGINT AS n_tokens FROM cells WHERE topic = 0 GROUP BY doc_id)
        USING (doc_id)
    WHERE step = 20
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY round(rate, 9) DESC, topic DESC) = 1
    """


INFERRED_MIXTURES_SQL = topic_inference_sql(TEXT_COUNTS_SQL)
