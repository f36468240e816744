"""DuckDB reference SQL for resuming training of the saved 20-topic model (no random init)."""

from corpus_topics.queries.saved_model_sql import (
    DOCUMENT_TOPIC_COUNTS_SQL,
    TERM_TOPIC_COUNTS_SQL,
)
from corpus_topics.queries.words_sql import TEXT_COUNTS_SQL

# Each row is a document-topic count, a term-topic count, or a topic total (null doc_id and term).
RESUMED_COUNTS_SQL = f"""
WITH RECURSIVE
cells AS MATERIALIZED (SELECT *, unnest(range(20))::INT AS topic FROM ({TEXT_COUNTS_SQL})),
saved AS (
    SELECT doc_id, NULL::VARCHAR AS term, topic, n FROM ({DOCUMENT_TOPIC_COUNTS_SQL})
    UNION ALL
    SELECT NULL, term, topic, sum(n) FROM ({TERM_TOPIC_COUNTS_SQL})
    GROUP BY GROUPING SETS ((term, topic), (topic))
),
steps AS (
    SELECT 0 AS step, * FROM saved
    UNION ALL
    SELECT step + 1, doc_id, term, topic, sum(split)
    FROM (
        SELECT s.step, c.doc_id, c.term, c.topic,
               (coalesce(d.n, 0) + 2.5) * (t.n + 0.1) / (s.n + 0.1 * n_terms) AS weight,
               c.tf * weight / sum(weight) OVER (PARTITION BY c.doc_id, c.term) AS split
        FROM (SELECT *, (SELECT count(*) FROM model_terms) AS n_terms FROM cells) AS c
        JOIN steps AS t ON t.topic = c.topic AND t.term = c.term
        JOIN steps AS s ON s.topic = c.topic AND s.term IS NULL AND s.doc_id IS NULL
        LEFT JOIN steps AS d ON d.topic = c.topic AND d.doc_id = c.doc_id
        WHERE s.step < 20
    )
    GROUP BY GROUPING SETS ((step, topic, doc_id), (step, topic, term), (step, topic))
)
SELECT doc_id, topic, n AS topic_count FROM steps WHERE step = 20 AND doc_id IS NOT NULL
"""
