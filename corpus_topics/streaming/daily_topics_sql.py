"""DuckDB SQL that computes the final `daily_topics` counts over the entire change feed."""

from corpus_topics.queries.records_sql import VALID_CHANGES_SQL
from corpus_topics.queries.saved_model_sql import topic_inference_sql
from corpus_topics.queries.words_sql import count_terms_sql

DAILY_TOPICS_SQL = f"""
WITH saves AS (
    SELECT change_id AS doc_id, make_timestamp(epoch_us(changed_at))::DATE AS change_day, text
    FROM ({VALID_CHANGES_SQL}) WHERE change_kind = 'save'
),
save_counts AS MATERIALIZED ({count_terms_sql("FROM saves")})
SELECT change_day,
       coalesce(topic, -1) AS topic,
       count(*) AS n_saves,
       coalesce(sum(n_terms), 0)::BIGINT AS n_kept,
       (coalesce(sum(n_terms), 0) - coalesce(sum(n_tokens), 0))::BIGINT AS n_unknown
FROM saves
LEFT JOIN (SELECT doc_id, sum(tf) AS n_terms FROM save_counts GROUP BY doc_id) USING (doc_id)
LEFT JOIN ({topic_inference_sql("FROM save_counts")}) USING (doc_id)
GROUP BY 1, 2
"""
