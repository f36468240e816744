"""DuckDB SQL equivalents of the queries in `words`."""

from corpus_topics.queries.texts_sql import CLEAN_TEXTS_SQL, WHITE_SPACE

_HAN = r"[\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{20000}-\x{2FFFF}]"

LEXICON_SQL = f"""
SELECT fields[1] AS term, arg_max(fields[2], line_no) AS pos
FROM (SELECT line_no, regexp_split_to_array(line, '{WHITE_SPACE}') AS fields FROM lexicon_lines)
WHERE fields[1] <> '' AND fields[2] <> ''
GROUP BY term
"""

WORD_LISTS_SQL = f"""
SELECT DISTINCT list_name, regexp_replace(line, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g') AS word
FROM word_lists
WHERE word <> ''
"""

STOP_WORDS_SQL = f"SELECT word FROM ({WORD_LISTS_SQL}) WHERE list_name = 'stop'"

USER_WORDS_SQL = f"SELECT word FROM ({WORD_LISTS_SQL}) WHERE list_name = 'user'"

TERM_WORDS_SQL = f"""
SELECT term FROM ({LEXICON_SQL})
WHERE length(term) >= 2 AND pos[1] IN ('n', 'a') AND term NOT IN ({STOP_WORDS_SQL})
"""


def segmented(texts_sql: str, list_filter: str = "true") -> str:
    """Build SQL that segments a query's texts into rows of ``doc_id``, ``place`` and ``term``.

    `list_filter` is a SQL predicate selecting the word lists that extend the dictionary.
    """
    return rf"""
    WITH RECURSIVE
    dictionary AS (
        SELECT term AS word FROM ({LEXICON_SQL})
        UNION SELECT word FROM ({WORD_LISTS_SQL}) WHERE {list_filter}
    ),
    folded AS (
        SELECT doc_id, lower(translate(
            text,
            array_to_string([chr(point::INT) FOR point IN range(65281, 65375)], ''),
            array_to_string([chr(point::INT) FOR point IN range(33, 127)], '')
        )) AS text
        FROM ({texts_sql})
    ),
    runs AS (
        SELECT doc_id, generate_subscripts(runs, 1) AS run_no, unnest(runs) AS run
        FROM (
            SELECT doc_id, regexp_extract_all(
                regexp_replace(text, '({_HAN}+)', ' \1 ', 'g'), '{_HAN}+|[\pL\pN]+'
            ) AS runs
            FROM folded
        )
    ),
    stretches AS (
        SELECT doc_id, run_no, start, substr(run, start, size) AS word
        FROM (
            SELECT *, unnest(range(1, (SELECT coalesce(max(length(word)), 1) FROM dictionary) + 1))
                      AS size
            FROM (
                SELECT *, unnest(range(1, length(run) + 1)) AS start
                FROM runs WHERE regexp_matches(run, '{_HAN}')
            )
        )
    ),
    longest AS MATERIALIZED (
        SELECT doc_id, run_no, start, max(word) AS term FROM stretches
        WHERE length(word) = 1 OR word IN (SELECT word FROM dictionary)
        GROUP BY ALL
        UNION ALL
        SELECT doc_id, run_no, 1, run FROM runs WHERE NOT regexp_matches(run, '{_HAN}')
    ),
    walk AS (
        SELECT * FROM longest WHERE start = 1
        UNION ALL
        SELECT longest.* FROM walk JOIN longest USING (doc_id, run_no)
        WHERE longest.start = walk.start + length(walk.term)
    )
    SELECT doc_id, [run_no, start] AS place, term FROM walk
    """


def count_terms_sql(texts_sql: str, list_filter: str = "true") -> str:
    """Build SQL that counts each text's nouns and adjectives as ``doc_id``, ``term`` and ``tf``."""
    return f"""
    SELECT doc_id, term, count(*) AS tf FROM ({segmented(texts_sql, list_filter)})
    WHERE term IN ({TERM_WORDS_SQL})
    GROUP BY ALL
    """


TEXT_COUNTS_SQL = count_terms_sql(CLEAN_TEXTS_SQL)

SEGMENTS_SQL = f"""
SELECT doc_id, coalesce(list(term ORDER BY place) FILTER (term IS NOT NULL), []) AS segments
FROM ({CLEAN_TEXTS_SQL}) LEFT JOIN ({segmented(CLEAN_TEXTS_SQL)}) USING (doc_id)
GROUP BY doc_id
"""

KEPT_TERMS_SQL = f"""
SELECT doc_id, coalesce(list(term ORDER BY place) FILTER (term IN ({TERM_WORDS_SQL})), []) AS terms
FROM ({CLEAN_TEXTS_SQL}) LEFT JOIN ({segmented(CLEAN_TEXTS_SQL)}) USING (doc_id)
GROUP BY doc_id
"""

USER_DICTIONARY_IMPACT_SQL = f"""
SELECT term, sum(tf_with)::BIGINT AS n_with, sum(tf_without)::BIGINT AS n_without
FROM (
    SELECT term, tf AS tf_with, 0 AS tf_without FROM ({TEXT_COUNTS_SQL})
    UNION ALL
    SELECT term, 0, tf FROM ({count_terms_sql(CLEAN_TEXTS_SQL, "list_name <> 'user'")})
)
GROUP BY term
HAVING n_with <> n_without
"""
