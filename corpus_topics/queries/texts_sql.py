"""DuckDB reference SQL for the `texts` queries."""

WHITE_SPACE = r"[ \t\n\x0B\f\r]"

# Equivalent to "." in a Java regex, provided the text contains no LF or CR.
_DOT = r"[^\x{85}\x{2028}\x{2029}]"


def clean_text_sql(texts_table: str) -> str:
    """Return SQL that cleans a table's ``text`` column and drops rows where it ends up empty."""
    return rf"""
    SELECT * FROM (
        SELECT * REPLACE (
            regexp_replace(
                regexp_replace(text, '^{WHITE_SPACE}*\n', ''), '{WHITE_SPACE}*\n', chr(10), 'g'
            ) AS text
        )
        FROM {texts_table}
    )
    WHERE text <> ''
    """


def prepare_documents_sql(texts_table: str) -> str:
    """Return SQL that prepares documents from a table with ``path`` and ``text`` columns."""
    return rf"""
    SELECT * EXCLUDE (text),
           regexp_replace(path, '^file:', '') AS document,
           regexp_extract(text, '^([^\n]*)\n', 1) AS first_line,
           regexp_replace(text, '[\r\n]', ' ', 'g') AS content
    FROM ({clean_text_sql(texts_table)})
    """


def extract_titles_sql(texts_table: str) -> str:
    """Return SQL that prepares a table's documents and adds ``rule_no`` and ``title``."""
    return f"""
    SELECT * EXCLUDE (matches),
           coalesce(list_position([found <> '' FOR found IN matches], true), 0)::INT AS rule_no,
           list_reduce(
               ['内部资料', '注意保管', '特急', '缓 急', '紧急程度', '密级', '《', '》'],
               lambda title, noise: replace(title, noise, ''),
               coalesce(matches[rule_no], '')
           ) AS title
    FROM (
        SELECT *, [
            regexp_extract(content, '《{_DOT}*?[^》]通知》'),
            regexp_extract(content, '关于{_DOT}*?(通知|请示|意见|函)'),
            regexp_extract(content, '{_DOT}*(通知|请示|意见|函|号|纪要|安排表|处理表|编发)'),
            regexp_extract(content, '《{_DOT}*?》'),
            regexp_extract(content, '{_DOT}*? ')
        ] AS matches
        FROM ({prepare_documents_sql(texts_table)})
    )
    """


def extract_strict_titles_sql(records_table: str) -> str:
    """Return SQL that applies the strict title rules to a table's ``document`` and ``content``."""
    return rf"""
    SELECT * EXCLUDE (matches),
           coalesce(list_position([found <> '' FOR found IN matches], true), 0)::INT AS rule_no,
           list_reduce(
               ['内部资料', '注意保管', '特急', '缓 急', '紧急程度', '密级'],
               lambda title, noise: replace(title, noise, ''),
               coalesce(matches[rule_no], '')
           ) AS title
    FROM (
        SELECT *, [
            regexp_extract(content, '《{_DOT}*?[^》]通知》'),
            regexp_extract(content, '关于{_DOT}*?(通知|请示|意见|函)'),
            regexp_extract(content, '《{_DOT}*?》'),
            regexp_extract(document, '/([^/]+)\.[A-Za-z0-9_]+$', 1)
        ] AS matches
        FROM {records_table}
    )
    """


CLEAN_TEXTS_SQL = f"SELECT doc_id, text FROM ({clean_text_sql('doc_texts')})"

PREPARED_DOCUMENTS_SQL = f"""
SELECT doc_id, row_number() OVER (ORDER BY path, doc_id) - 1 AS doc_no,
       document, first_line, content
FROM ({prepare_documents_sql("doc_texts")})
"""

TITLES_SQL = f"SELECT doc_id, rule_no, title FROM ({extract_titles_sql('doc_texts')})"

TITLE_RULE_REPORT_SQL = f"""
SELECT rule_no,
       count(*) AS n_docs,
       count(*) FILTER (trim(title, ' ') = '') AS n_blank,
       count(*) FILTER (length(trim(title, ' ')) > length(first_line)) AS n_longer,
       avg(length(title)) AS mean_chars,
       max(length(title)) AS max_chars
FROM ({extract_titles_sql("doc_texts")})
GROUP BY rule_no
"""
