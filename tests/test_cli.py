"""Tests for the `query` and `stream` CLI commands."""

from pathlib import Path

import pytest

from corpus_topics import cli
from corpus_topics.cli.query import discover_queries
from corpus_topics.queries.records_sql import CHANGED_TEXTS_SQL
from corpus_topics.sinks.snapshots import read_published
from tests.support.compare import assert_matches_sql


def test_help_and_readme_list_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for query in discover_queries():
        assert query.__name__ in help_text
        assert f"`{query.__name__}`" in readme


def test_query_writes_result_and_auxiliary_tables(spark, odd_archive, tmp_path):
    cli.main(
        ["query", "apply_changes", f"--tables={odd_archive}", f"--output={tmp_path}"]
    )
    assert_matches_sql(
        read_published(spark, f"{tmp_path}/result"), CHANGED_TEXTS_SQL, odd_archive
    )
    assert (tmp_path / "stored" / "quarantine").is_dir()


@pytest.mark.parametrize(
    ("stream", "table"),
    [
        ("ingest", "source_files"),
        ("term-stats", "doc_tokens"),
        ("index-updates", "doc_changes"),
        ("daily-topics", "doc_changes"),
    ],
)
def test_stream_processes_available_data_and_stops(
    spark, odd_archive, tmp_path, stream, table
):
    table_args = [f"--tables={odd_archive}"] if table == "doc_changes" else []
    cli.main(
        [
            "stream",
            stream,
            f"--inbox={odd_archive}/{table}*",
            f"--output={tmp_path}",
            *table_args,
        ]
    )
    assert (tmp_path / "progress" / "commits" / "0").exists()


def test_title_rules_are_passed_to_saved_model_query(spark, odd_archive, tmp_path):
    options = [
        f"--tables={odd_archive}",
        f"--output={tmp_path}",
        "--title-rule=(?s).",
        "--coarse",
    ]
    cli.main(["query", "tag_with_saved_model", *options])
    records = read_published(spark, f"{tmp_path}/result").collect()
    assert records and all(row.title == row.content[0].strip("《") for row in records)
