"""Tests for the staged folder pipeline and its CLI, using synthetic files."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from corpus_topics import cli
from corpus_topics.config import KeywordSettings, TitleSettings, TopicSettings
from corpus_topics.functions.titles import TitleRule
from corpus_topics.plans.folder_run import (
    FOLDER_CONFIG,
    STOP_LIST_FOLDER,
    FolderPipeline,
)
from corpus_topics.sinks.bulk_files import read_bulk_files
from corpus_topics.sinks.snapshots import Snapshot
from corpus_topics.sources.word_files import read_lexicon_files
from tests.support import files
from tests.support.compare import assert_rows_equal, collect_sorted_rows

CONFIG = replace(FOLDER_CONFIG, topics=TopicSettings(n_topics=2, iterations=2))


@pytest.fixture
def folder(tmp_path):
    contents = {
        "in/a.txt": "关于发票的通知\r\n\r\n发票税务".encode("gbk"),
        "in/b/会议 1.docx": files.docx(files.build_docx_paragraph("预算会议纪要")),
        "in/b/c.pdf": files.pdf(
            b"BT /Han 9 Tf %s Tj ET" % files.encode_pdf_utf16_string("税务 预算")
        ),
        "in/b/broken.xlsx": b"PK",
        "in/d.txt": b"no known words",
        "lexicon.txt": "发票 n\n税务 n\n预算 n\n会议 n\n".encode(),
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    return tmp_path


@pytest.fixture
def run(spark, folder):
    lexicon = read_lexicon_files(spark, f"{folder}/lexicon.txt")
    pipeline = FolderPipeline(spark, f"{folder}/in/*", lexicon, f"{folder}/out", CONFIG)
    return replace(pipeline, documents_per_part=2)


def get_completed_stages(folder):
    return {
        str(path.parent.relative_to(folder / "out"))
        for path in folder.rglob("_manifest.json")
    }


def test_interrupted_run_resumes_without_rerunning_completed_stages(
    spark, run, folder, monkeypatch
):
    original_write = Snapshot.write

    def fail_on_second_part(snapshot, name, rows):
        result = original_write(snapshot, name, rows)
        if "part-00001" in snapshot.path:
            raise InterruptedError
        return result

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Snapshot, "write", fail_on_second_part)
        run.finish()
    stages_before = get_completed_stages(folder)

    records_df = replace(run).finish()
    assert get_completed_stages(folder) - stages_before == {
        "records/part-00001/v000002",
        "export/v000001",
    }
    assert_rows_equal(
        records_df.select("document", "title", "own_terms", "content"),
        [
            (
                f"{folder}/in/a.txt",
                "关于发票的通知",
                "发票,税务",
                "关于发票的通知 发票税务",
            ),
            (f"{folder}/in/b/c.pdf", "税务 ", "预算,税务", "税务 预算 "),
            (
                f"{folder}/in/b/会议 1.docx",
                "预算会议纪要",
                "会议,预算",
                "预算会议纪要 ",
            ),
        ],
    )
    assert_rows_equal(
        run.report().read("summary").drop("avg_log_likelihood"), [(4, 4, 7)]
    )
    assert ("xlsx", "corrupt", 1, 2, 0) in collect_sorted_rows(
        run.report().read("losses")
    )

    paths_before = set(folder.rglob("*"))
    assert collect_sorted_rows(replace(run).finish()) == collect_sorted_rows(records_df)
    assert set(folder.rglob("*")) == paths_before
    exported_df = read_bulk_files(spark, f"{folder}/out/export")
    assert collect_sorted_rows(exported_df) == collect_sorted_rows(
        records_df.select(exported_df.columns)
    )


def test_config_or_input_change_reruns_only_dependent_stages(run, folder):
    assert run.tag().read("tags").count() == 3
    stages_before = get_completed_stages(folder)

    keep_untagged_run = replace(run, config=replace(CONFIG, keep_untagged=True))
    assert keep_untagged_run.tag().read("tags").count() == 4
    assert get_completed_stages(folder) - stages_before == {"tags/v000002"}

    (folder / "in" / "late.txt").write_text("late")
    assert replace(run).build_corpus().notes["n_docs"] == 5


RETRAINING_STAGES = {"corpus", "model", "tags"}


@pytest.mark.parametrize(
    ("change", "column", "before", "after", "also_redone"),
    [
        (
            {"titles": TitleSettings((TitleRule("起源"),))},
            "title",
            "研究生命起源 ",
            "起源",
            set(),
        ),
        (
            {"weigh_readings": True},
            "own_terms",
            "研究生,起源,税务",
            "生命,研究,起源,税务",
            {"segmented", *RETRAINING_STAGES},
        ),
        (
            {"stop_percent": 60},
            "own_terms",
            "研究生,起源,税务",
            "研究生,起源",
            {"stop_words", *RETRAINING_STAGES},
        ),
    ],
    ids=["title rules", "coarse segmentation", "drafted stop words"],
)
def test_option_change_updates_record_and_reruns_only_dependent_stages(
    spark, run, folder, change, column, before, after, also_redone
):
    (folder / "in" / "life.txt").write_bytes("研究生命起源 税务".encode("gbk"))
    with (folder / "lexicon.txt").open("a", encoding="utf-8") as lexicon:
        lexicon.write("研究 n\n研究生 n\n生命 n\n起源 n\n")
    lexicon = read_lexicon_files(spark, f"{folder}/lexicon.txt")
    config = replace(CONFIG, keywords=KeywordSettings())
    baseline_run = replace(run, lexicon=lexicon, config=config, documents_per_part=100)

    def run_and_get_value(pipeline):
        return (
            pipeline.write_records().filter("document LIKE '%life.txt'").first()[column]
        )

    assert run_and_get_value(baseline_run) == before
    stages_before = get_completed_stages(folder)
    assert (
        run_and_get_value(replace(baseline_run, config=replace(config, **change)))
        == after
    )
    rerun_stages = {
        name.partition("/")[0] for name in get_completed_stages(folder) - stages_before
    }
    assert rerun_stages == {"records", *also_redone}


@pytest.mark.usefixtures("either_strategy")
def test_generated_stop_list_is_reusable_in_later_run(spark, run, folder):
    stop_words_run = replace(run, config=replace(CONFIG, stop_percent=5))
    snapshot = stop_words_run.draft()
    # Every term occurs in at least 25% of the documents, but only two occur in more than one.
    assert_rows_equal(
        snapshot.read("words").select("term", "df"), [("税务", 2), ("预算", 2)]
    )
    assert_rows_equal(snapshot.read("sizes"), [(0, 2, 1), (1, 0, 2), (2, 1, 1)])
    corpus = stop_words_run.build_corpus()
    assert corpus.notes["n_docs"] == 4
    assert_rows_equal(corpus.read("vocabulary"), [("发票", 0, 2), ("会议", 1, 1)])

    stop_list_path = snapshot.table_path(STOP_LIST_FOLDER)
    later_run = replace(
        run,
        lexicon=read_lexicon_files(spark, f"{folder}/lexicon.txt", [stop_list_path]),
    )
    assert collect_sorted_rows(
        later_run.build_corpus().read("vectors")
    ) == collect_sorted_rows(corpus.read("vectors"))


def test_changed_content_with_same_size_and_mtime_is_reextracted(spark, run):
    def extract_status(content):
        schema = "path string, size_bytes long, content binary"
        files_df = spark.createDataFrame([("/a.txt", 3, content)], schema)
        return replace(run, source=files_df).extract().read("texts").first().status

    assert (extract_status(None), extract_status(b"abc")) == ("corrupt", "ok")


def test_stage_does_not_checkpoint_text_and_cleans_up_checkpoints(
    spark, run, monkeypatch
):
    run.extract()
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    paths_before = set(checkpoint_dir.iterdir())
    checkpointed_cols = set()
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def spy_checkpoint(df):
        checkpointed_cols.update(df.columns)
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", spy_checkpoint)
    run.build_corpus()
    assert "path" in checkpointed_cols and not checkpointed_cols & {"text", "content"}
    assert set(checkpoint_dir.iterdir()) == paths_before


def build_cli_args(folder, *extra_args):
    paths = {"--input": "in", "--lexicon": "lexicon.txt", "--output": "out"}
    return [
        "tag-folder",
        *(f"{option}={folder / name}" for option, name in paths.items()),
        *extra_args,
    ]


def test_cli_runs_pipeline_end_to_end(spark, folder, capsys):
    options = [
        "--topics=2",
        "--iterations=2",
        "--optimizer=ONLINE",
        "--vocabulary-size=-1",
    ]
    cli.main(build_cli_args(folder, *options))
    assert "n_tokens" in capsys.readouterr().out
    assert read_bulk_files(spark, f"{folder}/out/export").count() == 3


def test_cli_fails_fast_on_unknown_optimizer(folder, capsys):
    with pytest.raises(SystemExit):
        cli.main(build_cli_args(folder, "--optimizer=gibbs"))
    assert "gibbs" in capsys.readouterr().err
    assert not (folder / "out").exists()


def test_cli_fails_when_search_server_rejects_records(
    spark, folder, capsys, monkeypatch
):
    def reject_all_records(records_df, *_):
        return records_df.select(
            "record_id", F.lit("mapper_parsing_exception").alias("outcome")
        )

    monkeypatch.setattr(cli.tag_folder, "load_index", reject_all_records)
    options = [
        "--topics=2",
        "--iterations=1",
        "--title-rule=发票税务",
        "--title-noise=票",
    ]
    with pytest.raises(SystemExit) as exc_info:
        cli.main(
            build_cli_args(folder, *options, "--coarse", "--search-host=search.invalid")
        )
    assert exc_info.value.code == 1 and "3 refused" in capsys.readouterr().err
    assert ("发税务",) in collect_sorted_rows(
        read_bulk_files(spark, f"{folder}/out/export").select("title")
    )
