"""Tests for text extraction from tables and folders of files. All files are synthetic."""

import hashlib
import os
import sys

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from corpus_topics.queries import ingestion
from corpus_topics.sources.archive import Archive
from corpus_topics.sources.extraction import READERS, FileFormats, extract_texts
from corpus_topics.sources.folders import build_inventory, scan_files
from corpus_topics.sources.formats.converter import Converter
from corpus_topics.sources.word_files import read_lexicon_files
from tests.support.compare import assert_rows_equal, get_query_plan, collect_sorted_rows

ROOT = "file:/archive/"
EXPECTED_EXTRACTED_ROWS = [
    (f"{ROOT}a/通知 (2).txt", "txt", "ok", "关于发票的通知\r\n\r\n税务局发票"),
    (f"{ROOT}a/5%+1.txt", "txt", "ok", "\ufeff重要会议。"),
    (f"{ROOT}a/both.txt", "txt", "ok", "绋庡姟"),
    (f"{ROOT}a/wide.txt", "txt", "corrupt", ""),
    (f"{ROOT}a/blank.txt", "txt", "empty", " \r\n"),
    (f"{ROOT}a/zero.txt", "txt", "empty", ""),
    (f"{ROOT}a/lost.txt", "txt", "corrupt", ""),
    (f"{ROOT}a/.hidden.txt", "txt", "hidden", ""),
    (f"{ROOT}a/_draft=1.docx", "docx", "hidden", ""),
    (f"{ROOT}a/LOUD.TXT", "TXT", "unsupported", ""),
    (f"{ROOT}b.d/no-extension", "", "unsupported", ""),
    (f"{ROOT}b.d/old.doc", "doc", "unsupported", ""),
    (f"{ROOT}b.d/letter.docx", "docx", "ok", "关于预算的函\n预算会议\n"),
    (f"{ROOT}b.d/cut.docx", "docx", "corrupt", ""),
    (f"{ROOT}b.d/book.xlsx", "xlsx", "ok", "税务\n发票\t7\n"),
    (f"{ROOT}b.d/talk.pptx", "pptx", "ok", "审计预算\n"),
    (f"{ROOT}b.d/page.pdf", "pdf", "ok", "电子税务\n"),
    (f"{ROOT}b.d/glyphs.pdf", "pdf", "unsupported", ""),
]


def test_ingest_folder_returns_one_row_per_file_including_bad_files(spark, odd_archive):
    assert_rows_equal(
        ingestion.ingest_folder(spark, odd_archive), EXPECTED_EXTRACTED_ROWS
    )


@pytest.mark.parametrize("extension", ["docx", "xlsx", "pptx", "pdf"])
def test_single_format_ingestion_includes_hidden_files(spark, odd_archive, extension):
    expected = [
        (
            (path, "ok", "关于预算的函\n预算会议\n")
            if status == "hidden"
            else (path, status, text)
        )
        for path, file_extension, status, text in EXPECTED_EXTRACTED_ROWS
        if file_extension == extension
    ]
    result = getattr(ingestion, f"ingest_{extension}")(spark, odd_archive)
    assert f"StringEndsWith(path,.{extension})" in get_query_plan(result)
    assert_rows_equal(result, expected)


def test_ingest_text_reports_first_valid_encoding(spark, odd_archive):
    rows = ingestion.ingest_text(spark, odd_archive).collect()
    assert {row.path.removeprefix(f"{ROOT}a/"): row.encoding for row in rows} == {
        **dict.fromkeys(
            ["通知 (2).txt", "both.txt", "blank.txt", "zero.txt", ".hidden.txt"], "GBK"
        ),
        **dict.fromkeys(["wide.txt", "lost.txt"]),
        "5%+1.txt": "UTF-8",
    }


def test_encoding_audit_flags_ambiguous_and_invalid_files(spark, odd_archive):
    assert_rows_equal(
        ingestion.encoding_audit(spark, odd_archive),
        [
            (f"{ROOT}a/both.txt", "ambiguous", "绋庡姟", "税务"),
            (f"{ROOT}a/wide.txt", "invalid", None, None),
        ],
    )


def test_loss_report_reconciles_with_source_file_and_byte_counts(spark, small_archive):
    report = ingestion.ingest_loss_report(spark, small_archive).collect()
    sizes = pq.read_table(f"{small_archive}/source_files.parquet")[
        "size_bytes"
    ].to_pylist()
    assert sum(row.n_files for row in report) == len(sizes)
    assert sum(row.n_bytes for row in report) == sum(sizes)
    assert {row.extension for row in report if row.status == "ok"} == {"txt", *READERS}
    assert all(row.n_chars == 0 for row in report if row.status not in ("ok", "empty"))


def test_extraction_supports_custom_readers_encoding_order_and_ignore_case(
    spark, odd_archive
):
    files_df = Archive(spark, odd_archive).table("source_files")
    formats = FileFormats(
        {**READERS, "doc": bytes.hex}, ("UTF-8", "GBK"), ignore_case=True
    )
    extracted_df = extract_texts(files_df, formats)
    assert "Exchange" not in get_query_plan(extracted_df)
    texts = dict(extracted_df.select("path", "text").collect())
    assert texts[f"{ROOT}b.d/old.doc"] == "d0cf11e0"
    assert texts[f"{ROOT}a/both.txt"] == "税务"
    assert texts[f"{ROOT}a/LOUD.TXT"] == "loud"


def run_converter(spark, command, *contents, timeout=None):
    files_df = spark.createDataFrame(
        [("/a.doc", content) for content in contents], ["path", "content"]
    )
    extracted_df = extract_texts(
        files_df.coalesce(1), FileFormats({"doc": Converter(command, timeout)})
    )
    return extracted_df.select("status", "text")


def test_converter_returns_stdout_and_isolates_failures_per_file(spark):
    doubling_command = (sys.executable, "-c", "print(2 * int(input()))")
    assert_rows_equal(
        run_converter(spark, doubling_command, b"21", b"no number"),
        [("ok", "42\n"), ("corrupt", "")],
    )


def test_missing_converter_fails_the_job(spark):
    with pytest.raises(PythonException, match="not installed"):
        run_converter(spark, ("no-such-converter",), b"21").collect()


def test_converter_timeout_is_opt_in_and_reported_as_timed_out(spark):
    slow_command = (sys.executable, "-c", "import time; time.sleep(60)")
    assert Converter(slow_command).timeout_seconds is None
    assert_rows_equal(
        run_converter(spark, slow_command, b"21", timeout=0.1), [("timed_out", "")]
    )


def test_out_of_memory_error_is_isolated_per_file(spark):
    def oom_reader(content):
        return bytearray(2**60) if content == b"bomb" else content.decode()

    files_df = spark.createDataFrame(
        [("/a.doc", b"bomb"), ("/b.doc", b"fine")], ["path", "content"]
    )
    extracted_df = extract_texts(files_df.coalesce(1), FileFormats({"doc": oom_reader}))
    assert_rows_equal(
        extracted_df.select("status", "text"), [("too_large", ""), ("ok", "fine")]
    )


def test_inventory_reports_size_and_digest_of_file_over_spark_value_limit(
    spark, tmp_path
):
    with (tmp_path / "sparse.txt").open("w+b") as file:
        file.truncate(2**31 + 1)
        digest = hashlib.file_digest(file, "sha256").hexdigest()
    inventory_df = build_inventory(scan_files(spark, str(tmp_path / "sparse.txt")))
    assert_rows_equal(
        inventory_df.select("size_bytes", "digest"), [(2**31 + 1, digest)]
    )


def test_scan_finds_all_files_and_matches_equivalent_table(spark, tmp_path):
    visible_files = [
        "a.txt",
        "_old/b.txt",
        ".x/c.txt",
        "d.txt._COPYING_",
        "会议 10:30.txt",
        "e[1]/f?.txt",
    ]
    contents = {
        **dict.fromkeys(visible_files, b"abc"),
        ".hidden.txt": b"abc",
        "_old/zero.txt": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    scanned_df = scan_files(spark, f"{tmp_path}/*")
    assert_rows_equal(
        build_inventory(scanned_df).select("path"),
        [(f"file:{tmp_path}/{n}",) for n in visible_files],
    )

    rows = [
        (f"file:{tmp_path}/{name}", len(data), data) for name, data in contents.items()
    ]
    files_df = spark.createDataFrame(
        rows, "path string, size_bytes long, content binary"
    )
    assert collect_sorted_rows(
        extract_texts(scanned_df).drop("modified_at")
    ) == collect_sorted_rows(extract_texts(files_df))
    assert scan_files(spark, f"{tmp_path}/{{_old,.?}}/[b-c].*").count() == 2


def test_non_utf8_filename_is_marked_corrupt_without_failing_the_job(spark, tmp_path):
    (tmp_path / os.fsdecode(b"\xff.txt")).write_text("abc")
    (tmp_path / "sound.txt").write_text("abc")
    extracted_df = extract_texts(scan_files(spark, str(tmp_path)))
    assert_rows_equal(extracted_df.select("status"), [("corrupt",), ("ok",)])


def test_file_deleted_after_listing_keeps_its_row(spark, tmp_path):
    listing_df = spark.createDataFrame(
        [(f"file:{tmp_path}/gone.txt", 3)], ["path", "size_bytes"]
    )
    assert_rows_equal(
        extract_texts(listing_df).select("status", "text"), [("corrupt", "")]
    )
    assert_rows_equal(
        build_inventory(listing_df).select("size_bytes", "digest"), [(None, None)]
    )


def test_scan_reads_visible_files_recursively_with_unescaped_paths(spark, tmp_path):
    (tmp_path / "局" / "year=2021").mkdir(parents=True)
    visible_files = {
        "局/year=2021/通知 5%+1.txt": ("txt", "text"),
        "局/表.xls": ("xls", "office"),
    }
    for name in [*visible_files, "局/.swap", "局/_draft=1.txt"]:
        (tmp_path / name).write_bytes(b"abc")
    (tmp_path / "局" / "zero.txt").touch()

    digest = hashlib.sha256(b"abc").hexdigest()
    expected = [
        (f"file:{tmp_path}/{name}", *file_type, 3, digest)
        for name, file_type in visible_files.items()
    ]
    assert_rows_equal(build_inventory(scan_files(spark, f"{tmp_path}/*")), expected)
    assert_rows_equal(
        build_inventory(scan_files(spark, str(tmp_path), "*.txt")), expected[:1]
    )


def test_read_lexicon_files_keeps_last_tag_for_duplicate_terms(spark, tmp_path):
    contents = {
        "lexicon": "发票\tv\n税务 n 3\r\nbad\n发票\tn\n",
        "stop": "的\r\n\r\n",
        "user": " 新词\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    lexicon_path, stop_words_path, user_words_path = (
        str(tmp_path / name) for name in contents
    )

    assert_rows_equal(
        read_lexicon_files(
            spark, lexicon_path, [stop_words_path], [user_words_path]
        ).entries.table,
        [
            ("发票", "n", False, False, False),
            ("税务", "n", False, False, False),
            ("的", None, True, False, False),
            ("新词", None, False, True, True),
        ],
    )
    default_stop_words_df = read_lexicon_files(
        spark, lexicon_path
    ).entries.table.filter("is_stop")
    assert {"的", "1999", "2021年"} <= {
        row.term for row in default_stop_words_df.collect()
    }
