"""Tests for text cleaning and title extraction."""

import itertools
import re
import time

from pyspark.sql import functions as F

from corpus_topics.functions.text import clean_text, has_text
from corpus_topics.functions.titles import TITLE_RULES, TitleRule
from corpus_topics.operators.documents import prepare, with_titles
from tests.support.compare import assert_rows_equal, collect_sorted_rows


def generate_all_strings(tokens, max_tokens):
    lengths = range(max_tokens + 1)
    return [
        "".join(parts) for n in lengths for parts in itertools.product(tokens, repeat=n)
    ]


def make_content_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "content string")


def test_prepare_extracts_first_line_and_content_and_drops_blank_texts(spark):
    texts = ["\n \nA \r\n\r\n B\n", "one line", " \n\t\n", "   ", "a\rb\nc", None, ""]
    df = spark.createDataFrame(
        [("file:/x", text) for text in texts], "path string, text string"
    )
    assert_rows_equal(
        prepare(df).drop("path"),
        [
            ("/x", "A", "A  B "),
            ("/x", "", "one line"),
            ("/x", "", "   "),
            ("/x", "a\rb", "a b c"),
        ],
    )


def test_clean_text_matches_reference_regexes_and_is_idempotent(spark):
    texts = generate_all_strings(" \n\r\x0b\u3000", 5)
    text_col = F.col("content")
    result = make_content_df(spark, texts).select(
        text_col,
        clean_text(text_col),
        clean_text(clean_text(text_col)),
        has_text(text_col),
    )
    expected = [
        re.sub(r"(?a)\s*\n", "\n", re.sub(r"(?a)^\s*\n", "", raw)) for raw in texts
    ]
    assert_rows_equal(
        result,
        [(raw, clean, clean, clean != "") for raw, clean in zip(texts, expected)],
    )


def test_title_comes_from_first_matching_rule(spark):
    expected = [
        ("转发《关于发票管理的通知》 正文", 1, "关于发票管理的通知"),
        ("见《甲法》及《乙通知》", 1, "甲法及乙通知"),
        ("市局 关于预算的请示 另附意见", 2, "关于预算的请示"),
        ("内部资料 会议纪要 第3号 正文", 3, " 会议纪要 第3号"),
        ("《通知》", 3, "通知"),
        ("前文\u2028会议纪要", 3, "会议纪要"),
        ("学习《税收征管法》 心得", 4, "税收征管法"),
        ("Annual report 2016", 5, "Annual "),
        (" lead text", 5, " "),
        ("密特急级报告 正文", 5, "报告 "),
        ("特密级急报告 正文", 5, "特急报告 "),
        ("无空格文本", 0, ""),
    ]
    assert_rows_equal(
        with_titles(make_content_df(spark, [row[0] for row in expected])), expected
    )


def test_matching_once_per_line_equals_unanchored_search(spark):
    df = make_content_df(
        spark, generate_all_strings(["《", "》", "通知", "关于", " ", "\u2028"], 6)
    )
    unanchored_rules = [TitleRule(rule.pattern) for rule in TITLE_RULES]
    assert collect_sorted_rows(with_titles(df)) == collect_sorted_rows(
        with_titles(df, unanchored_rules)
    )


def test_with_titles_accepts_custom_rules_and_noise_strings(spark):
    titled_df = with_titles(
        make_content_df(spark, ["re: [draft] Budget."]), [TitleRule(r"\[.*\.")], ["."]
    )
    assert titled_df.first().title == "[draft] Budget"


def test_long_texts_without_a_match_take_linear_time(spark):
    texts = ["文" * 300_000, "《" * 300_000, "关于" * 150_000, "\t" * 300_000 + "尾"]
    df = spark.createDataFrame(
        [("/x", text) for text in texts], "path string, text string"
    )
    start_time = time.monotonic()
    result = with_titles(prepare(df)).select(F.length("content"), "title").collect()
    assert time.monotonic() - start_time < 30
    assert [tuple(row) for row in result] == [(len(text), "") for text in texts]
