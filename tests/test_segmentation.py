"""Compare dictionary segmentation with naive and brute-force reference implementations."""

from collections import Counter
from itertools import groupby
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpus_topics.config import TermFilter
from corpus_topics.operators import word_cutting
from corpus_topics.operators.lexicon import Lexicon
from corpus_topics.operators.segmentation import Segmenter
from corpus_topics.operators.word_cutting import WordTrie, cut
from corpus_topics.queries.words import segment_texts, segment_with_disambiguation
from tests.support.compare import get_query_plan, collect_sorted_rows

HAN_CHARS = "甲乙丙𠮷"
WORD_SETS = st.sets(st.text(HAN_CHARS + "a", min_size=1, max_size=4), max_size=12)


def segment_text(text, words, weigh_readings=False):
    return cut([text], WordTrie(sorted(words)), weigh_readings)[0].to_pylist()


def reference_longest_match(text, words):
    segments = []
    normalized = text.replace("Ａ", "A").replace("１", "1").lower()
    for char_class, characters in groupby(
        normalized, lambda c: "han" if c in HAN_CHARS else c.isalnum()
    ):
        run = "".join(characters)
        while char_class and run:
            prefix_matches = [word for word in words if run.startswith(word)]
            segments.append(
                max([run[0], *prefix_matches], key=len) if char_class == "han" else run
            )
            run = run.removeprefix(segments[-1])
    return segments


def enumerate_segmentations(run, words):
    if not run:
        yield []
    for prefix in {run[:1], *(word for word in words if run.startswith(word))} - {""}:
        yield from (
            [prefix, *rest]
            for rest in enumerate_segmentations(run[len(prefix) :], words)
        )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text(HAN_CHARS + "aAＡ１é ，\n", max_size=25), min_size=1, max_size=4),
    WORD_SETS,
)
def test_batch_segmentation_matches_per_text_reference(texts, words):
    with patch.object(word_cutting, "STRETCH_LENGTH", 10):
        segments, text_indices = cut(
            texts, WordTrie(sorted(words)), weigh_readings=False
        )
    expected = [
        (i, segment)
        for i, text in enumerate(texts)
        for segment in reference_longest_match(text, words)
    ]
    assert list(zip(text_indices, segments.to_pylist())) == expected


@settings(max_examples=300, deadline=None)
@given(st.text(HAN_CHARS, max_size=9), WORD_SETS)
def test_disambiguation_finds_highest_scoring_segmentation(run, words):
    def score(segments):
        lengths = [len(segment) for segment in segments]
        covered_chars = sum(len(segment) for segment in segments if segment in words)
        return (
            covered_chars,
            -len(segments),
            -sum(n * n for n in lengths),
            lengths[::-1],
        )

    assert segment_text(run, words, weigh_readings=True) == max(
        enumerate_segmentations(run, words), key=score
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("研究生命起源", "研究 生命 起源"),
        ("２０２１年3月", "2021年 3月"),
        ("2021年度", "2021 年度"),
        ("三千元和3.5亿平方米", "三千元 和 3.5亿平方米"),
        ("二〇二一年", "二〇二一年"),
        ("a4张", "a4 张"),
        ("统一张贴", "统一 张贴"),
    ],
)
def test_disambiguation_resolves_overlaps_and_merges_quantities(text, expected):
    words = {"研究", "研究生", "生命", "起源", "年度", "统一", "张贴"}
    assert segment_text(text, words, weigh_readings=True) == expected.split()


def test_lowercasing_uses_full_unicode_case_mapping():
    assert segment_text("ΟΔΟΣ İX Ⅷ²", set()) == ["οδος", "i", "x", "ⅷ²"]


@pytest.fixture(scope="module")
def lexicon(spark):
    lines = [
        "税务 n",
        "税务局 nt",
        "发票 n",
        "管理 vn",
        "重要 a",
        "电子 n",
        "税 n",
        "国家 n",
        "gdp n",
    ]
    word_lists = [("stop", "国家"), ("stop", "的"), ("user", "电子发票")]
    return Lexicon.parse(
        spark.createDataFrame(list(enumerate(lines)), "line_no long, line string"),
        spark.createDataFrame(word_lists, "list_name string, line string"),
    )


@pytest.fixture(scope="module")
def texts(spark):
    values = ["国家税务局的重要发票管理", "税VAT发票ＧＤＰ发票", "电子发票", "。", None]
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, text string")


def collect_space_joined_words(df):
    return [" ".join(words) for _, words in collect_sorted_rows(df)]


def test_segmenter_returns_segments_terms_and_bags_of_words(
    lexicon, texts, either_strategy
):
    segmenter = Segmenter(lexicon)
    expected_segments = [
        "国家 税务局 的 重要 发票 管理",
        "税 vat 发票 gdp 发票",
        "电子发票",
        "",
        "",
    ]
    expected_terms = ["税务局 重要 发票", "发票 gdp 发票", "", "", ""]
    assert collect_space_joined_words(segmenter.segments(texts)) == expected_segments
    assert collect_space_joined_words(segmenter.terms(texts)) == expected_terms
    bags = [
        dict(zip(terms, counts))
        for _, terms, counts in collect_sorted_rows(segmenter.bags(texts))
    ]
    assert bags == [Counter(doc_terms.split()) for doc_terms in expected_terms]


def test_unknown_words_are_kept_without_pos_filter(lexicon, texts):
    terms_df = Segmenter(lexicon, TermFilter(pos_classes=None)).terms(texts)
    assert collect_space_joined_words(terms_df) == [
        "税务局 重要 发票 管理",
        "vat 发票 gdp 发票",
        "电子发票",
        "",
        "",
    ]


def test_user_dictionary_changes_segmentation(lexicon, texts):
    assert (
        collect_space_joined_words(
            Segmenter(lexicon.without_user_words()).terms(texts)
        )[2]
        == "电子 发票"
    )


def test_oversized_text_is_fully_segmented_without_shuffle(spark, lexicon):
    rows = [(1, "发票"), (2, "税务局" * 200_000 + "发票"), (3, "税务")]
    bags_df = Segmenter(lexicon).bags(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    assert "Exchange" not in get_query_plan(bags_df)
    term_counts = [
        dict(zip(terms, counts)) for _, terms, counts in collect_sorted_rows(bags_df)
    ]
    assert term_counts == [{"发票": 1}, {"税务局": 200_000, "发票": 1}, {"税务": 1}]


def test_disambiguation_preserves_text_and_reduces_single_char_segments(
    spark, tiny_archive
):
    baseline = dict(segment_texts(spark, tiny_archive).collect())
    disambiguated = dict(segment_with_disambiguation(spark, tiny_archive).collect())

    def concat_segments(documents):
        return {
            doc_id: "".join(words).replace(".", "")
            for doc_id, words in documents.items()
        }

    def count_single_char_segments(documents):
        return sum(len(word) == 1 for words in documents.values() for word in words)

    assert concat_segments(disambiguated) == concat_segments(baseline)
    assert count_single_char_segments(disambiguated) < count_single_char_segments(
        baseline
    )
