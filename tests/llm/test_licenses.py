"""Tests for license notice detection, using brute-force edit distance as the reference.

Typos in the test data are intentional.
"""

from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpus_topics.llm.licenses import LicenseNotice, NoticeFinder, scan_licenses
from corpus_topics.llm.queries import license_report
from corpus_topics.llm.queries_sql import BASE_NOTICES_SQL
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_random_text,
)
from tests.support.compare import assert_matches_sql, assert_rows_equal

PHRASE = "under the mit license"
EDITS = st.lists(
    st.tuples(
        st.integers(0, 30), st.integers(0, 1), st.sampled_from(["", " ", "e", "t", "é"])
    ),
    max_size=4,
)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@given(
    EDITS,
    st.sampled_from(["", "a ", "the mit "]),
    st.sampled_from(["", " e", " license"]),
)
@settings(deadline=None, max_examples=500)
def test_seeded_search_finds_best_match_within_max_edits(edits, prefix, suffix):
    text = prefix + PHRASE + suffix
    for pos, n_removed, inserted in edits:
        text = text[:pos] + inserted + text[pos + n_removed :]
    words = text.split()
    spans = (
        " ".join(words[start:end])
        for start, end in combinations(range(len(words) + 1), 2)
    )
    min_distance = min(edit_distance(span, PHRASE) for span in spans)

    matches = NoticeFinder([LicenseNotice("mit", PHRASE, 2)]).scan(text)["notices"]
    assert [match["edits"] for match in matches] == (
        [min_distance] if min_distance <= 2 else []
    )
    for match in matches:
        assert (
            edit_distance(" ".join(text[match["start"] : match["end"]].split()), PHRASE)
            == min_distance
        )


def test_match_offsets_refer_to_original_text(spark):
    expected = [
        ("mit", 0, "UNDER the\n(MIT)  License"),
        ("apache-2", 2, "Apache Lisence, Version 2"),
        ("cc-by-nc", 0, "CC BY-NC"),
        ("cc-by-nc", 0, "cc_by_nc"),
    ]
    text = f"😀 É {generate_random_text(1, 30_000)} " + "; ".join(
        span for *_, span in expected
    )
    (row,) = scan_licenses(documents(spark, [(1, text)])).collect()
    assert [(n.label, n.edits, text[n.start : n.end]) for n in row.notices] == expected
    assert [n.word for n in row.notices] == [30_002, 30_006, 30_010, 30_013]


def test_report_distinguishes_exact_matches_fuzzy_matches_and_other_licenses(
    spark, tmp_path
):
    texts = [
        "Under the MIT licence, or CC BY-NC.",
        "under the MPL license, Apache License, Version 1.1, CC BY-NCX, cc by ncé",
        "thunder the mit license",
        None,
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(
        license_report(spark, str(tmp_path)).drop("notices"),
        [
            (0, 8, 1, 5, 5, "cc-by-nc", "cc-by-nc,mit", 1.0),
            (1, 15, 0, None, None, "", "", 0.0),
            (2, 4, 0, None, None, "", "mit", 19 / 21),
            (3, 0, 0, None, None, "", "", 0.0),
        ],
    )


def test_exact_match_positions_agree_with_sql_on_sample_data(spark, small_archive):
    report = license_report(spark, small_archive).drop("labels", "score", "notices")
    assert_matches_sql(report, BASE_NOTICES_SQL, small_archive)


def test_scan_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    scanned = scan_licenses(odd_docs)
    assert_rows_equal(
        scanned.select("doc_id", "notices"), [(row[0], []) for row in EDGE_CASE_ROWS]
    )
    assert_extra_columns_preserved(scanned, "notices", "n_words")
    assert scan_licenses(no_docs).collect() == []


@pytest.mark.parametrize(
    "values", [("MIT License",), ("",), ("mit", 3), ("mit", 0, "bsd")]
)
def test_unmatchable_notice_raises_value_error(values):
    with pytest.raises(ValueError):
        LicenseNotice("label", *values)
