"""End-to-end pipeline tests on a synthetic corpus with toxic text, duplicates and edge cases."""

from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_random_text,
    add_conflicting_columns,
)
from tests.support.compare import assert_rows_equal


def write_input_tables(spark, data_dir, rows, labels):
    add_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")


@pytest.mark.slow
def test_pipeline_applies_every_stage(spark, tmp_path, tiktoken_ids):
    clean = [
        (doc_id, generate_random_text(doc_id, 60, 300), "abc"[doc_id % 3])
        for doc_id in range(100, 250)
    ]
    toxic = [
        (doc_id, f"{generate_random_text(doc_id, 60, 300)} Blorg!", "a")
        for doc_id in range(300, 350)
    ]
    duplicates = [
        (400, clean[0][1].upper(), "b"),
        (401, f"{generate_random_text(9, 30_000)} more", "c"),
    ]
    labels = [(doc_id, int(doc_id >= 300)) for doc_id, *_ in [*clean, *toxic[:40]]]
    write_input_tables(
        spark, tmp_path, [*clean, *toxic, *duplicates, *EDGE_CASE_ROWS], labels
    )

    encoded_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    columns = spark.read.parquet(f"{tmp_path}/documents.parquet").columns
    assert all(df.columns == columns for df in stage_dfs[:-1])

    non_toxic, deduplicated, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs[:-1]
    )
    assert non_toxic == Counter(
        row[0] for row in [*clean, *duplicates, *EDGE_CASE_ROWS]
    )
    assert non_toxic - deduplicated == Counter([2, 3, 5, 7, None, 400, 2**63 - 1])
    assert (
        mixed.keys() < deduplicated.keys()
        and max(mixed[doc_id] for doc_id, *_ in clean) == 3
    )
    assert_rows_equal(
        encoded_df.select("doc_id", "token_ids", "decoded_sha256"),
        [
            (
                row.doc_id,
                tiktoken_ids(row.text),
                sha256((row.text or "").encode()).hexdigest(),
            )
            for row in stage_dfs[2].collect()
        ],
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    write_input_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
