"""Convert raw documents to token ids: filter toxic text, deduplicate, mix sources and encode.

Each stage takes the SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve the input columns. This module is part of `corpus_topics.llm`,
whose operators document how null, empty and duplicate rows are handled.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from corpus_topics.llm import queries
from corpus_topics.llm.mixing import plan_mix
from corpus_topics.llm.simhash import drop_near_duplicates
from corpus_topics.llm.tables import read_table, spread
from corpus_topics.runtime import new_scratch_path, releasing_intermediates


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop rows that score 0.5 or higher."""
    model = queries.fit_toxicity(spread(read_table(spark, sf_dir, "documents")), sf_dir)
    return model.drop_toxic(spread(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group. Texts with no words form a single group."""
    return drop_near_duplicates(spread(docs), queries.NEAR_DUPLICATE_SETTINGS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A row appears up to three times, with one id."""
    docs = spread(docs)
    return plan_mix(docs, queries.SOURCE_WEIGHTS).apply(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with token ids and round-trip digests. Null text yields no tokens."""
    return queries.encode_with_digests(spread(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage writes Parquet to a subdirectory of `output_dir` named after the stage, and the next
    stage reads it back. `output_dir` defaults to a new scratch directory on shared storage.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with releasing_intermediates():
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Parse the command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new shared folder for the results of the stages"
    )
    options = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, options.tables, options.output)


if __name__ == "__main__":
    main()
