"""Predefined jobs over a training corpus. Each takes a SparkSession and a data directory.

The input tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding). Jobs that write files accept an output
directory, which defaults to a new path under the session's shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_topics.llm.bpe import encode_texts
from corpus_topics.llm.byte_merges import ByteVocabulary
from corpus_topics.llm.language_model import train_language_model
from corpus_topics.llm.licenses import scan_licenses
from corpus_topics.llm.mixing import plan_mix
from corpus_topics.llm.simhash import SimHashSettings, find_near_duplicates
from corpus_topics.llm.tables import read_table, spread, resolve_tokenizer_path
from corpus_topics.llm.texts import is_held_out
from corpus_topics.llm.token_files import read_token_files, write_token_files
from corpus_topics.llm.top_k import quantise, top_k
from corpus_topics.llm.toxicity import ToxicityModel, train_toxicity
from corpus_topics.llm.warc_reader import read_warc
from corpus_topics.llm.warc_writer import write_warc
from corpus_topics.runtime import new_scratch_path

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
NEAR_DUPLICATE_SETTINGS = SimHashSettings(shingle_words=4, radius=4)
TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
LANGUAGE_MODEL_FOLDS = 10
TOXICITY_FOLDS = 5
# Phrases whose exact matches are counted in the license report.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight the sources at the original corpus size and report how each document is sampled."""
    return plan_mix(_read_documents(spark, data_dir), SOURCE_WEIGHTS).report()


def token_file_checksums(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    output = output or new_scratch_path(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    write_token_files(
        documents, output, resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    checksum = F.crc32("tokens").alias("ids_crc32")
    return read_token_files(spark, output).select(
        "doc_id", "start", "n_tokens", checksum
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on 90% of the corpus and a unigram baseline."""
    documents = _read_documents(spark, data_dir)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = train_language_model(documents.filter(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of its token IDs and decoded bytes."""
    documents = _read_documents(spark, data_dir).select("doc_id", "text")
    return encode_with_digests(documents, tokenizer_dir).drop("token_ids")


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read back each page's record and payload metadata."""
    output = output or new_scratch_path(spark, "warc")
    write_warc(spread(read_table(spark, data_dir, "pages")), output)
    return read_warc(spark, output).select(
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        F.col("original_page_id").alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity and locate its offending sentences."""
    documents = _read_documents(spark, data_dir)
    scored = fit_toxicity(documents, data_dir).score(documents)
    return scored.select(
        "doc_id",
        is_held_out(TOXICITY_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.to_json("sentences").alias("offending_sentences"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups = find_near_duplicates(
        _read_documents(spark, data_dir), NEAR_DUPLICATE_SETTINGS
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its detected licenses and count exact matches of `BASE_PHRASES`."""
    scanned = scan_licenses(_read_documents(spark, data_dir))
    base_matches = F.filter(
        "notices", lambda match: (match.edits == 0) & match.phrase.isin(*BASE_PHRASES)
    )

    def concat_distinct(col_name: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(col_name)), ",")

    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        concat_distinct("base.label").alias("base_labels"),
        concat_distinct("notices.label").alias("labels"),
        F.coalesce(F.array_max("notices.likeness"), F.lit(0.0)).alias("score"),
        F.to_json("notices").alias("notices"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by dot product for each vector whose ID is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise(F.col("embedding")).alias("vector"))
    return top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def fit_toxicity(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labeled documents, excluding the held-out fold."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return train_toxicity(documents, labels.filter(~is_held_out(TOXICITY_FOLDS)))


def encode_with_digests(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Replace text with ``token_ids``, a token count, and digests of the IDs and decoded bytes."""
    vocabulary = ByteVocabulary.read(resolve_tokenizer_path(RANKS_FILE, tokenizer_dir))
    ids_string = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    digests = {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "ids_sha256": F.sha2(ids_string, 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return (
        encode_texts(documents, vocabulary, round_trip=True)
        .withColumns(digests)
        .drop("decoded")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))
