"""Document- and sentence-level toxicity scoring, trained on document-level labels.

This is multiple-instance learning with a `noisy_or` model: a document is a bag of sentences and is
toxic if any sentence is. A single insult therefore counts equally in long and short texts, and the
model can locate it without sentence-level labels. Text is tokenized on whitespace and punctuation,
so scripts written without spaces must be segmented first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpus_topics.batches import (
    list_parent_indices,
    index_in,
    map_columns_in_batches,
    split_batches,
    group_into_lists,
)
from corpus_topics.llm import noisy_or
from corpus_topics.llm.sentences import Sentences
from corpus_topics.llm.texts import (
    SLICE_BYTES,
    list_offsets,
    map_texts,
    part_spans,
    sanitize_text,
)
from corpus_topics.operators.lookup import LookupTable
from corpus_topics.runtime import ScratchTable

# Sentinel feature present in every document, so its counts give the sizes of the two classes.
ALL_DOCUMENTS_FEATURE = ""
SCORE_RESULT_TYPE = (
    "score double, sentences array<struct<start:bigint, end:bigint, score:double>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the toxicity classifier.

    Attributes:
        max_features: Maximum number of features (words and stems). Features are selected by their
            document frequencies across all labelled documents.
        min_support: Minimum number of toxic documents a feature must occur in.
        min_lift: Minimum ratio of a feature's rate in toxic documents to its rate in clean ones.
        sample_documents: Maximum number of labelled documents used to fit the weights.
        sample_occurrences: Approximate cap on the number of feature occurrences in the sample.
        penalty: L1 regularization strength.
        steps: Number of gradient steps.
    """

    max_features: int = 2**14
    min_support: int = 2
    min_lift: float = 4.0
    sample_documents: int = 200_000
    sample_occurrences: int = 2_000_000
    penalty: float = 1.0
    steps: int = 200


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted noisy-OR model: features (words and stems), their weights, and the leak hazard."""

    features: pa.StringArray
    weights: np.ndarray
    leak: float

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add a toxicity ``score`` from 0 to 1 and the flagged ``sentences``, using only the text.

        For a document at or above the threshold, a sentence is flagged if it reaches either the
        threshold or half of the document's highest sentence score. Each flagged sentence has
        ``start`` and ``end`` offsets in code points and its own ``score``. Texts with no matching
        features, including null and empty ones, get the baseline (leak) score regardless of length.
        No shuffle is required.
        """
        scored = docs.withColumn("sentences", self._rating(threshold))
        field_names = ("score", "sentences")
        return scored.withColumns(
            {name: F.col("sentences")[name] for name in field_names}
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below the threshold, unchanged."""
        return docs.filter(self._rating(threshold)["score"] < threshold)

    def rate(self, texts: pa.Array, threshold: float) -> pa.StructArray:
        """Compute the score and flagged sentences of each text."""
        parsed = Sentences.of(texts)
        doc_indices = list_parent_indices(parsed.lists)
        weights = np.append(self.weights, 0)
        vocab_weights = sum(
            weights[index_in(names, self.features)] for names in parsed.features
        )
        evidence = np.bincount(
            parsed.word_sentences, vocab_weights[parsed.word_kinds], len(doc_indices)
        )
        hazards = noisy_or.evidence_to_hazard(evidence)
        scores = noisy_or.hazard_to_probability(
            self.leak + np.bincount(doc_indices, hazards, len(texts))
        )

        sentence_scores = noisy_or.hazard_to_probability(hazards)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, doc_indices, sentence_scores)
        cutoffs = np.where(
            scores >= threshold, np.minimum(threshold, max_scores / 2), np.inf
        )
        is_flagged = (sentence_scores >= cutoffs[doc_indices]) & (evidence > 0)
        columns = [
            column[is_flagged]
            for column in (*part_spans(parsed.lists), sentence_scores)
        ]
        spans = pa.StructArray.from_arrays(columns, ["start", "end", "score"])
        sentences = group_into_lists(spans, doc_indices[is_flagged], len(texts))
        return pa.StructArray.from_arrays([scores, sentences], ["score", "sentences"])

    def _rating(self, threshold: float) -> Column:
        return map_texts(
            sanitize_text(),
            lambda texts: self.rate(texts, threshold),
            SCORE_RESULT_TYPE,
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a model on `docs`, using `labels` with columns ``doc_id`` and ``toxic`` (0 or 1).

    Labels with a null id, a null value or no matching document are ignored. An id with multiple
    labels is toxic if any of them is. Examples with the same text and label are deduplicated before
    fitting. With no toxic examples, the model flags nothing. The result is independent of row order
    and partitioning.
    """
    doc_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    doc_labels = LookupTable.build(
        doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id"
    )
    examples = doc_labels.join(docs.select("doc_id", "text")).select(
        "toxic", sanitize_text().alias("text")
    )

    features = _select_features(examples, settings)
    bags = _sample_bags(examples, features, settings)
    weights, leak = noisy_or.fit(bags, len(features), settings.penalty, settings.steps)
    return ToxicityModel(features.filter(weights > 0), weights[weights > 0], leak)


def _select_features(examples: DataFrame, settings: ToxicitySettings) -> pa.StringArray:
    """Select the features most overrepresented in toxic documents, ranked by Poisson deviance."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", SLICE_BYTES):
            yield from _count_document_frequencies(
                batch["text"], np.asarray(batch["toxic"])
            )

    partial_counts = examples.mapInArrow(
        count_features, "feature string, n_toxic bigint, n_clean bigint"
    )
    counts = ScratchTable(
        partial_counts.groupBy("feature")
        .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean"))
        .filter(F.col("n_toxic") >= max(settings.min_support, 1))
    )
    is_total = F.col("feature") == ALL_DOCUMENTS_FEATURE
    _, total_toxic, total_clean = counts.rows.filter(is_total).first() or (None, 1, 0)

    observed = F.col("n_toxic")
    expected = (F.col("n_clean") + 0.5) * (total_toxic / (total_clean + 0.5))
    deviance = observed * F.log(observed / expected) - observed + expected
    candidates = counts.rows.filter(
        ~is_total & (observed >= settings.min_lift * expected)
    )
    top_features = candidates.orderBy(deviance.desc(), "feature").take(
        settings.max_features
    )
    counts.remove()
    return pa.array([row.feature for row in top_features], pa.string())


def _count_document_frequencies(
    texts: pa.Array, is_toxic: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean texts that contain each feature."""
    column_names = ["feature", "n_toxic", "n_clean"]
    yield pa.record_batch(
        [[ALL_DOCUMENTS_FEATURE], [is_toxic.sum()], [(~is_toxic).sum()]], column_names
    )
    parsed = Sentences.of(texts)
    doc_indices = list_parent_indices(parsed.lists)[parsed.word_sentences]
    vocab_ids, doc_indices = _distinct_pairs(parsed.word_kinds, doc_indices, len(texts))
    for features in parsed.features:
        encoded = features.dictionary_encode(null_encoding="encode")
        feature_ids, feature_docs = _distinct_pairs(
            encoded.indices.to_numpy()[vocab_ids], doc_indices, len(texts)
        )
        counts = np.bincount(
            2 * feature_ids + is_toxic[feature_docs],
            minlength=2 * len(encoded.dictionary),
        )
        yield pa.record_batch(
            [encoded.dictionary, counts[1::2], counts[::2]], column_names
        ).drop_null()


def _distinct_pairs(values: np.ndarray, doc_indices: np.ndarray, n_docs: int) -> tuple:
    keys = np.sort(values.astype(np.int64) * n_docs + doc_indices)
    return np.divmod(keys[np.diff(keys, prepend=-1) > 0], n_docs)


def _sample_bags(
    examples: DataFrame, features: pa.StringArray, settings: ToxicitySettings
) -> noisy_or.Bags:
    """Encode each document as its feature occurrences and collect a size-bounded sample."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches(batches, "text", SLICE_BYTES):
            yield batch, _find_feature_occurrences(batch["text"], features)

    hashed = examples.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53
    )
    bags = map_columns_in_batches(
        hashed, ["text"], "features array<int>, sentences array<int>", featurize
    )
    bags = ScratchTable(bags.distinct())
    n_bags, n_occurrences = bags.rows.agg(
        F.count("*"), F.sum(F.size("features"))
    ).first()
    fraction = min(
        settings.sample_documents / (n_bags or 1),
        settings.sample_occurrences / (n_occurrences or 1),
    )
    sample = bags.rows.filter(F.col("draw") < fraction).orderBy("draw", "toxic")
    sample = sample.limit(settings.sample_documents).toArrow()
    bags.remove()

    sentences = sample["sentences"].combine_chunks()
    keys = list_parent_indices(sentences) << 32 | sentences.flatten().to_numpy()
    unique_keys, instance_ids = np.unique(keys, return_inverse=True)
    feature_ids = (
        sample["features"].combine_chunks().flatten().to_numpy().astype(np.intp)
    )
    return noisy_or.Bags(
        feature_ids, instance_ids, unique_keys >> 32, sample["toxic"].to_numpy()
    )


def _find_feature_occurrences(
    texts: pa.Array, features: pa.StringArray
) -> list[pa.ListArray]:
    """Return the feature index and sentence index of every feature occurrence, grouped by text."""
    parsed = Sentences.of(texts)
    vocab_features = np.column_stack(
        [index_in(names, features) for names in parsed.features]
    )
    word_indices, column_indices = np.nonzero((vocab_features >= 0)[parsed.word_kinds])
    sentence_indices = parsed.word_sentences[word_indices]
    doc_indices = list_parent_indices(parsed.lists)[sentence_indices]
    feature_ids = vocab_features[parsed.word_kinds[word_indices], column_indices]
    sentence_nos = sentence_indices - list_offsets(parsed.lists)[doc_indices]
    return [
        group_into_lists(values.astype(np.int32), doc_indices, len(texts))
        for values in (feature_ids, sentence_nos)
    ]
