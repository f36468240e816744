"""Expectation-maximisation training, from a random initialization or from saved counts.

Spark ML also has an EM optimizer, but its Python API neither exposes the per-document topic counts
from training nor resumes from a saved model. Tagging needs both.
"""

from __future__ import annotations

import hashlib
import logging
from contextlib import closing
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpus_topics.config import TopicSettings
from corpus_topics.operators.corpus import BAG_COLUMNS, unpack_bags
from corpus_topics.operators.lookup import LookupTable
from corpus_topics.operators.vocabulary import decode_terms
from corpus_topics.runtime import fingerprint, materialize
from corpus_topics.sinks.snapshots import SnapshotStore
from corpus_topics.topics.broadcast_training import BroadcastTrainer
from corpus_topics.topics.join_training import JoinTrainer
from corpus_topics.topics.model import TopicModel

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class EmResult:
    """A trained model and its training history.

    Attributes:
        log_likelihoods: The corpus log-likelihood at the start and after each iteration, computed
            from the smoothed topics and mixtures and excluding the prior density.
        converged: Whether training stopped because the log-likelihood converged.
    """

    model: TopicModel
    log_likelihoods: list[float]
    converged: bool

    def learning_curve(self, n_docs: int) -> DataFrame:
        """Return ``avg_log_likelihood`` per document by ``round_no`` (0 is the initial model)."""
        n_iterations = len(self.log_likelihoods) - 1
        averages = [
            value / n_docs if n_docs else None for value in self.log_likelihoods
        ]
        columns = {
            "round_no": pa.array(range(n_iterations + 1), pa.int32()),
            "avg_log_likelihood": pa.array(averages, pa.float64()),
            "converged": [False] * n_iterations + [self.converged],
        }
        return self.model.terms.sparkSession.createDataFrame(pa.table(columns))


def fit_em(
    vectors: DataFrame, vocabulary: LookupTable, settings: TopicSettings
) -> EmResult:
    """Fit a model to materialized count vectors, from a seeded, deterministic initialization."""
    # Training only compares terms, so term ids can be used instead of the strings.
    bags = vectors.withColumnRenamed("term_ids", "terms")
    result = continue_em(bags, _init_random_model(vocabulary, settings), settings)
    encoded_terms = result.model.terms.withColumnRenamed("term", "term_id")
    terms = decode_terms(encoded_terms.hint("merge"), vocabulary)
    model = TopicModel(terms, result.model.documents, settings.priors)
    return EmResult(model, result.log_likelihoods, result.converged)


def continue_em(
    bags: DataFrame,
    initial_model: TopicModel,
    settings: TopicSettings,
    tolerance: float = 0,
) -> EmResult:
    """Continue training from an existing model's counts, without modifying that model.

    The result has all terms of `initial_model`, and the documents that contain at least one.

    Args:
        bags: The materialized corpus. Out-of-vocabulary terms are ignored.
        initial_model: The counts to start from. Documents missing from it start at 0.
        settings: The priors, maximum iterations, and checkpoint directory and interval.
        tolerance: Stop after the first iteration that changes the log-likelihood by less than
            this fraction of its previous magnitude.
    """
    if initial_model.term_lookup.n_rows and initial_model.n_topics != settings.n_topics:
        raise ValueError(
            f"the model has {initial_model.n_topics} topics, not {settings.n_topics}"
        )
    bags = bags.select("doc_id", *BAG_COLUMNS)
    checkpoints = _get_checkpoint_store(bags, initial_model, settings, tolerance)
    initial_model, history = _load_latest_checkpoint(
        checkpoints, settings.iterations
    ) or (initial_model, [])

    if initial_model.term_lookup.is_small:
        trainer = BroadcastTrainer(bags, initial_model, settings.priors)
    else:
        trainer = JoinTrainer(bags, initial_model, settings.priors)
    with closing(trainer):
        history.append(trainer.log_likelihood())
        while len(history) <= settings.iterations and not _has_converged(
            history, tolerance
        ):
            trainer.iterate()
            if (
                checkpoints is not None
                and len(history) % settings.checkpoint_interval == 0
            ):
                with checkpoints.new(log_likelihoods=history) as snapshot:
                    trainer.model().save(snapshot)
            history.append(trainer.log_likelihood())
            logger.info(
                "iteration %d: log-likelihood %.6g", len(history) - 1, history[-1]
            )
        final = trainer.model()
        model = TopicModel(
            materialize(final.terms), materialize(final.documents), settings.priors
        )
    return EmResult(model, history, _has_converged(history, tolerance))


def _has_converged(history: list[float], tolerance: float) -> bool:
    return len(history) > 1 and abs(history[-1] - history[-2]) < tolerance * abs(
        history[-2]
    )


def _init_random_model(vocabulary: LookupTable, settings: TopicSettings) -> TopicModel:
    """Initialize each term's topic counts from its frequency and exponential random weights."""

    def random_count(topic: Column) -> Column:
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(settings.seed), "term_id", topic), 11
        )
        return -F.log((bits + 0.5) / 2**53) * F.col("n") / settings.n_topics

    counts = F.transform(
        F.sequence(F.lit(0), F.lit(settings.n_topics - 1)), random_count
    )
    n_cores = vocabulary.table.sparkSession.sparkContext.defaultParallelism
    repartitioned = vocabulary.table.repartition(n_cores, "term_id")
    terms = repartitioned.select(
        F.col("term_id").alias("term"), counts.alias("topic_counts")
    )
    empty_docs = terms.select(
        F.lit(0).cast("bigint").alias("doc_id"), "topic_counts"
    ).limit(0)
    return TopicModel(materialize(terms), empty_docs)


def _get_checkpoint_store(
    bags: DataFrame,
    initial_model: TopicModel,
    settings: TopicSettings,
    tolerance: float,
) -> SnapshotStore | None:
    """Return a store keyed by the training inputs, so unrelated runs never share checkpoints."""
    if settings.checkpoint_dir is None:
        return None
    hashes = [
        fingerprint(df)
        for df in (unpack_bags(bags), initial_model.terms, initial_model.documents)
    ]
    run_key = hashlib.sha256(
        repr((hashes, settings.priors, tolerance)).encode()
    ).hexdigest()[:16]
    return SnapshotStore(bags.sparkSession, f"{settings.checkpoint_dir}/em-{run_key}")


def _load_latest_checkpoint(
    checkpoints: SnapshotStore | None, max_iterations: int
) -> tuple[TopicModel, list[float]] | None:
    """Return the latest usable model and the log-likelihood before each completed iteration."""
    for snapshot in checkpoints.history() if checkpoints is not None else ():
        if len(history := snapshot.notes["log_likelihoods"]) <= max_iterations:
            logger.info(
                "resuming after iteration %d from %s", len(history), snapshot.path
            )
            return TopicModel.load(snapshot), history
    return None
