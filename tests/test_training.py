"""Test training and inference against a reference EM loop and on corpora with planted topics."""

from contextlib import closing
from dataclasses import replace

import numpy as np
import pytest

from corpus_topics.config import TopicSettings
from corpus_topics.operators.corpus import Corpus
from corpus_topics.plans.training import TrainingSet
from corpus_topics.runtime import default_settings, materialize
from corpus_topics.sinks.snapshots import SnapshotStore
from corpus_topics.sources.archive import Archive
from corpus_topics.topics import blocks, broadcast_training
from corpus_topics.topics.broadcast_training import BroadcastTrainer
from corpus_topics.topics.em import continue_em
from corpus_topics.topics.evaluation import unigram_log_likelihood
from corpus_topics.topics.inference import TopicInference
from corpus_topics.topics.inspection import dominant_topics, topic_term_lists
from corpus_topics.topics.model import TopicModel
from tests.support.compare import assert_rows_equal, collect_sorted_rows
from tests.support.topic_checks import reference_em_step

RNG = np.random.default_rng(7)
SETTINGS = TopicSettings(n_topics=4, doc_prior=1.5, topic_prior=1.2)
TERM_TOPIC_COUNTS = {f"t{i}": RNG.gamma(0.5, 4, 4) * (i % 7 > 0) for i in range(40)}
DOC_TOPIC_COUNTS = {doc_id: RNG.gamma(1, 3, 4) for doc_id in (*range(5, 25), 999)}
BAGS_OF_WORDS = {
    -1: {},
    -2: {"unknown": 3},
    **{
        doc_id: {
            f"t{i}": int(RNG.integers(1, 6)) for i in RNG.integers(3, 45, 1 + doc_id)
        }
        for doc_id in range(30)
    },
}

# Three groups of documents with disjoint ten-term vocabularies, plus one empty document.
PLANTED_TOPIC_BAGS = {
    **{
        doc: {f"g{doc % 3}-{i}": 20 + (doc + i) % 5 for i in range(10)}
        for doc in range(60)
    },
    60: {},
}


def make_bag_of_words_df(spark, bags):
    rows = [(doc_id, list(bag), list(bag.values())) for doc_id, bag in bags.items()]
    schema = "doc_id long, terms array<string>, term_counts array<long>"
    return materialize(spark.createDataFrame(rows, schema).coalesce(2))


def make_topic_counts_df(spark, counts, key_ddl):
    rows = [(key, values.tolist()) for key, values in counts.items()]
    schema = f"{key_ddl}, topic_counts array<double>"
    return materialize(spark.createDataFrame(rows, schema).coalesce(2))


def assert_topic_counts_close(df, expected):
    actual = dict(df.collect())
    assert actual == {
        key: pytest.approx(list(value), rel=1e-9) for key, value in expected.items()
    }


def reference_training(iterations):
    terms = TERM_TOPIC_COUNTS
    documents = DOC_TOPIC_COUNTS
    curve = []
    for _ in range(iterations):
        terms, documents, log_likelihood = reference_em_step(
            BAGS_OF_WORDS, terms, documents, 0.5, 0.2
        )
        curve.append(log_likelihood)
    return (
        terms,
        documents,
        [*curve, reference_em_step(BAGS_OF_WORDS, terms, documents, 0.5, 0.2)[2]],
    )


def assert_matches_reference_training(result, iterations):
    terms, documents, curve = reference_training(iterations)
    assert result.log_likelihoods == pytest.approx(curve, rel=1e-9)
    assert_topic_counts_close(result.model.terms, terms)
    assert_topic_counts_close(result.model.documents, documents)


@pytest.fixture(scope="module")
def bags(spark):
    return make_bag_of_words_df(spark, BAGS_OF_WORDS)


@pytest.fixture(scope="module")
def saved(spark):
    terms_df = make_topic_counts_df(spark, TERM_TOPIC_COUNTS, "term string")
    return TopicModel(
        terms_df,
        make_topic_counts_df(spark, DOC_TOPIC_COUNTS, "doc_id long"),
        SETTINGS.priors,
    )


def test_continued_training_matches_reference(bags, saved, either_strategy):
    assert_matches_reference_training(
        continue_em(bags, saved, replace(SETTINGS, iterations=2)), 2
    )


def test_tree_aggregation_across_many_tasks_matches_reference(bags, saved, monkeypatch):
    monkeypatch.setattr(broadcast_training, "MAX_PAIRS_PER_TASK", 100)
    monkeypatch.setattr(broadcast_training, "MAX_FETCH_BYTES", 0)
    monkeypatch.setattr(broadcast_training, "FAN_IN", 2)
    monkeypatch.setattr(blocks, "CELLS_PER_MESSAGE", 40)
    assert_matches_reference_training(
        continue_em(bags, saved, replace(SETTINGS, iterations=2)), 2
    )


def test_em_pass_does_not_cache_count_matrix_and_scales_reducers_with_task_count(
    spark, bags, saved, monkeypatch
):
    dataframe_cls, reducer_counts = type(bags), []
    original_repartition = dataframe_cls.repartitionById

    def spy_repartition(df, n_partitions, partition_id_col):
        reducer_counts.extend([n_partitions] if "term_range" in df.columns else [])
        return original_repartition(df, n_partitions, partition_id_col)

    monkeypatch.setattr(dataframe_cls, "repartitionById", spy_repartition)
    monkeypatch.setattr(broadcast_training, "_task_count", lambda _: 9)
    monkeypatch.setattr(broadcast_training, "MAX_FETCH_BYTES", 0)
    monkeypatch.setattr(broadcast_training, "FAN_IN", 3)
    with closing(BroadcastTrainer(bags, saved, SETTINGS.priors)) as trainer:
        cached_blocks_df = trainer._next_pass().cached_rows.filter(blocks.IS_BLOCK)
        assert {row["keys"] for row in cached_blocks_df.collect()} == {None}
    assert reducer_counts == [3, 1]


def test_iteration_does_not_collect_or_broadcast_term_counts(
    spark, bags, saved, monkeypatch
):
    monkeypatch.setattr(broadcast_training, "MAX_PAIRS_PER_TASK", 100)
    with closing(BroadcastTrainer(bags, saved, SETTINGS.priors)) as trainer:
        with monkeypatch.context() as patch:
            patch.setattr(type(bags), "toArrow", None)
            patch.setattr(spark.sparkContext, "broadcast", None)
            trainer.iterate()
            trainer.iterate()
        assert_topic_counts_close(trainer.model().terms, reference_training(2)[0])


def test_training_with_multiple_blocks_per_task_matches_reference(
    spark, bags, saved, monkeypatch
):
    monkeypatch.setattr(broadcast_training, "MAX_PAIRS_PER_TASK", 200)
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_matches_reference_training(
            continue_em(bags, saved, replace(SETTINGS, iterations=2)), 2
        )


def test_training_recovers_from_cache_eviction(spark, bags, saved, monkeypatch):
    original_iterate = BroadcastTrainer.iterate

    def iterate_and_clear_cache(trainer):
        original_iterate(trainer)
        spark.catalog.clearCache()

    monkeypatch.setattr(BroadcastTrainer, "iterate", iterate_and_clear_cache)
    monkeypatch.setattr(broadcast_training, "LINEAGE_DEPTH", 3)
    assert_matches_reference_training(
        continue_em(bags, saved, replace(SETTINGS, iterations=5)), 5
    )


def test_interrupted_training_resumes_from_checkpoint(
    bags, saved, tmp_path, monkeypatch
):
    settings = replace(
        SETTINGS, iterations=6, checkpoint_dir=str(tmp_path), checkpoint_interval=2
    )
    original_iterate = BroadcastTrainer.iterate
    calls = []

    def interrupt_on_sixth_call(trainer):
        calls.append(trainer)
        if len(calls) == 6:
            raise InterruptedError
        original_iterate(trainer)

    monkeypatch.setattr(BroadcastTrainer, "iterate", interrupt_on_sixth_call)
    with pytest.raises(InterruptedError):
        continue_em(bags, saved, settings)
    assert_matches_reference_training(continue_em(bags, saved, settings), 6)
    assert len(calls) == 6 + 2


def test_ignores_checkpoints_from_different_corpus(bags, saved, tmp_path):
    settings = replace(
        SETTINGS, iterations=1, checkpoint_dir=str(tmp_path), checkpoint_interval=1
    )
    continue_em(bags.filter("doc_id != 7"), saved, settings)
    assert_matches_reference_training(continue_em(bags, saved, settings), 1)


def test_training_stops_early_when_log_likelihood_converges(bags, saved):
    curve = reference_training(30)[2]
    expected_iterations = next(
        n for n in range(1, 30) if abs(curve[n] / curve[n - 1] - 1) < 0.005
    )
    result = continue_em(bags, saved, replace(SETTINGS, iterations=30), tolerance=0.005)
    assert_matches_reference_training(result, expected_iterations)
    converged_flags = [
        row.converged for row in result.learning_curve(32).orderBy("round_no").collect()
    ]
    assert converged_flags == [False] * expected_iterations + [True]


def test_saved_model_loads_as_archive_and_preserves_priors(spark, saved, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    with store.new() as snapshot:
        saved.save(snapshot)
    assert TopicModel.load(store.current()).priors == SETTINGS.priors
    assert Archive(spark, snapshot.path).saved_model().priors == SETTINGS.priors
    assert_topic_counts_close(
        Archive(spark, snapshot.path).saved_model().terms, TERM_TOPIC_COUNTS
    )


def test_inference_matches_reference_with_fixed_topics(bags, saved, either_strategy):
    documents = {}
    for _ in range(20):
        documents = reference_em_step(
            BAGS_OF_WORDS, TERM_TOPIC_COUNTS, documents, 0.5, 0.2
        )[1]
    inferred_df = materialize(TopicInference(saved).topic_counts(bags))
    assert_topic_counts_close(
        inferred_df.drop("n_tokens"),
        dict.fromkeys(BAGS_OF_WORDS, np.zeros(4)) | documents,
    )
    in_vocab_counts = {
        doc: sum(
            BAGS_OF_WORDS[doc][term]
            for term in BAGS_OF_WORDS[doc].keys() & TERM_TOPIC_COUNTS
        )
        for doc in BAGS_OF_WORDS
    }
    assert dict(inferred_df.select("doc_id", "n_tokens").collect()) == in_vocab_counts


@pytest.fixture(scope="module")
def planted(spark):
    return TrainingSet.of(
        Corpus.from_bags(make_bag_of_words_df(spark, PLANTED_TOPIC_BAGS))
    )


@pytest.mark.parametrize("optimizer", ["EM", "online"])
def test_fit_recovers_planted_topics_and_reports_log_likelihood(planted, optimizer):
    result = planted.fit(TopicSettings(n_topics=3, optimizer=optimizer))
    model = result.model
    terms_by_topic = dict(topic_term_lists(model.terms, 10).collect())
    topic_by_doc = dict(dominant_topics(model.documents).drop("rate").collect())
    assert topic_by_doc.keys() == set(range(60))
    for doc_id, topic in topic_by_doc.items():
        assert set(terms_by_topic[topic]) == {f"g{doc_id % 3}-{i}" for i in range(10)}
    assert [
        sum(counts) for _, counts in collect_sorted_rows(model.documents)
    ] == pytest.approx([220] * 60)

    terms, documents = (
        {key: np.array(counts) for key, counts in df.collect()}
        for df in (model.terms, model.documents)
    )
    smoothing = (0, 0) if optimizer == "online" else (50 / 3, 0.1)
    expected = reference_em_step(PLANTED_TOPIC_BAGS, terms, documents, *smoothing)[2]
    assert_rows_equal(planted.summary(expected), [(61, 30, 60 * 220, expected / 61)])
    assert result.log_likelihood() == pytest.approx(expected)


def test_online_optimizer_supports_model_above_broadcast_limit(planted, no_broadcast):
    settings = TopicSettings(n_topics=300, iterations=1, optimizer="online")
    assert planted.fit(settings).model.n_topics == 300


def test_online_model_persists_priors_and_uses_them_for_inference(
    spark, planted, tmp_path
):
    settings = TopicSettings(
        n_topics=3, optimizer="online", doc_prior=0.02, topic_prior=0.03
    )
    with SnapshotStore(spark, str(tmp_path)).new() as snapshot:
        planted.fit(settings).model.save(snapshot)
    model = Archive(spark, snapshot.path).saved_model()
    assert (model.optimizer, model.priors) == ("online", settings.priors)

    terms = {term: np.array(counts) for term, counts in model.terms.collect()}
    documents = {}
    unseen_bags = {1: {"g0-1": 2, "g1-1": 1}}
    for _ in range(20):
        documents = reference_em_step(unseen_bags, terms, documents, 0.02, 0)[1]
    inferred_df = TopicInference(model).topic_counts(
        make_bag_of_words_df(spark, unseen_bags)
    )
    assert_topic_counts_close(inferred_df.drop("n_tokens"), documents)


def test_fit_from_scratch_depends_on_seed_but_not_partitioning(planted, monkeypatch):
    settings = TopicSettings(n_topics=3, iterations=3)
    baseline = planted.fit(settings).log_likelihood()
    assert unigram_log_likelihood(planted.vocabulary.table) < baseline < 0
    assert planted.fit(replace(settings, seed=1)).log_likelihood() != pytest.approx(
        baseline
    )
    monkeypatch.setattr(broadcast_training, "MAX_PAIRS_PER_TASK", 200)
    assert planted.fit(settings).log_likelihood() == pytest.approx(baseline)


@pytest.mark.parametrize("optimizer", ["em", "online"])
def test_corpus_without_terms_produces_empty_model(spark, optimizer):
    empty_training_set = TrainingSet.of(
        Corpus.from_bags(make_bag_of_words_df(spark, {1: {}}))
    )
    result = empty_training_set.fit(TopicSettings(iterations=1, optimizer=optimizer))
    assert result.model.terms.isEmpty() and result.model.documents.isEmpty()
    assert result.log_likelihood() == 0


def test_rejects_model_with_mismatched_topic_count(bags, saved):
    with pytest.raises(ValueError, match="4 topics"):
        continue_em(bags, saved, TopicSettings(n_topics=5))
