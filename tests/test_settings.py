"""Tests for job settings and Spark session configuration."""

import subprocess
import sys
from unittest.mock import Mock

import pytest
from pyspark import cloudpickle

from corpus_topics.config import (
    KeywordSettings,
    Priors,
    TopicSettings,
    VocabularySettings,
)
from corpus_topics.operators.word_cutting import WordTrie, cut
from corpus_topics.runtime import default_settings, get_shared_folder
from corpus_topics.topics.online import compute_batch_fraction


def test_default_priors_depend_on_optimizer_and_topic_count():
    assert TopicSettings().priors == Priors(2, 1.1)
    assert TopicSettings(n_topics=20).priors == Priors(3.5, 1.1)
    assert TopicSettings(optimizer="Online").priors == Priors(0.02, 0.02)
    assert TopicSettings(doc_prior=4).priors == Priors(4, 1.1)


@pytest.mark.parametrize(
    ("settings", "values"),
    [
        (TopicSettings, {"optimizer": "gibbs"}),
        (TopicSettings, {"n_topics": 0}),
        (TopicSettings, {"topic_prior": 1}),
        (TopicSettings, {"optimizer": "online", "doc_prior": 0}),
        (VocabularySettings, {"size": -1}),
        (KeywordSettings, {"hash_width": 0}),
    ],
)
def test_invalid_settings_are_rejected(settings, values):
    with pytest.raises(ValueError):
        settings(**values)


def test_mini_batch_fraction_is_capped_at_one():
    assert [compute_batch_fraction(n) for n in (1, 20)] == [1, 0.1]


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxPartitionNum"
    with default_settings(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_pickled_task_runs_without_package_installed():
    pickled_task = cloudpickle.dumps(
        lambda: len(cut(["税务局"], WordTrie(["税务"]), False)[0])
    )
    worker_script = (
        "import pickle, sys; sys.modules['corpus_topics'] = None; "
        "print(pickle.load(sys.stdin.buffer)())"
    )
    assert (
        subprocess.check_output(
            [sys.executable, "-c", worker_script], input=pickled_task
        )
        == b"2\n"
    )


def make_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_folder_is_read_from_session_config():
    assert get_shared_folder(make_session("yarn", "hdfs:///work/")) == "hdfs:///work"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_has_no_local_fallback_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session(master, None))
