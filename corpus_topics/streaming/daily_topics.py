"""Daily topic counts and out-of-vocabulary token counts for incoming documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corpus_topics.functions.dates import utc_date
from corpus_topics.operators.changes import is_save, valid_changes
from corpus_topics.operators.corpus import bag_size
from corpus_topics.operators.segmentation import Segmenter
from corpus_topics.streaming.state import deduplicate_stream
from corpus_topics.streaming.totals import RunningTotals
from corpus_topics.topics.inference import TopicInference

NO_TOPIC = -1
_SCHEMA = "change_day date, topic int, n_saves bigint, n_kept bigint, n_unknown bigint"


def start_daily_topics(
    changes: DataFrame,
    segmenter: Segmenter,
    inference: TopicInference,
    folder: str,
    interval: str | None = None,
    prune: bool = False,
) -> StreamingQuery:
    """Start a query that counts each valid save event exactly once, by UTC event date and topic.

    Saves with no terms in the model's vocabulary are assigned topic -1. The state store holds only
    the IDs of processed saves, not their text.
    """
    saves = valid_changes(changes).filter(is_save())
    change_day = utc_date(F.col("changed_at")).alias("change_day")
    documents = saves.select(F.col("change_id").alias("doc_id"), change_day, "text")

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        topics = inference.topics(
            segmenter.bags(batch).withColumn("n_kept", bag_size())
        )
        return (
            topics.fillna({"topic": NO_TOPIC})
            .groupBy("change_day", "topic")
            .agg(
                F.count("*").alias("n_saves"),
                F.sum("n_kept").alias("n_kept"),
                F.sum(F.col("n_kept") - F.col("n_tokens")).alias("n_unknown"),
            )
        )

    totals = _get_running_totals(changes.sparkSession, folder)
    return totals.follow(
        deduplicate_stream(documents, "doc_id"), aggregate_batch, interval, prune
    )


def read_daily_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Read the running counts of saves, tokens and out-of-vocabulary tokens per day and topic."""
    return _get_running_totals(spark, folder).read()


def _get_running_totals(spark: SparkSession, folder: str) -> RunningTotals:
    return RunningTotals(spark, folder, _SCHEMA, "change_day", "topic")
