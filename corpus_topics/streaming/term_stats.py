"""Running term counts and document frequencies over a stream of tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corpus_topics.operators.corpus import aggregate_per_document
from corpus_topics.operators.tokens import extract_occurrences
from corpus_topics.runtime import ScratchTable, releasing_intermediates
from corpus_topics.sinks.incremental import SumByKey, IncrementalTables, append
from corpus_topics.streaming.launch import start_stream

TOTALS_SCHEMA = "term string, n bigint, df bigint"

# Maximum number of document IDs to broadcast when filtering the stored (document, term) pairs.
MAX_BROADCAST_DOCUMENTS = 250_000


def start_term_stats(
    tokens: DataFrame, folder: str, interval: str | None = None, prune: bool = False
) -> StreamingQuery:
    """Start a query that counts tokens (``n``) and distinct documents (``df``) per term.

    A document's tokens may span micro-batches, so every (document, term) pair is stored in the same
    update as the totals. Each batch is deduplicated against the stored pairs in one shuffle, which
    is much cheaper than a state store lookup and write per pair. See `IncrementalTables` for
    `prune`.
    """
    tables = _tables(tokens.sparkSession, folder, prune)

    @releasing_intermediates()
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if tables.has_batch(batch_id):
            return
        rows = batch.withColumn("is_new", F.lit(True))
        if tables.exists():
            stored_pairs = _prefilter_pairs(tables.read("pairs"), batch)
            rows = rows.unionByName(stored_pairs.withColumn("is_new", F.lit(False)))
        agg_exprs = F.count_if("is_new").alias("n"), F.bool_and("is_new").alias(
            "is_new"
        )
        pairs = ScratchTable(
            aggregate_per_document(rows, "term", *agg_exprs).filter(F.col("n") > 0)
        ).rows
        totals = pairs.groupBy("term").agg(
            F.sum("n").alias("n"), F.count_if("is_new").alias("df")
        )
        tables.update(
            batch_id,
            totals=totals,
            pairs=pairs.filter("is_new").select("doc_id", "term"),
        )

    terms = extract_occurrences(tokens).select("doc_id", "term")
    return start_stream(terms.writeStream.foreachBatch(process_batch), folder, interval)


def read_term_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Read the running count ``n`` and document frequency ``df`` of each ``term``."""
    tables = _tables(spark, folder)
    return (
        tables.read("totals")
        if tables.exists()
        else spark.createDataFrame([], TOTALS_SCHEMA)
    )


def _tables(spark: SparkSession, folder: str, prune: bool = False) -> IncrementalTables:
    merge_strategies = {"totals": SumByKey(("term",)), "pairs": append}
    return IncrementalTables(spark, folder, merge_strategies, prune=prune)


def _prefilter_pairs(pairs: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter `pairs` to the batch's documents without shuffling it. May keep extra pairs."""
    doc_id = F.col("doc_id")
    min_id, max_id, n_docs = batch.agg(
        F.min(doc_id), F.max(doc_id), F.count_distinct(doc_id)
    ).first()
    in_range = pairs.filter(
        doc_id.isNull() | doc_id.between(F.lit(min_id), F.lit(max_id))
    )
    if n_docs > MAX_BROADCAST_DOCUMENTS:
        return in_range
    batch_doc_ids = F.broadcast(batch.select(doc_id.alias("arrived")).distinct())
    return in_range.join(batch_doc_ids, doc_id.eqNullSafe(F.col("arrived")), "semi")
