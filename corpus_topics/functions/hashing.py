"""Feature hashing for terms, as an alternative to an explicit vocabulary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpus_topics.config import DEFAULT_NUM_BUCKETS


def term_bucket(term: Column, num_buckets: int = DEFAULT_NUM_BUCKETS) -> Column:
    """Return the term's Java ``String.hashCode`` modulo `num_buckets`.

    This is a 32-bit, base-31 polynomial hash of the term's UTF-16 code units. It is invoked via
    reflection, so if terms are being counted anyway, apply it after the aggregation.
    """
    hash_code = F.java_method(F.lit("java.util.Objects"), F.lit("hashCode"), term)
    return F.pmod(hash_code.cast("int"), num_buckets)
