"""Skew-aware joins between a large table and a lookup table with unique keys."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from corpus_topics.runtime import fits_broadcast, materialize

# Any key outside the 10,000 most frequent accounts for less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
WORD_BYTES = 8


@dataclass(frozen=True)
class LookupTable:
    """A lookup table with one row per join key, plus its size statistics.

    Word frequencies follow Zipf's law, so a plain shuffle join on words would send a large part of
    the corpus to one task. `join` avoids this skew by never shuffling rows with a hot key.

    Attributes:
        frequency: Optional column of the table used to identify hot keys. If unset, key
            frequencies are computed from the DataFrame being joined.
    """

    table: DataFrame
    key: str
    n_rows: int
    n_bytes: int
    frequency: str | None = None

    @classmethod
    def build(
        cls, table: DataFrame, key: str, frequency: str | None = None
    ) -> LookupTable:
        """Materialize a table and compute its size statistics."""
        return replace(cls.measure(materialize(table), key), frequency=frequency)

    @classmethod
    def measure(cls, table: DataFrame, key: str) -> LookupTable:
        """Compute size statistics for a table that is already materialized and cheap to rescan."""
        row_bytes = sum(
            (_estimate_field_bytes(field) for field in table.schema), F.lit(WORD_BYTES)
        )
        n_rows, n_bytes = table.agg(F.count("*"), F.sum(row_bytes)).first()
        return cls(table, key, n_rows, n_bytes or 0)

    @property
    def is_small(self) -> bool:
        """Whether the whole table fits within the broadcast threshold."""
        return fits_broadcast(self.table.sparkSession, self.n_bytes)

    def narrowed(self, table: DataFrame) -> LookupTable:
        """Wrap a derived table no larger than this one, reusing the sizes as upper bounds."""
        return replace(self, table=table)

    def join(
        self, df: DataFrame, how: str = "inner", hot_keys: int = MAX_HOT_KEYS
    ) -> DataFrame:
        """Join `df` to the lookup table using an ``inner``, ``left``, ``semi`` or ``anti`` join.

        A small table is broadcast in full. For a large table, only the entries for the `hot_keys`
        most frequent keys are broadcast, and the remaining rows use a sort-merge join.
        """
        if self.is_small:
            return df.join(F.broadcast(self.table), self.key, how)

        hot_keys_df = F.broadcast(materialize(self._most_frequent_keys(df, hot_keys)))
        is_hot = F.col(self.key).eqNullSafe(F.col("hot_key"))

        hot_entries = F.broadcast(self.table.join(hot_keys_df, is_hot, "semi"))
        hot_joined = df.join(hot_keys_df, is_hot, "semi").join(
            hot_entries, self.key, how
        )
        cold_joined = df.join(hot_keys_df, is_hot, "anti").join(
            self.table.hint("merge"), self.key, how
        )
        return hot_joined.unionByName(cold_joined)

    def _most_frequent_keys(self, df: DataFrame, n: int) -> DataFrame:
        if self.frequency is None:
            ranked = df.groupBy(self.key).count().orderBy(F.desc("count"))
        else:
            ranked = self.table.orderBy(F.desc(self.frequency))
        return ranked.limit(n).select(F.col(self.key).alias("hot_key"))


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate the UnsafeRow size of a string, binary, numeric array or fixed-width field."""
    value = F.col(field.name)
    if isinstance(field.dataType, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(field.dataType, ArrayType):
        payload_bytes = F.array_size(value) * WORD_BYTES
    else:
        return F.lit(WORD_BYTES)
    return F.coalesce(payload_bytes, F.lit(0)).cast("bigint") + 2 * WORD_BYTES
