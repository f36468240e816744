"""Order MinHash: locality-sensitive hashing for edit distance, using only built-in Spark functions.

Standard MinHash treats a text as a set of k-mers, so it misses reordered and repeated passages.
Order MinHash numbers the occurrences of each k-mer so that repeats count. Each signature slot
selects the smallest few numbered k-mers under its own permutation, sorts them by text position,
and hashes the resulting tuple. Two texts match in a slot only if they contain those k-mers in the
same order. See Marçais et al., "Locality-sensitive hashing for the edit distance" (2019).

The permutations are rotations of one hash: slot ``j`` ranks by ``(hash - offset[j]) mod 2**33``.
Each is uniformly random, and all slots share a single sort per text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches words, or single characters for Chinese and Japanese, which are written without spaces.
WORD_UNITS = r"[^\s\x{3040}-\x{9FFF}]++|\S"
CHARACTER_UNITS = r"(?s)."

# A k-mer occurrence is packed into a non-negative long: hash in the high bits, position in the low.
HASH_BITS = 33
POSITION_BITS = 30


@dataclass(frozen=True)
class OrderMinHash:
    """An Order MinHash hash family. Signatures are only comparable within the same family.

    Attributes:
        k: Tokens per k-mer. A k-mer ends at every token, so those at the start of a text are shorter.
        tuple_size: Number of k-mers selected per slot.
        n_slots: Signature length.
        units: Regex that matches the tokens of a text.
    """

    k: int = 5
    tuple_size: int = 2
    n_slots: int = 64
    units: str = WORD_UNITS

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size, self.n_slots) < 1:
            raise ValueError("k, tuple_size and n_slots must be positive")

    def signature(self, text: Column) -> Column:
        """Compute the signature of a whole text as an array of integers, one per slot.

        All texts with no tokens, including null and empty ones, share the same signature. If a
        text has fewer than `tuple_size` k-mers, some are selected more than once.
        """
        tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(self.units), 0)
        kmers = _let(tokens, self._kmers)
        numbered_kmers = _let(F.sort_array(kmers), _rehash_repeats)
        return _let(F.sort_array(numbered_kmers), self._slots)

    def _kmers(self, tokens: Column) -> Column:
        def pack_kmer(_: Column, position: Column) -> Column:
            kmer_tokens = (
                F.get(tokens, position - lag) for lag in reversed(range(self.k))
            )
            return _pack_occurrence(F.xxhash64(*kmer_tokens), position)

        placeholder = F.array(F.lit(0).cast("bigint"))
        return F.when(F.size(tokens) > 0, F.transform(tokens, pack_kmer)).otherwise(
            placeholder
        )

    def _slots(self, hash_ring: Column) -> Column:
        def hash_tuple(start: Column) -> Column:
            selected = (
                hash_ring[(start + n) % F.size(hash_ring)]
                for n in range(self.tuple_size)
            )
            entries = [
                F.struct(_place(o).alias("place"), _unpack_hash(o).alias("hash"))
                for o in selected
            ]
            return F.hash(F.sort_array(F.array(*entries))["hash"])

        hash_offsets = (
            (slot << HASH_BITS) // self.n_slots for slot in range(self.n_slots)
        )
        packed_offsets = F.array(
            *(F.lit(offset << POSITION_BITS).cast("bigint") for offset in hash_offsets)
        )
        return F.transform(
            F.transform(packed_offsets, lambda offset: _bisect_left(hash_ring, offset)),
            hash_tuple,
        )


def with_signatures(
    docs: DataFrame, family: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add a ``signature`` column without a shuffle. Identical texts get identical signatures."""
    return docs.withColumn("signature", family.signature(F.col("text")))


def likeness(signature: Column, other: Column) -> Column:
    """Return the fraction of matching slots (0 to 1), or null if either signature is null."""
    matches = F.filter(
        F.zip_with(signature, other, lambda a, b: a == b), lambda is_match: is_match
    )
    return F.array_size(matches) / F.array_size(signature)


def to_hex(signature: Column) -> Column:
    """Format a signature as a string with eight lowercase hex digits per slot."""
    hex_slots = F.transform(
        signature, lambda slot: F.right(F.lpad(F.hex(slot), 16, "0"), F.lit(8))
    )
    return F.lower(F.array_join(hex_slots, ""))


def _rehash_repeats(ordered: Column) -> Column:
    """Rehash each repeated k-mer with its occurrence number. The first occurrence keeps its hash."""

    def rehash_if_repeat(occurrence: Column, index: Column) -> Column:
        is_repeat = _unpack_hash(F.get(ordered, index - 1)) == _unpack_hash(occurrence)
        repeat_idx = index - _bisect_left(ordered, occurrence - _place(occurrence))
        rehashed = _pack_occurrence(
            F.xxhash64(_unpack_hash(occurrence), repeat_idx), _place(occurrence)
        )
        return F.when(is_repeat, rehashed).otherwise(occurrence)

    return F.transform(ordered, rehash_if_repeat)


def _bisect_left(ordered: Column, value: Column) -> Column:
    """Count the elements less than `value` in a sorted, non-empty array using binary search."""

    def advance(count: Column, bit: Column) -> Column:
        next_count = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(ordered, next_count - 1) < value, next_count).otherwise(
            count
        )

    highest_bit = F.log2(F.size(ordered) + 0.5).cast("int")
    return F.aggregate(F.sequence(highest_bit, F.lit(0), F.lit(-1)), F.lit(0), advance)


def _pack_occurrence(kmer_hash: Column, position: Column) -> Column:
    return (
        F.shiftleft(F.shiftrightunsigned(kmer_hash, 64 - HASH_BITS), POSITION_BITS)
        + position
    )


def _unpack_hash(occurrence: Column) -> Column:
    return F.shiftright(occurrence, POSITION_BITS)


def _place(occurrence: Column) -> Column:
    return occurrence.bitwiseAND(2**POSITION_BITS - 1)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating `value` once rather than per array element in `body`."""
    return F.transform(F.array(value), body)[0]
