"""Order MinHash fingerprints, whose similarity decreases with edit distance. No Python runs on executors.

Standard MinHash operates on sets, so it ignores repetition and order. Following Marçais et al., "Locality-sensitive
hashing for the edit distance" (2019), each k-mer is tagged with its occurrence number, those with the smallest hashes
are sorted by text position, and the resulting tuple is hashed. This is repeated for several hash functions.

The hash functions are rotations of a single hash: function ``j`` subtracts the j-th of a set of evenly spaced offsets
on the hash ring. Its smallest k-mers are those that follow its offset, so one sort serves all functions.

Each hash and position are packed into the two halves of a long, since Spark sorts longs much faster than structs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    log2,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillworks.functions.columns import ColumnOrName
from tillworks.llm.tables import text_or_empty

# Split pattern for each supported k-mer unit.
SEPARATORS = {"word": r"\s+", "character": ""}

_POSITION_MASK = (1 << 32) - 1
_HEX_DIGITS = 8


@dataclass(frozen=True)
class OrderMinHash:
    """Builds fingerprints of ``tuples`` hashes, each covering ``tuple_size`` k-mers of ``k`` words or characters."""

    k: int = 3
    tuple_size: int = 2
    tuples: int = 32
    unit: str = "word"
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size, self.tuples) < 1 or self.unit not in SEPARATORS:
            raise ValueError(
                f"the sizes must be positive and the unit one of {list(SEPARATORS)}"
            )

    def with_fingerprint(
        self, docs: DataFrame, text: str = "text", name: str = "fingerprint"
    ) -> DataFrame:
        """Add a fingerprint of each full text, with eight hex digits per tuple. Requires no shuffle.

        Identical texts have identical fingerprints. A text shorter than ``k`` units forms a single k-mer, and null
        is treated as empty.
        """
        # Use a separate projection per step. Nested in the next step's lambda, it would be evaluated once per element.
        state = col(name)
        steps = (
            array_remove(split(text_or_empty(text), SEPARATORS[self.unit]), ""),
            struct(state.alias("units"), self._sorted_kmers(state).alias("kmers")),
            struct(
                state["units"].alias("units"),
                _build_occurrence_hash_ring(state["kmers"]).alias("ring"),
            ),
            self._hashed_tuples(state["units"], state["ring"]),
        )
        for step in steps:
            docs = docs.withColumn(name, step)
        return docs

    def likeness(self, first: ColumnOrName, second: ColumnOrName) -> Column:
        """Return the fraction of tuple hashes that match between two fingerprints, or null if either is null."""
        hashes = (
            regexp_extract_all(fingerprint, lit("." * _HEX_DIGITS), 0)
            for fingerprint in (first, second)
        )
        matches = zip_with(*hashes, lambda left, right: left == right)
        return size(array_remove(matches, False)) / self.tuples

    def _kmer(self, tokens: Column, start: Column) -> Column:
        return xxhash64(
            lit(self.seed), *(get(tokens, start + offset) for offset in range(self.k))
        )

    def _sorted_kmers(self, tokens: Column) -> Column:
        starts = sequence(lit(0), greatest(size(tokens) - self.k, lit(0)))
        return sort_array(
            transform(
                starts,
                lambda start: _pack_hash_and_position(self._kmer(tokens, start), start),
            )
        )

    def _hashed_tuples(self, tokens: Column, ring: Column) -> Column:
        ring_size = size(ring)

        def hash_tuple(ring_start: Column, tuple_index: Column) -> Column:
            ring_indices = sequence(
                ring_start, ring_start + least(ring_size, lit(self.tuple_size)) - 1
            )
            starts = sort_array(
                transform(
                    ring_indices,
                    lambda i: ring[i % ring_size]
                    .bitwiseAND(_POSITION_MASK)
                    .cast("int"),
                )
            )
            tuple_hash = xxhash64(
                tuple_index, transform(starts, lambda start: self._kmer(tokens, start))
            )
            return lpad(F.hex(tuple_hash.bitwiseAND(_POSITION_MASK)), _HEX_DIGITS, "0")

        offsets = lit(
            [(i << 64) // self.tuples - (1 << 63) for i in range(self.tuples)]
        )
        ring_starts = transform(offsets, lambda offset: lower_bound(ring, offset))
        return array_join(transform(ring_starts, hash_tuple), "")


def lower_bound(values: Column, target: Column) -> Column:
    """Count the elements of a sorted array that are less than ``target``, using binary search."""

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(get(values, candidate - 1) < target, candidate).otherwise(count)

    return aggregate(
        sequence(log2(size(values) + 0.5).cast("int"), lit(0)), lit(0), advance
    )


def _build_occurrence_hash_ring(kmers: Column) -> Column:
    """Rehash each repeated k-mer with its occurrence number, then re-sort.

    Equal k-mers are adjacent and in text order in the sorted input, so the occurrence number is the offset in the run.
    """

    def rehash_if_repeated(entry: Column, index: Column) -> Column:
        kmer = entry.bitwiseAND(~_POSITION_MASK)
        rehashed = _pack_hash_and_position(
            xxhash64(kmer, index - lower_bound(kmers, kmer)),
            entry.bitwiseAND(_POSITION_MASK),
        )
        return when(get(kmers, index - 1) >= kmer, rehashed).otherwise(entry)

    return sort_array(transform(kmers, rehash_if_repeated))


def _pack_hash_and_position(hash_value: Column, position: Column) -> Column:
    # Spark uses a primitive array sort only when it knows the elements are non-nullable.
    return coalesce(hash_value.bitwiseAND(~_POSITION_MASK).bitwiseOR(position), lit(0))
