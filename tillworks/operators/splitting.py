"""Reproducible random train/test split with an exact test fraction."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, shiftright, when, xxhash64

from tillworks.functions.columns import quoted
from tillworks.operators.joins import find_hot_keys
from tillworks.session import shuffle_partitions
from tillworks.sources.scratch import stage_as_parquet

# Approximate row limit per task, since a task that counts duplicates holds all its distinct rows in memory.
ROWS_PER_TASK = 250_000

# Duplicates of a row are exploded in chunks of this size, which are distributed across the cluster.
DUPLICATES_PER_CHUNK = 10_000

# Each radix selection pass resolves this many of the threshold's 63 bits and collects 2^bits counts.
BITS_PER_PASS = 12

_RANDOM_KEY = "_draw"


def train_test_split(
    df: DataFrame, test_share: float = 0.2, seed: int = 0
) -> DataFrame:
    """Add a ``split`` column that is ``test`` for ``test_share`` of the rows (rounded up) and ``train`` otherwise.

    Each row gets a random key by hashing the seed, its values and its index among its duplicates. The
    rows with the lowest keys form the test set. The result is independent of input order and
    partitioning, and no sort is needed. Duplicate rows may be assigned to different splits.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    keyed = stage_as_parquet(_with_random_keys(df, seed), "split")
    cutoff = _find_split_threshold(keyed, Fraction(str(test_share)))
    return keyed.withColumn(
        "split", when(col(_RANDOM_KEY) <= cutoff, "test").otherwise("train")
    ).drop(_RANDOM_KEY)


def _with_random_keys(df: DataFrame, seed: int) -> DataFrame:
    """Add a non-negative 63-bit random key to each row, with separate keys for duplicates."""
    columns = [quoted(name) for name in df.columns]
    # Repartition before counting duplicates, except for hot keys, which are aggregated first to avoid skew.
    is_hot_key = xxhash64(*columns).isin(list(find_hot_keys(df, columns)))
    num_partitions = max(
        math.ceil(df.count() / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    hot_chunks = _chunk_duplicates(df.filter(is_hot_key)).repartition(
        shuffle_partitions(df.sparkSession), "_skipped"
    )
    chunks = _chunk_duplicates(
        df.filter(~is_hot_key).repartition(num_partitions, *columns)
    ).unionByName(hot_chunks)
    duplicate_index = f"explode(sequence(_skipped + 1, least(_skipped + {DUPLICATES_PER_CHUNK}, _copies))) AS _copy"
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_args = ", ".join(
        [f"{seed:d}L", *columns, *(f"isnull({name})" for name in columns), "_copy"]
    )
    return chunks.selectExpr(*columns, duplicate_index).selectExpr(
        *columns, f"shiftrightunsigned(xxhash64({hash_args}), 1) AS {_RANDOM_KEY}"
    )


def _chunk_duplicates(df: DataFrame) -> DataFrame:
    """Return one row per chunk of duplicates, with their total count (``_copies``) and chunk offset (``_skipped``)."""
    counts = df.groupBy(*map(quoted, df.columns)).agg(count("*").alias("_copies"))
    return counts.withColumn(
        "_skipped", expr(f"explode(sequence(0L, _copies - 1, {DUPLICATES_PER_CHUNK}L))")
    )


def _find_split_threshold(df: DataFrame, test_share: Fraction) -> int:
    """Use radix selection to find a threshold with exactly ``test_share`` of the keys (rounded up) at or below it."""
    low, free_bits, remaining = 0, 63, None
    while True:
        candidates = df.filter(
            col(_RANDOM_KEY).between(low, low + (1 << free_bits) - 1)
        )
        free_bits = max(free_bits - BITS_PER_PASS, 0)
        buckets = sorted(
            candidates.groupBy(shiftright(_RANDOM_KEY, free_bits)).count().collect()
        )
        if remaining is None:
            remaining = math.ceil(test_share * sum(size for _, size in buckets))
        if remaining == 0:
            return -1
        for prefix, size in buckets:
            if remaining <= size:
                break
            remaining -= size
        low = prefix << free_bits
        if remaining == size or free_bits == 0:
            return low + (1 << free_bits) - 1
