"""Lookup joins that handle skewed join keys by salting.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a shuffle. It
cannot do so when one side has just been aggregated by the join key, which is how most lookup tables are
built. This module salts the hot keys explicitly instead.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from tillworks.functions.columns import quoted
from tillworks.session import shuffle_partitions

# A key with fewer rows than this cannot cause a straggler task, however small the partitions are.
MIN_HOT_ROWS = 1_000

# Per-task sketches are merged in this many groups, so that no single task receives them all.
SKETCH_GROUPS = 64

# Sketch capacity per shuffle partition, clamped to Spark's limits. Keeps the error to a fraction of a partition.
TRACKED_KEYS_PER_PARTITION = 16
MIN_TRACKED, MAX_TRACKED = 2_000, 1_000_000

# A hot key is split into salt buckets at least this many times smaller than an average partition.
SPLITS_PER_PARTITION = 8

_SALT_COLUMN = "_salt"


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Return ``{key hash: fraction of rows}`` for keys with more rows than an average shuffle partition.

    There are always fewer hot keys than partitions. A frequent-items sketch finds them in a single scan.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    sketch_capacity = min(
        max(TRACKED_KEYS_PER_PARTITION * num_partitions, MIN_TRACKED), MAX_TRACKED
    )
    top_k_sql = f"approx_top_k(key, {min(4 * num_partitions, sketch_capacity)}, {sketch_capacity})"
    hashed_df = df.select(
        xxhash64(*keys).alias("key"),
        (spark_partition_id() % SKETCH_GROUPS).alias("group"),
    )
    # Hashes are never null, so a null item serves as a sentinel for the total row count.
    entries = expr(
        f"array_append({top_k_sql}, named_struct('item', bigint(NULL), 'count', count(*)))"
    )
    sketches_df = (
        hashed_df.groupBy("group")
        .agg(entries.alias("entries"))
        .select(inline("entries"))
    )
    merged_df = sketches_df.groupBy("item").agg(F.sum("count").alias("count"))
    counts = dict(
        merged_df.orderBy(desc("count"), "item").limit(num_partitions + 1).collect()
    )
    total = counts.pop(None, 0)
    return {
        key: count / total
        for key, count in counts.items()
        if count > max(total / num_partitions, MIN_HOT_ROWS)
    }


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the broadcast threshold, so joining ``df`` needs no shuffle."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot_keys: Mapping[int, float] | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, salting the hot keys of ``df`` to avoid skew.

    Only rows with a hot key are salted, and only those keys' lookup rows are replicated for each salt. Neither
    side needs to be small; Spark still broadcasts the lookup table if it is. Detecting hot keys requires
    a scan of ``df``, so pass ``hot_keys`` when they are available from a cheaper source.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated lookup rows")
    keys = list(keys)
    hot_keys = find_hot_keys(df, keys) if hot_keys is None else hot_keys
    if not hot_keys:
        return df.join(lookup_df, keys, how)

    num_salts = _salt_count(df, keys, hot_keys)
    # Hashing the partition ID spreads even exact duplicates and, unlike a random salt, is stable across retries.
    salt = pmod(F.hash(spark_partition_id(), *map(quoted, df.columns)), num_salts)
    all_salts = sequence(lit(0), zeroifnull(num_salts - 1))
    return (
        df.withColumn(_SALT_COLUMN, zeroifnull(salt))
        .join(
            lookup_df.withColumn(_SALT_COLUMN, explode(all_salts)),
            [*keys, _SALT_COLUMN],
            how,
        )
        .drop(_SALT_COLUMN)
    )


def _salt_count(
    df: DataFrame, keys: Sequence[str], hot_keys: Mapping[int, float]
) -> Column:
    """Return a hot key's salt count, else null. Counts are powers of two, so a few IN lists cover all keys."""
    total_splits = SPLITS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    hashes_by_count = defaultdict(list)
    for key_hash, fraction in hot_keys.items():
        hashes_by_count[
            1 << (math.ceil(fraction * total_splits) - 1).bit_length()
        ].append(f"{key_hash}L")
    # Cast to the key types of ``df``, because equal values of different types hash differently.
    keys_sql = ", ".join(
        f"try_cast({quoted(key)} AS {df.schema[key].dataType.simpleString()})"
        for key in keys
    )
    cases = (
        f"WHEN xxhash64({keys_sql}) IN ({', '.join(hashes)}) THEN {count}"
        for count, hashes in hashes_by_count.items()
    )
    return expr(f"CASE {' '.join(cases)} END")
