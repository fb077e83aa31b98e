"""Bounded, hash-based sampling of training data, independent of row order and partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    min_by,
    xxhash64,
)

from tillworks.llm.tables import text_or_empty


def prefilter_by_hash(
    df: DataFrame, hash_col: Column, limit: int, per: str | None = None
) -> DataFrame:
    """Keep the rows with roughly the ``2 * limit`` smallest values of ``hash_col``, a 64-bit hash.

    A direct top-k would send ``limit`` rows from every partition to a single task. Hashes are uniform, so a cutoff
    is estimated from their distinct count instead. If ``per`` names a low-cardinality, non-null column, each of its
    values gets its own cutoff.
    """
    group_col = col(per) if per else lit("")
    target_count = 2 * limit + 64
    for group_value, distinct_count in (
        df.groupBy(group_col).agg(approx_count_distinct(hash_col)).collect()
    ):
        if distinct_count > target_count:
            df = df.filter(
                (group_col != group_value)
                | (hash_col < (target_count << 64) // distinct_count - (1 << 63))
            )
    return df


def sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows of ``doc_id`` and ``label`` by a hash of the id.

    Rows with a null id or label are dropped, duplicates count once, and documents with conflicting labels are excluded.
    """
    id_hash = xxhash64("doc_id")
    grouped = prefilter_by_hash(
        labels.dropna(subset=["doc_id", "label"]), id_hash, limit
    ).groupBy("doc_id")
    consistent_labels = grouped.agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    ).filter("label = highest")
    return (
        consistent_labels.select("doc_id", "label")
        .orderBy(id_hash, "doc_id")
        .limit(limit)
    )


def sample_labelled_texts(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for at most ``limit`` labelled documents, deduplicated by id, then by text."""
    sampled = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample_labels(labels, limit)), "doc_id"
    )
    unique_by_id = sampled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return unique_by_id.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), min_by("label", "doc_id").alias("label")
    )
