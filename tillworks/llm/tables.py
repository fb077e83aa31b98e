"""Helpers for building content keys and materializing large intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    sha2,
    substring,
    unhex,
    when,
)

from tillworks.sources.scratch import stage_as_parquet

_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col_name, lit(""))


def content_digest(value: Column) -> Column:
    """Return the first 128 bits of the SHA-256 of a string or binary column, for use as a compact shuffle key."""
    return unhex(substring(sha2(value, 256), 1, 32))


def row_key() -> Column:
    """Build a composite key from the text digest and ``doc_id``, so that duplicate texts spread across partitions."""
    return concat(
        content_digest(text_or_empty()),
        concat_ws("", col("doc_id").cast("string")).cast("binary"),
    )


def with_evaluation_dependency(key_col: str, array_col: str) -> Column:
    """Return ``array_col``, or null where ``key_col`` is null, to force an expensive key's evaluation before an explode.

    Spark's generated code evaluates a column where it is first used. Unless the exploded expression references the
    key, that happens inside the loop over the array elements, and a text would be rehashed for each of its words.
    """
    return when(col(key_col).isNotNull(), col(array_col))


def materialize_to_storage(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to shared storage and clean up its upstream shuffle files.

    If an executor is lost, downstream stages recover from the written table, so those files would only waste disk space.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        return stage_as_parquet(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)
