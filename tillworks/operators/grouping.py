"""Grouped counts, totals and percentages. As in a spreadsheet pivot table, rows with a null key are excluded.

All operators here use partial aggregation before the shuffle, so a skewed group costs no more than
any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    max_by,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillworks.functions.columns import ColumnOrName, as_column, quoted
from tillworks.functions.money import total
from tillworks.operators.ranking import with_position

# 2^14 registers give a standard error of 0.8%.
SKETCH_PRECISION = 14


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column, using a predicate that can be pushed down to the scan."""
    return df.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))


def count_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row ``count`` for each observed key combination."""
    return drop_null_keys(df, keys).groupBy(*keys).count()


def total_by(
    df: DataFrame, keys: Sequence[str], amount: ColumnOrName, output_col: str
) -> DataFrame:
    """Sum ``amount`` for each observed key combination, treating missing amounts as 0."""
    return drop_null_keys(df, keys).groupBy(*keys).agg(total(amount).alias(output_col))


def ranked_counts(df: DataFrame, key: str) -> DataFrame:
    """Return each value's ``count`` and ``position``, ranked by descending count with ties broken by value."""
    ranked_df = with_position(count_by(df, [key]), [desc("count"), key])
    return ranked_df.withColumn("position", col("position").cast("int"))


def unpivot_dimensions(
    df: DataFrame, dimensions: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one ``(dimension, value)`` row per non-null value, so a single scan covers all dimensions."""
    return drop_null_keys(
        df.unpivot(list(keep), list(dimensions), "dimension", "value"), ["value"]
    )


def dimension_counts(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return the row ``count`` for each ``value`` of each ``dimension`` column."""
    return unpivot_dimensions(df, dimensions).groupBy("dimension", "value").count()


def with_percent(df: DataFrame, amount_col: str, group_col: str) -> DataFrame:
    """Add ``percent``, each row's amount as an unrounded percentage of its group total."""
    totals_df = df.groupBy(group_col).agg(F.sum(amount_col).alias("_whole"))
    percent = try_divide(col(amount_col) * 100.0, "_whole")
    return df.join(totals_df, group_col).select(*df.columns, percent.alias("percent"))


def latest_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, as ordered by ``order_by``."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*order_by)).alias("_last")
    return (
        drop_null_keys(df, keys).groupBy(*keys).agg(latest_row).select(*keys, "_last.*")
    )


def estimate_distinct_count(value: ColumnOrName) -> Column:
    """Estimate the number of distinct non-null values in a group, using a HyperLogLog sketch of a few kilobytes."""
    value = as_column(value)
    # Hash first so that the sketch accepts any data type and counts the empty string.
    sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_PRECISION)
    # Union the sketch with itself: an unmerged sketch's estimate depends on update order, a merged one's does not.
    return hll_sketch_estimate(hll_union(sketch, sketch))
