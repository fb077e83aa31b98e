"""Global row numbers and running totals without a single-partition bottleneck.

A window function moves all rows of a window partition to one task, which does not scale to a global
ordering or a few large groups. Instead, rows are sorted into evenly sized range partitions. Each is
numbered independently and offset by the row count of the preceding partitions. Only a partition's first
and last group can span partitions, so one row per partition is collected, regardless of the group count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    to_json,
)

from tillworks.functions.columns import ColumnOrName
from tillworks.session import create_local_dataframe
from tillworks.sources.scratch import checkpoint_dataframe

# Largest per-group limit that Spark applies before the shuffle (window group limit pushdown).
MAX_GROUP_LIMIT = 1_000

# Maximum number of rows that a top-k may merge in a single task.
MAX_TOP_ROWS = 10_000

_BLOCK = "_block"
_ROW = "_row"
_FIRST_ROW = "_first_row"
_BEFORE = "_before"
_TOTAL = "_total"


def with_position(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    name: str = "position",
    within: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number in the given order, restarting for each ``within`` group.

    ``size`` names an optional column for the group's row count. End ``order_by`` with a unique
    key to make the numbering deterministic.
    """
    sorted_df = _sort_and_checkpoint(df, [*within, *order_by])
    if not within and not size and _partition_count(sorted_df) == 1:
        return sorted_df.withColumn(name, col(_ROW) + 1).drop(_BLOCK, _ROW)
    new_columns = {name: expr(f"{_BEFORE} + {_ROW} - {_FIRST_ROW} + 1")}
    if size:
        new_columns[size] = col(_TOTAL)
    numbered = _with_offsets(sorted_df, within, lit(1)).withColumns(new_columns)
    return numbered.drop(_BLOCK, _ROW, _FIRST_ROW, _BEFORE, _TOTAL)


def with_running_total(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    amount: ColumnOrName,
    name: str,
    within: Sequence[str] = (),
    total: str | None = None,
) -> DataFrame:
    """Add the cumulative sum of a non-null integer ``amount`` in the given order, including the current row.

    The sum restarts for each ``within`` group. ``total`` names an optional column for the
    group total.
    """
    sorted_df = _sort_and_checkpoint(df, [*within, *order_by])
    running_window = (
        Window.partitionBy(_BLOCK, *within)
        .orderBy(_ROW)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    new_columns = {name: col(_BEFORE) + F.sum(amount).over(running_window)}
    if total:
        new_columns[total] = col(_TOTAL)
    offset_df = _with_offsets(sorted_df, within, amount)
    if _partition_count(sorted_df) > 1:
        # The window's default hash partitioning would send several range partitions to the same task.
        offset_df = offset_df.repartitionById(_partition_count(sorted_df), _BLOCK)
    return offset_df.withColumns(new_columns).drop(
        _BLOCK, _ROW, _FIRST_ROW, _BEFORE, _TOTAL
    )


def top_rows(df: DataFrame, order_by: Sequence[ColumnOrName], count: int) -> DataFrame:
    """Return the top ``count`` rows in the given order, with a 1-based ``position`` as the first column."""
    if count > MAX_TOP_ROWS:
        ranked = with_position(df, order_by).filter(col("position") <= count)
    else:
        # Spark warns about this unpartitioned window, but it only processes the rows left after the limit.
        position = row_number().over(Window.orderBy(*order_by))
        ranked = df.orderBy(*order_by).limit(count).withColumn("position", position)
    return ranked.select(col("position").cast("int"), *df.columns)


def top_rows_per_group(
    df: DataFrame,
    within: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int | None = None,
) -> DataFrame:
    """Add each row's ``position`` in its group, optionally keeping only the top ``limit`` rows per group."""
    if limit is not None and limit <= MAX_GROUP_LIMIT:
        ranked = df.withColumn(
            "position",
            row_number().over(Window.partitionBy(*within).orderBy(*order_by)),
        )
        return ranked.filter(col("position") <= limit).withColumn(
            "position", col("position").cast("long")
        )
    ranked = with_position(df, order_by, within=within)
    return ranked if limit is None else ranked.filter(col("position") <= limit)


def _sort_and_checkpoint(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    # Every action resamples the range boundaries, so checkpoint the partitions before computing
    # their offsets. The generated row ids are consecutive within a partition.
    id_columns = {_BLOCK: spark_partition_id(), _ROW: monotonically_increasing_id()}
    return checkpoint_dataframe(df.orderBy(*order_by).withColumns(id_columns))


def _partition_count(df: DataFrame) -> int:
    return df.rdd.getNumPartitions()


def _with_offsets(
    df: DataFrame, within: Sequence[str], amount: ColumnOrName
) -> DataFrame:
    """Add each group's first row id in the partition, its sum over preceding partitions, and its total."""
    window = Window.partitionBy(_BLOCK, *within)
    local_offsets = {
        _FIRST_ROW: F.min(_ROW).over(window),
        _BEFORE: lit(0),
        _TOTAL: F.sum(amount).over(window),
    }
    if _partition_count(df) == 1:
        return df.withColumns(local_offsets)

    offsets, has_inner_groups = _boundary_group_offsets(df, within, amount)
    condition = (col(_BLOCK) == col("_border_block")) & col(_ROW).between(
        col(_FIRST_ROW), col("_last_row")
    )
    boundary_df = df.join(broadcast(offsets), condition).drop(
        "_border_block", "_last_row"
    )
    if not has_inner_groups:
        return boundary_df
    return boundary_df.unionByName(
        df.join(broadcast(offsets), condition, "left_anti").withColumns(local_offsets)
    )


def _boundary_group_offsets(
    df: DataFrame, within: Sequence[str], amount: ColumnOrName
) -> tuple[DataFrame, bool]:
    """Return row ranges and offsets for each partition's first and last group, and whether any inner groups exist."""
    aggregates = [
        F.min(_ROW).alias(_FIRST_ROW),
        F.max(_ROW).alias("_last_row"),
        F.sum(amount).alias(_TOTAL),
    ]
    # Serialize group keys as JSON so the driver can compare any value, including NaN and nested types.
    segment = struct(_FIRST_ROW, "_last_row", _TOTAL, to_json(struct(lit(0), *within)))
    segments = df.groupBy(_BLOCK, *within).agg(*aggregates)
    partition_stats = sorted(
        segments.groupBy(_BLOCK)
        .agg(F.min(segment), F.max(segment), F.count("*"))
        .collect()
    )

    totals: Counter[str] = Counter()
    offset_rows = []
    for partition_id, first, last, _ in partition_stats:
        for first_row, last_row, segment_total, group in dict.fromkeys([first, last]):
            offset_rows.append(
                (group, partition_id, first_row, last_row, totals[group])
            )
            totals[group] += segment_total
    schema = f"_border_block int, {_FIRST_ROW} long, _last_row long, {_BEFORE} long, {_TOTAL} long"
    offsets = create_local_dataframe(
        df.sparkSession, [(*row, totals[group]) for group, *row in offset_rows], schema
    )
    return offsets, any(count > 2 for *_, count in partition_stats)
