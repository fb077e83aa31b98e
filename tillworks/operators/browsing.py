"""Projection, lookup, preview and pagination helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first, expr, lit
from pyspark.sql.types import DecimalType

from tillworks.functions.columns import ColumnOrName, quoted
from tillworks.functions.text import equals_ignoring_case
from tillworks.operators.ranking import MAX_TOP_ROWS, top_rows, with_position


def project(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select, drop and rename columns. Unlike Spark's drop and rename methods, this raises on unknown columns."""
    rename = rename or {}
    unknown = {*(keep or ()), *drop, *rename} - set(df.columns)
    if unknown:
        raise ValueError(f"unknown columns: {', '.join(sorted(unknown))}")
    selected_columns = [name for name in keep or df.columns if name not in drop]
    return df.select(
        *(col(quoted(name)).alias(rename.get(name, name)) for name in selected_columns)
    )


def decimals_as_doubles(df: DataFrame) -> DataFrame:
    """Cast the decimal columns of a final report to double for use in charts and notebooks."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})


def union_with_label(tables: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union tables with the same columns, prepending a column with each row's source table name."""
    labelled_dfs = (
        df.select(lit(name).alias(label_column), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def filter_by_range(
    df: DataFrame, column: str, lower_bound: Any = None, upper_bound: Any = None
) -> DataFrame:
    """Return rows whose value is within the inclusive bounds. A bound of None leaves that side unbounded."""
    value = col(column)
    filtered_df = df.filter(
        value.isNotNull() if lower_bound is None else value >= lower_bound
    )
    return (
        filtered_df if upper_bound is None else filtered_df.filter(value <= upper_bound)
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct value combinations of ``columns``, including nulls."""
    return df.select(*columns).distinct()


def first_match(
    df: DataFrame, column: str, value: Any, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row where ``column`` equals ``value``, if any. String comparison is case-insensitive."""
    condition = (
        equals_ignoring_case(column, value)
        if isinstance(value, str)
        else col(column) == value
    )
    return df.filter(condition).orderBy(*order_by).limit(1)


def head(df: DataFrame, sort_keys: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in ascending key order, nulls last, prepending a 1-based ``position`` column."""
    return _top_n_rows(df, sort_keys, asc_nulls_last, n)


def tail(df: DataFrame, sort_keys: Sequence[str], n: int = 5) -> DataFrame:
    """Return the last ``n`` rows in the sort order of ``head``, numbered from 1 in that order."""
    tail_df = _top_n_rows(df, sort_keys, desc_nulls_first, n).drop("position")
    return top_rows(tail_df, [asc_nulls_last(key) for key in sort_keys], n)


def page(
    df: DataFrame, order_by: Sequence[ColumnOrName], offset: int, page_size: int
) -> DataFrame:
    """Skip ``offset`` rows and return the next ``page_size``, prepending their ``position`` in the global sort order."""
    if offset < 0 or page_size < 1:
        raise ValueError(
            "a page needs an offset of at least 0 and a size of at least 1"
        )
    end = offset + page_size
    ranked_df = (
        top_rows(df, order_by, end)
        if end <= MAX_TOP_ROWS
        else with_position(df, order_by)
    )
    return filter_by_range(ranked_df, "position", offset + 1, end).select(
        col("position").cast("long"), *df.columns
    )


def paginate(
    df: DataFrame, order_by: Sequence[ColumnOrName], page_size: int
) -> DataFrame:
    """Add 0-based ``page`` and ``slot`` (index within the page) columns, plus the table's ``total_rows``."""
    if page_size < 1:
        raise ValueError("a page needs a size of at least 1")
    return with_position(df, order_by, "_place", size="total_rows").select(
        *df.columns,
        expr(f"(_place - 1) div {page_size:d}").alias("page"),
        expr(f"int((_place - 1) % {page_size:d})").alias("slot"),
        "total_rows",
    )


def _top_n_rows(
    df: DataFrame, sort_keys: Sequence[str], direction: Callable[[str], Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows, prefiltering on the first sort key where possible so only candidates are read in full."""
    order_by = [direction(key) for key in sort_keys]
    if n <= MAX_TOP_ROWS:
        top_values = [
            row[0]
            for row in df.select(sort_keys[0]).orderBy(order_by[0]).limit(n).collect()
        ]
        if None not in top_values:
            df = df.filter(col(sort_keys[0]).isin(top_values))
    return top_rows(df, order_by, n)
