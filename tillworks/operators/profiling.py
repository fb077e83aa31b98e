"""Summary statistics and quantiles for DataFrame columns.

Each column is profiled independently over its finite values: null, NaN and infinity are treated as missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    count,
    expr,
    get,
    inline,
    isnotnull,
    length,
    lit,
    percentile_approx,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from tillworks.functions.columns import quoted
from tillworks.functions.numbers import is_finite
from tillworks.operators.ranking import with_running_total
from tillworks.session import create_local_dataframe

QUARTILES = (25, 50, 75)


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one ``(column_name, value)`` row per finite value, so a single scan covers all columns."""
    doubles_df = df.select(*(F.col(quoted(name)).cast("double") for name in columns))
    return doubles_df.unpivot([], None, "column_name", "value").filter(
        is_finite("value")
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences (``times``) of each finite ``value`` per ``column_name``."""
    return (
        finite_values(df, columns)
        .groupBy("column_name", "value")
        .agg(count("*").alias("times"))
    )


def with_column_mean(counts_df: DataFrame) -> DataFrame:
    """Add the per-column ``mean`` to each row of a ``value_counts`` result."""
    # Clamp to [min, max] so that rounding error cannot shift the mean of a constant column.
    mean = expr(
        "least(greatest(sum(value * times) / sum(times), min(value)), max(value))"
    )
    return counts_df.join(
        broadcast(counts_df.groupBy("column_name").agg(mean.alias("mean"))),
        "column_name",
    )


def row_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the row count in ``total_rows``."""
    return df.agg(count("*").alias("total_rows"))


def column_info(df: DataFrame) -> DataFrame:
    """Return each column's name, 0-based position, data type and non-null count."""
    column_structs = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            lit(data_type).alias("data_type"),
            count(quoted(name)).alias("non_null"),
        )
        for position, (name, data_type) in enumerate(df.dtypes)
    ]
    counts_df = df.agg(
        array(*column_structs).alias("columns"), count("*").alias("total_rows")
    )
    return counts_df.select(inline("columns"), "total_rows")


def column_totals(df: DataFrame) -> DataFrame:
    """Return each numeric or string column's type, its row, non-null and exact distinct counts, and a ``total``.

    The total is the sum of the values, or of their lengths for strings. A single scan covers all columns.
    """
    dtypes = sorted({dtype for _, dtype in df.dtypes})
    value_cols = [f"value_{index}" for index in range(len(dtypes))]

    def build_value_struct(position: int, name: str, dtype: str) -> Column:
        value = F.col(quoted(name))
        fields = (
            (value if dtype == t else lit(None).cast(t)).alias(col)
            for t, col in zip(dtypes, value_cols)
        )
        amount = (length(value) if dtype == "string" else value).cast("double")
        return struct(lit(position).alias("position"), *fields, amount.alias("amount"))

    columns = [
        (position, name, dtype) for position, (name, dtype) in enumerate(df.dtypes)
    ]
    long_df = df.select(
        inline(array(*(build_value_struct(*column) for column in columns)))
    )
    counts_df = long_df.groupBy("position", *value_cols).agg(
        count("*").alias("copies"), F.sum("amount").alias("amount")
    )
    stats_df = counts_df.groupBy("position").agg(
        F.sum("copies").alias("n_rows"),
        F.sum(when(isnotnull("amount"), F.col("copies"))).alias("n_values"),
        count("amount").alias("n_distinct"),
        F.sum("amount").alias("total"),
    )
    # Use literals: creating a DataFrame from local rows would make ``df.sparkSession`` the thread's active session.
    metadata = inline(array(*(struct(*map(lit, column)) for column in columns)))
    schema_df = df.sparkSession.range(1, numPartitions=1).select(
        metadata.alias("position", "column_name", "data_type")
    )
    joined_df = schema_df.join(broadcast(stats_df), "position", "left").fillna(0)
    return joined_df.select(
        "column_name", "position", "data_type", *stats_df.columns[1:]
    )


def describe(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    percents: Sequence[int] = QUARTILES,
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact interpolated percentiles of numeric columns.

    Spark's ``percentile`` holds all distinct values of a column in a single task. This instead ranks the
    values using a distributed running total of their counts.
    """
    columns = columns or numeric_columns(df)
    counts_df = value_counts(df, columns)
    summary_df = (
        with_column_mean(
            with_running_total(
                counts_df, ["value"], "times", "reached", ["column_name"], total="n"
            )
        )
        .groupBy("column_name")
        .agg(
            F.sum("times").alias("count"),
            F.min("mean").alias("mean"),
            expr(
                "sqrt(try_divide(sum(times * pow(value - mean, 2)), sum(times) - 1))"
            ).alias("std"),
            F.min("value").alias("min"),
            *(_percentile(percent).alias(f"q{percent}") for percent in percents),
            F.max("value").alias("max"),
        )
    )
    return _add_missing_columns(summary_df, columns).fillna(0, "count")


def approx_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int] = QUARTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate each column's ``value`` at each ``percent``, with a rank error of at most ``rank_error * n``."""
    fractions = [percent / 100 for percent in percents]
    # Double the accuracy, because merging sketches from many tasks can double their error.
    estimates = percentile_approx("value", fractions, round(2 / rank_error))
    summary_df = (
        finite_values(df, columns)
        .groupBy("column_name")
        .agg(count("*").alias("n"), estimates.alias("estimates"))
    )
    structs = [
        struct(
            lit(percent).alias("percent"), "n", get("estimates", index).alias("value")
        )
        for index, percent in enumerate(percents)
    ]
    return (
        _add_missing_columns(summary_df, columns)
        .fillna(0, "n")
        .select("column_name", inline(array(*structs)))
    )


def _percentile(percent: int) -> Column:
    """Interpolate linearly between the two values adjacent to the 0-based rank ``percent / 100 * (n - 1)``."""
    scaled_rank_sql = f"(n - 1) * {percent:d}"
    lower_sql = f"min(value) FILTER (WHERE reached > {scaled_rank_sql} div 100)"
    upper_sql = f"min(value) FILTER (WHERE reached > ({scaled_rank_sql} + 99) div 100)"
    return expr(
        f"{lower_sql} + ({upper_sql} - {lower_sql}) * (min({scaled_rank_sql} % 100) / 100)"
    )


def _add_missing_columns(summary_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each column that is absent from the summary because it has no finite values."""
    names_df = create_local_dataframe(
        summary_df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(broadcast(summary_df), "column_name", "left")
