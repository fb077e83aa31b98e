"""Histograms and kernel density estimates, returned as DataFrames ready for plotting.

Both start by computing value counts, which is their only scan of the input. The statistics they then
broadcast have one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from tillworks.operators.profiling import value_counts, with_column_mean
from tillworks.session import create_local_dataframe
from tillworks.sources.scratch import checkpoint_dataframe

# Number of bandwidths by which the density grid extends past the minimum and maximum values.
GRID_MARGIN = 3

# Distance, in bandwidths, at which the Gaussian kernel underflows to exactly 0 in double precision.
KERNEL_RADIUS = 39

NEGLIGIBLE_DENSITY = 1e-12


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 32) -> DataFrame:
    """Compute equal-width bins over each column's range, with ``lo``, ``hi``, ``count`` and ``density``.

    Empty bins are included, and the last bin includes the maximum. The range of a constant column is padded
    by 0.5 on each side. A column with no finite values produces no rows.
    """
    if bins < 1:
        raise ValueError("a histogram needs at least one bin")
    counts_df = checkpoint_dataframe(value_counts(df, columns))
    ranges_df = (
        counts_df.groupBy("column_name")
        .agg(
            F.sum("times").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .selectExpr(
            "column_name",
            "n",
            "if(low = high, low - 0.5D, low) AS start",
            "if(low = high, high + 0.5D, high) AS stop",
            f"(stop - start) / {bins:d} AS width",
        )
    )
    # Floating-point division can put a boundary value in the adjacent bin, so check against the reported edges.
    bin_sql = "guess - int(value < start + guess * width) + int(value >= start + (guess + 1) * width)"
    binned_df = (
        counts_df.join(broadcast(ranges_df), "column_name")
        .withColumn("guess", expr("int(try_divide(value - start, width))"))
        .selectExpr(*ranges_df.columns, f"least({bin_sql}, {bins - 1}) AS bin", "times")
    )
    empty_bins_df = ranges_df.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin", "0L AS times"
    )
    return (
        binned_df.unionByName(empty_bins_df)
        .groupBy(*ranges_df.columns, "bin")
        .agg(F.sum("times").alias("count"))
        .selectExpr(
            "column_name",
            "bin",
            "start + bin * width AS lo",
            f"if(bin = {bins - 1}, stop, start + (bin + 1) * width) AS hi",
            "count",
            "try_divide(count, n * width) AS density",
        )
    )


def density_curve(
    df: DataFrame,
    columns: Sequence[str],
    num_points: int = 200,
    cells_per_bandwidth: int | None = None,
) -> DataFrame:
    """Estimate each column's Gaussian kernel ``density`` on an evenly spaced grid ``x``, using Scott's bandwidth.

    The exact curve needs up to ``num_points`` kernel evaluations per distinct value. Set ``cells_per_bandwidth``
    to first bin the values into narrow cells and use each cell's mean; 32 keeps the error well below 1% of
    the peak density. A column with fewer than two distinct values produces no rows.
    """
    if num_points < 2:
        raise ValueError("a curve needs at least two points")
    counts_df = checkpoint_dataframe(value_counts(df, columns))
    grids_df = _build_density_grids(counts_df, num_points)
    weighted_df = counts_df.join(broadcast(grids_df), "column_name")
    if cells_per_bandwidth:
        cell_index = expr(
            f"floor((value - start) / bandwidth * {cells_per_bandwidth:d})"
        )
        weighted_df = weighted_df.groupBy(*grids_df.columns, cell_index).agg(
            expr("sum(value * times) / sum(times)").alias("value"),
            F.sum("times").alias("times"),
        )
    first_point_sql = (
        f"int(greatest(floor((value - {KERNEL_RADIUS} * bandwidth - start) / step), 0))"
    )
    last_point_sql = f"int(least(ceil((value + {KERNEL_RADIUS} * bandwidth - start) / step), {num_points - 1}))"
    contributions_df = (
        weighted_df.withColumn(
            "point", expr(f"explode(sequence({first_point_sql}, {last_point_sql}))")
        )
        .withColumn("z", expr("(start + point * step - value) / bandwidth"))
        .selectExpr("column_name", "point", "times * exp(-z * z / 2) AS mass")
    )
    zeros_df = grids_df.selectExpr(
        "column_name", f"explode(sequence(0, {num_points - 1})) AS point", "0D AS mass"
    )
    return (
        contributions_df.unionByName(zeros_df)
        .groupBy("column_name", "point")
        .agg(F.sum("mass").alias("mass"))
        .join(broadcast(grids_df), "column_name")
        .withColumn("density", expr("mass / (n * bandwidth * sqrt(2 * pi()))"))
        .selectExpr(
            "column_name",
            "point",
            "start + point * step AS x",
            f"if(density < {NEGLIGIBLE_DENSITY}, 0D, density) AS density",
        )
    )


def _build_density_grids(counts_df: DataFrame, num_points: int) -> DataFrame:
    """Compute each column's sample size ``n``, its ``bandwidth``, and the ``start`` and ``step`` of its grid."""
    grids_df = (
        with_column_mean(counts_df)
        .groupBy("column_name")
        .agg(
            F.sum("times").alias("n"),
            expr("sum(times * pow(value - mean, 2))").alias("squares"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .filter("low < high")
        .selectExpr(
            "column_name",
            "n",
            "sqrt(squares / (n - 1)) * pow(n, -0.2D) AS bandwidth",
            f"low - {GRID_MARGIN} * bandwidth AS start",
            f"(high + {GRID_MARGIN} * bandwidth - start) / {num_points - 1} AS step",
        )
    )
    return create_local_dataframe(
        counts_df.sparkSession, grids_df.collect(), grids_df.schema
    )
