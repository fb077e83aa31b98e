"""Pearson correlations for all column pairs, using pairwise complete observations.

With SQL aggregates, just seven columns need hundreds of accumulators, which exceeds Spark's code generation
limits. Instead, each task reduces its partition to a few moment matrices, which Spark then merges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, when

from tillworks.functions.columns import quoted
from tillworks.operators.profiling import numeric_columns
from tillworks.session import ship_with_tasks, create_local_dataframe

_SIDE_FIELDS = [
    f"{name}_{side} double"
    for name in ("mean", "squares", "low", "high")
    for side in "ab"
]
_MOMENTS_SCHEMA = ", ".join(
    ["cell bigint", "n bigint", "products double", *_SIDE_FIELDS]
)


def correlations(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return ``(col_a, col_b, n, corr)`` for every ordered pair of numeric columns.

    ``n`` counts the rows where both values are finite. ``corr`` is null if either column is constant over those rows.
    """
    columns = columns or numeric_columns(df)
    doubles_df = df.selectExpr(
        *(f"double({quoted(name)}) AS x{index}" for index, name in enumerate(columns))
    )
    # Each partition's sums are centred on its own means, so correct for their offset from the global means.
    mean_delta_sql = "mean_{0} - sum(n * mean_{0}) OVER (PARTITION BY cell) / sum(n) OVER (PARTITION BY cell) AS gap_{0}"
    centred_norm_sql = "sqrt(sum(squares_{0} + n * gap_{0} * gap_{0}))"
    pearson_sql = f"try_divide(sum(products + n * gap_a * gap_b), {centred_norm_sql.format('a')} * {centred_norm_sql.format('b')})"
    # Clamp to [-1, 1] and set the diagonal to 1, since rounding can overshoot 1 or leave a self-correlation just below it.
    pearson_sql = f"if(cell % {len(columns) + 1} = 0, 1, if(abs({pearson_sql}) > 1, sign({pearson_sql}), {pearson_sql}))"
    # Comparing min and max detects constant columns exactly; their computed variance may be tiny but nonzero.
    both_vary = expr("min(low_a) < max(high_a) AND min(low_b) < max(high_b)")
    correlations_df = (
        doubles_df.mapInArrow(_pair_moments, _MOMENTS_SCHEMA)
        .filter("n > 0")
        .selectExpr("*", mean_delta_sql.format("a"), mean_delta_sql.format("b"))
        .groupBy("cell")
        .agg(F.sum("n").alias("n"), when(both_vary, expr(pearson_sql)).alias("corr"))
    )
    cells = [(cell, *pair) for cell, pair in enumerate(product(columns, columns))]
    pairs_df = create_local_dataframe(
        df.sparkSession, cells, "cell bigint, col_a string, col_b string"
    )
    return (
        pairs_df.join(broadcast(correlations_df), "cell", "left")
        .drop("cell")
        .fillna(0, "n")
    )


@ship_with_tasks
def _pair_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a partition's moments, one row per column pair. Matrix entry ``[a, b]`` describes column a where b is finite."""
    sums = shift = minima = maxima = None
    for batch in batches:
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_finite = np.isfinite(values)
        values[~is_finite] = np.nan
        if sums is None:
            sums = np.zeros((4, len(values), len(values)))
            shift = np.full(len(values), np.nan)
            minima = np.nan
            maxima = np.nan
        subsets = [values[:, row_mask] for row_mask in is_finite]
        minima = np.fmin(
            minima,
            np.column_stack(
                [np.fmin.reduce(subset, 1, initial=np.nan) for subset in subsets]
            ),
        )
        maxima = np.fmax(
            maxima,
            np.column_stack(
                [np.fmax.reduce(subset, 1, initial=np.nan) for subset in subsets]
            ),
        )
        # Shift each column by one of its own values to avoid catastrophic cancellation with large values.
        shift = np.where(np.isnan(shift), minima.diagonal(), shift)
        shifted = np.where(is_finite, values - shift[:, None], 0)
        indicators = is_finite.astype(float)
        sums += [
            indicators @ indicators.T,
            shifted @ indicators.T,
            np.square(shifted) @ indicators.T,
            shifted @ shifted.T,
        ]
    if sums is None:
        return
    n, totals, sum_squares, sum_products = sums
    means = totals / np.maximum(n, 1)
    fields = {
        "cell": np.arange(n.size),
        "n": n.astype(np.int64),
        "products": sum_products - means * totals.T,
    }
    column_stats = {
        "mean": shift[:, None] + means,
        "squares": sum_squares - means * totals,
        "low": minima,
        "high": maxima,
    }
    for name, matrix in column_stats.items():
        fields |= {f"{name}_a": matrix, f"{name}_b": matrix.T}
    yield pa.record_batch({name: matrix.ravel() for name, matrix in fields.items()})
