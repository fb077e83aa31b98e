"""Feature standardization using statistics computed on the training set."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tillworks.functions.columns import ColumnOrName, as_column, quoted
from tillworks.functions.numbers import all_finite


@dataclass(frozen=True)
class Scale:
    """The mean and divisor used to standardize a feature. ``mean`` is None if there were no training rows."""

    mean: float | None
    deviation: float

    def apply(self, value: ColumnOrName) -> Column:
        """Return the standardized value (z-score)."""
        return (as_column(value) - lit(self.mean).cast("double")) / self.deviation


@dataclass(frozen=True)
class Moments:
    """The row count, means and population covariances of a set of columns."""

    columns: list[str]
    rows: int
    means: list[float | None]
    covariances: np.ndarray

    def scale(self, column: str) -> Scale:
        """Return the column's mean and population standard deviation, using a divisor of 1 if it is constant."""
        index = self.columns.index(column)
        return Scale(
            self.means[index], float(np.sqrt(self.covariances[index, index])) or 1.0
        )

    def covariance(self, rows: Sequence[str], columns: Sequence[str]) -> np.ndarray:
        """Return the covariance submatrix for the given row and column names."""
        return self.covariances[
            np.ix_(
                *(
                    [self.columns.index(name) for name in axis]
                    for axis in (rows, columns)
                )
            )
        ]


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments in a single aggregation, using only rows where all ``columns`` are finite."""
    aliases = [f"x{index}" for index in range(len(columns))]
    numeric_df = df.selectExpr(
        *(f"double({quoted(column)})" for column in columns)
    ).toDF(*aliases)
    pairs = list(combinations_with_replacement(aliases, 2))
    row_count, means, has_variance, upper_triangle = (
        numeric_df.filter(all_finite(*aliases))
        .selectExpr(
            "count(*)",
            f"array({', '.join(f'avg({name})' for name in aliases)})",
            f"array({', '.join(f'min({name}) < max({name})' for name in aliases)})",
            f"array({', '.join(f'covar_pop({a}, {b})' for a, b in pairs)})",
        )
        .collect()[0]
    )
    covariances = np.zeros((len(aliases), len(aliases)))
    if row_count:
        covariances[np.triu_indices(len(aliases))] = upper_triangle
        # Floating-point error can give a constant column a tiny variance, which scaling would amplify.
        covariances = (covariances + np.triu(covariances, 1).T) * np.outer(
            has_variance, has_variance
        )
    return Moments(list(columns), row_count, means, covariances)
