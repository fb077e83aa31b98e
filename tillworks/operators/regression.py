"""Least-squares regression, fitted in a single aggregation and scored as a column expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    lit,
    raise_error,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tillworks.functions.columns import ColumnOrName, as_column
from tillworks.operators.encoding import encode_known_value
from tillworks.operators.scaling import Moments, Scale, compute_moments
from tillworks.sources.releases import latest_release, new_release

# Relative singular value cutoff below which the standardized features are treated as collinear.
COLLINEARITY = 1e-10


@dataclass(frozen=True)
class Term:
    """One feature of a linear model. ``labels`` lists a categorical column's values in encoding order."""

    column: str
    labels: list[str] | None
    scale: Scale
    weight: float

    @property
    def coefficient(self) -> float:
        """The weight per unit (or label code) of the unscaled feature."""
        return self.weight / self.scale.deviation

    def contribution(self, strict: bool) -> Column:
        """Return this feature's additive contribution to the prediction."""
        value = col(self.column)
        if self.labels:
            fallback = (
                raise_error(concat_ws(" ", lit(f"unknown {self.column}"), value))
                if strict
                else lit(0)
            )
            value = coalesce(encode_known_value(value, self.labels), fallback)
        return self.scale.apply(value) * self.weight


@dataclass(frozen=True)
class LinearModel:
    """A fitted model with the column names, label encodings and scaling needed to score raw rows.

    A model fitted on empty input has no ``target_mean`` and predicts null.
    """

    target: str
    target_mean: float | None
    terms: list[Term]
    training_rows: int

    @property
    def features(self) -> list[str]:
        """The feature column names."""
        return [term.column for term in self.terms]

    @property
    def coefficients(self) -> dict[str, float]:
        """The coefficient of each unscaled feature; empty if there were no training rows."""
        return {
            term.column: term.coefficient for term in self.terms if self.training_rows
        }

    @property
    def intercept(self) -> float | None:
        """The prediction when every unscaled feature is 0."""
        if not self.training_rows:
            return None
        return self.target_mean - sum(
            term.coefficient * term.scale.mean for term in self.terms
        )

    def prediction(self, strict: bool = False) -> Column:
        """Return the prediction expression for raw batch or streaming rows; null if any numeric feature is null.

        Null or unknown categories default to code 0, or raise an error if ``strict`` is set.
        """
        return sum(
            (term.contribution(strict) for term in self.terms),
            lit(self.target_mean).cast("double"),
        )

    def save(
        self,
        spark: SparkSession,
        folder: str,
        tables: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Save the model as JSON in a dedicated folder with any supporting tables, replacing the previous model."""
        with new_release(spark, folder) as release:
            release.write_all(tables or {})
            release.report["linear_model"] = asdict(self)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LinearModel:
        """Load the latest model saved in ``folder``."""
        model_dict = latest_release(spark, folder).report["linear_model"]
        terms = [
            Term(**{**term, "scale": Scale(**term["scale"])})
            for term in model_dict["terms"]
        ]
        return cls(**{**model_dict, "terms": terms})


def fit_linear_models(
    df: DataFrame,
    feature_sets: Sequence[Sequence[str]],
    target: str,
    labels: Mapping[str, Sequence[str]] | None = None,
) -> list[LinearModel]:
    """Fit a least-squares model with an intercept for each feature set, in a single pass.

    ``labels`` lists each categorical column's values in encoding order. Rows missing the target or any
    feature of any set are excluded. Collinear features yield the minimum-norm solution.
    """
    labels = {column: list(values) for column, values in (labels or {}).items()}
    columns = list(
        dict.fromkeys(column for features in feature_sets for column in features)
    )
    encoded = df.withColumns(
        {
            name: encode_known_value(name, labels[name])
            for name in columns
            if name in labels
        }
    )
    moments = compute_moments(encoded, [*columns, target])
    return [_solve(moments, features, target, labels) for features in feature_sets]


def error_metrics(actual: ColumnOrName, predicted: ColumnOrName) -> dict[str, Column]:
    """Return aggregate expressions for ``mean_error`` (actual minus predicted), ``mae``, ``mse``, ``rmse`` and ``r2``.

    ``r2`` is null when the actual values are constant.
    """
    actual = as_column(actual).cast("double")
    error = actual - as_column(predicted)
    mse = avg(error * error)
    return {
        "mean_error": avg(error),
        "mae": avg(F.abs(error)),
        "mse": mse,
        "rmse": sqrt(mse),
        "r2": when(F.min(actual) < F.max(actual), 1 - try_divide(mse, var_pop(actual))),
    }


def _solve(
    moments: Moments,
    features: Sequence[str],
    target: str,
    labels: Mapping[str, list[str]],
) -> LinearModel:
    """Solve the normal equations for the standardized features."""
    scales = [moments.scale(name) for name in features]
    stddevs = np.array([scale.deviation for scale in scales])
    feature_cov = moments.covariance(features, features) / np.outer(stddevs, stddevs)
    target_cov = moments.covariance(features, [target])[:, 0] / stddevs
    weights = np.linalg.lstsq(feature_cov, target_cov, rcond=COLLINEARITY)[0].tolist()
    terms = [
        Term(name, labels.get(name), scale, weight)
        for name, scale, weight in zip(features, scales, weights, strict=True)
    ]
    return LinearModel(target, moments.scale(target).mean, terms, moments.rows)
