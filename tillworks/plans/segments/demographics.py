"""Mall customers joined to their spending scores, as features for clustering."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from tillworks.functions.numbers import all_finite, finite_or_null
from tillworks.operators.kmeans import Clustering, fit_kmeans
from tillworks.session import create_local_dataframe

FEATURES = ("age", "annual_income", "spending_score")

FEATURE_SETS = {
    "age_score": ("age", "spending_score"),
    "income_score": ("annual_income", "spending_score"),
    "full": FEATURES,
}

# Number of segments for each feature set, chosen with the elbow method.
SEGMENT_COUNTS = {"age_score": 4, "income_score": 5, "full": 6}


def is_complete() -> Column:
    """Return a predicate that is true when all three features are non-null and finite."""
    return all_finite(*FEATURES)


def distinct_scores(customers: DataFrame, scores: DataFrame) -> DataFrame:
    """Return distinct rows of customer id, age, income and spending score, treating NaN and infinity as null.

    Both sides are deduplicated before the join so that duplicates cannot cause fan-out.
    """
    ages = customers.select("customer_id", "age").distinct()
    cleaned_cols = (
        finite_or_null(name).alias(name) for name in ("annual_income", "spending_score")
    )
    return ages.join(
        scores.select("customer_id", *cleaned_cols).distinct(), "customer_id"
    )


def profiles(customers: DataFrame, scores: DataFrame, how: str = "inner") -> DataFrame:
    """Join scores to customer records without deduplicating. A ``left`` join keeps unmatched scores."""
    return scores.join(customers, "customer_id", how).select(
        "id", "customer_id", "name", "gender", *FEATURES
    )


def fit_elbow(
    points: DataFrame, max_k: int = 10, seed: int = 42
) -> dict[tuple[str, int], Clustering]:
    """Fit k-means for every feature set and every k up to ``max_k``, sharing passes over the data."""
    param_grid = [(name, k) for name in FEATURE_SETS for k in range(1, max_k + 1)]
    models = fit_kmeans(
        points, [(FEATURE_SETS[name], k) for name, k in param_grid], seed
    )
    return dict(zip(param_grid, models, strict=True))


def elbow_table(
    spark: SparkSession, models: Mapping[tuple[str, int], Clustering]
) -> DataFrame:
    """Return the inertia of each model. Once inertia levels off, additional segments add little."""
    rows = [
        (name, k, int(model.sizes.sum()), model.inertia)
        for (name, k), model in models.items()
    ]
    return create_local_dataframe(
        spark, rows, "feature_set string, k int, n_points bigint, inertia double"
    )
