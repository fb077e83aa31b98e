"""Silhouette scores using squared Euclidean distance.

A point's mean squared distance to a cluster equals its squared distance to the cluster mean plus the cluster
variance. The exact silhouette is therefore a column expression and needs no pairwise distances.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    expr,
    lit,
    when,
    zeroifnull,
)

from tillworks.operators.kmeans.model import Clustering


def with_silhouette(
    df: DataFrame, model: Clustering, output_col: str = "silhouette"
) -> DataFrame:
    """Add the ``cluster`` and silhouette score (-1 to 1) to the points the model was fitted on.

    The score is 0 for a point in a singleton cluster, and for all points if there is only one cluster.
    """
    distances = [
        expr(model.centroids.squared_distance(mean)) + float(inertia / size)
        for mean, size, inertia in zip(
            model.means, model.sizes, model.inertias, strict=True
        )
    ]
    intra = [lit(None).cast("double")]
    inter = [lit(None).cast("double")]
    for cluster, (distance, size) in enumerate(
        zip(distances, model.sizes, strict=True)
    ):
        inter.append(when(col("cluster") != cluster, distance))
        if size > 1:
            intra.append(
                when(col("cluster") == cluster, distance * float(size / (size - 1)))
            )
    distances_df = model.centroids.assign(df).withColumns(
        {"_own": coalesce(*intra), "_other": array_min(array(*inter))}
    )
    silhouette = expr("coalesce(try_divide(_other - _own, greatest(_own, _other)), 0D)")
    return distances_df.withColumn(output_col, silhouette).drop("_own", "_other")


def mean_silhouettes(df: DataFrame, models: Sequence[Clustering]) -> list[float]:
    """Compute each model's mean silhouette score on the same points in a single pass. Empty input scores 0."""
    score_cols = [f"_silhouette_{index}" for index in range(len(models))]
    for name, model in zip(score_cols, models, strict=True):
        df = with_silhouette(df, model, name)
    return list(df.agg(*(zeroifnull(avg(name)) for name in score_cols)).first())
