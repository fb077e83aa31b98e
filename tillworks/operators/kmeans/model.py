"""K-means model classes: centroids and fitted cluster statistics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tillworks.functions.columns import quoted
from tillworks.session import create_local_dataframe


@dataclass(frozen=True)
class Centroids:
    """Cluster centers ordered by cluster ID, each with one coordinate per feature."""

    features: Sequence[str]
    places: Sequence[Sequence[float]]

    def nearest(self) -> Column:
        """Return the ID of each row's nearest centroid. Ties go to the lowest ID. Features must be finite."""
        if not len(self.places):
            return lit(None).cast("int")
        candidates_sql = ", ".join(
            f"named_struct('distance', {self.squared_distance(center)}, 'cluster', {cluster})"
            for cluster, center in enumerate(self.places)
        )
        return expr(f"array_min(array({candidates_sql})).cluster")

    def assign(self, df: DataFrame, output_col: str = "cluster") -> DataFrame:
        """Add each row's cluster ID. This needs no shuffle and also works on streaming DataFrames."""
        return df.withColumn(output_col, self.nearest())

    def squared_distance(self, center: Sequence[float]) -> str:
        """Build the SQL expression for a row's squared Euclidean distance to ``center``."""
        coordinates = zip(self.features, center, strict=True)
        return " + ".join(
            f"pow({quoted(name)} - {float(coord)!r}D, 2)" for name, coord in coordinates
        )


@dataclass(frozen=True)
class Clustering:
    """A fitted model: its ``centroids`` and the mean, size and inertia of each resulting cluster."""

    centroids: Centroids
    means: np.ndarray
    sizes: np.ndarray
    inertias: np.ndarray

    @property
    def inertia(self) -> float:
        """The sum of squared distances from each point to its cluster mean."""
        return float(self.inertias.sum())

    def renumbered(self) -> Clustering:
        """Drop empty clusters and renumber the rest by ascending mean, so cluster IDs are stable across runs."""
        order = sorted(
            np.flatnonzero(self.sizes), key=lambda cluster: tuple(self.means[cluster])
        )
        centroids = Centroids(
            self.centroids.features,
            [self.centroids.places[cluster] for cluster in order],
        )
        return Clustering(
            centroids, self.means[order], self.sizes[order], self.inertias[order]
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``cluster`` with its mean, ``size`` and ``inertia``.

        Fitting runs to convergence, so the means reproduce the labels unless the iteration limit was reached.
        """
        rows = [
            (cluster, *mean, int(self.sizes[cluster]), float(self.inertias[cluster]))
            for cluster, mean in enumerate(self.means.tolist())
        ]
        features_ddl = ", ".join(
            f"{quoted(name)} double" for name in self.centroids.features
        )
        return create_local_dataframe(
            spark, rows, f"cluster int, {features_ddl}, size bigint, inertia double"
        )
