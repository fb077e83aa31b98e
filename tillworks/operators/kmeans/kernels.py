"""NumPy kernels that each task runs on its partition of the points.

Each Arrow batch has a ``weight``, a random ``draw`` and one column per feature.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from tillworks.session import ship_with_tasks

TOTALS_SCHEMA = "run bigint, cluster bigint, totals array<double>"
SAMPLE_SCHEMA = "run bigint, priority double, place array<double>"

# Indices into a cluster's totals array. The weighted feature sums start at index SUMS.
WEIGHT, COST, SUMS = range(3)

# The feature names and current centroids of one run.
Step = tuple[Sequence[str], np.ndarray]


def nearest(
    coordinates: Sequence[np.ndarray], centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of and squared distance to each point's nearest centroid. Ties go to the lowest index."""
    labels = np.zeros(len(coordinates[0]), np.int32)
    min_distances = np.full(len(labels), np.inf)
    distances = np.empty(len(labels))
    diff = np.empty(len(labels))
    for cluster, center in enumerate(centroids):
        np.square(np.subtract(coordinates[0], center[0], out=diff), out=distances)
        for values, coord in zip(coordinates[1:], center[1:], strict=True):
            distances += np.square(np.subtract(values, coord, out=diff), out=diff)
        # Cluster IDs only increase, so taking the maximum relabels closer points without per-point branching.
        np.maximum(labels, (distances < min_distances) * np.int32(cluster), out=labels)
        np.minimum(min_distances, distances, out=min_distances)
    return labels.astype(np.intp), min_distances


@ship_with_tasks
def cluster_totals(
    steps: Sequence[Step], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign points to clusters for every run, and emit one row of partial totals per non-empty cluster."""
    totals = [
        np.zeros((len(centroids), SUMS + len(features)))
        for features, centroids in steps
    ]
    for batch in batches:
        columns = {name: batch[name].to_numpy() for name in batch.schema.names}
        weights = columns.pop("weight")
        weighted = {name: weights * values for name, values in columns.items()}
        for (features, centroids), run_totals in zip(steps, totals, strict=True):
            labels, distances = nearest([columns[name] for name in features], centroids)
            for index, measure in enumerate(
                [weights, weights * distances, *(weighted[name] for name in features)]
            ):
                run_totals[:, index] += np.bincount(labels, measure, len(centroids))
    rows = [
        {"run": run, "cluster": cluster, "totals": row}
        for run, run_totals in enumerate(totals)
        for cluster, row in enumerate(run_totals.tolist())
        if row[WEIGHT]
    ]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def cluster_means(centroids: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Compute each cluster's mean. A zero-cost cluster (empty, or exactly on its centroid) keeps its centroid."""
    return np.divide(
        totals[:, SUMS:],
        totals[:, [WEIGHT]],
        out=centroids.copy(),
        where=totals[:, [COST]] > 0,
    )


@ship_with_tasks
def far_points(
    chosen: Sequence[tuple[Sequence[str], np.ndarray]],
    count: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sample ``count`` points per run, in proportion to weight times squared distance to the nearest chosen center.

    Each point's priority is an exponential variate divided by its sampling weight. The lowest priorities
    across all tasks form a weighted sample without replacement (Efraimidis and Spirakis, 2006).
    """
    reservoirs = [np.empty((0, 1 + len(features))) for features, _ in chosen]
    for batch in batches:
        variates = batch["draw"].to_numpy() / batch["weight"].to_numpy()
        for run, (features, centers) in enumerate(chosen):
            coordinates = [batch[name].to_numpy() for name in features]
            distances = (
                nearest(coordinates, centers)[1]
                if len(centers)
                else np.ones(len(batch))
            )
            is_new = distances > 0
            candidates = np.column_stack(
                [
                    variates[is_new] / distances[is_new],
                    *(col[is_new] for col in coordinates),
                ]
            )
            merged = np.concatenate([reservoirs[run], candidates])
            reservoirs[run] = merged[np.argsort(merged[:, 0])[:count]]
    rows = [
        {"run": run, "priority": priority, "place": point}
        for run, sample in enumerate(reservoirs)
        for priority, *point in sample.tolist()
    ]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)
