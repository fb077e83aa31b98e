"""Lloyd's algorithm on the full dataset, fitting multiple models at once."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, islice

import numpy as np
from pyspark.sql import DataFrame

from tillworks.operators.kmeans.kernels import COST, WEIGHT, cluster_means
from tillworks.operators.kmeans.model import Centroids, Clustering
from tillworks.operators.kmeans.points import WeightedPoints, cached_points
from tillworks.operators.kmeans.seeding import sample_candidates

MAX_ITERATIONS = 500

# Initializations are compared once no centroid's squared shift exceeds this fraction of its cluster's variance.
START_TOLERANCE = 1e-4

# Scales updates that continue in the same direction. Below 2, every update still reduces the cost.
OVER_RELAXATION_FACTOR = 1.9


def fit_kmeans(
    df: DataFrame,
    model_specs: Sequence[tuple[Sequence[str], int]],
    seed: int = 42,
    num_inits: int = 10,
    max_iterations: int = MAX_ITERATIONS,
) -> list[Clustering]:
    """Fit one model per ``(features, k)`` on the unscaled rows, with clusters numbered by ascending mean.

    Each of the ``num_inits`` k-means++ initializations is refined on all rows, and the one with the lowest
    inertia continues until assignments stop changing. Rows missing any feature are excluded. A model has
    fewer than k clusters only if there are fewer than k distinct points.
    """
    if num_inits < 1 or any(k < 1 for _, k in model_specs):
        raise ValueError("k and the number of starts must be at least 1")
    feature_sets = list(dict.fromkeys(tuple(features) for features, _ in model_specs))
    with cached_points(
        df, [name for features in feature_sets for name in features], seed
    ) as points:
        samples = sample_candidates(
            points, feature_sets, max(k for _, k in model_specs)
        )
        candidates = dict(zip(feature_sets, samples, strict=True))
        inits = [
            [
                Centroids(features, centers)
                for centers in candidates[tuple(features)].starts(k, num_inits, seed)
            ]
            for features, k in model_specs
        ]
        trials = iter(
            _run_lloyd_iterations(
                points, list(chain(*inits)), START_TOLERANCE, max_iterations, free=True
            )
        )
        best_models = [
            min(islice(trials, len(spec_inits)), key=lambda model: model.inertia)
            for spec_inits in inits
        ]
        best_centroids = [
            Centroids(model.centroids.features, model.means) for model in best_models
        ]
        models = _run_lloyd_iterations(
            points, best_centroids, 0.0, max_iterations, free=True
        )
    return [model.renumbered() for model in models]


def refine_centroids(
    df: DataFrame, initial_centroids: Centroids, max_iterations: int = MAX_ITERATIONS
) -> Clustering:
    """Refine centroids until assignments stop changing. Cluster IDs are preserved and empty clusters do not move."""
    with cached_points(df, initial_centroids.features) as points:
        return _run_lloyd_iterations(
            points, [initial_centroids], 0.0, max_iterations, free=False
        )[0]


def _run_lloyd_iterations(
    points: WeightedPoints,
    inits: Sequence[Centroids],
    tolerance: float,
    max_iterations: int,
    free: bool,
) -> list[Clustering]:
    """Run Lloyd's algorithm from each initialization, updating all unconverged runs in each pass.

    If ``free`` is set, empty clusters are reseeded at distant points and updates use over-relaxation.
    """
    if max_iterations < 1:
        raise ValueError("max_iterations must be at least 1")
    models: dict[int, Clustering] = {}
    active_runs = {
        run: (init.features, np.array(init.places, float))
        for run, init in enumerate(inits)
    }
    previous_shifts = dict.fromkeys(active_runs, 0.0)
    for _ in range(max_iterations):
        totals_by_run = dict(
            zip(
                active_runs,
                points.cluster_totals(list(active_runs.values())),
                strict=True,
            )
        )
        for run, totals in totals_by_run.items():
            features, centers = active_runs.pop(run)
            model = models[run] = _build_clustering(features, centers, totals)
            nonempty_means = model.means[model.sizes > 0]
            shift = model.means - centers
            if free and len(nonempty_means) < len(centers):
                (replacements,) = points.sample_far(
                    [(features, nonempty_means)], len(centers) - len(nonempty_means)
                )
                active_runs[run], shift = (
                    features,
                    np.concatenate([nonempty_means, replacements]),
                ), 0.0
            elif not _has_converged(model, centers, tolerance):
                over_relax = free and np.sum(shift * previous_shifts[run]) > 0
                active_runs[run] = (
                    features,
                    (
                        centers + OVER_RELAXATION_FACTOR * shift
                        if over_relax
                        else model.means
                    ),
                )
            previous_shifts[run] = shift
        if not active_runs:
            break
    return [models[run] for run in range(len(inits))]


def _has_converged(model: Clustering, centers: np.ndarray, tolerance: float) -> bool:
    """Return whether every mean matches its centroid, within the tolerance or a distributed sum's rounding error."""
    sq_shifts = np.square(model.means - centers).sum(axis=1)
    rounding_error = 1e-28 * np.square(centers).sum(axis=1)
    return bool(
        np.all(
            (sq_shifts - rounding_error) * model.sizes
            <= (tolerance + 1e-28) * model.inertias
        )
    )


def _build_clustering(
    features: Sequence[str], centers: np.ndarray, totals: np.ndarray
) -> Clustering:
    sizes, costs = totals[:, WEIGHT], totals[:, COST]
    means = cluster_means(centers, totals)
    inertias = np.maximum(costs - sizes * np.square(means - centers).sum(axis=1), 0)
    return Clustering(
        Centroids(list(features), centers.tolist()), means, sizes, inertias
    )
