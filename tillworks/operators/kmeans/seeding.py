"""Starting centroids by k-means|| (Bahmani et al., "Scalable K-Means++", 2012).

A few passes oversample candidate centroids and weigh each by the points nearest to it. Their number
does not depend on the size of the data, so many k-means++ starts can be drawn from them at no cost to
the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillworks.operators.kmeans.kernels import WEIGHT, cluster_means
from tillworks.operators.kmeans.points import WeightedPoints

SAMPLING_PASSES = 3
CANDIDATES_PER_PASS = 128
CANDIDATE_ITERATIONS = 50


@dataclass(frozen=True)
class CentroidCandidates:
    """Weighted places that stand in for all points while starts are drawn."""

    places: np.ndarray
    weights: np.ndarray

    def starts(self, k: int, count: int, seed: int) -> list[np.ndarray]:
        """Several k-means++ starts. Equal ones would take the same course, and are returned once."""
        if len(self.places) <= k:
            return [self.places]
        random = np.random.default_rng([seed, k])
        found = (
            np.unique(self._settle(self._spread(k, random)), axis=0)
            for _ in range(count)
        )
        return list({start.tobytes(): start for start in found}.values())

    def _distances(self, centroids: np.ndarray) -> np.ndarray:
        return sum(
            np.square(at[:, None] - axis)
            for at, axis in zip(centroids.T, self.places.T, strict=True)
        )

    def _spread(self, k: int, random: np.random.Generator) -> np.ndarray:
        """Greedy k-means++: draw a few far candidates for each centroid and keep the most useful."""
        picks = [random.choice(len(self.places), p=self.weights / self.weights.sum())]
        closest = self._distances(self.places[picks])[0]
        while len(picks) < k:
            odds = closest * self.weights
            trials = random.choice(
                len(self.places), 2 + int(np.log(k)), p=odds / odds.sum()
            )
            outcomes = np.minimum(closest, self._distances(self.places[trials]))
            best = np.argmin(outcomes @ self.weights)
            picks.append(trials[best])
            closest = outcomes[best]
        return self.places[picks]

    def _settle(self, centroids: np.ndarray) -> np.ndarray:
        for _ in range(CANDIDATE_ITERATIONS):
            labels = self._distances(centroids).argmin(axis=0)
            shares = (labels == np.arange(len(centroids))[:, None]) * self.weights
            sizes = shares.sum(axis=1, keepdims=True)
            means = np.divide(
                shares @ self.places, sizes, out=centroids.copy(), where=sizes > 0
            )
            if np.array_equal(means, centroids):
                break
            centroids = means
        return centroids


def sample_candidates(
    points: WeightedPoints, feature_sets: Sequence[Sequence[str]], largest_k: int
) -> list[CentroidCandidates]:
    """Candidates for each set of features: at least ``largest_k``, unless there are fewer distinct points."""
    places = [np.empty((0, len(features))) for features in feature_sets]
    passes = 0
    while passes < SAMPLING_PASSES or min(map(len, places)) < largest_k:
        wanting = [
            run
            for run, found in enumerate(places)
            if passes < SAMPLING_PASSES or len(found) < largest_k
        ]
        chosen = [(feature_sets[run], places[run]) for run in wanting]
        samples = points.sample_far(chosen, max(CANDIDATES_PER_PASS, 2 * largest_k))
        if not any(map(len, samples)):
            break
        for run, sample in zip(wanting, samples, strict=True):
            places[run] = np.concatenate([places[run], sample])
        passes += 1

    steps = [*zip(feature_sets, places, strict=True)]
    return [
        CentroidCandidates(cluster_means(found, totals), totals[:, WEIGHT])
        for found, totals in zip(places, points.cluster_totals(steps), strict=True)
    ]
