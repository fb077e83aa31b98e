"""Vantage-point trees (Yianilos, 1993) with batched nearest-neighbour search."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillworks.llm.batches import find_key_runs

# Relative tolerance for floating-point error in pruning bounds and distance estimates.
ROUNDING_TOLERANCE = 1e-12

PAIR_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class VantagePointTree:
    """A complete binary tree. At node ``n``, points within ``radii[n]`` of ``vantages[n]`` go to child ``2n + 1``."""

    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, num_leaves: int
    ) -> tuple[VantagePointTree, np.ndarray]:
        """Build about ``num_leaves`` leaves by median splits. Return the tree and the point indices in leaf order."""
        num_leaves = 1 << max(min(num_leaves, len(points)), 1).bit_length() - 1
        order = np.arange(len(points))
        vantages = np.zeros((num_leaves - 1, points.shape[1]))
        radii = np.zeros(num_leaves - 1)
        for node in range(num_leaves - 1):
            node_slice = _subtree_slice(node, len(points))
            node_points = points[order[node_slice]]
            # Use the point farthest from the centroid, since an outlier gives the widest spread of distances.
            vantages[node] = node_points[
                euclidean_distances(node_points, node_points.mean(axis=0)).argmax()
            ]
            distances = euclidean_distances(node_points, vantages[node])
            ranking = np.argsort(distances, kind="stable")
            order[node_slice] = order[node_slice][ranking]
            radii[node] = distances[
                ranking[
                    _subtree_slice(2 * node + 1, len(points)).stop
                    - node_slice.start
                    - 1
                ]
            ]
        return cls(vantages, radii), order

    def home_leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the 0-based index of the leaf that each point falls into."""
        nodes = np.zeros(len(points), np.int64)
        for _ in range(len(self.radii).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    euclidean_distances(points, self.vantages[nodes])
                    > self.radii[nodes]
                )
            )
        return nodes - len(self.radii)

    def leaves_within(
        self, queries: np.ndarray, search_radii: np.ndarray, factor: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the queries that must scan it.

        By the triangle inequality, a query's distance to a node's boundary is a lower bound on its distance to any
        point on the other side. A subtree is pruned if ``factor`` times this bound exceeds the query's search radius.
        The caller may reduce ``search_radii`` in place during iteration.
        """
        stack = [(0, np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            node, query_indices, bounds = stack.pop()
            in_range = ~(bounds * factor > search_radii[query_indices])
            query_indices = query_indices[in_range]
            bounds = bounds[in_range]
            if len(query_indices) and node >= len(self.radii):
                yield node - len(self.radii), query_indices
            elif len(query_indices):
                distances = euclidean_distances(
                    queries[query_indices], self.vantages[node]
                )
                radius = self.radii[node]
                for child, gap in (
                    (2 * node + 1, distances - radius),
                    (2 * node + 2, radius - distances),
                ):
                    stack.append(
                        (
                            child,
                            query_indices,
                            np.maximum(
                                bounds, gap - ROUNDING_TOLERANCE * (distances + radius)
                            ),
                        )
                    )


@dataclass(frozen=True)
class Shard:
    """A vantage-point tree with its points and their ids, stored in leaf order."""

    tree: VantagePointTree
    ids: np.ndarray
    points: np.ndarray

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        search_radii: np.ndarray,
        k: int,
        factor: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of each query's ``k`` nearest points within its search radius.

        Distances are padded with NaN when fewer than ``k`` points are found.
        """
        ids, distances, search_radii = (
            np.zeros((len(queries), k), np.int64),
            np.full((len(queries), k), np.nan),
            search_radii.copy(),
        )

        def scan_leaf(leaf: int, query_indices: np.ndarray) -> None:
            leaf_slice = _subtree_slice(len(self.tree.radii) + leaf, len(self.ids))
            leaf_distances = _distances_within(
                queries[query_indices],
                self.points[leaf_slice],
                search_radii[query_indices],
            )
            leaf_distances[query_ids[query_indices, None] == self.ids[leaf_slice]] = (
                np.nan
            )
            has_candidates = (leaf_distances >= 0).any(axis=1)
            query_indices = query_indices[has_candidates]
            candidate_distances = np.hstack(
                [distances[query_indices], leaf_distances[has_candidates]]
            )
            candidate_ids = np.hstack(
                [
                    ids[query_indices],
                    np.tile(self.ids[leaf_slice], (len(query_indices), 1)),
                ]
            )
            top_k = np.lexsort((candidate_ids, candidate_distances))[:, :k]
            ids[query_indices], distances[query_indices] = np.take_along_axis(
                candidate_ids, top_k, 1
            ), np.take_along_axis(candidate_distances, top_k, 1)
            search_radii[query_indices] = np.fmin(
                search_radii[query_indices], distances[query_indices, -1]
            )

        primary_leaves = self.tree.home_leaves(queries)
        query_order = np.argsort(primary_leaves)
        for run in find_key_runs(primary_leaves[query_order]):
            scan_leaf(int(primary_leaves[query_order[run.start]]), query_order[run])
        for leaf, query_indices in self.tree.leaves_within(
            queries, search_radii, factor
        ):
            scan_leaf(leaf, query_indices[primary_leaves[query_indices] != leaf])
        return ids, distances


def euclidean_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the row-wise Euclidean distances from ``points`` to ``others``, which may be a single point."""
    return np.sqrt(np.square(points - others).sum(axis=1))


def _distances_within(
    queries: np.ndarray, points: np.ndarray, search_radii: np.ndarray
) -> np.ndarray:
    """Return exact distances for the pairs estimated to be within the search radius, and NaN for the rest.

    The estimate uses a matrix product, which is fast but loses precision to floating-point cancellation.
    """
    squared_norms = np.square(queries).sum(axis=1)[:, None] + np.square(points).sum(
        axis=1
    )
    pairs = np.argwhere(
        ~(
            squared_norms * (1 - ROUNDING_TOLERANCE) - 2 * queries @ points.T
            > np.square(search_radii)[:, None]
        )
    )
    distances = np.full(squared_norms.shape, np.nan)
    for rows, columns in (
        batch.T for batch in np.array_split(pairs, len(pairs) // PAIR_BATCH_SIZE + 1)
    ):
        distances[rows, columns] = euclidean_distances(queries[rows], points[columns])
    return distances


def _subtree_slice(node: int, num_points: int) -> slice:
    """Return the slice of the leaf-ordered points that belongs to a node's subtree."""
    level = (node + 1).bit_length() - 1
    position = node + 1 - (1 << level)
    return slice(position * num_points >> level, (position + 1) * num_points >> level)
