"""Exact top-k search over sparse vectors with a block-max inverted index.

The indexed vectors are split into blocks, and each posting list stores its maximum term count per block (Ding and
Suel, 2011). Query terms are processed in batches of increasing size, high-weight and rare terms first (Turtle and
Flood, 1995). The block maxima bound the next batch's contribution to a vector's score, and the Cauchy-Schwarz
inequality bounds that of all remaining terms. Posting weights are computed only for candidates that can still reach
the k-th best score, and the final candidates are scored exactly.

Every process that runs queries holds the whole index, so weights are computed on demand to save memory. Each entry
stores its count, usually in one byte. Its weight is count * term weight / vector norm, rounded to a 32-bit float.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tillworks.llm.batches import expand_ranges, counts_to_offsets, find_key_runs

BLOCK_SIZE = 32

# Approximate number of postings read before the first top-k threshold is computed. The budget is multiplied by GROWTH after each batch.
FIRST_POSTINGS = 16_384
GROWTH = 2

# Scores are distributed round-robin over this many lanes per requested result, so two top scores rarely share a lane.
LANES_PER_RESULT = 32

# Scores are rounded so that identical vectors tie regardless of summation order.
DIGITS = 12

# Relative margin added to squared norms so that rounding cannot make an upper bound too low.
SLACK = 1e-12

# Bound on the relative error between a score computed from counts and one computed from rounded weights.
ROUNDING = 1e-7


class SparseRows(NamedTuple):
    """The positive entries of ``count`` vectors in COO format, sorted by row and then by term."""

    count: int
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class CountedRows(NamedTuple):
    """Term count vectors in CSR format, with terms sorted within each row and normalization divisors in ``lengths``."""

    starts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


class Postings(NamedTuple):
    """Posting lists sorted by term and then by vector. A cell holds the postings of one term in one block."""

    starts: np.ndarray
    vectors: np.ndarray
    counts: np.ndarray
    first_cells: np.ndarray
    cell_blocks: np.ndarray
    cell_maxima: np.ndarray

    @classmethod
    def of(cls, rows: CountedRows, term_count: int) -> Postings:
        """Build the postings with a blockwise counting sort. A global sort would need more memory than the result."""
        blocks = [
            slice(*bounds)
            for bounds in pairwise([*rows.starts[:-1:BLOCK_SIZE], rows.starts[-1]])
        ]
        posting_counters, cell_counters = np.zeros((2, term_count), np.int64)
        for block in blocks:
            np.add.at(posting_counters, rows.terms[block], 1)
            cell_counters[rows.terms[block]] += 1
        starts = counts_to_offsets(posting_counters)
        first_cells = counts_to_offsets(cell_counters)
        id_dtype = np.min_scalar_type(len(rows.lengths))
        vectors, counts = (
            np.empty(starts[-1], dtype) for dtype in (id_dtype, rows.counts.dtype)
        )
        cell_blocks, cell_maxima = (
            np.empty(first_cells[-1], dtype) for dtype in (id_dtype, rows.counts.dtype)
        )

        posting_counters[:], cell_counters[:] = starts[:-1], first_cells[:-1]
        for block_id, block in enumerate(blocks):
            order = rows.terms[block].argsort(kind="stable")
            row_sizes = np.diff(rows.starts[block_id * BLOCK_SIZE :][: BLOCK_SIZE + 1])
            sorted_terms = rows.terms[block][order]
            sorted_counts = rows.counts[block][order]
            run_starts = np.flatnonzero(np.diff(sorted_terms, prepend=-1))
            terms = sorted_terms[run_starts].astype(np.intp)
            doc_freqs = np.diff(run_starts, append=len(sorted_terms))
            posting_indices = expand_ranges(posting_counters[terms], doc_freqs)[1]
            cell_indices = cell_counters[terms]
            vectors[posting_indices], counts[posting_indices] = (
                block_id * BLOCK_SIZE
                + np.arange(len(row_sizes)).repeat(row_sizes)[order],
                sorted_counts,
            )
            cell_blocks[cell_indices], cell_maxima[cell_indices] = (
                block_id,
                np.maximum.reduceat(sorted_counts, run_starts),
            )
            posting_counters[terms] += doc_freqs
            cell_counters[terms] += 1
        return cls(starts, vectors, counts, first_cells, cell_blocks, cell_maxima)


@dataclass(frozen=True)
class BlockMaxIndex:
    """A forward index (``rows``) and an inverted index (``postings``) over the same vectors."""

    rows: CountedRows
    postings: Postings
    term_weights: np.ndarray
    vector_sizes: np.ndarray
    squared_lengths: np.ndarray

    @classmethod
    def build(cls, vectors: SparseRows) -> BlockMaxIndex:
        """Index vectors with arbitrary weights, which are stored in place of the counts."""
        starts = counts_to_offsets(np.bincount(vectors.rows, minlength=vectors.count))
        rows = CountedRows(
            starts, vectors.terms.copy(), vectors.weights.copy(), np.ones(vectors.count)
        )
        return cls.of_counts(rows, np.ones(vectors.terms.max(initial=-1) + 1))

    @classmethod
    def of_counts(cls, rows: CountedRows, term_weights: np.ndarray) -> BlockMaxIndex:
        """Index the rows without copying them. The bounds are tightest when similar vectors are adjacent."""
        row_slices = (slice(*bounds) for bounds in pairwise(rows.starts))
        weights = (
            _normalized_weights(
                rows.counts[row_slice], term_weights[rows.terms[row_slice]], norm
            )
            for row_slice, norm in zip(row_slices, rows.lengths, strict=True)
        )
        squared_norms = np.array([np.square(vector).sum() for vector in weights])
        return cls(
            rows,
            Postings.of(rows, len(term_weights)),
            term_weights,
            np.diff(rows.starts),
            squared_norms * (1 + SLACK),
        )

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of each query's top ``k`` vectors by dot product, breaking ties by lowest ID.

        If fewer than ``k`` vectors share a term with a query, the remaining scores in its row are 0.
        """
        vector_ids = np.zeros((queries.count, k), np.int64)
        scores = np.zeros((queries.count, k))
        dense_query = np.zeros(len(self.term_weights))
        query_mask = np.zeros(len(self.term_weights), bool)
        for run in find_key_runs(queries.rows):
            is_indexed = queries.terms[run] < len(dense_query)
            row = queries.rows[run.start]
            terms = queries.terms[run][is_indexed]
            weights = queries.weights[run][is_indexed]
            if len(terms):
                candidates = self._contenders(terms, weights, k)
                dense_query[terms], query_mask[terms] = weights, True
                exact_scores = self._products(candidates, dense_query, query_mask)
                query_mask[terms] = False
                top_k = (-exact_scores).argsort(kind="stable")[:k]
                vector_ids[row, : len(top_k)], scores[row, : len(top_k)] = (
                    candidates[top_k],
                    exact_scores[top_k],
                )
        return vector_ids, scores

    def _products(
        self, candidates: np.ndarray, dense_query: np.ndarray, query_mask: np.ndarray
    ) -> np.ndarray:
        """Compute each candidate's exact dot product with ``dense_query`` over the terms in ``query_mask``."""
        rows = self.rows
        sizes = self.vector_sizes[candidates]
        terms, counts = _concat_ranges(
            rows.starts[candidates],
            rows.starts[candidates + 1],
            rows.terms,
            rows.counts,
        )
        matches = _take_unchecked(query_mask, terms).nonzero()[0]
        stops = sizes.cumsum()
        products = np.zeros(len(terms))
        terms = _take_unchecked(terms, matches).astype(np.intp)
        norms = rows.lengths[candidates].repeat(_count_per_list(matches, stops))
        products[matches] = _take_unchecked(dense_query, terms) * _normalized_weights(
            _take_unchecked(counts, matches),
            _take_unchecked(self.term_weights, terms),
            norms,
        )
        return np.add.reduceat(products, stops - sizes).round(DIGITS)

    def _contenders(self, terms: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
        """Prune candidates by upper bound and return the rest once exact scoring is cheaper than reading more postings."""
        postings = self.postings
        starts = postings.starts[terms]
        sizes = postings.starts[terms + 1] - starts
        order = (sizes / weights**2).argsort()
        terms = terms[order]
        weights = weights[order]
        starts = starts[order]
        sizes = sizes[order]
        cumulative_sizes = sizes.cumsum()
        candidate_positions = np.empty(len(self.vector_sizes), np.intp)

        terms_read, budget = 0, FIRST_POSTINGS
        while True:
            batch = slice(
                terms_read, max(cumulative_sizes.searchsorted(budget), terms_read + 1)
            )
            query_weights = weights[batch]
            term_weights = self.term_weights[terms[batch]]
            terms_read = batch.stop
            query_residual_sq = weights[terms_read:].dot(weights[terms_read:])
            vector_indices, counts = _concat_ranges(
                starts[batch],
                starts[batch] + sizes[batch],
                postings.vectors,
                postings.counts,
            )
            vector_indices = vector_indices.astype(np.intp)
            if not batch.start:
                candidates, threshold = self._shortlist(
                    vector_indices,
                    (query_weights * term_weights).repeat(sizes[batch]) * counts,
                    query_residual_sq,
                    k,
                )
                scores = np.zeros(len(candidates))
                residuals_sq = _take_unchecked(self.squared_lengths, candidates)
            else:
                max_gains = self._greatest_gains(
                    terms[batch], query_weights * term_weights, candidates
                )
                retained = (
                    scores
                    + max_gains
                    + np.sqrt(query_residual_sq * np.abs(residuals_sq))
                    > threshold
                ).nonzero()[0]
                candidates = _take_unchecked(candidates, retained)
                scores = _take_unchecked(scores, retained)
                residuals_sq = _take_unchecked(residuals_sq, retained)

            is_candidate = np.zeros(len(candidate_positions), bool)
            is_candidate[candidates], candidate_positions[candidates] = True, np.arange(
                len(candidates)
            )
            matches = _take_unchecked(is_candidate, vector_indices).nonzero()[0]
            vector_indices = _take_unchecked(vector_indices, matches)
            matches_per_term = _count_per_list(matches, sizes[batch].cumsum())
            posting_weights = _normalized_weights(
                _take_unchecked(counts, matches),
                term_weights.repeat(matches_per_term),
                _take_unchecked(self.rows.lengths, vector_indices),
            )
            vector_indices = _take_unchecked(candidate_positions, vector_indices)
            np.add.at(
                scores,
                vector_indices,
                query_weights.repeat(matches_per_term) * posting_weights,
            )
            np.subtract.at(
                residuals_sq, vector_indices, posting_weights * posting_weights
            )

            threshold = max(threshold, _top_k_threshold(scores[scores > threshold], k))
            budget = budget * GROWTH
            retained = (
                scores + np.sqrt(query_residual_sq * np.abs(residuals_sq)) > threshold
            ).nonzero()[0]
            candidates = _take_unchecked(candidates, retained)
            scores = _take_unchecked(scores, retained)
            residuals_sq = _take_unchecked(residuals_sq, retained)
            if (
                terms_read == len(terms)
                or len(candidates) <= k
                or _take_unchecked(self.vector_sizes, candidates).sum() <= budget
            ):
                return candidates

    def _shortlist(
        self,
        holders: np.ndarray,
        contributions: np.ndarray,
        query_residual_sq: float,
        k: int,
    ) -> tuple[np.ndarray, float]:
        """Return the initial candidates and pruning threshold from approximate scores over the first batch of postings.

        ``holders`` is the vector ID of each posting, and ``query_residual_sq`` the squared norm of the remaining query weights.
        """
        approx_scores = np.zeros(len(self.vector_sizes))
        np.add.at(approx_scores, holders, contributions)
        approx_scores *= self._inverse_lengths
        threshold = _top_k_threshold(approx_scores, k) * (1 - 2 * ROUNDING)
        min_score = threshold - np.sqrt(query_residual_sq * self._greatest_square)
        return (
            approx_scores > min_score if min_score >= 0 else self.vector_sizes > 0
        ).nonzero()[0], threshold

    def _greatest_gains(
        self, terms: np.ndarray, weights_per_count: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the block-max upper bound on the contribution of ``terms`` to each candidate's score."""
        postings = self.postings
        block_count = len(self.vector_sizes) // BLOCK_SIZE + 1
        cell_starts = postings.first_cells[terms]
        cell_stops = postings.first_cells[terms + 1]
        blocks, maxima = _concat_ranges(
            cell_starts, cell_stops, postings.cell_blocks, postings.cell_maxima
        )
        block_bounds = np.bincount(
            blocks,
            (weights_per_count * (1 + ROUNDING)).repeat(cell_stops - cell_starts)
            * maxima,
            block_count,
        )
        return _take_unchecked(
            block_bounds, candidates // BLOCK_SIZE
        ) * _take_unchecked(self._inverse_lengths, candidates)

    @cached_property
    def _inverse_lengths(self) -> np.ndarray:
        return 1 / np.where(self.vector_sizes, self.rows.lengths, np.inf)

    @cached_property
    def _greatest_square(self) -> float:
        return self.squared_lengths.max(initial=0)


def _normalized_weights(
    counts: np.ndarray, term_weights: np.ndarray, norms: np.ndarray
) -> np.ndarray:
    return (counts * term_weights / norms).astype(np.float32).astype(float)


def _top_k_threshold(scores: np.ndarray, k: int) -> float:
    """Return a threshold that ``k`` scores exceed even after rounding, or 0. Large inputs are reduced to lane maxima first."""
    lane_count = LANES_PER_RESULT * k
    if len(scores) > 2 * lane_count:
        aligned_size = len(scores) // lane_count * lane_count
        scores = np.concatenate(
            [
                scores[:aligned_size].reshape(-1, lane_count).max(axis=0),
                scores[aligned_size:],
            ]
        )
    return (
        max(np.partition(scores, -k)[-k] - 2 * 10.0**-DIGITS, 0.0)
        if len(scores) >= k
        else 0.0
    )


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` without bounds checking, which is twice as fast. The indices must be valid."""
    return values.take(indices, mode="wrap")


def _count_per_list(indices: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Count the sorted ``indices`` that fall in each of the consecutive lists with end offsets ``stops``."""
    counts = indices.searchsorted(stops)
    counts[1:] = counts[1:] - counts[:-1]
    return counts


def _concat_ranges(
    starts: np.ndarray, stops: np.ndarray, *arrays: np.ndarray
) -> list[np.ndarray]:
    """Concatenate the given ranges of each array. For long ranges, this is much faster than fancy indexing."""
    slices = list(map(slice, starts.tolist(), stops.tolist()))
    return [
        np.frombuffer(b"".join([view[span] for span in slices]), view.format)
        for view in map(memoryview, arrays)
    ]
