"""Text similarity testing with MinHash signatures, Bayesian pruning and exact verification.

Pruning follows Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast similarity search"
(2012), using the variant that verifies the remaining candidates exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa

from tillworks.llm.batches import expand_ranges, counts_to_offsets
from tillworks.llm.words import TokenizedTexts, chain_hashes, count_pairs

# Number of signature bands compared per pruning step.
BANDS_PER_STEP = 4

# Number of shingles per matrix product when counting intersections.
SHINGLES_PER_PRODUCT = 4096


@dataclass(frozen=True)
class JaccardTest:
    """Links two texts if their shingles of ``shingle_words`` words have a Jaccard similarity of at least ``threshold``.

    Text is lowercased and split on whitespace. A text shorter than a shingle, even if empty, forms a single shingle.
    A pair becomes a candidate if any of its ``bands`` bands of ``band_size`` MinHash values matches, and is pruned once
    its probability of being linked falls below ``tolerance``. With the defaults, the false negative rate is below 1 in
    100,000 at the threshold and far lower above it; a lower threshold needs smaller bands. There are no false positives.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    tolerance: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 <= self.tolerance < 1):
            raise ValueError("threshold and tolerance must lie between 0 and 1")
        if min(self.shingle_words, self.bands, self.band_size) < 1:
            raise ValueError("the sizes must be positive")

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Return the low 16 bits of each MinHash value, in an array of shape ``(len(texts), bands, band_size)``."""
        words = TokenizedTexts.between_spaces(texts)
        text_indices, columns = self._shingles(words, words.hashes())
        hashes = (reduce(chain_hashes, columns) >> np.uint64(32)).astype(np.uint32)
        starts = np.searchsorted(text_indices, np.arange(len(texts)))
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(
            1 << 32, size=self.bands * self.band_size, dtype=np.uint32
        ) | np.uint32(1)
        min_hashes = np.stack(
            [
                np.minimum.reduceat(hashes * multiplier, starts)
                for multiplier in multipliers
            ],
            axis=1,
        )
        return min_hashes.astype(np.uint16).reshape(
            len(texts), self.bands, self.band_size
        )

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per text and band. Texts that match in a band share its key."""
        band_seeds = np.arange(self.bands, dtype=np.uint64) << np.uint64(16)
        return reduce(
            chain_hashes, np.moveaxis(signatures.astype(np.uint64), 2, 0), band_seeds
        ).view(np.int64)

    def prune(
        self, signatures: np.ndarray, bands: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Compare signatures incrementally and keep the ``pairs`` (a 2 x n index array) that may still be linked.

        ``bands`` holds the band in which each text is being compared. A pair that also matches in an earlier band is
        handled there instead, so it is verified and counted only once.
        """
        band_values = np.ascontiguousarray(np.moveaxis(signatures, 0, 2))
        match_counts = np.zeros(pairs.shape[1], np.int16)
        for start in range(0, self.bands, BANDS_PER_STEP):
            chunk = band_values[start : start + BANDS_PER_STEP]
            band_matches = (
                chunk.take(pairs[0], axis=2) == chunk.take(pairs[1], axis=2)
            ).sum(axis=1, dtype=np.int16)
            match_counts += band_matches.sum(axis=0, dtype=np.int16)
            is_earlier_band = (
                np.arange(start, start + len(chunk))[:, None] < bands[pairs[0]]
            )
            matched_earlier = (is_earlier_band & (band_matches == self.band_size)).any(
                axis=0
            )
            retained_indices = np.flatnonzero(
                ~matched_earlier
                & (match_counts >= self.least_matches[start + len(chunk)])
            )
            pairs = pairs[:, retained_indices]
            match_counts = match_counts[retained_indices]
        return pairs

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum match count that keeps the posterior at or above the tolerance, indexed by bands compared.

        With a uniform prior, m matches in n values give a Beta(m + 1, n - m + 1) posterior for the similarity. Its mass
        above the threshold t equals the probability of at most m successes in n + 1 trials with success probability t.
        """

        def compute_min_matches(num_hashes: int) -> int:
            trials = num_hashes + 1
            log_p = math.log(self.threshold)
            log_q = math.log1p(-self.threshold)
            pmf = (
                math.exp(
                    math.log(math.comb(trials, m)) + m * log_p + (trials - m) * log_q
                )
                for m in range(num_hashes)
            )
            return sum(posterior < self.tolerance for posterior in accumulate(pmf))

        return [
            compute_min_matches(num_bands * self.band_size)
            for num_bands in range(self.bands + 1)
        ]

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as text indices and shingle ids. Ids are not hashes, so they never collide."""
        words = TokenizedTexts.between_spaces(texts)
        text_indices, columns = self._shingles(words, words.codes.astype(np.int64) + 1)
        shingle_ids = reduce(
            lambda acc, codes: pd.factorize(acc * (len(words.vocabulary) + 1) + codes)[
                0
            ],
            columns,
        )
        return count_pairs(text_indices, shingle_ids)[:2]

    def linked(self, text_indices: np.ndarray, shingle_ids: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of the pairs that meet the threshold, for a small batch of texts indexed from 0."""
        sizes = np.bincount(text_indices)
        _, columns, doc_freqs = np.unique(
            shingle_ids, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[columns] > 1
        text_indices = text_indices[is_shared]
        columns = np.cumsum(doc_freqs > 1)[columns[is_shared]] - 1
        num_shared = np.sum(doc_freqs > 1)
        intersections = np.zeros((len(sizes), len(sizes)))
        for start in range(0, num_shared, SHINGLES_PER_PRODUCT):
            in_chunk = (columns >= start) & (columns < start + SHINGLES_PER_PRODUCT)
            incidence = np.zeros(
                (len(sizes), min(num_shared - start, SHINGLES_PER_PRODUCT)), np.float32
            )
            incidence[text_indices[in_chunk], columns[in_chunk] - start] = 1
            intersections += incidence @ incidence.T
        return (
            intersections / (sizes[:, None] + sizes - intersections) >= self.threshold
        )

    def _shingles(
        self, words: TokenizedTexts, values: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each shingle's text index, and one array of word values per shingle position. Short texts are zero-padded."""
        word_counts = words.per_text()
        offsets = counts_to_offsets(np.maximum(word_counts, self.shingle_words))
        padded = np.zeros(offsets[-1], values.dtype)
        padded[expand_ranges(offsets[:-1], word_counts)[1]] = values
        text_indices, shingle_starts = expand_ranges(
            offsets[:-1], np.diff(offsets) - self.shingle_words + 1
        )
        return text_indices, [
            padded[position:][shingle_starts] for position in range(self.shingle_words)
        ]
