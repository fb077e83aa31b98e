"""A run-length Burrows-Wheeler transform (BWT) index for computing the matching statistics of passages.

The index stores a few integers per BWT run, including the text positions at both ends of the run
(Gagie, Navarro and Prezza, "Fully functional suffix trees and optimal text searching in BWT-runs bounded space",
2020). The more repetitive the passages, the fewer runs there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillworks.llm.batches import counts_to_offsets


@dataclass(frozen=True)
class RunIndex:
    """A run-length BWT index over the passages concatenated in ``text``.

    Each passage ends with a unique terminator, whose position is in ``ends``. The other arrays have one entry per
    run: its first row, the LF mapping of that row, and the text positions of the symbols in its first and last rows.
    """

    text: bytes
    ends: np.ndarray
    first_rows: np.ndarray
    targets: np.ndarray
    head_samples: np.ndarray
    tail_samples: np.ndarray

    @classmethod
    def build(cls, passages: Sequence[bytes]) -> RunIndex:
        """Build the index from the suffix array, keeping only the samples at run boundaries."""
        text = b"\0".join([*passages, b""])
        ends = counts_to_offsets([len(passage) + 1 for passage in passages])[1:] - 1
        symbols = np.frombuffer(text, np.uint8).astype(np.int64) + len(ends)
        symbols[ends] = np.arange(len(ends))
        bwt_positions = (build_suffix_array(symbols) - 1) % len(text)
        bwt = symbols[bwt_positions]
        first_rows = np.flatnonzero(np.diff(bwt, prepend=-1))
        run_lengths = np.diff(first_rows, append=len(text))
        symbol_order = _sort_with_indices(bwt[first_rows])[1]
        targets = np.empty_like(first_rows)
        targets[symbol_order] = counts_to_offsets(run_lengths[symbol_order])[:-1]
        return cls(
            text,
            ends,
            first_rows,
            targets,
            bwt_positions[first_rows],
            bwt_positions[first_rows + run_lengths - 1],
        )

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each position of ``text``.

        All passages are streamed backwards through the LF mapping together. Each stream tracks its longest common
        prefix (LCP) with the rows above and below. Within a run those rows are preceded by the same symbol, so both
        LCPs grow by one. At a run boundary the neighbour changes and is identified from the samples.
        """
        head_lcps, tail_lcps = self._matches_across_runs()
        last_rows = np.append(self.first_rows[1:], len(self.text)) - 1
        run_table = np.stack(
            [self.first_rows, last_rows, self.targets, head_lcps, tail_lcps], axis=1
        ).astype(np.int32)
        first_rows = run_table[:, 0].copy()

        lengths = np.diff(self.ends, prepend=-1) - 1
        # Terminators sort before all bytes, so a passage's index is also the starting row of its stream.
        rows = np.argsort(-lengths, kind="stable").astype(np.int32)
        ends = self.ends[rows]
        active_counts = np.searchsorted(-lengths[rows], -np.arange(lengths.max()))
        match_lengths = np.zeros(len(self.text), np.int32)
        lcp_above = lcp_below = np.zeros(len(rows), np.int32)
        for step, n_active in enumerate(active_counts, start=1):
            rows = rows[:n_active]
            first, last, target, head_lcp, tail_lcp = run_table.take(
                first_rows.searchsorted(rows, "right") - 1, 0
            ).T
            lcp_above = np.where(rows == first, head_lcp, lcp_above[:n_active] + 1)
            lcp_below = np.where(rows == last, tail_lcp, lcp_below[:n_active] + 1)
            match_lengths[ends[:n_active] - step] = np.maximum(lcp_above, lcp_below)
            rows = target + rows - first
        return match_lengths

    def _matches_across_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Compute LCP lengths at run boundaries, where the LF mapping puts one run's head just below another's tail."""
        order = _sort_with_indices(self.targets)[1]
        lcp = self._common_lengths(
            self.tail_samples[order[:-1]], self.head_samples[order[1:]]
        )
        head_lcps = np.zeros_like(order)
        tail_lcps = np.zeros_like(order)
        head_lcps[order[1:]], tail_lcps[order[:-1]] = lcp, lcp
        return head_lcps, tail_lcps

    def _common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length for each pair of positions, comparing eight bytes at a time up to a terminator."""
        words = sliding_uint64_words(self.text + bytes(8))
        suffix_lengths = np.repeat(
            self.ends, np.diff(self.ends, prepend=-1)
        ) - np.arange(len(self.text))
        lcp = np.minimum(suffix_lengths[left], suffix_lengths[right])
        pending, offset = np.flatnonzero(lcp), 0
        while len(pending):
            diff_bits = words[left[pending] + offset] ^ words[right[pending] + offset]
            mismatched = pending[diff_bits > 0]
            trailing_zeros = np.bitwise_count((diff_bits - np.uint64(1)) & ~diff_bits)[
                diff_bits > 0
            ]
            lcp[mismatched] = np.minimum(
                lcp[mismatched], trailing_zeros.astype(np.int64) // 8 + offset
            )
            offset += 8
            pending = pending[lcp[pending] > offset]
        return lcp


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The sequence must end in a unique symbol."""
    size = len(symbols)
    ranks = symbols.copy()
    prefix_length = 1
    while True:
        keys = ranks << int(ranks.max()).bit_length()
        keys[:-prefix_length] |= ranks[prefix_length:]
        keys, order = _sort_with_indices(keys)
        new_ranks = np.cumsum(keys[1:] != keys[:-1])
        if size == 1 or new_ranks[-1] == size - 1:
            return order
        ranks[order[0]], ranks[order[1:]] = 0, new_ranks
        prefix_length *= 2


def sliding_uint64_words(data: bytes) -> np.ndarray:
    """Return the little-endian 64-bit word at each offset with at least eight bytes remaining."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort non-negative keys and return them with their original indices.

    When a key and its index fit in one int64, sorting the packed values is several times faster than an argsort.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1
