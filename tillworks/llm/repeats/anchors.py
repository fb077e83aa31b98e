"""Assign each sliding window of a text an anchor (minimizer) that depends only on the window's bytes."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tillworks.llm.batches import counts_to_offsets
from tillworks.llm.repeats.run_index import sliding_uint64_words

# Number of windows hashed per batch, small enough to keep the arrays in the CPU cache.
WINDOW_BATCH_SIZE = 1 << 15

# An odd multiplier: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def anchored_stretches(texts: pa.Array, window: int, slack: int) -> pa.Array:
    """Split each text into segments of consecutive windows that share an anchor.

    Every text must be at least ``window`` bytes long. A window's anchor is the minimum hash of its substrings of
    ``window - slack`` bytes, so identical windows have the same anchor. A segment is represented by its ``anchor``
    and the ``start`` of its first window. It ends where the next one starts, after at most ``2 * slack + 1`` windows.
    If a window repeats, even within its own segment, its anchor has more than one segment.
    """
    anchors, starts, counts = [], [], []
    for text in texts.to_pylist():
        counts.append(0)
        for offset in range(0, len(text) - window + 1, WINDOW_BATCH_SIZE):
            hashes = _rolling_hashes(
                text[offset : offset + WINDOW_BATCH_SIZE + window - 1], window - slack
            )
            minimizers = _sliding_window_reduce(hashes, 1, slack + 1, np.minimum)
            segment_starts = _find_segment_starts(hashes, minimizers, slack)
            anchors.append(minimizers[segment_starts].view(np.int64))
            starts.append(segment_starts + offset)
            counts[-1] += len(segment_starts)
    columns = [np.concatenate(anchors), np.concatenate(starts).astype(np.int32)]
    return pa.ListArray.from_arrays(
        counts_to_offsets(counts),
        pa.StructArray.from_arrays(columns, ["anchor", "start"]),
    )


def _rolling_hashes(data: bytes, length: int) -> np.ndarray:
    words = sliding_uint64_words(data) * _HASH_MULTIPLIER
    words ^= words >> np.uint64(32)
    return _sliding_window_reduce(
        words, 8, length, lambda left, right: left * _HASH_MULTIPLIER ^ right
    )


def _sliding_window_reduce(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Combine aggregates over ``width`` positions into aggregates over ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _find_segment_starts(
    hashes: np.ndarray, minimizers: np.ndarray, slack: int
) -> np.ndarray:
    anchor_changed = minimizers[1:] != minimizers[:-1]
    starts = np.append(0, np.flatnonzero(anchor_changed) + 1)
    # In periodic text the minimum hash leaves the window and is replaced by an equal one. Split at the first such
    # tie in every ``slack + 1`` windows to record that the anchor recurs without emitting a segment per period.
    tie_positions = (
        np.flatnonzero(
            (hashes[: len(anchor_changed)] == minimizers[1:]) & ~anchor_changed
        )
        + 1
    )
    if not len(tie_positions):
        return starts
    buckets = np.searchsorted(starts, tie_positions) + tie_positions // (slack + 1)
    return np.union1d(starts, tie_positions[np.diff(buckets, prepend=-1) > 0])
