"""Helpers for running NumPy code over Arrow batches with bounded memory."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable
from itertools import pairwise
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

# Intermediate arrays use tens of bytes per input byte, so texts are processed in slices of about this size.
SLICE_BYTES = 1 << 20

# Transferring a batch to Python takes three off-heap copies, two of them in buffers that grow by doubling.
BATCH_BYTES = 4 * SLICE_BYTES
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``BATCH_BYTES`` for the rest of the session, unless a size is already set."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def release_memory() -> None:
    """Release this process's freed memory to the operating system.

    Spark reuses Python workers, whose allocators would otherwise retain the peak memory of earlier jobs.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def slices_by_weight(weights: np.ndarray, target_weight: int) -> list[slice]:
    """Split a sequence into contiguous slices whose weight, excluding the last item, is below ``target_weight``."""
    prefix_sums = np.cumsum(weights, dtype=np.int64) - weights
    return find_key_runs(prefix_sums // target_weight)


def find_key_runs(keys: np.ndarray) -> list[slice]:
    """Return a slice for each maximal run of equal keys."""
    if not len(keys):
        return []
    boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(keys)])
    ]


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into two parallel arrays: each element's range index and its value."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return range_ids, np.arange(len(range_ids)) + np.repeat(
        starts - np.cumsum(counts) + counts, counts
    )


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert list lengths to Arrow-style offsets: the start of each list, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def iter_text_slices(
    texts: pa.Array, matching: str | None = None
) -> Iterator[pa.Array]:
    """Yield slices of about ``SLICE_BYTES`` without splitting any text, replacing nulls with empty strings.

    If the RE2 pattern ``matching`` is given, texts with no match are also replaced and sized as empty strings.
    """
    lengths = pc.binary_length(texts)
    empty = pa.scalar("").cast(texts.type)
    if matching:
        match_mask = pc.match_substring_regex(texts, matching)
        lengths = pc.if_else(match_mask, lengths, 0)
    # Add a fixed per-row overhead, since even an empty string needs working memory.
    weights = lengths.fill_null(0).to_numpy() + 256
    for row_slice in slices_by_weight(weights, SLICE_BYTES):
        chunk = (
            pc.if_else(match_mask[row_slice], texts[row_slice], empty)
            if matching
            else texts[row_slice]
        )
        yield chunk.fill_null(empty)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    matching: str | None = None,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of non-null texts. It must return one value per text.

    Nulls are passed as empty strings, as are texts with no match for the optional RE2 pattern ``matching``.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Broadcast variables from an earlier job are only freed when the next task starts.
        release_memory()
        yield from (
            func(chunk)
            for texts in batches
            for chunk in iter_text_slices(texts, matching)
        )
        release_memory()

    return arrow_udf(apply, return_type)(text)


def map_groups(
    df: DataFrame,
    key_col: str,
    weight_col: str,
    target_weight: int,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Shuffle by an integer key and apply ``func`` to batches of complete groups totalling about ``target_weight``.

    Unlike ``applyInArrow``, this avoids a Python call per group. The caller must bound the size of each group.
    """

    def apply(batches):
        for batch in _align_batches_to_groups(batches, key_col):
            starts = [run.start for run in find_key_runs(batch[key_col].to_numpy())]
            offsets = [*starts, len(batch)]
            for chunk in slices_by_weight(
                np.add.reduceat(batch[weight_col].to_numpy(), starts, dtype=np.int64),
                target_weight,
            ):
                yield func(batch[offsets[chunk.start] : offsets[chunk.stop]])

    # Pin the partition count: AQE coalesces by shuffle size, but the cost here depends on the weights.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(num_partitions, key_col)
        .sortWithinPartitions(key_col)
        .mapInArrow(apply, schema)
    )


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key_col`` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key_col].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key_col][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
