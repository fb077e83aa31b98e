"""Find every repeated window in a corpus using many small run-length indexes instead of one global index.

1. Assign each window a content-defined anchor. A window whose anchor occurs only once cannot repeat.
2. Route all occurrences of an anchor to one shard, keyed by the position of its first occurrence. This co-locates
   neighbouring anchors of a duplicated passage, so each shard is a small collection of similar passages.
3. Index each shard and stream its passages through the index to find the long matches.

Hot anchors, which are too frequent for one shard, are not dropped. Their segments become the input texts of a
recursive pass that deduplicates identical segments and separates the rest using longer anchors. Anchor hashes only
select candidates: matches between different texts are always verified against the actual bytes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    first,
    floor,
    get,
    inline_outer,
    lag,
    length,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillworks.llm.batches import map_groups, map_texts
from tillworks.llm.repeats.anchors import anchored_stretches
from tillworks.llm.repeats.run_index import RunIndex
from tillworks.llm.tables import content_digest, materialize_to_storage, text_or_empty

# Target shard size. Smaller shards are batched into one index until they reach it.
SHARD_BYTES = 1 << 18

# Maximum number of occurrences of an anchor that can be routed to one shard.
SHARD_OCCURRENCES = 4096

# Split passages after about this many windows to bound both the suffix sort depth and the steps per stream.
PASSAGE_WINDOWS = 1024


def remove_repeats(
    docs_df: DataFrame, window: int = 200, shard_occurrences: int = SHARD_OCCURRENCES
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``window`` bytes that occurs more than once in the corpus.

    Occurrences may be in the same text and may overlap, but never cross text boundaries. All occurrences are removed,
    including the first, so a duplicate row at least one window long becomes empty. Shorter texts are unchanged, and
    null is treated as empty.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (the merged byte ranges as ``start`` and exclusive ``end``) and
    ``kept`` (the remaining bytes) for every row. Ranges may split a multi-byte character, so ``kept`` is binary.
    """
    if window < 8 or shard_occurrences < 2:
        raise ValueError("a window needs at least 8 bytes, and a shard 2 occurrences")
    data = text_or_empty().cast("binary")
    hashed_df = docs_df.select(
        "doc_id", content_digest(data).alias("digest"), data.alias("data")
    )
    spans_df = _DeduplicationPass(
        window, min(window * 3 // 5, window - 8), shard_occurrences
    ).repeated_spans(hashed_df)
    joined_df = hashed_df.join(
        materialize_to_storage(_merge_overlapping_spans(spans_df), "removed-runs"),
        "digest",
        "left",
    )
    joined_df = joined_df.withColumn("removed", coalesce("removed", array()))
    remaining_bytes = _remove_byte_ranges(col("data"), col("removed"))
    return joined_df.select(
        "doc_id",
        length("data").cast("long").alias("n_bytes"),
        "removed",
        remaining_bytes.alias("kept"),
    )


@dataclass(frozen=True)
class _DeduplicationPass:
    """A single deduplication pass, using anchors that are ``slack`` bytes shorter than a window."""

    window: int
    slack: int
    shard_occurrences: int

    def repeated_spans(self, df: DataFrame) -> DataFrame:
        """Return the repeated spans (``digest, start, end``) in rows of ``digest`` and ``data``. Spans may overlap."""
        df = df.filter(length("data") >= self.window).select("digest", "data")
        texts_df = materialize_to_storage(self._distinct_texts(df), "anchors")
        routes_df = materialize_to_storage(
            self._routes(self._stretches(texts_df)), "routes"
        )
        candidates_df = self._passages(
            self._stretches(texts_df).join(routes_df, "anchor")
        )
        candidates_df = materialize_to_storage(
            candidates_df.join(texts_df.select("text", "digest"), "text").drop("text"),
            "wanted-passages",
        )
        passages_df = materialize_to_storage(
            _extract_passages(candidates_df, df.dropDuplicates(["digest"])), "passages"
        )

        duplicates_df = texts_df.filter(col("copies") > 1).select(
            "digest", lit(0).alias("start"), col("bytes").alias("end")
        )
        sharded_df = passages_df.filter(col("shard").isNotNull())
        hot_df = passages_df.filter(col("shard").isNull())
        find_spans = partial(_find_repeated_spans, self.window)
        spans_df = duplicates_df.union(
            map_groups(
                sharded_df,
                "shard",
                "bytes",
                SHARD_BYTES,
                find_spans,
                "digest binary, start int, end int",
            )
        )
        return (
            spans_df
            if routes_df.filter(col("shard").isNull()).isEmpty()
            else spans_df.union(self._spans_in_crowded(hot_df))
        )

    def _distinct_texts(self, df: DataFrame) -> DataFrame:
        segment_texts = partial(
            anchored_stretches, window=self.window, slack=self.slack
        )
        segments = map_texts(
            segment_texts, "data", "array<struct<anchor: long, start: int>>"
        )
        segmented_df = df.select(
            "digest", length("data").alias("bytes"), segments.alias("stretches")
        )
        texts_df = segmented_df.groupBy("digest", "bytes").agg(
            count("*").alias("copies"), first("stretches").alias("stretches")
        )
        # Sort first so that the generated ids are stable across task retries.
        return texts_df.sortWithinPartitions("digest").withColumn(
            "text", monotonically_increasing_id()
        )

    def _stretches(self, texts_df: DataFrame) -> DataFrame:
        """Explode to one row per segment: the windows from ``start`` to ``stop`` (exclusive) share its ``anchor``."""
        exploded_df = texts_df.select(
            "*", posexplode("stretches").alias("index", "stretch")
        )
        stop = coalesce(
            get("stretches", col("index") + 1).start, col("bytes") - self.window + 1
        )
        return exploded_df.select("text", "stretch.*", stop.alias("stop"))

    def _routes(self, segments_df: DataFrame) -> DataFrame:
        """Assign a shard to each anchor that occurs more than once, or null if it is too frequent for one shard."""
        # Correctness only requires that all occurrences share a shard, so a short hash of the text id can order them.
        position = shiftleft(F.hash("text").cast("long"), 32) + col("start")
        anchors_df = segments_df.groupBy("anchor").agg(
            count("*").alias("occurrences"), F.min(position).alias("first")
        )
        # Shards with more frequent anchors cover a smaller byte range of the first text.
        tier = ceil(log(16.0, "occurrences"))
        shard = xxhash64(
            tier,
            call_function("div", col("first"), ceil(SHARD_BYTES / F.pow(16, tier))),
        )
        shard = when(col("occurrences") <= self.shard_occurrences, shard)
        return anchors_df.filter(col("occurrences") > 1).select(
            "anchor", shard.alias("shard")
        )

    def _passages(self, segments_df: DataFrame) -> DataFrame:
        """Merge adjacent segments in the same shard into passages with offset ``start`` and length ``bytes``."""
        window_spec = Window.partitionBy("text").orderBy("start")
        is_continuation = (
            (lag("stop").over(window_spec) == col("start"))
            & (lag("shard").over(window_spec) == col("shard"))
            & (
                floor(lag("start").over(window_spec) / PASSAGE_WINDOWS)
                == floor(col("start") / PASSAGE_WINDOWS)
            )
        )
        boundaries_df = segments_df.withColumn(
            "opening", when(is_continuation, None).otherwise(col("start"))
        )
        grouped = boundaries_df.withColumn(
            "start", F.max("opening").over(window_spec)
        ).groupBy("text", "shard", "start")
        return grouped.agg(
            (F.max("stop") + self.window - 1 - col("start")).alias("bytes")
        )

    def _spans_in_crowded(self, segments_df: DataFrame) -> DataFrame:
        if self.slack == 0:
            # Base case: each segment is a single window, so it repeats if and only if it has an exact duplicate.
            duplicates_df = segments_df.groupBy("data").count().filter(col("count") > 1)
            relative_spans_df = duplicates_df.select(
                content_digest(col("data")), lit(0), lit(self.window)
            )
        else:
            next_pass = _DeduplicationPass(
                self.window, self.slack // 11, self.shard_occurrences
            )
            relative_spans_df = next_pass.repeated_spans(
                segments_df.withColumn("digest", content_digest(col("data")))
            )
        relative_spans_df = materialize_to_storage(
            relative_spans_df.toDF("stretch", "from", "to"), "crowded-spans"
        )
        joined_df = segments_df.select(
            "digest", "start", content_digest(col("data")).alias("stretch")
        ).join(relative_spans_df, "stretch")
        return joined_df.selectExpr(
            "digest", "start + `from` AS start", "start + `to` AS end"
        )


def _extract_passages(candidates_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Extract each passage's bytes. Passages are grouped by text first so that the join does not duplicate texts."""
    grouped_df = candidates_df.groupBy("digest").agg(
        collect_list(struct("shard", "start", "bytes")).alias("passages")
    )
    passages = transform(
        "passages",
        lambda passage: passage.withField(
            "data", substring("data", passage.start + 1, passage.bytes)
        ),
    )
    return texts_df.join(grouped_df, "digest").select("digest", inline_outer(passages))


def _find_repeated_spans(window: int, passages: pa.RecordBatch) -> pa.RecordBatch:
    """Index a batch of shards and return the spans covered by matches of at least ``window`` bytes."""
    index = RunIndex.build(passages["data"].to_pylist())
    boundaries = np.flatnonzero(
        np.diff(index.matching_statistics() >= window, prepend=False)
    )
    match_starts = boundaries[::2]
    match_stops = boundaries[1::2]
    passage_indices = np.searchsorted(index.ends, match_starts)
    offsets = (
        passages["start"].to_numpy() + passages["bytes"].to_numpy() - index.ends
    )[passage_indices]
    starts = (match_starts + offsets).astype(np.int32)
    ends = (match_stops + offsets + window - 1).astype(np.int32)
    return pa.record_batch(
        {
            "digest": passages["digest"].take(passage_indices),
            "start": starts,
            "end": ends,
        }
    )


def _merge_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    """Merge the overlapping or adjacent spans of each text.

    Starts and ends are sorted independently; there is a gap wherever a start exceeds the previous end.
    """
    starts, ends = col("starts"), col("ends")
    bounds_df = spans_df.groupBy("digest").agg(
        *(sort_array(collect_list(name)).alias(f"{name}s") for name in ("start", "end"))
    )
    merged_starts = F.filter(
        starts, lambda start, index: (index == 0) | (start > get(ends, index - 1))
    )
    merged_ends = F.filter(
        ends,
        lambda end, index: (index == size(ends) - 1) | (get(starts, index + 1) > end),
    )
    return bounds_df.select(
        "digest",
        arrays_zip(merged_starts.alias("start"), merged_ends.alias("end")).alias(
            "removed"
        ),
    )


def _remove_byte_ranges(data: Column, ranges: Column) -> Column:
    starts = array_prepend(ranges.end, 0)
    ends = array_append(ranges.start, length(data))
    # Casting between binary and string preserves the bytes.
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")
