"""Feature extraction for the two co-training views of a document: text content, and layout plus metadata."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, pmod

from tillworks.llm.batches import map_texts
from tillworks.llm.words import TokenizedTexts, count_pairs

WORD_BUCKETS = 64
TAG_BUCKETS = 64

# Two more classes are implicit: one for all other ASCII characters and one for non-ASCII UTF-8 bytes.
BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\r\n",
    b".",
    b",;:'\"()-",
    b"!?",
)
_NUM_BYTE_CLASSES = len(BYTE_CLASSES) + 2
_CLASS_OF_BYTE = bytes(
    next(
        (class_id for class_id, members in enumerate(BYTE_CLASSES) if byte in members),
        len(BYTE_CLASSES) + byte // 128,
    )
    for byte in range(256)
)

_CONTENT_WIDTH = _NUM_BYTE_CLASSES**2 + WORD_BUCKETS + 3
_LAYOUT_WIDTH = 10


def encode_views(metadata_cols: Sequence[str]) -> list[Column]:
    """Encode ``text`` and the metadata columns as two compact columns that ``decode_views`` expands into features."""

    def extract_features(texts: pa.Array) -> pa.Array:
        pages = texts.cast(pa.large_binary()).to_pylist()
        features = np.hstack(
            [
                list(map(_character_bigram_features, pages)),
                _word_features(texts),
                list(map(_layout_features, pages)),
            ]
        )
        return pa.array(map(np.ndarray.tobytes, features.astype(np.float16)))

    tags = (pmod(F.hash(lit(name), name), lit(TAG_BUCKETS)) for name in metadata_cols)
    return [
        map_texts(extract_features, "text", "binary").alias("measures"),
        array(*tags).cast("array<int>").alias("tags"),
    ]


def decode_views(measures: pa.Array, tags: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the content and metadata feature matrices, with one row per document."""
    dense = np.frombuffer(b"".join(measures.to_pylist()), np.float16).reshape(
        -1, _CONTENT_WIDTH + _LAYOUT_WIDTH
    )
    dense, tag_features = dense.astype(np.float32), np.zeros(
        (len(dense), TAG_BUCKETS), np.float32
    )
    tag_features[tags.value_parent_indices().to_numpy(), tags.flatten().to_numpy()] = (
        0.1
    )
    return dense[:, :_CONTENT_WIDTH], np.hstack(
        [dense[:, _CONTENT_WIDTH:], tag_features]
    )


def _character_bigram_features(page: bytes) -> np.ndarray:
    classes = np.frombuffer(page.translate(_CLASS_OF_BYTE), np.uint8)
    return np.sqrt(
        np.bincount(
            classes[:-1] * _NUM_BYTE_CLASSES + classes[1:],
            minlength=_NUM_BYTE_CLASSES**2,
        )
        / max(len(page), 1)
    )


def _word_features(texts: pa.Array) -> np.ndarray:
    """Compute hashed word frequencies, followed by the distinct-word, top-word and consecutive-repeat ratios."""
    words = TokenizedTexts.between_spaces(texts)
    n_docs = len(texts)
    buckets = (words.hashes() % np.uint64(WORD_BUCKETS)).astype(np.int64)
    bag_of_words = np.bincount(
        words.owners * WORD_BUCKETS + buckets, minlength=n_docs * WORD_BUCKETS
    ).reshape(n_docs, -1)
    doc_indices, _, term_counts = count_pairs(words.owners, words.codes)
    max_counts = np.zeros(n_docs, np.int64)
    np.maximum.at(max_counts, doc_indices, term_counts)
    repeat_docs = words.owners[1:][
        (np.diff(words.codes) == 0) & (np.diff(words.owners) == 0)
    ]
    counts = np.column_stack(
        [
            bag_of_words,
            np.bincount(doc_indices, minlength=n_docs),
            max_counts,
            np.bincount(repeat_docs, minlength=n_docs),
        ]
    )
    return np.sqrt(counts / np.maximum(words.per_text(), 1)[:, None])


def _layout_features(page: bytes) -> list[float]:
    """Compute features for page size, compression ratio, line count, line lengths and duplicate lines."""
    lines, size = page.split(b"\n"), len(page) + 1
    distinct_lines = set(lines)
    log_sizes = (
        np.log([size, len(lines), max(map(len, lines)) + 1, min(map(len, lines)) + 1])
        / 5
    )
    duplicate_ratios = (
        1 - len(distinct_lines) / len(lines),
        1 - (sum(map(len, distinct_lines)) + len(distinct_lines)) / size,
    )
    compression_ratio = min(len(zlib.compress(page, 1)) / size, 1)
    return [
        *log_sizes,
        *duplicate_ratios,
        compression_ratio,
        compression_ratio * log_sizes[0],
        100 / (100 + size),
        1 / len(lines),
    ]
