"""Byte-level byte pair encoding (BPE), implemented as a binary tree reduction.

Two tokens form a stable pair if encoding their concatenated bytes yields the same two tokens. A token sequence is
the encoding of its bytes if and only if all adjacent pairs are stable: until a merge first crosses the boundary
between two tokens, their bytes merge as they would in isolation, so that merge would also occur in the isolated pair.

Encodings therefore form a monoid. To combine two, re-encode a window around their boundary and expand it until the
pairs at both edges are stable; all other pairs are already stable. Decoding maps this monoid to byte concatenation.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tillworks.llm.batches import map_texts, counts_to_offsets

# Splits text into pre-tokens: contractions, words, numbers, punctuation and whitespace. Merges never span pre-tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maximum leaf sizes for recursive encoding and decoding.
LEAF_BYTES = 6
LEAF_TOKENS = 2048

# Per-task LRU cache sizes: one for pre-tokens, one for leaves and windows.
PIECE_CACHE_SIZE = 1 << 18
WINDOW_CACHE_SIZE = 1 << 17

Tokens = tuple[bytes, ...]


class TreeEncoder:
    """Divide-and-conquer BPE encoder for a single pre-token. Leaf and window encodings are memoized."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._rank = ranks.get
        self._merged = lru_cache(WINDOW_CACHE_SIZE)(self._merge_by_rank)

    def encode(self, data: bytes) -> Tokens:
        """Tokenize ``data`` by recursively encoding each half and combining the results."""
        if len(data) <= LEAF_BYTES:
            return self._merged(data)
        middle = len(data) // 2
        return self.join(self.encode(data[:middle]), self.encode(data[middle:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine the encodings of two byte strings into the encoding of their concatenation."""
        if not left or not right or self._stable(left[-1], right[0]):
            return left + right
        num_left = num_right = 1
        while True:
            window = self._merged(b"".join(left[-num_left:] + right[:num_right]))
            if num_left < len(left) and not self._stable(
                left[-num_left - 1], window[0]
            ):
                num_left *= 2
            elif num_right < len(right) and not self._stable(
                window[-1], right[num_right]
            ):
                num_right *= 2
            else:
                return left[:-num_left] + window + right[num_right:]

    def _stable(self, left: bytes, right: bytes) -> bool:
        return self._merged(left + right) == (left, right)

    def _merge_by_rank(self, data: bytes) -> Tokens:
        """Starting from single bytes, repeatedly merge the lowest-ranked pair, choosing the leftmost on ties."""
        get_rank, size = self._rank, len(data)
        # Tokens are indexed by start offset. An end offset of 0 marks a token merged into its left neighbour.
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            for pair_start, pair_end in ((prev_starts[start], end), (start, ends[end])):
                if (
                    pair_start >= 0
                    and pair_end <= size
                    and (rank := get_rank(data[pair_start:pair_end])) is not None
                ):
                    heappush(heap, (rank, pair_start, pair_end))
        return tuple([data[start:end] for start, end in enumerate(ends[:size]) if end])


@dataclass(frozen=True)
class BytePairCodec:
    """Byte-level BPE tokenizer in which a token's rank is both its ID and its merge priority."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary must hold every single byte")

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        """Load a vocabulary from a file of ``<base64 token> <rank>`` lines. Only the driver needs the file."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, text: Column | str) -> Column:
        """Encode each text as token IDs, without special tokens. Null or empty text yields an empty array."""
        return map_texts(self._encode_texts, text, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode each array of token IDs to bytes. A null array is treated as empty; an unknown ID raises an error."""

        def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self._decode_lists, batches)

        return arrow_udf(apply, "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode each text in one Python worker, returning a struct of ``ids`` and ``decoded`` bytes."""

        def apply(texts: pa.Array) -> pa.Array:
            ids = self._encode_texts(texts)
            return pa.StructArray.from_arrays(
                [ids, self._decode_lists(ids)], ["ids", "decoded"]
            )

        return map_texts(apply, text, "struct<ids: array<int>, decoded: binary>")

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        pre_tokenize = partial(regex.compile(self.pattern).findall, concurrent=False)
        packed = [
            b"".join(map(self._packed_ids, pre_tokenize(text)))
            for text in texts.to_pylist()
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return pa.ListArray.from_arrays(
            counts_to_offsets(list(map(len, packed))) // ids.itemsize, ids
        )

    @cached_property
    def _packed_ids(self) -> Callable[[str], bytes]:
        ranks = self.ranks
        encode = TreeEncoder(self.ranks).encode

        @lru_cache(PIECE_CACHE_SIZE)
        def encode_pre_token(pre_token: str) -> bytes:
            data = pre_token.encode()
            # A pre-token found in the vocabulary is emitted as one token, even if no merge sequence produces it.
            tokens = (data,) if data in ranks else encode(data)
            return array("i", [ranks[token] for token in tokens]).tobytes()

        return encode_pre_token

    def _decode_lists(self, id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                self._concatenated(ids.values) if ids.is_valid else b""
                for ids in id_lists
            ],
            pa.binary(),
        )

    def _concatenated(self, ids: pa.Array) -> bytes:
        if len(ids) > LEAF_TOKENS:
            middle = len(ids) // 2
            return self._concatenated(ids[:middle]) + self._concatenated(ids[middle:])
        tokens = self._tokens_by_id.take(ids)
        if tokens.null_count:
            raise IndexError("an id is null or not in the vocabulary")
        return tokens.buffers()[2][: tokens.total_values_length].to_pybytes()

    @cached_property
    def _tokens_by_id(self) -> pa.Array:
        tokens = {rank: token for token, rank in self.ranks.items()}
        return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())
