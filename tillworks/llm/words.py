"""Cutting slices of texts into words inside tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts, end to end: for each, the text that owns it and its code in ``vocabulary``."""

    texts: int
    owners: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> TokenizedTexts:
        """The lower-cased runs of anything but white space."""
        lists = pc.utf8_split_whitespace(pc.utf8_lower(texts))
        words = lists.flatten()
        present = pc.greater(pc.binary_length(words), 0)
        coded = words.filter(present).dictionary_encode()
        owners = pc.list_parent_indices(lists).filter(present)
        return cls(
            len(texts), owners.to_numpy(), coded.indices.to_numpy(), coded.dictionary
        )

    @classmethod
    def without_punctuation(cls, texts: pa.Array) -> TokenizedTexts:
        """The lower-cased runs of letters and digits."""
        return cls.between_spaces(
            pc.replace_substring_regex(texts, r"[^\pL\pM\pN\s]+", " ")
        )

    def per_text(self) -> np.ndarray:
        """The number of words in each text."""
        return np.bincount(self.owners, minlength=self.texts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word that, unlike its code, is the same in every task."""
        return pd.util.hash_array(
            self.vocabulary.to_numpy(zero_copy_only=False), categorize=False
        )[self.codes]


def count_pairs(
    owners: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of an owner and a value below 2**32, in order, and how often each occurs."""
    pairs, counts = np.unique(
        owners.astype(np.int64) << 32 | values.astype(np.int64), return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def chain_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The 64-bit hash of one hashed thing followed by another."""
    # The multiplier is 2**64 divided by the golden ratio.
    return ((first ^ first >> np.uint64(29)) * np.uint64(3) + second) * np.uint64(
        0x9E3779B97F4A7C15
    )
