"""Sequence tagging of full texts using overlapping sliding windows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillworks.llm.batches import expand_ranges, counts_to_offsets, find_key_runs
from tillworks.llm.personal_data import crf
from tillworks.llm.personal_data.network import (
    BEYOND,
    BidirectionalRNN,
    character_codes,
)
from tillworks.llm.personal_data.rules import Span

# Windows per forward pass, sized so that each time step's arrays fit in the CPU cache.
WINDOW_BATCH_SIZE = 1024

# Lookup table indexed by character code: True for ASCII letters and digits.
_IS_WORD_CHAR = np.array([bytes([code]).isalnum() for code in range(BEYOND + 1)])


@dataclass(frozen=True)
class Tagger:
    """A trained tagger. Each window scores ``core`` characters, with ``margin`` more on either side as context."""

    network: BidirectionalRNN
    kinds: tuple[str, ...]
    core: int = 336
    margin: int = 24

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the predicted spans of each text, sorted by start. Texts are tagged in full and independently.

        Each window is first decoded separately. Adjacent windows may disagree where they overlap, so every run of
        consecutive windows containing a span is decoded again as one sequence, in which each position takes its scores
        from the window whose core covers it. A span may therefore cross any number of windows. In this second pass no
        span may begin inside a word or number, since masking it would leave the first characters readable.
        """
        window_counts = np.array(
            [-(-len(text) // self.core) for text in texts], np.int64
        )
        text_offsets = counts_to_offsets(window_counts * self.core + self.margin)
        codes = np.full(
            text_offsets[-1] + self.core + 2 * self.margin, BEYOND, np.uint8
        )
        for text, offset in zip(texts, text_offsets[:-1] + self.margin, strict=True):
            codes[offset : offset + len(text)] = character_codes(text)
        text_indices, window_positions = expand_ranges(
            np.zeros_like(window_counts), window_counts
        )
        scores_by_window = dict(
            self._tagged_windows(
                codes, text_offsets[text_indices] + window_positions * self.core
            )
        )

        window_indices = np.array(list(scores_by_window), np.int64)
        runs_by_length = defaultdict(list)
        for run in find_key_runs(
            window_indices
            + text_indices[window_indices]
            - np.arange(len(window_indices))
        ):
            runs_by_length[run.stop - run.start].append(window_indices[run])
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for runs in runs_by_length.values():
            scores = np.stack(
                [
                    np.concatenate([scores_by_window[window] for window in run])
                    for run in runs
                ],
                axis=2,
            )
            for (first_window, *_), tags in zip(
                runs,
                crf.viterbi_decode(scores, self.network.transitions).T,
                strict=True,
            ):
                spans_by_text[text_indices[first_window]].extend(
                    self._spans_of(
                        tags, int(window_positions[first_window]) * self.core
                    )
                )
        return [sorted(spans, key=lambda span: span.start) for spans in spans_by_text]

    def _tagged_windows(
        self, codes: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index and core emission scores of each window whose Viterbi path contains a span."""
        all_windows = sliding_window_view(codes, self.core + 2 * self.margin)
        for batch_indices in np.array_split(
            np.arange(len(starts)), len(starts) // WINDOW_BATCH_SIZE + 1
        ):
            windows = np.ascontiguousarray(all_windows[starts[batch_indices]].T)
            scores = self.network.emissions(windows)
            scores[:, crf.OUTSIDE_TAG] -= crf.FORBIDDEN_SCORE * (windows == BEYOND)
            for window in np.flatnonzero(
                crf.viterbi_decode(scores, self.network.transitions).any(axis=0)
            ):
                window_scores = scores[:, :, window]
                is_word_char = _IS_WORD_CHAR[windows[:, window]]
                window_scores[1:, 1::2] += (
                    crf.FORBIDDEN_SCORE
                    * (is_word_char[1:] & is_word_char[:-1])[:, None]
                )
                yield batch_indices[window], window_scores[
                    self.margin : self.margin + self.core
                ].copy()

    def _spans_of(self, tags: np.ndarray, offset: int) -> Iterator[Span]:
        boundaries = np.append(
            np.flatnonzero((tags == crf.OUTSIDE_TAG) | (tags % 2 == 1)), len(tags)
        )
        for start in np.flatnonzero(
            (tags % 2 == 1) | ((np.arange(len(tags)) == 0) & (tags != crf.OUTSIDE_TAG))
        ):
            end = boundaries[np.searchsorted(boundaries, start, side="right")]
            yield Span(
                self.kinds[(tags[start] - 1) // 2],
                offset + int(start),
                offset + int(end),
            )
