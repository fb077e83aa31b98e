"""Nearest-neighbour toxicity scoring over TF-IDF vectors.

Abuse is often a few words in a long text, so plain TF-IDF only finds neighbours with the same language and topic.
All terms in the examples are retained, but weighted by how well they discriminate between the labels. Terms include
both words and stems, so rare variants of an insult share evidence in languages with few examples.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, fields, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillworks.llm.batches import (
    expand_ranges,
    map_texts,
    counts_to_offsets,
    release_memory,
    iter_text_slices,
)
from tillworks.llm.examples import sample_labelled_texts
from tillworks.llm.logistic import LogisticModel, sigmoid
from tillworks.llm.tables import materialize_to_storage
from tillworks.llm.toxicity.block_max import BlockMaxIndex, CountedRows, SparseRows
from tillworks.llm.words import TokenizedTexts, count_pairs

# Vote weight is similarity / (cosine distance + VOTE_SMOOTHING), which keeps the weight of an exact match finite.
VOTE_SMOOTHING = 0.5

# Prefix lengths used as stems. A stem is only emitted if the word is longer than the prefix.
STEM_LENGTHS = (3, 4, 5)

# Pseudocount added to every term, split between the labels in proportion to their size.
SMOOTHING = 1.0

_PREDICTION_TYPE = "struct<score: double, evidence: array<struct<doc_id: long, similarity: double, label: int>>>"

_CompressedState = tuple[bytes, list[tuple[bytes, int]]]


class _CompressedPickleMixin:
    """Compresses dataclass fields when pickling, because every executor stores a copy of each broadcast on disk."""

    def __getstate__(self) -> _CompressedState:
        # Compress arrays individually so that neither sender nor receiver holds a second uncompressed copy.
        buffers: list[pickle.PickleBuffer] = []
        payload = pickle.dumps(
            {field.name: getattr(self, field.name) for field in fields(self)},
            5,
            buffer_callback=buffers.append,
        )
        return payload, [
            (pa.compress(buffer.raw(), "zstd", asbytes=True), buffer.raw().nbytes)
            for buffer in buffers
        ]

    def __setstate__(self, state: _CompressedState) -> None:
        payload, compressed_buffers = state
        buffers = [np.empty(size, np.uint8) for _, size in compressed_buffers]
        for (compressed, _), buffer in zip(compressed_buffers, buffers, strict=True):
            pa.input_stream(pa.py_buffer(compressed), "zstd").readinto(buffer)
        vars(self).update(pickle.loads(payload, buffers=buffers))


class _Lexicon:
    """Looks up words in a sorted term array. Only terms that share a prefix key with a word are compared in full."""

    def __init__(self, terms: pa.Array) -> None:
        self._terms, self._heads = terms, self._heads_of(terms)

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Return the term ID of each word, or -1 if it is out of vocabulary. ``words`` must be distinct."""
        prefixes = np.sort(self._heads_of(words))
        prefixes = np.delete(prefixes, np.flatnonzero(prefixes[1:] == prefixes[:-1]))
        starts = self._heads.searchsorted(prefixes)
        candidates = expand_ranges(
            starts, self._heads.searchsorted(prefixes, "right") - starts
        )[1]
        word_indices = (
            pc.index_in(self._terms.take(candidates), words).fill_null(-1).to_numpy()
        )
        term_ids = np.full(len(words), -1)
        term_ids[word_indices[word_indices >= 0]] = candidates[word_indices >= 0]
        return term_ids

    @staticmethod
    def _heads_of(words: pa.Array) -> np.ndarray:
        """Encode the first eight bytes of each word as an integer key that preserves sort order."""
        padded = pc.binary_join_element_wise(words.cast(pa.binary()), bytes(8), b"")
        prefixes = pc.binary_slice(padded, 0, 8).cast(pa.binary(8))
        return np.frombuffer(prefixes.buffers()[1] or b"", ">u8", len(prefixes)).astype(
            np.uint64
        )


@dataclass(frozen=True)
class Vocabulary(_CompressedPickleMixin):
    """All terms in the examples, with their per-label counts and inverse document frequencies."""

    terms: pa.Array
    toxic: np.ndarray
    clean: np.ndarray
    idf: np.ndarray

    @cached_property
    def lexicon(self) -> _Lexicon:
        """The lookup from words to term IDs."""
        return _Lexicon(self.terms)

    @cached_property
    def weights(self) -> np.ndarray:
        """The weight of a single occurrence of each term."""
        return self._relevance(self.toxic, self.clean) * self.idf

    def weights_without(
        self, terms: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return leave-one-out term weights, excluding ``counts`` under the given labels; 0 if no occurrences remain."""
        toxic = self.toxic[terms] - counts * labels
        clean = self.clean[terms] - counts * (1 - labels)
        return self._relevance(toxic, clean) * self.idf[terms] * (toxic + clean > 0)

    def _relevance(self, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        """Return log(1 + smoothed odds ratio) times the probability that the term depends on the label.

        The probability is derived from the Bayesian information criterion, with prior odds of 1 to the vocabulary size.
        It is never 0, but keeps the many spurious associations in a long text from outweighing a single insult.
        """
        toxic_rate = (self.toxic.sum() + 1) / (self.toxic.sum() + self.clean.sum() + 2)
        total_counts = np.maximum(toxic + clean, 1)
        odds_ratio = (toxic / toxic_rate + SMOOTHING) / (
            clean / (1 - toxic_rate) + SMOOTHING
        )
        log_likelihood_ratio = sum(
            observed * np.log(np.maximum(observed, 1) / (total_counts * expected_rate))
            for observed, expected_rate in (
                (toxic, toxic_rate),
                (clean, 1 - toxic_rate),
            )
        )
        return np.log1p(odds_ratio) * sigmoid(
            log_likelihood_ratio - np.log(np.sqrt(total_counts) * len(self.terms))
        )


@dataclass(frozen=True)
class LabelledExamples(_CompressedPickleMixin):
    """The labelled examples and their term counts, in index order."""

    vocabulary: Vocabulary
    ids: np.ndarray
    labels: np.ndarray
    rows: CountedRows

    @cached_property
    def index(self) -> BlockMaxIndex:
        """The search index, built lazily once per process so that only the rows need to be broadcast."""
        weights = self.vocabulary.weights
        release_memory()
        index = BlockMaxIndex.of_counts(self.rows, weights)
        release_memory()
        return index

    def __getstate__(self) -> _CompressedState:
        # Delta-encoded term IDs compress far better than raw IDs.
        deltas = self.rows.terms.copy()
        deltas[1:] -= self.rows.terms[:-1]
        return _CompressedPickleMixin.__getstate__(
            replace(self, rows=self.rows._replace(terms=deltas))
        )

    def __setstate__(self, state: _CompressedState) -> None:
        super().__setstate__(state)
        np.cumsum(self.rows.terms, dtype=self.rows.terms.dtype, out=self.rows.terms)


@dataclass(frozen=True)
class ToxicityModel:
    """A k-nearest-neighbour toxicity classifier with logistic calibration of the neighbours' votes."""

    examples: Broadcast[LabelledExamples]
    k: int
    calibration: LogisticModel

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, k: int = 15, max_examples: int = 20_000
    ) -> ToxicityModel:
        """Fit the model on ``labels``, a table of ``doc_id`` and a ``label`` of 0 or 1.

        At most ``max_examples`` labelled texts are indexed, with all their terms. Document frequencies are computed over
        all of ``docs``. Calibration is leave-one-out: each example is excluded from its own term weights and neighbours.
        If there are no examples, every score is 0.
        """
        labelled_df = materialize_to_storage(
            sample_labelled_texts(
                docs, labels.filter(col("label").isin(0, 1)), max_examples
            ),
            "examples",
        )
        terms, toxic, clean = _counts_by_label(labelled_df)
        vocabulary = Vocabulary(
            terms, toxic, clean, _inverse_document_frequencies(docs, terms)
        )
        examples = docs.sparkSession.sparkContext.broadcast(
            _collect_examples(labelled_df, vocabulary)
        )
        return cls(examples, k, _fit_calibration(labelled_df, examples, k))

    def verdict(self, text: Column | str) -> Column:
        """Return a struct of ``score`` (the probability of label 1) and ``evidence`` (the nearest examples, in order).

        Uses only the text column and needs no shuffle. A text that shares no term with any example, such as a null or
        empty one, has empty evidence and gets the same score as training examples with no neighbours.
        """
        return map_texts(self._verdicts, text, _PREDICTION_TYPE)

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        examples = self.examples.value
        rows, terms, counts = _term_counts(texts, examples.vocabulary.lexicon)
        vectors, norms = _normalize_vectors(
            len(texts), rows, terms, counts * examples.vocabulary.weights[terms]
        )
        neighbours, similarities = examples.index.nearest(vectors, self.k)
        is_match = similarities > 0
        labels = np.zeros(neighbours.shape, np.int32)
        labels[is_match] = examples.labels[neighbours[is_match]]
        columns = [
            examples.ids[neighbours[is_match]],
            np.minimum(similarities[is_match], 1),
            labels[is_match],
        ]
        evidence = pa.StructArray.from_arrays(
            columns, ["doc_id", "similarity", "label"]
        )
        scores = self.calibration.probabilities(
            _compute_vote_shares(labels, similarities, norms)
        )
        evidence_lists = pa.ListArray.from_arrays(
            counts_to_offsets(is_match.sum(axis=1)), evidence
        )
        return pa.StructArray.from_arrays(
            [scores, evidence_lists], ["score", "evidence"]
        )


def _compute_vote_shares(
    labels: np.ndarray, similarities: np.ndarray, norms: np.ndarray
) -> np.ndarray:
    """Return the weighted vote shares for labels 1 and 0, smoothed so that a few distant neighbours are not decisive.

    Cosine similarity cannot distinguish one ambiguous word from many insults, so the shares are also returned scaled
    by log(1 + vector norm).
    """
    weights = similarities / (1 - similarities + VOTE_SMOOTHING)
    votes = np.column_stack(
        [(weights * labels).sum(axis=1), (weights * (1 - labels)).sum(axis=1)]
    )
    shares = votes / (votes.sum(axis=1, keepdims=True) + 1)
    return np.hstack([shares, shares * np.log1p(norms)[:, None]])


def _extract_terms(texts: pa.Array, once: bool) -> TokenizedTexts:
    """Tokenize each text into words and stems. Stems are marked with a trailing hyphen.

    Term frequency is sublinear: a word that occurs n times is counted floor(1 + ln n) times. Per-label counts set
    ``once`` to count it once per text; otherwise every word in a repeated line would appear to depend on that text's label.
    """
    # Strip trailing separators: whether Arrow splits on a space at the very end of an array depends on the memory after it.
    words = TokenizedTexts.without_punctuation(
        pc.replace_substring_regex(texts, r"[^\pL\pM\pN]+$", "")
    )
    rows, codes, counts = count_pairs(words.owners, words.codes)
    if not once:
        rows, codes = np.repeat(
            [rows, codes], 1 + np.log(counts).astype(np.int64), axis=1
        )
    unique_words = words.vocabulary.cast(pa.string())
    word_lengths = pc.utf8_length(unique_words)
    stems = (
        pc.if_else(
            pc.greater(word_lengths, stem_length),
            pc.utf8_replace_slice(unique_words, stem_length, 1 << 31, "-"),
            None,
        )
        for stem_length in STEM_LENGTHS
    )
    encoded = pa.concat_arrays([unique_words, *stems]).dictionary_encode()
    terms = (
        encoded.indices.fill_null(-1)
        .to_numpy()
        .reshape(1 + len(STEM_LENGTHS), len(unique_words))[:, codes]
    )
    return TokenizedTexts(
        len(texts),
        np.broadcast_to(rows, terms.shape)[terms >= 0],
        terms[terms >= 0],
        encoded.dictionary,
    )


def _term_counts(
    texts: pa.Array, lexicon: _Lexicon, once: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tokens = _extract_terms(texts, once)
    term_ids = lexicon.numbers(tokens.vocabulary)[tokens.codes]
    return count_pairs(tokens.owners[term_ids >= 0], term_ids[term_ids >= 0])


def _normalize_vectors(
    row_count: int, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Return the L2-normalized vectors and their original norms."""
    norms = np.sqrt(np.bincount(rows, weights**2, row_count))
    is_positive = weights > 0
    return (
        SparseRows(
            row_count,
            rows[is_positive],
            terms[is_positive],
            weights[is_positive] / norms[rows[is_positive]],
        ),
        norms,
    )


def _counts_by_label(labelled_df: DataFrame) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted terms and their counts in toxic and clean examples, or empty arrays if either label is missing."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                for texts in iter_text_slices(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ):
                    tokens = _extract_terms(texts, once=True)
                    counts = np.bincount(tokens.codes)
                    yield pa.record_batch(
                        {
                            "term": tokens.vocabulary,
                            "toxic": counts * label,
                            "clean": counts * (1 - label),
                        }
                    )

    if labelled_df.select("label").distinct().count() < 2:
        return pa.array([], pa.string()), np.zeros(0, np.int64), np.zeros(0, np.int64)
    partial_counts_df = labelled_df.mapInArrow(
        count_terms, "term string, toxic long, clean long"
    )
    counts = (
        partial_counts_df.groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .toArrow()
        .sort_by("term")
    )
    return (
        counts["term"].combine_chunks(),
        counts["toxic"].to_numpy(),
        counts["clean"].to_numpy(),
    )


def _inverse_document_frequencies(docs: DataFrame, terms: pa.Array) -> np.ndarray:
    """Compute each term's smoothed IDF. Each task emits its document frequencies, followed by its document count."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(terms) + 1, np.int64)
        lexicon = _Lexicon(terms)
        for batch in batches:
            for texts in iter_text_slices(batch["text"]):
                totals += np.append(
                    np.bincount(_term_counts(texts, lexicon)[1], minlength=len(terms)),
                    len(texts),
                )
        yield pa.record_batch(
            {"term": np.flatnonzero(totals), "holders": totals[totals > 0]}
        )

    frequencies_df = (
        docs.select("text")
        .mapInArrow(count_document_frequencies, "term long, holders long")
        .groupBy("term")
        .sum("holders")
    )
    totals = np.bincount(
        *(column.to_numpy() for column in frequencies_df.toArrow().columns),
        len(terms) + 1,
    )
    return 1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))


def _delta_encode_terms(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """Return each text's highest-weighted term and its term IDs, delta-encoded for compression. A delta of 0 repeats a term."""
    rows, terms, counts = _term_counts(texts, vocabulary.lexicon)
    starts = np.searchsorted(rows, np.arange(len(texts) + 1))
    nonempty_starts = starts[:-1][np.diff(starts) > 0]
    top_terms = np.full(len(texts), -1)
    deltas = np.zeros(counts.sum(), np.int32)
    top_terms[rows[nonempty_starts]] = terms[
        np.lexsort((-counts * vocabulary.weights[terms], rows))[nonempty_starts]
    ]
    offsets = counts_to_offsets(counts)
    deltas[offsets[:-1]] = np.diff(terms, prepend=0)
    deltas[offsets[nonempty_starts]] = terms[nonempty_starts]
    return pa.StructArray.from_arrays(
        [top_terms, pa.ListArray.from_arrays(offsets[starts], deltas)],
        ["heaviest", "gaps"],
    )


def _collect_examples(
    labelled_df: DataFrame, vocabulary: Vocabulary
) -> LabelledExamples:
    """Collect the examples to the driver, sorted by highest-weighted term so that similar examples share a block."""
    encoded_terms = map_texts(
        partial(_delta_encode_terms, vocabulary),
        "text",
        "struct<heaviest: long, gaps: array<int>>",
    )
    table = (
        labelled_df.select("doc_id", "label", encoded_terms.alias("terms"))
        .select("doc_id", "label", "terms.*")
        .toArrow()
    )
    order = pc.sort_indices(
        table, [("heaviest", "ascending"), ("doc_id", "ascending")]
    ).to_numpy()
    ids, labels = (
        table[name].to_numpy().astype(np.int64)[order] for name in ("doc_id", "label")
    )
    deltas = table["gaps"].combine_chunks()
    chunks = (
        _decode_term_counts(deltas.take(order[start : start + 256]), vocabulary)
        for start in range(0, len(order) + 1, 256)
    )
    sizes, *row_arrays = map(np.concatenate, zip(*chunks, strict=True))
    return LabelledExamples(
        vocabulary, ids, labels, CountedRows(counts_to_offsets(sizes), *row_arrays)
    )


def _decode_term_counts(
    deltas: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Decode delta-encoded term lists into row sizes, downcast term IDs and counts, and vector norms."""
    row_indices = pc.list_parent_indices(deltas).to_numpy()
    prefix_sums = counts_to_offsets(deltas.flatten().to_numpy())
    row_bases = prefix_sums[np.searchsorted(row_indices, np.arange(len(deltas)))]
    rows, terms, counts = count_pairs(
        row_indices, prefix_sums[1:] - row_bases[row_indices]
    )
    _, norms = _normalize_vectors(
        len(deltas), rows, terms, counts * vocabulary.weights[terms]
    )
    downcast_counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    return (
        np.bincount(rows, minlength=len(deltas)),
        terms.astype(np.int32),
        downcast_counts,
        norms,
    )


def _fit_calibration(
    labelled_df: DataFrame, broadcast_examples: Broadcast[LabelledExamples], k: int
) -> LogisticModel:
    """Fit the calibration model on each example's leave-one-out vote shares."""

    def compute_leave_one_out_votes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = broadcast_examples.value
            for texts in iter_text_slices(batch["text"]):
                chunk = batch[: len(texts)]
                batch = batch[len(texts) :]
                rows, terms, counts = _term_counts(texts, examples.vocabulary.lexicon)
                held_out_counts = _term_counts(
                    texts, examples.vocabulary.lexicon, once=True
                )[2]
                weights = examples.vocabulary.weights_without(
                    terms, held_out_counts, chunk["label"].to_numpy()[rows]
                )
                vectors, norms = _normalize_vectors(
                    len(texts), rows, terms, counts * weights
                )
                neighbours, similarities = examples.index.nearest(vectors, k + 1)
                non_self_indices = np.argsort(
                    examples.ids[neighbours] == chunk["doc_id"].to_numpy()[:, None],
                    axis=1,
                    kind="stable",
                )[:, :k]
                neighbours = np.take_along_axis(neighbours, non_self_indices, 1)
                similarities = np.take_along_axis(similarities, non_self_indices, 1)
                votes = _compute_vote_shares(
                    examples.labels[neighbours], similarities, norms
                )
                yield chunk.select(["doc_id", "label"]).append_column(
                    "votes", pa.array(list(votes))
                )

    typed_df = labelled_df.select(
        col("doc_id").cast("long"), col("label").cast("long"), "text"
    )
    table = (
        typed_df.mapInArrow(
            compute_leave_one_out_votes, "doc_id long, label long, votes array<double>"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(table):
        return LogisticModel(np.zeros(1), -np.inf)
    return LogisticModel.calibrate(
        np.array(table["votes"].to_pylist()), table["label"].to_numpy()
    )
