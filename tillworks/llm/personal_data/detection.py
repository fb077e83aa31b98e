"""Train the PII tagger on labelled spans and apply it alongside the rules."""

from __future__ import annotations

from collections.abc import Sequence
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    row_number,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from tillworks.llm.batches import map_texts
from tillworks.llm.examples import prefilter_by_hash
from tillworks.llm.personal_data.network import (
    BEYOND,
    BidirectionalRNN,
    character_codes,
    train,
)
from tillworks.llm.personal_data.rules import (
    KINDS,
    Span,
    is_plausible,
    generate_hard_negative,
    augment_format,
    find_rule_spans,
    build_prefilter_pattern,
    randomize_digits,
)
from tillworks.llm.personal_data.tagger import Tagger
from tillworks.llm.tables import materialize_to_storage

# Training sequence length in characters. Sequences are cropped from snippets with this much context on either side.
SEQUENCE_LENGTH = 64
NUM_TRAINING_SEQUENCES = 16_384

# Punctuation that may follow a PII value in running text.
_TRAILING_PUNCTUATION = ".,;:!?)"

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, base: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "base": pa.bool_(),
        }
    )
)


def rule_labelled(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column of rule matches, as weak labels for a corpus without manual annotations."""

    def label_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                [(*span, True) for span in find_rule_spans(text)]
                for text in texts.to_pylist()
            ],
            _SPANS_ARROW_TYPE,
        )

    return docs.withColumn(
        "spans", map_texts(label_batch, "text", _SPANS_TYPE, build_prefilter_pattern())
    )


def train_tagger(
    labelled_df: DataFrame,
    kinds: Sequence[str] = KINDS,
    snippets_per_kind: int = 1000,
    hidden_size: int = 8,
    steps: int = 600,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on a DataFrame of ``text`` and ``spans``, an array of ``kind``, ``start`` and ``end``.

    Collects at most ``snippets_per_kind`` short snippets for each of the ``kinds``, and as many background snippets
    from arbitrary positions. Sampling is hash-based, so the tagger does not depend on row order. The data is augmented
    with alternative formats, randomized digits, trailing punctuation and hard negatives. If there are no labelled
    spans, the tagger detects nothing. Snippets are written to shared storage unmasked, so secure it like the corpus.
    """
    snippets = _sample_snippets(labelled_df, kinds, snippets_per_kind, seed)
    np_rng = np.random.default_rng(seed)
    rng = Random(seed)
    network = BidirectionalRNN.untrained(len(kinds), hidden_size, np_rng)
    if any(snippet.kind for snippet in snippets):
        # Sample background text twice as often as any one kind, since it makes up most of the input at inference.
        pools = [
            pool
            for kind in ("", "", *kinds)
            if (pool := [snippet for snippet in snippets if snippet.kind == kind])
        ]
        sequences = [
            _build_training_sequence(rng.choice(rng.choice(pools)), kinds, rng)
            for _ in range(NUM_TRAINING_SEQUENCES)
        ]
        train(network, *np.stack(sequences, axis=2), steps, np_rng)
    return Tagger(network, tuple(kinds))


def with_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``spans`` column of detected PII, sorted by start and then kind.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``base`` flag for rule matches.
    Rule matches are always kept; tagger spans are added if they overlap none of them and have a plausible format.
    Texts containing such a format are tagged in full; the rest are skipped, as no prediction there would be kept.
    A null or empty text has no spans. Rows are processed independently, without a shuffle.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_detect_spans(texts.to_pylist(), tagger), _SPANS_ARROW_TYPE)

    return docs.withColumn(
        "spans",
        map_texts(
            detect_batch, "text", _SPANS_TYPE, build_prefilter_pattern(tagger.kinds)
        ),
    )


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with a mask like ``<EMAIL>``. Overlapping spans merge; null stays null."""

    def mask_batch(texts: pa.Array) -> pa.Array:
        strings = texts.to_pylist()
        detections = zip(strings, _detect_spans(strings, tagger), strict=True)
        return pa.array(
            (_mask_spans(text, spans) if spans else None for text, spans in detections),
            pa.string(),
        )

    return docs.withColumn(
        "text",
        coalesce(
            map_texts(
                mask_batch, "text", "string", build_prefilter_pattern(tagger.kinds)
            ),
            "text",
        ),
    )


def _detect_spans(texts: list[str], tagger: Tagger) -> list[list[tuple]]:
    merged = []
    for text, predicted_spans in zip(texts, tagger.spans(texts), strict=True):
        rule_spans, covered = find_rule_spans(text), np.zeros(len(text), bool)
        for span in rule_spans:
            covered[span.start : span.end] = True
        plausible_spans = (
            span
            for span in predicted_spans
            if is_plausible(span.kind, text[span.start : span.end])
        )
        extra_spans = [
            (*span, False)
            for span in plausible_spans
            if not covered[span.start : span.end].any()
        ]
        merged.append(
            sorted(
                [(*span, True) for span in rule_spans] + extra_spans,
                key=lambda span: span[1],
            )
        )
    return merged


def _mask_spans(text: str, spans: list[tuple]) -> str:
    segments, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            segments += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])


def _sample_snippets(
    labelled_df: DataFrame, kinds: Sequence[str], limit: int, seed: int
) -> list[Row]:
    """Sample snippets as rows of ``kind``, ``text``, ``offset`` and the ``spans`` that overlap the snippet.

    An empty ``kind`` marks a background snippet taken from an arbitrary position.
    """
    sample_hash = xxhash64("text", lit(seed))
    valid_spans = F.filter(
        "spans", lambda span: span.kind.isin(*kinds) & (span.start < span.end)
    )
    hashed_df = labelled_df.filter(octet_length("text") > 0).select(
        "text", valid_spans.alias("spans"), sample_hash.alias("luck")
    )

    def locate_snippet(kind: str) -> Column:
        starts = F.filter("spans", lambda span: span.kind == kind).start
        centre = get(starts, pmod("luck", greatest(size(starts), lit(1))).cast("int"))
        offset = (
            centre if kind else pmod("luck", F.length("text")).cast("int")
        ) - SEQUENCE_LENGTH
        return struct(
            lit(kind).alias("kind"),
            when(offset < 0, 0).otherwise(offset).cast("int").alias("offset"),
        )

    offset = col("offset")
    length = 3 * SEQUENCE_LENGTH
    snippets_df = (
        hashed_df.select("*", inline(array(*map(locate_snippet, ("", *kinds)))))
        .filter(offset.isNotNull())
        .withColumns(
            {
                "text": substring("text", offset + 1, length),
                "spans": F.filter(
                    "spans",
                    lambda span: (span.end > offset) & (span.start < offset + length),
                ),
            }
        )
    )
    snippets_df = prefilter_by_hash(
        materialize_to_storage(snippets_df, "snippets"), col("luck"), limit, per="kind"
    )
    # Deduplicate so that a heavily repeated text does not dominate the sample.
    ranked_df = snippets_df.distinct().withColumn(
        "rank", row_number().over(Window.partitionBy("kind").orderBy("luck", "spans"))
    )
    return sorted(
        ranked_df.filter(col("rank") <= limit).collect(),
        key=lambda row: (row.kind, row.rank),
    )


def _build_training_sequence(
    snippet: Row, kinds: Sequence[str], rng: Random
) -> np.ndarray:
    """Return the character codes and BIO tags for a randomly augmented crop of a snippet."""
    segments, cursor = [], 0
    for kind, start, end in sorted(
        (Span(s.kind, s.start, s.end) for s in snippet.spans or ()),
        key=lambda s: s.start,
    ):
        start = max(start - snippet.offset, cursor)
        end = max(end - snippet.offset, cursor)
        value, draw = snippet.text[start:end], rng.random()
        if draw < 0.25:
            kind, value = None, generate_hard_negative(rng)
        elif draw < 0.55 and start > cursor and end < len(snippet.text):
            value = augment_format(kind, value, rng)
        punctuation = rng.choice(_TRAILING_PUNCTUATION) * rng.choice([0, 0, 0, 1, 2])
        segments += [
            (None, snippet.text[cursor:start]),
            (kind, randomize_digits(value, rng)),
            (None, punctuation),
        ]
        cursor = end
    segments.append((None, snippet.text[cursor:]))

    text = "".join(value for _, value in segments)
    tags = []
    for kind, value in segments:
        tags += [
            2 * kinds.index(kind) + 1 + (i > 0) if kind else 0
            for i in range(len(value))
        ]
    if rng.random() < 0.1:
        text = text.encode().upper().decode()
    padding = np.tile([[BEYOND], [0]], SEQUENCE_LENGTH)
    # Crop so that the snippet's anchor span starts in the first half of the sequence.
    anchor = (
        SEQUENCE_LENGTH if snippet.offset else min(len(segments[0][1]), SEQUENCE_LENGTH)
    )
    start = (
        SEQUENCE_LENGTH
        + min(anchor, len(text))
        - rng.randrange(2, SEQUENCE_LENGTH // 2 if snippet.kind else SEQUENCE_LENGTH)
    )
    return np.hstack([padding, [character_codes(text), tags], padding])[
        :, start : start + SEQUENCE_LENGTH
    ].astype(np.uint8)
