"""Tests for repeated-substring removal against a brute-force reference that counts every byte window."""

import hashlib
import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    apply_random_edits,
)
from tests.support import LARGE_DATA_CONFIG, assert_rows, settings
from tillworks.llm import queries
from tillworks.llm.repeats import remove_repeats
from tillworks.llm.repeats.run_index import RunIndex


def reference_remove_repeats(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if window_counts[text[start : start + window]] > 1:
                removal_mask[start : start + window] = b"\1" * window
        removed_spans = (
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(text)), removal_mask.__getitem__
            )
            if is_removed
        )
        retained_bytes = bytes(
            value
            for value, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(text), [
            (offsets[0], offsets[-1] + 1) for offsets in removed_spans
        ], retained_bytes


def assert_removal_matches_reference(spark, rows, window, **options):
    actual = remove_repeats(documents(spark, rows), window, **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in actual
    ]
    assert_rows(actual, reference_remove_repeats(rows, window))


@examples(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"abababab"]), max_size=12).map(
            b"".join
        ),
        min_size=1,
        max_size=5,
    )
)
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(passages):
    suffixes = [
        passage[start:] for passage in passages for start in range(len(passage) + 1)
    ]
    expected_lengths = [
        max(
            (
                len(commonprefix([suffix, other]))
                for other in suffixes[:i] + suffixes[i + 1 :]
            ),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]
    assert RunIndex.build(passages).matching_statistics().tolist() == expected_lengths


def test_duplicate_passages_add_few_index_runs():
    passage = generate_text(random.Random(1), 200).encode()
    assert (
        len(RunIndex.build([passage] * 50).first_rows)
        <= len(RunIndex.build([passage]).first_rows) + 50
    )


def test_removes_exactly_the_repeated_windows(spark):
    rng = random.Random(2)
    shared_text = generate_text(rng, 80, "é ß ka 東")
    long_text = generate_text(rng, 14_000)
    split_text = generate_text(rng, 70)[:300]
    at_threshold = generate_text(rng, 60)[:200]
    below_threshold = generate_text(rng, 60)[:199]
    texts = [
        f"{generate_text(rng, rng.randrange(50))} {shared_text}{generate_text(rng, rng.randrange(50))}"
        for _ in range(20)
    ]
    texts += [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        below_threshold,
        below_threshold,
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 200),
        split_text[:150],
        split_text[150:],
        split_text,
        "z" * 200,
        "y" * 201,
        "abc" * 900,
    ]
    texts += [
        generate_text(rng, 60) * 2,
        *[generate_text(rng, 90)] * 2,
        f"{shared_text}é",
        f"{shared_text}è",
    ]
    with settings(spark, LARGE_DATA_CONFIG):
        assert_removal_matches_reference(
            spark, [*enumerate(texts), *EDGE_CASE_ROWS], 200
        )


def test_skewed_anchors_are_refined_without_missing_repeats(spark):
    rng = random.Random(3)
    lines = [generate_text(rng, 40)[:size] for size in (20, 30, 38, 39, 40, 41, 90)]
    texts = [
        "".join(generate_text(rng, 3) + rng.choice(lines) for _ in range(4))
        for _ in range(60)
    ]
    assert_removal_matches_reference(
        spark, [*enumerate([*texts, "na" * 500])], 40, shard_occurrences=3
    )


@pytest.mark.parametrize("rows", [[], [(1, generate_text(random.Random(4), 100))]])
def test_input_without_repeats_is_unchanged(spark, rows):
    assert_removal_matches_reference(spark, rows, 200)


def test_repeated_passages_query_matches_reference_on_sample_corpus(
    spark, small_data_dir
):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{small_data_dir}/documents.parquet").to_pylist()
    ]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(removed_spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, removed_spans, retained_bytes in reference_remove_repeats(
            rows, 200
        )
    ]
    assert_rows(queries.repeated_passages(spark, small_data_dir), expected)
