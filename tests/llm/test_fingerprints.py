"""Tests for Order MinHash: parity with a reference implementation and sensitivity to edits, order and repetition."""

import random
import struct
from collections import Counter
from functools import reduce
from statistics import mean

import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    apply_random_edits,
)
from tests.support import assert_rows, executed_plan
from tillworks.llm.fingerprints import OrderMinHash
from tillworks.session import create_local_dataframe


def spark_hash(*values):
    return reduce(lambda seed, value: xxhash.xxh64_intdigest(value, seed), values, 42)


def reference_fingerprint(sketch, text):
    units = [
        unit.encode() for unit in (text.split() if sketch.unit == "word" else text)
    ]
    offsets = range(max(len(units) - sketch.k, 0) + 1)
    kmers = [
        spark_hash(struct.pack("<i", sketch.seed), *units[i : i + sketch.k])
        for i in offsets
    ]
    occurrences, hashes = Counter(), []
    for kmer in (kmer >> 32 << 32 for kmer in kmers):
        hashes.append(
            spark_hash(struct.pack("<Q", kmer), struct.pack("<i", occurrences[kmer]))
            if occurrences[kmer]
            else kmer
        )
        occurrences[kmer] += 1

    def hash_tuple(tuple_index):
        hash_origin = (tuple_index << 64) // sketch.tuples + (1 << 63)
        selected_offsets = sorted(
            offsets, key=lambda i: (hashes[i] - hash_origin) % 2**64
        )[: sketch.tuple_size]
        return (
            spark_hash(
                struct.pack("<i", tuple_index),
                *(struct.pack("<Q", kmers[i]) for i in sorted(selected_offsets)),
            )
            % 2**32
        )

    return "".join(
        f"{hash_tuple(tuple_index):08X}" for tuple_index in range(sketch.tuples)
    )


def mean_similarity(spark, sketch, pairs):
    pairs_df = create_local_dataframe(spark, pairs, "one string, other string")
    pairs_df = sketch.with_fingerprint(
        sketch.with_fingerprint(pairs_df, "one", "one"), "other", "other"
    )
    return mean(
        row[0] for row in pairs_df.select(sketch.likeness("one", "other")).collect()
    )


@pytest.mark.parametrize(
    "sketch",
    [OrderMinHash(), OrderMinHash(k=4, tuple_size=3, tuples=4, unit="character")],
)
def test_fingerprints_match_reference(spark, sketch):
    rng = random.Random(1)
    rows = [
        *enumerate(
            [
                *(generate_text(rng, size) for size in (*range(1, 20), 500, 30_000)),
                "la " * 3_000,
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows)
    result_df = sketch.with_fingerprint(docs)
    assert result_df.columns == [*docs.columns, "fingerprint"]
    assert_rows(
        result_df.select("doc_id", "fingerprint"),
        [(doc_id, reference_fingerprint(sketch, text or "")) for doc_id, text in rows],
    )


def test_similarity_decreases_with_edit_distance(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, 200) for _ in range(30)]
    similarities = [
        mean_similarity(
            spark,
            OrderMinHash(),
            [(text, apply_random_edits(rng, text, num_edits)) for text in texts],
        )
        for num_edits in (0, 2, 10, 200)
    ]
    assert (
        1
        == similarities[0]
        > similarities[1]
        > 0.8
        > similarities[2]
        > 0.4
        > similarities[3]
        == 0
    )


def test_order_and_repetition_affect_similarity_of_equal_word_sets(spark):
    words = [f"w{i}" for i in range(2_000)]
    sketch = OrderMinHash(k=1, tuples=128)

    def compute_similarity(other_words):
        return mean_similarity(
            spark, sketch, [(" ".join(words), " ".join(other_words))]
        )

    assert compute_similarity(words[::-1]) == 0
    assert compute_similarity(words[1_000:] + words[:1_000]) == pytest.approx(
        1 / 2, abs=0.15
    )
    assert compute_similarity(words * 2) == pytest.approx(1 / 4, abs=0.15)


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark):
    plan = executed_plan(
        OrderMinHash().with_fingerprint(documents(spark, EDGE_CASE_ROWS))
    )
    assert "Python" not in plan and "Exchange" not in plan
    assert_rows(OrderMinHash().with_fingerprint(documents(spark, [])), [])
