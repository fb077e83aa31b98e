"""Tests comparing tree-reduced BPE with tiktoken and a naive merge implementation."""

import hashlib
import random
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows
from tillworks.llm import queries
from tillworks.llm.byte_pairs import BytePairCodec, TreeEncoder
from tillworks.llm.presets import load_default_codec
from tillworks.session import create_local_dataframe

WORDS = st.text("abc", max_size=40).map(str.encode)


@pytest.fixture(scope="module")
def codec():
    return load_default_codec()


@pytest.fixture(scope="module")
def library_encode(codec):
    return tiktoken.Encoding(
        "own", pat_str=codec.pattern, mergeable_ranks=codec.ranks, special_tokens={}
    ).encode_ordinary


def reference_bpe_merge(data, ranks):
    tokens = [bytes([value]) for value in data]
    while merges := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(tokens)) if a + b in ranks
    ]:
        i = min(merges)[1]
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tuple(tokens)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text("abc", min_size=2, max_size=4).map(str.encode), unique=True, min_size=10
    ),
    WORDS,
    WORDS,
)
def test_join_matches_encoding_of_concatenated_bytes_for_any_vocabulary(
    merges, left, right
):
    ranks = {token: rank for rank, token in enumerate(merges)}
    encoder = TreeEncoder(ranks)
    assert encoder.join(
        encoder.encode(left), encoder.encode(right)
    ) == reference_bpe_merge(left + right, ranks)


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, codec, library_encode):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab 's'll\n\t\r\x1c\x85\xa0 é東😀1²_.", k=60))
        for _ in range(300)
    ]
    texts += [
        "a" * 30_001,
        " " * 5_000 + "x",
        generate_text(rng, 3_000).replace(" ", ""),
        generate_text(rng, 60_000),
        "<|endoftext|>",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    encoded_df = documents(spark, rows).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    expected = [
        (doc_id, library_encode(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_rows(encoded_df.withColumn("decoded", codec.decode("ids")), expected)
    assert_rows(documents(spark, []).select(codec.round_trip("text")), [])


def test_decode_handles_null_and_empty_input_and_rejects_unknown_ids(spark, codec):
    assert_rows(
        create_local_dataframe(spark, [(None,), ([],)], "ids array<int>").select(
            codec.decode("ids")
        ),
        [(b"",)] * 2,
    )
    with pytest.raises(PythonException, match="IndexError"):
        create_local_dataframe(spark, [([10**6],)], "ids array<int>").select(
            codec.decode("ids")
        ).collect()


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every single byte"):
        BytePairCodec({b"a": 0})


def test_sample_corpus_round_trips(spark, data_dir, library_encode):
    def build_expected_row(row):
        token_ids = library_encode(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, token_ids)), row["text"])
        )
        return row["doc_id"], len(token_ids), *digests

    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    assert_rows(
        queries.token_round_trip(spark, data_dir), map(build_expected_row, rows)
    )
