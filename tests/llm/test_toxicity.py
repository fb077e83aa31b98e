"""Tests for block-max search against dense matrix multiplication, and toxicity scores against held-out labels."""

import pickle
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, labels, generate_text
from tests.support import assert_rows
from tillworks.llm import queries
from tillworks.llm.toxicity import ToxicityModel, block_max, classifier
from tillworks.llm.toxicity.block_max import BlockMaxIndex, SparseRows

# These insults are synthetic test data.
INSULTS = ("grumpkin", "snarf", "blorg")


def to_sparse_rows(matrix):
    return SparseRows(len(matrix), *np.nonzero(matrix), matrix[matrix > 0])


def term_counts(text, once=False):
    word_counts = Counter(re.findall(r"\w+", (text or "").lower()))
    words = [
        word
        for word, count in word_counts.items()
        for _ in range(1 if once else 1 + int(np.log(count)))
    ]
    return Counter(
        [
            *words,
            *(
                f"{word[:prefix_len]}-"
                for word in words
                for prefix_len in (3, 4, 5)
                if len(word) > prefix_len
            ),
        ]
    )


@pytest.mark.parametrize("first_postings", [1, 64, block_max.FIRST_POSTINGS])
def test_block_max_search_is_exact_and_breaks_ties_by_lowest_index(
    monkeypatch, first_postings
):
    monkeypatch.setattr(block_max, "FIRST_POSTINGS", first_postings)
    rng = np.random.default_rng(1)
    vectors, query_vectors = (
        rng.integers(1, 5, (n_rows, 40))
        * (rng.random((n_rows, 40)) < 1 / np.arange(2, 42))
        / 4
        for n_rows in (2_000, 300)
    )
    dot_products = query_vectors @ vectors.T
    expected_neighbors = np.argsort(-dot_products, axis=1, kind="stable")[:, :7]
    neighbors, scores = BlockMaxIndex.build(to_sparse_rows(vectors)).nearest(
        to_sparse_rows(query_vectors), 7
    )
    assert np.array_equal(
        scores, np.take_along_axis(dot_products, expected_neighbors, 1)
    )
    assert np.array_equal(neighbors[scores > 0], expected_neighbors[scores > 0])


@pytest.mark.parametrize("first_postings", [1, 64, block_max.FIRST_POSTINGS])
def test_term_count_search_is_exact_across_weight_magnitudes(
    monkeypatch, first_postings
):
    monkeypatch.setattr(block_max, "FIRST_POSTINGS", first_postings)
    rng = np.random.default_rng(4)
    counts = rng.integers(1, 400, (2_001, 40), np.uint16) * (
        rng.random((2_001, 40)) < 1 / np.arange(2, 42)
    )
    term_weights = 10 ** rng.uniform(-5, 2, 40)
    norms = np.linalg.norm(counts * term_weights, axis=1)
    vectors = counts * term_weights / np.where(norms, norms, 1)[:, None]
    rows = block_max.CountedRows(
        np.append(0, (counts > 0).sum(axis=1).cumsum()),
        np.nonzero(counts)[1].copy(),
        counts[counts > 0],
        norms,
    )
    neighbors, scores = BlockMaxIndex.of_counts(rows, term_weights).nearest(
        to_sparse_rows(vectors[:300]), 7
    )
    dot_products = vectors[:300] @ vectors.astype(np.float32).T
    assert scores == pytest.approx(-np.sort(-dot_products, axis=1)[:, :7], abs=1e-12)
    assert scores[scores > 0] == pytest.approx(
        np.take_along_axis(dot_products, neighbors, 1)[scores > 0], abs=1e-12
    )


def test_deserializing_and_indexing_examples_uses_bounded_memory_per_entry(spark):
    rng = random.Random(5)
    words = [f"{i:03x}" for i in range(2_000)]
    docs_df = documents(
        spark, [(i, " ".join(rng.sample(words, 500))) for i in range(2_000)]
    )
    serialized = pickle.dumps(
        ToxicityModel.fit(
            docs_df, labels(spark, [(i, i % 2) for i in range(2_000)])
        ).examples.value
    )
    tracemalloc.start()
    try:
        n_entries = pickle.loads(serialized).index.vector_sizes.sum()
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_entries == 1_000_000 and peak_bytes < 12 * n_entries


def test_lexicon_distinguishes_terms_with_common_prefix():
    terms = sorted(
        [
            "abc-",
            "abcdefg",
            "abcdefgh",
            "abcdefghi",
            "abcdefghij",
            "zzzzzzzzz",
            "äöüß-",
            "äöüßen",
        ],
        key=str.encode,
    )
    words = [*terms, "a", "abc", "abcdefghx", "zzzzzzzz", "äöüß", "日本語"]
    term_ids = classifier._Lexicon(pa.array(terms)).numbers(pa.array(words))
    assert term_ids.tolist() == [
        terms.index(word) if word in terms else -1 for word in words
    ]


def test_evidence_lists_nearest_neighbors_by_tf_idf_cosine_similarity(spark):
    rng = random.Random(2)
    texts = [
        f"{generate_text(rng, 60)} {'!'.join(rng.choices(INSULTS, k=i % 7 + 1)).upper() * (i % 4 == 0)}"
        for i in range(300)
    ]
    rows = [
        *enumerate(texts),
        (300, f"{generate_text(rng, 100_000)} snarf"),
        *EDGE_CASE_ROWS,
    ]
    label_rows = [(i, int(i % 4 == 0)) for i in range(200)] * 2 + [
        (None, 1),
        (201, None),
        (204, 0),
        (204, 1),
        (9001, 0),
        (9006, 0),
    ]
    docs_df = documents(spark, rows)
    model = ToxicityModel.fit(docs_df, labels(spark, label_rows), k=5)
    predictions = docs_df.select("doc_id", model.verdict("text")).collect()
    assert {
        doc_id for doc_id, prediction in predictions if prediction.score >= 0.5
    } == set(range(0, 301, 4))
    example_indices = [
        i
        for i, (doc_id, _) in enumerate(rows)
        if doc_id in model.examples.value.ids.tolist() and rows[i] != (9006, "one id")
    ]
    vocabulary = model.examples.value.vocabulary
    counts_by_doc = [term_counts(text) for _, text in rows]
    terms = sorted({term for i in example_indices for term in counts_by_doc[i]})
    assert (
        len(predictions) == len(rows)
        and len(example_indices) == 202
        and vocabulary.terms.to_pylist() == terms
    )
    toxic_terms = set(term_counts(" ".join(INSULTS)))
    assert (
        vocabulary.weights.min() > 0
        and {terms[i] for i in np.argsort(-vocabulary.weights)[: len(toxic_terms)]}
        == toxic_terms
    )

    doc_term_matrix = np.array(
        [[term_freqs[term] for term in terms] for term_freqs in counts_by_doc]
    )
    assert vocabulary.idf == pytest.approx(
        1 + np.log((1 + len(rows)) / (1 + (doc_term_matrix > 0).sum(axis=0)))
    )
    for totals, row_indices in (
        (vocabulary.toxic, range(0, 200, 4)),
        (vocabulary.toxic + vocabulary.clean, example_indices),
    ):
        expected = Counter(
            term
            for i in row_indices
            for term in term_counts(rows[i][1], once=True).elements()
        )
        assert totals.tolist() == [expected[term] for term in terms]
    vectors = doc_term_matrix * vocabulary.weights
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    for doc_id, similarities in enumerate(vectors[:301] @ vectors[:200].T):
        evidence = dict(predictions)[doc_id].evidence
        assert [example.similarity for example in evidence] == pytest.approx(
            sorted(similarities, reverse=True)[:5]
        )
        assert [example.similarity for example in evidence] == pytest.approx(
            [similarities[example.doc_id] for example in evidence]
        )


def test_detects_unseen_insult_inflections_in_low_resource_language(spark):
    rng = random.Random(3)
    suffixes = (consonant + vowel for consonant in "bdfgklmn" for vowel in "aeiouy")
    high_resource_texts = [
        f"{generate_text(rng, 60)} {' '.join(rng.sample(INSULTS, 2)) * (i % 4 == 0)}"
        for i in range(200)
    ]
    # This language and its insult are synthetic. Each inflection of the insult occurs only once.
    low_resource_texts = [
        " ".join(
            [
                generate_text(rng, 60, "zu ül ät pf ge"),
                *(f"wurzl{next(suffixes)}" for _ in range(6 * (i % 8 == 0))),
            ]
        )
        for i in range(48)
    ]
    label_rows = [(i, int(i % (4 if i < 200 else 8) == 0)) for i in range(232)]
    docs_df = documents(spark, enumerate(high_resource_texts + low_resource_texts))
    score = ToxicityModel.fit(docs_df, labels(spark, label_rows)).verdict("text")[
        "score"
    ]
    assert_rows(
        docs_df.where("doc_id >= 232").where(score >= 0.5).select("doc_id"),
        [(232,), (240,)],
    )


@pytest.mark.parametrize(
    ("rows", "known"),
    [([], []), (EDGE_CASE_ROWS, []), (EDGE_CASE_ROWS, [(9004, 0), (9007, 0)])],
)
def test_predicts_non_toxic_without_toxic_examples(spark, rows, known):
    docs_df = documents(spark, rows)
    prediction = ToxicityModel.fit(docs_df, labels(spark, known)).verdict("text")
    assert_rows(
        docs_df.select(prediction["score"] < 0.5, prediction["evidence"]),
        [(True, [])] * len(rows),
    )


def test_held_out_scores_are_accurate_and_calibrated(spark, large_data_dir):
    labels_df = spark.read.parquet(f"{large_data_dir}/labels.parquet")
    scored_pdf = (
        queries.toxicity_scores(spark, large_data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert scored_pdf.predicted[scored_pdf.toxic == 1].mean() > 0.9
    assert scored_pdf.predicted[scored_pdf.toxic == 0].mean() < 0.02
    assert scored_pdf.score.mean() == pytest.approx(scored_pdf.toxic.mean(), abs=0.02)


def test_detects_toxicity_in_every_language_of_small_corpus(spark, data_dir):
    labeled_docs_df = spark.read.parquet(f"{data_dir}/labels.parquet").join(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    toxic_pdf = (
        queries.toxicity_scores(spark, data_dir)
        .join(labeled_docs_df.where("toxic = 1"), "doc_id")
        .toPandas()
    )
    assert set(toxic_pdf.lang[toxic_pdf.predicted == 1]) == {"de", "en", "es", "fr"}
    assert toxic_pdf.predicted.groupby(toxic_pdf.lang == "en").mean().min() > 0.75
