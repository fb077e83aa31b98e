"""Tests for domain posteriors, fitted sampling rates and mixture sampling."""

import random
import time
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows, executed_plan
from tillworks.llm import queries
from tillworks.llm.mixing import DomainClassifier, Mixture
from tillworks.llm.presets import LANGUAGE_TARGETS
from tillworks.llm.tables import materialize_to_storage
from tillworks.session import create_local_dataframe

SYLLABLES = {"code": "if do fi", "law": "lex jus re", "news": "ma ta po"}
TARGETS = {"code": 0.5, "law": 0.3, "news": 0.2}


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(1)
    examples = [
        (generate_text(rng, 300, syllables), domain)
        for domain, syllables in SYLLABLES.items()
        for _ in range(5)
    ]
    examples += [(None, "code"), ("ma ma", None), ("if if", "unlisted")]
    return DomainClassifier.fit(
        create_local_dataframe(spark, examples, "text string, domain string"),
        [*TARGETS, "absent"],
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    syllable_set_pairs = (
        rng.choices(list(SYLLABLES.values()), [1, 2, 6], k=2) for _ in range(600)
    )
    texts = [
        " ".join(generate_text(rng, 50, syllables) for syllables in pair)
        for pair in syllable_set_pairs
    ]
    return [
        *enumerate([*texts, generate_text(rng, 20_000, SYLLABLES["news"])]),
        *EDGE_CASE_ROWS,
    ]


def collect_mixture_arrays(mixture):
    plan_rows = mixture.plan().collect()
    posteriors = np.array(
        [[row.posteriors[domain] for domain in TARGETS] for row in plan_rows]
    )
    return posteriors, *(
        np.array([row[name] for row in plan_rows]) for name in ("n_tokens", "rate")
    )


def test_mixed_domain_text_has_membership_in_both_domains(spark, classifier):
    texts = ["ifdo fi doif " * 20, "ifdo lexre " * 20, ""]
    memberships_df = classifier.memberships(documents(spark, enumerate(texts)))
    single_domain, mixed_domain, empty = (
        row.posteriors
        for row in memberships_df.orderBy("n_tokens", ascending=False).collect()
    )
    assert (
        single_domain[0] > 0.999
        and min(mixed_domain[:2]) > 0.01
        and empty == pytest.approx([1 / 3] * 3)
    )
    assert "Python" not in executed_plan(memberships_df)


def test_long_materialized_text_is_not_rehashed_per_word(spark, classifier):
    # Rehashing the full text for every word would take many minutes at this size.
    materialized_df = materialize_to_storage(
        documents(spark, [(1, "ifdo fi " * 300_000)]), "long-text"
    )
    start_time = time.monotonic()
    assert classifier.memberships(materialized_df).first().n_tokens == 600_000
    assert time.monotonic() - start_time < 120


def test_expected_token_totals_meet_targets_and_sample_matches_plan(
    spark, classifier, rows
):
    docs = documents(spark, rows)
    mixture = Mixture.fit(docs, classifier, TARGETS, budget=30_000)
    posteriors, token_counts, rates = collect_mixture_arrays(mixture)
    assert sorted(token_counts) == sorted(len((text or "").split()) for _, text in rows)
    assert (rates * token_counts) @ posteriors == pytest.approx(
        [15_000, 9_000, 6_000], rel=1e-3
    )
    assert 0 <= rates.min() and 1 < rates.max() <= 4

    planned_copies = Counter(
        row.doc_id for row in mixture.plan().collect() for _ in range(row.copies)
    )
    assert mixture.draw().columns == docs.columns
    assert Counter(row.doc_id for row in mixture.draw().collect()) == planned_copies
    assert planned_copies.total() == pytest.approx(rates.sum(), rel=0.15)


def test_infeasible_targets_yield_least_squares_optimum(spark, classifier, rows):
    mixture = Mixture.fit(
        documents(spark, rows), classifier, TARGETS, budget=40_000, max_rate=1
    )
    posteriors, token_counts, rates = collect_mixture_arrays(mixture)
    available_tokens = token_counts @ posteriors
    target_tokens = 40_000 * np.array(list(TARGETS.values()))
    optimal_rates = np.zeros(len(rates))
    for _ in range(5_000):
        optimal_rates = np.clip(
            optimal_rates
            - posteriors
            @ (
                ((optimal_rates * token_counts) @ posteriors - target_tokens)
                / available_tokens
            ),
            0,
            1,
        )
    assert (rates * token_counts) @ posteriors == pytest.approx(
        (optimal_rates * token_counts) @ posteriors, rel=0.02
    )
    assert (rates.min(), rates.max()) == (0, 1)


def test_mixing_is_noop_without_documents_or_domains(spark, classifier):
    assert_rows(Mixture.fit(documents(spark, []), classifier, TARGETS).draw(), [])
    untrained_classifier = DomainClassifier.fit(
        create_local_dataframe(spark, [], "text string, domain string"), TARGETS
    )
    mixture = Mixture.fit(
        documents(spark, EDGE_CASE_ROWS), untrained_classifier, TARGETS
    )
    assert_rows(mixture.draw(), documents(spark, EDGE_CASE_ROWS))
    assert_rows(
        mixture.plan().select("posteriors", "rate"), [({}, 1.0)] * len(EDGE_CASE_ROWS)
    )


def test_sample_corpus_meets_targets_by_declared_language(spark, data_dir):
    plan_df = queries.mixing_rates(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    tokens_by_lang = dict(
        plan_df.selectExpr("lang", "rate * n_tokens AS tokens")
        .groupBy("lang")
        .sum()
        .collect()
    )
    assert {
        lang: count / sum(tokens_by_lang.values())
        for lang, count in tokens_by_lang.items()
    } == pytest.approx(LANGUAGE_TARGETS, abs=0.01)
