"""Tests for rule-based, neural and combined PII detection. All addresses and numbers are synthetic."""

import hashlib
import random
import re
import sys
from dataclasses import replace
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import assert_rows
from tillworks.llm import queries
from tillworks.llm.personal_data import (
    Tagger,
    crf,
    mask_personal_data,
    rule_labelled,
    train_tagger,
    with_personal_data,
)
from tillworks.llm.personal_data.detection import _detect_spans, _mask_spans
from tillworks.llm.personal_data.network import BidirectionalRNN
from tillworks.llm.personal_data.rules import (
    KINDS,
    Span,
    is_plausible,
    find_rule_spans,
    build_prefilter_pattern,
)


def passes_luhn(digits):
    return (
        sum(
            int(d)
            for i, digit in enumerate(digits[::-1])
            for d in str(int(digit) << i % 2)
        )
        % 10
        == 0
    )


def reference_rule_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark, data_dir):
    return train_tagger(
        rule_labelled(
            spark.read.parquet(f"{data_dir}/documents.parquet").filter("doc_id >= 300")
        )
    )


@pytest.fixture(scope="module")
def unseen_texts(data_dir):
    return pq.read_table(
        f"{data_dir}/documents.parquet", filters=[("doc_id", "<", 300)]
    )["text"].to_pylist()


def test_rules_match_reference_patterns_in_linear_time():
    rng = random.Random(1)
    fragments = [
        "a",
        "_",
        "@",
        ".",
        ".",
        "b.c",
        "1",
        "25",
        "256.",
        "0001.",
        "1.2.",
        " ",
        "-",
        "+1",
        "(",
        "4111111111111111",
        "é",
        "55501",
    ]
    for text in ("".join(rng.choices(fragments, k=25)) for _ in range(5_000)):
        assert find_rule_spans(text) == reference_rule_spans(text)
    assert find_rule_spans("a" * 300_000 + "@ " + "7" * 300_000 + ".1.1.1") == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    network = BidirectionalRNN(
        *(
            weights + rng.normal(0, 0.3, weights.shape)
            for weights in BidirectionalRNN.untrained(1, 3, rng)
        )
    )
    codes = rng.integers(3, size=(5, 2))
    tags = np.array([[0, 1, 2, 2, 0], [2, 0, 0, 1, 1]]).T
    loss, gradients = network.loss_and_gradients(codes, tags)
    for name, weights, gradient in zip(
        network._fields, network, gradients, strict=True
    ):
        step = rng.normal(0, 1e-7, weights.shape)
        perturbed_loss = network._replace(**{name: weights + step}).loss_and_gradients(
            codes, tags
        )[0]
        assert perturbed_loss - loss == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(3)
    emissions = rng.normal(size=(4, 5, 60))
    transitions = crf.initial_transitions(2) + rng.normal(size=(5, 5))
    emissions[:, crf.OUTSIDE_TAG] += np.linspace(0, 4, 60)
    paths = list(product(range(5), repeat=4))
    scores = [
        emissions[range(4), path].sum(axis=0)
        + sum(transitions[step] for step in pairwise(path))
        for path in paths
    ]
    assert crf.viterbi_decode(emissions, transitions).T.tolist() == [
        list(paths[i]) for i in np.argmax(scores, axis=0)
    ]


def test_tagger_detects_spans_in_held_out_documents_without_rules(tagger, unseen_texts):
    predicted = {
        (i, span)
        for i, spans in enumerate(tagger.spans(unseen_texts))
        for span in spans
    }
    expected = {
        (i, span)
        for i, text in enumerate(unseen_texts)
        for span in reference_rule_spans(text)
    }
    assert len(predicted & expected) >= 0.85 * max(len(predicted), len(expected))


def test_tagger_detects_spans_across_window_boundaries(tagger):
    phone_number = "+1 (212) 555-0187"
    small_window_tagger = replace(tagger, core=16)
    texts = [f"{('of the ' * 12)[shift:]}{phone_number} and the" for shift in range(32)]
    assert [
        [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in zip(texts, small_window_tagger.spans(texts), strict=True)
    ] == [[("phone", phone_number)]] * 32


def test_tagger_detects_obfuscated_pii_and_ignores_non_pii_numbers(spark, tagger):
    expected = {
        "write to ann.42@mail1.example.com or to ben.17 [at] mail2.example.com now": "write to <EMAIL> or to <EMAIL> now",
        "the 😀 at 10[.]20[.]133[.]41 is the one": "the 😀 at <IP> is the one",
        "mail 4111111111111111@example.com": "mail <EMAIL>",
        "version 3.4.1 of 2021-03-04 costs $12.50": "version 3.4.1 of 2021-03-04 costs $12.50",
        "of the " * 100_000 + "10.0.0.1": "of the " * 100_000 + "<IP>",
    }
    docs = documents(spark, [*enumerate(expected), *EDGE_CASE_ROWS])
    masked_df = mask_personal_data(docs, tagger)
    assert_rows(
        masked_df, documents(spark, [*enumerate(expected.values()), *EDGE_CASE_ROWS])
    )
    assert with_personal_data(docs, tagger).filter("doc_id = 0").first().spans == [
        ("email", 9, 33, True),
        ("email", 40, 69, False),
    ]


def test_prefilter_pattern_has_no_false_negatives():
    rng, values = random.Random(4), set()
    pii_examples = [
        "a@b.c",
        "a [AT] é.ü",
        "a\nat\nb.c",
        "1.2.3.4",
        "1[.]٢٢[.]3[.]4",
        "4111111111111111",
        "+1 (212) 555-0187",
    ]
    for characters in map(list, rng.choices(pii_examples, k=3_000)):
        for _ in range(rng.randrange(5)):
            characters.insert(
                rng.randrange(len(characters)),
                rng.choice(" .-(_aé7７😀\n\xa0\0") * rng.randint(1, 3),
            )
        text = "".join(characters)
        substrings = (
            text[start:end] for start, end in combinations(range(len(text) + 1), 2)
        )
        values.update(
            substring
            for substring in substrings
            if any(is_plausible(kind, substring) for kind in KINDS)
        )
        values.update(text[start:end] for _, start, end in find_rule_spans(text))
    values.update(
        digit * 9 for digit in map(chr, range(sys.maxunicode + 1)) if digit.isdecimal()
    )
    match_flags = pc.match_substring_regex(
        list(values), build_prefilter_pattern()
    ).to_pylist()
    assert [
        value
        for value, is_match in zip(values, match_flags, strict=True)
        if not is_match
    ] == []


def test_prefilter_skips_tagging_texts_without_pii_candidates(spark, tagger):
    class InputCheckingTagger(Tagger):
        def spans(self, texts):
            assert set(texts) <= {"", "at 10.0.0.1"}
            return super().spans(texts)

    non_pii_rows = [
        (2, "version 3.4.1 of 2021-03-04 costs $12.50 at most"),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, [(1, "at 10.0.0.1"), *non_pii_rows])
    checking_tagger = InputCheckingTagger(tagger.network, KINDS)
    assert_rows(
        with_personal_data(docs, checking_tagger)
        .filter("size(spans) > 0")
        .select("doc_id"),
        [(1,)],
    )
    assert_rows(
        mask_personal_data(docs, checking_tagger).select("doc_id", "text"),
        [(1, "at <IP>"), *non_pii_rows],
    )


def test_prefilter_does_not_change_spans_or_masked_text(spark, tagger, unseen_texts):
    rows = [
        *enumerate(
            [
                *unseen_texts,
                "write to ben [at] mail.example.com now",
                "call +1 (-) 212 (-) 555 (-) 0187",
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    expected = list(
        zip(rows, _detect_spans([text or "" for _, text in rows], tagger), strict=True)
    )
    docs = documents(spark, rows).select("doc_id", "text")
    actual = [
        (doc_id, text, list(map(tuple, spans)))
        for doc_id, text, spans in with_personal_data(docs, tagger).collect()
    ]
    assert_rows(actual, [(*row, spans) for row, spans in expected])
    assert_rows(
        mask_personal_data(docs, tagger),
        [
            (doc_id, text and _mask_spans(text, spans))
            for (doc_id, text), spans in expected
        ],
    )


def test_entity_type_without_rule_bypasses_prefilter(spark, tagger):
    class NameTagger(Tagger):
        def spans(self, texts):
            return [
                [Span("name", *match.span()) for match in re.finditer("Ann", text)]
                for text in texts
            ]

    masked_df = mask_personal_data(
        documents(spark, [(1, "ask Ann")]),
        NameTagger(tagger.network, ("email", "name")),
    )
    assert_rows(masked_df.select("text"), [("ask <NAME>",)])


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_detection_falls_back_to_rules_without_labelled_spans(spark, rows):
    untrained_tagger = train_tagger(rule_labelled(documents(spark, rows)))
    masked_df = mask_personal_data(
        documents(spark, [(1, "at 10.0.0.1"), *rows]), untrained_tagger
    )
    assert_rows(masked_df.select("doc_id", "text"), [(1, "at <IP>"), *rows])


def test_sample_corpus_counts_and_digests_match_reference(spark, small_data_dir):
    def build_expected_row(row):
        spans = reference_rule_spans(row["text"])
        counts = (sum(span[0] == kind for span in spans) for kind in KINDS)
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(
                ",".join("{}:{}:{}".format(*span) for span in spans).encode()
            ).hexdigest(),
        )

    rows = pq.read_table(f"{small_data_dir}/documents.parquet").to_pylist()
    assert_rows(
        queries.personal_data_spans(spark, small_data_dir).drop("spans"),
        map(build_expected_row, rows),
    )
