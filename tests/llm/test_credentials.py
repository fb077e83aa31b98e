"""Tests for secret scanning. All keys, passwords and hosts are synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq

from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import LARGE_DATA_CONFIG, assert_rows, settings
from tillworks.llm import queries
from tillworks.llm.credentials import find_credentials

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}

ACCESS_ID = "AKIA" + "MADEUP00" * 2
BLOB = "madeUp0/" * 5


def reference_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_findings_match_reference_patterns(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "=",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n\n",
        "abc",
        "0a1b2c3d" * 2,
        "AKIA",
        "XY12" * 3,
        "ſecret",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)] + [
        "user=a token=12345678 é " * 5_000
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, *[(None, "token=12345678")] * 2]
    with settings(spark, LARGE_DATA_CONFIG):
        result_rows = find_credentials(documents(spark, rows)).collect()
    base_findings = [
        (
            row.doc_id,
            [
                (finding.kind, finding.start, finding.end)
                for finding in row.findings
                if finding.base
            ],
        )
        for row in result_rows
    ]
    assert_rows(
        base_findings, [(doc_id, reference_base_spans(text)) for doc_id, text in rows]
    )


def test_weak_candidates_require_complementary_match_within_scope_and_distance(spark):
    expected = {
        "user=ann": [],
        "password=abc": [],
        BLOB: [],
        "user=ann host=db.example.com": [],
        f"password=abc {BLOB}": [],
        f"see https://example.com/{BLOB}": [],
        "user=ann\npassword=abc\nhost=db.example.com:5432": [
            "account",
            "assign",
            "host",
        ],
        f"{ACCESS_ID} {BLOB} https://store.example.com/a": ["access", "blob", "url"],
        f"{ACCESS_ID}\n \n{BLOB}": ["access"],
        "user=ann\r\n[other]\r\npassword=abc": [],
        "user=ann" + " " * 50 + "password=abc": ["account", "assign"],
        "user=ann" + " " * 51 + "password=abc": [],
    }
    findings_by_id = dict(
        find_credentials(documents(spark, enumerate(expected)), reach=50).collect()
    )
    assert {
        text: [finding.kind for finding in findings_by_id[doc_id]]
        for doc_id, text in enumerate(expected)
    } == expected
    assert [finding.links for finding in findings_by_id[6]] == [
        {"secret": 9},
        {"identifier": 0, "endpoint": 22},
        {"secret": 9},
    ]


def test_empty_input_has_no_findings(spark):
    assert_rows(find_credentials(documents(spark, [])), [])


def test_sample_corpus_counts_and_digests_match_reference(spark, data_dir):
    def build_expected_row(row):
        spans = reference_base_spans(row["text"])
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(
                ",".join("{}:{}:{}".format(*span) for span in spans).encode()
            ).hexdigest(),
        )

    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    assert_rows(
        queries.credential_findings(spark, data_dir).drop("spans"),
        map(build_expected_row, rows),
    )
