"""Test secret scanning against reference regular expressions. All credentials are fake."""

import hashlib
import random
import re

import pytest

from linkscout import TableStore
from linkscout.llm import queries
from linkscout.llm.secret_scan import BASE_RULES, BlobLedger, SecretRule
from tests.llm.made_up import documents, edge_case_texts, sample_rows
from tests.support import (
    make_df,
    in_order,
    collect_as_dict,
    collect_sorted_rows,
    sample_dir,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
]
VERSIONS_SCHEMA = "path string, revision int, text string"


def reference_findings(text: str | None, whole_matches: bool = False) -> list[tuple]:
    findings = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


@pytest.mark.side_by_side
def test_findings_match_reference_on_random_and_edge_case_texts(strained, tmp_path):
    rng = random.Random(0)
    parts = [
        "Token",
        "ſecret",
        "api_key",
        "=",
        " : ",
        '"',
        "AKIA",
        "AB12CD",
        "0a1b2c3d" * 2,
    ]
    texts = [
        "".join(rng.choices([*parts, " ", "\U0001f912"], k=30)) for _ in range(400)
    ]
    rows = [
        *enumerate(texts + texts[:50]),
        *edge_case_texts(),
        (5000, "x " * 10**6 + "token=12345678"),
    ]
    ledger = BlobLedger(TableStore(strained, str(tmp_path)), BASE_RULES)
    actual = collect_sorted_rows(
        ledger.scan(documents(strained, rows)), "doc_id", "findings"
    )
    assert actual == in_order(
        (doc_id, reference_findings(text)) for doc_id, text in rows
    )
    assert {kind for _, findings in actual for kind, _, _ in findings} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.side_by_side
def test_incremental_scan_processes_only_new_content_and_rule_version_pairs(
    spark, tmp_path
):
    def run_scan(rules: list[SecretRule], rows: list[tuple]) -> tuple[int, dict]:
        store = TableStore(spark, str(tmp_path))
        findings_df = BlobLedger(store, rules).scan(
            make_df(spark, rows, VERSIONS_SCHEMA)
        )
        n_scanned_pairs = store.read("scans").selectExpr("explode(rules)").count()
        return n_scanned_pairs, collect_as_dict(
            findings_df, "path", "revision", "findings.kind"
        )

    pin_rule = SecretRule("pin", "[0-9]+", 0, 4)
    strict_pin_rule = SecretRule("pin", "[0-9]+", 0, 6)
    key_rule = SecretRule("key", "KEY")
    history = [("a", 1, "1234"), ("a", 2, "clean"), ("b", 1, "1234")]
    initial_findings = {("a", 1): ["pin"], ("a", 2): [], ("b", 1): ["pin"]}
    assert (
        run_scan([pin_rule, key_rule], history)
        == run_scan([pin_rule, key_rule], history)
        == (4, initial_findings)
    )

    history += [("moved", 1, "1234"), ("b", 2, "KEY 123456")]
    new_findings = {("moved", 1): ["pin"], ("b", 2): ["key", "pin"]}
    assert run_scan([pin_rule, key_rule], history) == (
        6,
        initial_findings | new_findings,
    )
    strict_findings = dict.fromkeys(initial_findings | new_findings, []) | {
        ("b", 2): ["key", "pin"]
    }
    assert run_scan([strict_pin_rule, key_rule], history) == (9, strict_findings)


@pytest.mark.side_by_side
def test_default_rules_detect_additional_secret_types(spark, tmp_path):
    texts = {
        "private_key": "-----BEGIN EXAMPLE PRIVATE KEY-----",
        "web_token": "eyJmade_up_a.eyJmade_up_b.made_up_c",
        "bearer": "Bearer made-up-made-up-made-up",
        "url_password": "db://someone:made-up@host.example/",
    }
    versions_df = make_df(
        spark, [(kind, 1, text) for kind, text in texts.items()], VERSIONS_SCHEMA
    )
    findings_df = BlobLedger(TableStore(spark, str(tmp_path))).scan(versions_df)
    assert collect_as_dict(findings_df, "path", "findings.kind") == {
        kind: [kind] for kind in texts
    }


@pytest.mark.side_by_side
def test_span_covers_only_the_secret_value(spark, tmp_path):
    rows = [
        ("a", 1, f"é token: '{'0f' * 16}'"),
        ("b", 1, "db://someone:made-up@host.example/"),
    ]
    findings_df = BlobLedger(TableStore(spark, str(tmp_path))).scan(
        make_df(spark, rows, VERSIONS_SCHEMA)
    )
    assert collect_sorted_rows(findings_df, "path", "findings") == [
        ("a", [("assign", 10, 42), ("hex", 10, 42)]),
        ("b", [("url_password", 13, 20)]),
    ]


@pytest.mark.side_by_side
def test_sample_corpus_counts_and_digests_match_reference(spark):
    expected = []
    for doc_id, text in sample_rows("documents", "doc_id", "text"):
        findings = reference_findings(text, whole_matches=True)
        spans = ",".join(":".join(map(str, finding)) for finding in findings)
        counts = [
            sum(finding[0] == rule[0] for finding in findings)
            for rule in REFERENCE_RULES
        ]
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    assert (
        collect_sorted_rows(queries.secret_findings(spark, sample_dir("sf0.01")))
        == expected
    )


@pytest.mark.side_by_side
def test_reported_assignment_span_includes_key_name(spark, tmp_path):
    rows = [
        (1, f"\U0001f912 Token: '{'0f' * 16}'"),
        (2, "password = 1234567"),
        (3, None),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:2:42,hex:10:42"
    empty_digest = hashlib.sha256().hexdigest()
    assert collect_sorted_rows(queries.secret_findings(spark, str(tmp_path))) == [
        (1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans),
        (2, 0, 0, 0, empty_digest, ""),
        (3, 0, 0, 0, empty_digest, ""),
    ]


@pytest.mark.side_by_side
def test_empty_input_returns_no_findings(spark, tmp_path):
    assert (
        BlobLedger(TableStore(spark, str(tmp_path)))
        .scan(documents(spark, []))
        .isEmpty()
    )
