"""Tests for the secret scanner against a Python regex reference, and for incremental scans using the ledger."""

import hashlib
import re
from collections import Counter
from dataclasses import replace

from pulsehouse.llm.queries import document_secrets
from pulsehouse.llm.secret_scan import RULES, BlobLedger, SecretRule
from tests.llm.corpora import (
    Doc,
    to_multiset,
    make_docs_df,
    make_edge_case_docs,
    load_sample_docs,
)

# All credentials below are fake test data.
TEXTS = [
    "😀é PassWord = '0123456789abcdef01' and api_key:short",
    "token=secret: abcdefghijklmnop",
    "AKIA" + "X" * 13 + " AKIA" + "X" * 14,
    "f" * 15 + " " + "f" * 16 + "\n" + "0" * 70_000,
    "secret=xxxxxxxxxxx secret=xxxxxxxxxxxx toKen=xxxxxxxxxxxx",
    "-----BEGIN RSA PRIVATE KEY----- ghp_"
    + "x" * 36
    + " xoxb-"
    + "x" * 10
    + " AIza"
    + "x" * 35,
    "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx at db://user:made-up@example.com",
    " ".join(["0" * 16] * 2000),
]


def findings(text: str | None, rules=RULES) -> list[tuple[str, int, int]]:
    matches = [
        (rule, match)
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
    ]
    spans = [
        (rule.kind, *match.span())
        for rule, match in matches
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_regex_reference(spark, tmp_path):
    docs = [*(Doc(i, text) for i, text in enumerate(TEXTS * 2)), *make_edge_case_docs()]
    rows = (
        BlobLedger(spark, str(tmp_path / "ledger"))
        .scan(make_docs_df(spark, docs), ["doc_id"])
        .collect()
    )
    actual = Counter((row.doc_id, *map(tuple, row.findings)) for row in rows)
    assert actual == Counter((doc.doc_id, *findings(doc.text)) for doc in docs)
    expected_subset = {
        (0, ("assign", 3, 33), ("hex", 15, 33)),
        (1,),
        (2, ("access", 18, 36)),
        (4, ("assign", 19, 38)),
    }
    assert expected_subset <= set(actual)
    assert {span.kind for row in rows for span in row.findings} == {
        rule.kind for rule in RULES
    }


def test_scans_only_new_blobs_and_rule_versions(spark, tmp_path):
    ledger = BlobLedger(spark, str(tmp_path / "ledger"))
    rules = [SecretRule("pin", "[0-9]{4}"), SecretRule("x", "x+")]
    history = [
        ("a.txt", 1, "pin 1234"),
        ("a.txt", 2, "removed"),
        ("copy.txt", 1, "pin 1234"),
    ]

    def scan_and_count_entries(
        files: list[tuple], active_rules: list[SecretRule]
    ) -> int:
        input_df = spark.createDataFrame(
            files, "path string, revision int, text string"
        )
        rows = ledger.scan(input_df, ["path", "revision"], active_rules).collect()
        assert {row[:2]: row.findings for row in rows} == {
            file[:2]: findings(file[2], active_rules) for file in files
        }
        return ledger.entries().count()

    assert scan_and_count_entries([], rules) == 0
    assert scan_and_count_entries(history, rules) == 4
    history += [("moved.txt", 3, "pin 1234"), ("b.txt", 3, "xx 987")]
    assert (
        scan_and_count_entries(history, rules)
        == scan_and_count_entries(history, rules)
        == 6
    )
    assert (
        scan_and_count_entries(
            history, [replace(rules[0], pattern="[0-9]{3}"), rules[1]]
        )
        == 9
    )


def test_sample_corpus_findings_match_regex_reference(spark, study):
    generic_rules = [
        RULES[0],
        SecretRule("access", "AKIA[A-Z0-9]+", 0, 18),
        SecretRule("hex", "[0-9a-f]+", 0, 16),
    ]
    expected = Counter()
    for doc in load_sample_docs(study):
        spans = findings(doc.text, generic_rules)
        serialised_spans, kind_counts = ",".join(
            ":".join(map(str, span)) for span in spans
        ), Counter(span[0] for span in spans)
        digest = hashlib.sha256(serialised_spans.encode()).hexdigest()
        expected[
            doc.doc_id,
            *(kind_counts[rule.kind] for rule in generic_rules),
            digest,
            serialised_spans,
        ] += 1
    assert to_multiset(document_secrets(spark, study), "*") == expected
