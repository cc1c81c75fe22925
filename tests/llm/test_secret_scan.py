"""All credentials in this module are synthetic test data and grant no access."""

import dataclasses
import hashlib
import re
from collections import Counter

import pyarrow as pa

from tabspark.llm.jobs import secret_findings
from tabspark.llm.secret_scan import BASE_RULES, SecretLedger
from tests.helpers import collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    sort_rows,
    read_rows,
    table,
    with_conflicting_columns,
)

ACCESS_KEY = "AKIA" + "X" * 16
HEX = "0123456789abcdef" * 2
REDACTIONS = {
    f'𝒳 Api_Key" : "{HEX}", {ACCESS_KEY}': '𝒳 Api_Key" : "[SECRET]", [SECRET]',
    "password=short token=passwd=longenough": "password=short token=[SECRET]",
    f"{ACCESS_KEY[:-1]} {HEX[:23]} to\N{KELVIN SIGN}en=notatoken": None,
    f"{LONG_TEXT} secret: at-the-end": f"{LONG_TEXT} secret: [SECRET]",
    "see db://ann:madeup@host/": "see db://ann:[SECRET]@host/",
    "a -----BEGIN RSA PRIVATE KEY-----\nmade-up\n-----END RSA PRIVATE KEY----- b": "a [SECRET] b",
    f"ghp_{'Z' * 36} eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 20}": "[SECRET] [SECRET]",
    "a" * 100_000: "[SECRET]",
}
ROWS = EDGE_CASE_ROWS + list(enumerate(REDACTIONS, 20)) * 2
FILE_VERSION_SCHEMA = pa.schema(
    {"path": pa.string(), "commit": pa.int64(), "text": pa.string()}
)


def reference_spans(text):
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_scan_findings_match_reference_for_every_row(spark):
    scanned = (
        SecretLedger(spark, rules=BASE_RULES)
        .scan(with_conflicting_columns(table(spark, ROWS)))
        .collect()
    )
    actual = [
        (row.doc_id, [finding[:3] for finding in row.findings], row._blob)
        for row in scanned
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, reference_spans(text), "mine") for doc_id, text in ROWS
    )


def test_redaction_changes_only_secrets(spark):
    redacted = collect_rows(
        SecretLedger(spark).redact(with_conflicting_columns(table(spark, ROWS)))
    )
    expected = [
        (doc_id, REDACTIONS.get(text) or text, *["mine"] * len(CONFLICTING_COLUMNS))
        for doc_id, text in ROWS
    ]
    assert sort_rows(redacted) == sort_rows(expected)


def test_incremental_scan_processes_only_new_blob_and_rule_version_pairs(
    spark, tmp_path
):
    history = [
        ("a.cfg", 1, ACCESS_KEY),
        ("copy/a.cfg", 1, ACCESS_KEY),
        ("a.cfg", 2, "removed"),
    ]
    updated_history = [*history, ("b.cfg", 3, HEX), ("a.cfg", 3, ACCESS_KEY)]
    stricter_rules = (
        *BASE_RULES[:2],
        dataclasses.replace(BASE_RULES[2], pattern="[0-9a-f]{40,}"),
    )

    def scan(versions, rules):
        ledger = SecretLedger(spark, tmp_path, rules)
        scanned = ledger.scan(
            table(spark, versions, FILE_VERSION_SCHEMA), key="path"
        ).collect()
        scan_counts = Counter(
            entry.rule.split("/")[0] for entry in ledger.entries().collect()
        )
        return (
            sorted((row.commit, row.path) for row in scanned if row.findings),
            scan_counts,
        )

    leaks = [(1, "a.cfg"), (1, "copy/a.cfg"), (3, "a.cfg"), (3, "b.cfg")]
    assert scan(history, BASE_RULES) == (
        leaks[:2],
        {"assign": 2, "access": 2, "hex": 2},
    )
    (tmp_path / "scan-stopped").mkdir()
    (tmp_path / "scan-stopped" / "part-0.parquet").write_text("half a file")
    assert (
        scan(updated_history, BASE_RULES)
        == scan(updated_history, BASE_RULES)
        == (leaks, {"assign": 3, "access": 3, "hex": 3})
    )
    assert scan(updated_history, stricter_rules) == (
        leaks[:3],
        {"assign": 3, "access": 3, "hex": 6},
    )


def test_blob_unchanged_across_commits_is_scanned_once(spark):
    n_scans = spark.sparkContext.accumulator(0)

    def count_scan(match):
        n_scans.add(1)
        return True

    unchanged_versions = [
        (path, commit, text)
        for commit in range(30)
        for path, text in [("a.cfg", HEX), (None, f"x {HEX}")]
    ]
    ledger = SecretLedger(
        spark, rules=[dataclasses.replace(BASE_RULES[2], accept=count_scan)]
    )
    scanned = ledger.scan(
        table(
            spark, [*unchanged_versions, ("b.cfg", 1, f"y {HEX}")], FILE_VERSION_SCHEMA
        ),
        key="path",
    ).collect()
    assert [len(row.findings) for row in scanned] == [1] * 61
    assert n_scans.value == ledger.entries().count() == 3


def test_empty_input_returns_no_rows(spark):
    assert SecretLedger(spark).scan(table(spark, [])).collect() == []


def test_job_findings_match_reference(spark, small_dir):
    expected = []
    for doc_id, text in read_rows(small_dir, "documents", "doc_id", "text"):
        expected_spans = ",".join(
            ":".join(map(str, span)) for span in reference_spans(text)
        )
        counts = (expected_spans.count(kind) for kind in ("assign", "access", "hex"))
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(expected_spans.encode()).hexdigest(),
                expected_spans,
            )
        )
    assert sorted(collect_rows(secret_findings(spark, small_dir))) == sorted(expected)
