"""All passwords, keys and tokens in this module are fake test data."""

import random
import re
from dataclasses import replace
from hashlib import sha256
from threading import Barrier

import pytest

from forecourt.llm import secret_scans
from forecourt.llm.queries import secret_findings
from forecourt.llm.secret_scans import (
    RULES,
    Rule,
    read_ledger,
    redact_secrets,
    scan_secrets,
    update_ledger,
)
from forecourt.runtime.frames import create_local_df
from forecourt.runtime.threads import map_concurrently
from tests.llm.corpora import (
    create_documents_df,
    with_clashing_columns,
    write_documents,
)
from tests.support import assert_same_rows, tuples

HEX = "0123456789abcdef01234567"
FAKE_AWS_ACCESS_KEY = "AKIA" + "TEST" * 4
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]


def reference_report(doc_id, text):
    findings = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    spans = ",".join(span for *_, span in findings)
    counts = (sum(rule_index == i for _, rule_index, _ in findings) for i in range(3))
    return doc_id, *counts, sha256(spans.encode()).hexdigest(), spans


def test_findings_match_reference(spark, corpus):
    expected = [reference_report(*doc) for doc in corpus.docs]
    assert_same_rows(secret_findings(spark, corpus.folder), expected)


def test_overlapping_secrets_match_reference(spark, tmp_path):
    rng = random.Random(6)
    parts = ["token", "API_KEY", "ſecret", "Passwd", *"=: \"'\n\U0001f511"]
    parts += [HEX, HEX[1:], FAKE_AWS_ACCESS_KEY, "AKIA"]
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(400)]
    docs = list(enumerate([*texts, "token: token: abcdefgh", f"é {HEX}" * 20_000]))
    findings_df = secret_findings(spark, write_documents(tmp_path, docs))
    assert_same_rows(findings_df, [reference_report(*doc) for doc in docs])


def test_reports_full_assignment_and_redacts_only_value(spark, tmp_path):
    docs = [
        (1, f'\U0001f511 token = "{HEX}"'),
        (2, "secret=short ApiKey:abcdef db://me:test@host"),
    ]
    ledger_path = str(tmp_path / "ledger")
    redacted = [
        (1, '\U0001f511 token = "[X]"'),
        (2, "secret=short ApiKey:[X] db://me:[X]@host"),
    ]

    def redact():
        return redact_secrets(
            create_documents_df(spark, docs), ledger_path, marker="[X]"
        ).select("doc_id", "text")

    assert_same_rows(redact(), redacted)
    assert_same_rows(
        secret_findings(spark, write_documents(tmp_path, docs), ledger_path),
        [
            (
                1,
                1,
                0,
                1,
                sha256(b"assign:2:35,hex:11:35").hexdigest(),
                "assign:2:35,hex:11:35",
            ),
            (
                2,
                1,
                0,
                0,
                sha256(b"assign:13:26").hexdigest(),
                "assign:13:26,url_password:35:39",
            ),
        ],
    )
    assert_same_rows(redact(), redacted)


def test_scans_only_new_blob_rule_pairs(spark, tmp_path):
    ledger_path = str(tmp_path / "ledger")
    key_columns = ("path", "commit")
    history = [
        ("a", 1, HEX),
        ("b", 1, HEX),
        ("a", 2, "clean"),
        ("c", 3, HEX),
        ("a", 3, FAKE_AWS_ACCESS_KEY),
    ]
    versions_df = create_local_df(
        spark, history, "path string, commit int, text string"
    )
    assert update_ledger(
        versions_df.filter("commit < 3"), ledger_path, RULES, key_columns
    ) == 2 * len(RULES)
    assert update_ledger(versions_df, ledger_path, RULES, key_columns) == len(RULES)
    assert update_ledger(versions_df, ledger_path, RULES, key_columns) == 0

    stricter_rules = [
        replace(rule, least_length=30) if rule.kind == "hex" else rule for rule in RULES
    ]
    assert update_ledger(versions_df, ledger_path, stricter_rules, key_columns) == 3
    for rules, hex_kinds in ((RULES, ["hex"]), (stricter_rules, [])):
        findings_df = scan_secrets(versions_df, ledger_path, rules, key_columns).select(
            *key_columns, "secrets.kind"
        )
        expected_kinds = [hex_kinds, hex_kinds, [], hex_kinds, ["access"]]
        assert_same_rows(
            findings_df,
            [(*row[:2], kinds) for row, kinds in zip(history, expected_kinds)],
        )
    ledger_rows = tuples(read_ledger(spark, ledger_path))
    assert len(ledger_rows) == 6 and HEX not in repr(ledger_rows)


def test_concurrent_ledger_writes_preserve_all_findings(spark, tmp_path, monkeypatch):
    ledger_path = str(tmp_path / "ledger")
    original_scan = secret_scans._scan
    barrier = Barrier(3, timeout=120)

    def synchronized_scan(*args):
        scanned_df = original_scan(*args)
        barrier.wait()
        return scanned_df

    def run_scan(run_id):
        docs_df = create_documents_df(
            spark, [(doc_id, f"{run_id} {doc_id} {HEX}") for doc_id in range(20)]
        )
        return scan_secrets(docs_df, ledger_path).filter("size(secrets) = 1").count()

    monkeypatch.setattr(secret_scans, "_scan", synchronized_scan)
    assert list(map_concurrently(spark, run_scan, range(3)).values()) == [20] * 3
    assert read_ledger(spark, ledger_path).count() == 60


def test_failed_or_incomplete_run_adds_no_ledger_entries(spark, tmp_path):
    docs_df = create_documents_df(spark, [(1, HEX)])
    ledger_path = tmp_path / "ledger"
    update_ledger(docs_df, str(ledger_path))
    (committed_path,) = ledger_path.iterdir()
    with pytest.raises(Exception, match="REGEX_GROUP_INDEX"):
        update_ledger(
            docs_df, str(ledger_path), [Rule("faulty", "[0-9]+", secret_group=1)]
        )
    assert list(ledger_path.iterdir()) == [committed_path]
    committed_path.rename(ledger_path / "_draft-of-a-killed-run")
    assert update_ledger(docs_df, str(ledger_path)) == len(RULES)


def test_redaction_changes_only_secrets(spark, any_scale):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nTESTONLY\n-----END RSA PRIVATE KEY-----"
    )
    redactions = {
        f'\U0001f511 token = "{HEX}" é {FAKE_AWS_ACCESS_KEY}{HEX}.': '\U0001f511 token = "[X]" é [X].',
        HEX: "[X]",
        f"see {private_key}\nand ghp_{'T' * 36}": "see [X]\nand [X]",
        "eyJTESTONLY.eyJTESTONLY.TESTONLY db://me:testonly@host": "[X] db://me:[X]@host",
        "password: short": "password: short",
        "": "",
        None: None,
    }
    input_df, expected_df = (
        with_clashing_columns(
            create_documents_df(spark, [(None, text) for text in texts] * 2)
        )
        for texts in (redactions, redactions.values())
    )
    assert_same_rows(redact_secrets(input_df, marker="[X]"), expected_df)
    assert scan_secrets(expected_df).filter("size(secrets) > 0").isEmpty()
