"""Test secret scanning against reference regexes, and incremental scanning with the ledger.

All credentials in this module are synthetic test data.
"""

import random
import re

from starloom.llm.secret_rules import GENERIC_RULES, SecretRule
from starloom.llm.secret_scan import open_ledger, redact_secrets, scan_secrets
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    table,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
HISTORY_SCHEMA = "path string, revision int, text string"
HEX = "0123456789abcdef" * 2


def brute_force(text: str | None, whole_match: bool = False) -> list[tuple]:
    rules = [
        (ASSIGNMENT_PATTERN, re.I | re.A, 2, 6),
        ("AKIA[A-Z0-9]+", 0, 0, 20),
        ("[0-9a-f]+", 0, 0, 24),
    ]
    spans = [
        (match.start(0 if whole_match else group), rule_index, match.end(group))
        for rule_index, (pattern, flags, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "", flags)
        if len(match[group]) >= min_length
    ]
    return [
        (("assign", "access", "hex")[rule_index], start, end)
        for start, rule_index, end in sorted(spans)
    ]


def test_spans_match_brute_force(spark, any_size):
    rng = random.Random(4)
    fragments = [
        "token",
        "PassWord",
        "API_key",
        "ſecret",
        "to\u212aen",
        ":",
        "=",
        " ",
        '"',
        "😀",
    ]
    fragments += ["AKIA", "EXAMPLE0", "abcdef012345", "\n"]
    texts = EDGE_CASE_TEXTS + [
        "secret:token:abcdefg",
        f"token={HEX}",
        "é" * 200_000 + HEX,
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(400)
    ] * 2
    results = by_id(scan_secrets(documents(spark, texts)))
    assert [list(map(tuple, row.secrets)) for row in results] == list(
        map(brute_force, texts)
    )


def test_whole_match_includes_key_but_min_length_applies_only_to_value():
    value_only_rule = GENERIC_RULES[0]
    whole_match_rule = value_only_rule._replace(whole_match=True)
    text = 'password = short, Token: "made-up"'
    assert [text[start:end] for start, end in value_only_rule.spans(text)] == [
        "made-up"
    ]
    assert [text[start:end] for start, end in whole_match_rule.spans(text)] == [
        'Token: "made-up'
    ]
    assert whole_match_rule.version != value_only_rule.version


def test_detects_known_secret_formats(spark):
    cases = {
        "private_key": "-----BEGIN PRIVATE KEY-----\nTUFERS1VUA==\n-----END PRIVATE KEY-----",
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-" + "X" * 12,
        "stripe": "sk_live_" + "X" * 20,
        "google": "AIza" + "X" * 35,
        "jwt": ".".join(["eyJ" + "X" * 9] * 3),
        "bearer": "Bearer " + "X" * 20,
        "url_password": "https://nobody:made-up@example.com",
    }
    results = by_id(
        scan_secrets(documents(spark, [f"see {text} here" for text in cases.values()]))
    )
    assert [[secret.kind for secret in row.secrets] for row in results] == [
        [kind] for kind in cases
    ]


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path, any_size):
    def run_scan(history, rules):
        ledger = open_ledger(spark, str(tmp_path))
        versions = table(spark, HISTORY_SCHEMA, history)
        results = scan_secrets(
            versions, ledger, rules, path_cols=["path", "revision"]
        ).collect()
        latest_entries = ledger.read_writes(ledger.writes()[-1:]).collect()
        kinds = {
            (row.path, row.revision): [secret.kind for secret in row.secrets]
            for row in results
        }
        return kinds, sorted(len(entry.rule_versions) for entry in latest_entries)

    history = [("a", 1, HEX), ("a", 2, "pin 1234"), ("b", 1, HEX), ("b", 2, HEX)]
    expected = {("a", 1): ["hex"], ("a", 2): [], ("b", 1): ["hex"], ("b", 2): ["hex"]}
    assert run_scan(history, GENERIC_RULES) == (expected, [3, 3])

    history += [("renamed", 3, HEX), ("a", 3, "pin 123456")]
    expected |= {("renamed", 3): ["hex"], ("a", 2): ["pin"], ("a", 3): ["pin"]}
    assert run_scan(history, [*GENERIC_RULES, SecretRule("pin", r"pin \d{4}")]) == (
        expected,
        [1, 1, 4],
    )

    stricter_rules = [*GENERIC_RULES, SecretRule("pin", r"pin \d{6}")]
    assert run_scan(history, stricter_rules) == (expected | {("a", 2): []}, [1, 1, 1])
    assert run_scan(history, stricter_rules)[1] == []


def test_redaction_masks_overlapping_secrets_once_and_keeps_every_row(spark, any_size):
    expected_by_text = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        HEX: "#",
        f'é token = "x{HEX}y" and {HEX}.': 'é token = "#" and #.',
    }
    rows = [*enumerate(expected_by_text), (3, HEX), (None, HEX), (3, "nothing here")]
    docs = table(spark, "doc_id bigint, text string", rows)
    docs = with_conflicting_columns(
        docs, "_row_key", "_secrets", "secrets", "blob_id", "path"
    )
    redacted = redact_secrets(docs, mask="#")
    assert redacted.columns == docs.columns
    expected = [(doc_id, expected_by_text[text], "mine") for doc_id, text in rows]
    assert sorted(
        collect_rows(redacted, "doc_id", "text", "_secrets").elements(), key=str
    ) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
