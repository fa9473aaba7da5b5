"""Tests for credential detection. All keys, passwords and hosts are fake."""

from __future__ import annotations

import re
from random import Random

from barsmith.llm.credentials import find_credential_parts, scan_secrets
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, collect_by_id, make_documents
from tests.support import collect_tuples

FAKE_ACCESS_KEY = "AKIA" + "TEST" * 4
FAKE_SECRET = "madeUp0Secret/" * 3
FILLER = "retries=3\n" * 2000
LINKS = {
    f"a lone {FAKE_SECRET} string": [],
    "user=bob and https://db.example.org": [],
    "pwd: abc": [],
    f"see https://example.org/{FAKE_SECRET}": [],
    f"{FAKE_ACCESS_KEY} {FAKE_SECRET}": [
        ("access", FAKE_ACCESS_KEY),
        ("random", FAKE_SECRET),
    ],
    f"{FAKE_ACCESS_KEY}\n \n{FAKE_SECRET}": [("access", FAKE_ACCESS_KEY)],
    "user=bob\n[other]\npwd=abc": [],
    "😀 user=bob\npwd=a!c\nhost: db.test": [
        ("account", "user=bob"),
        ("passphrase", "pwd=a!c"),
        ("endpoint", "host: db.test"),
    ],
    "login: bob passwd=longenough": [
        ("account", "login: bob"),
        ("assign", "passwd=longenough"),
    ],
    "pg://bob:abc@db.test": [
        ("endpoint", "pg://bob:abc@db.test"),
        ("userinfo", "bob:abc"),
    ],
    f"user=bob{' ' * 300}pwd=abc": [("account", "user=bob"), ("passphrase", "pwd=abc")],
    f"user=bob{' ' * 301}pwd=abc": [("account", "user=bob"), ("passphrase", "pwd=abc")],
    f"[db]\nuser=bob\n{FILLER}pwd=abc": [
        ("account", "user=bob"),
        ("passphrase", "pwd=abc"),
    ],
    f"[db]\nuser=bob\n{FILLER}[other]\npwd=abc": [],
    f"see https://example.org/{FAKE_SECRET * 30}": [],
    f"pg://db.test/{FAKE_SECRET * 30}\n{FILLER}pwd=abc": [
        ("endpoint", f"pg://db.test/{FAKE_SECRET * 30}"),
        ("passphrase", "pwd=abc"),
    ],
}


def reference_strong_spans(text: str) -> list[tuple]:
    key_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    rules = [
        ("assign", key_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_strong_spans_match_reference_regexes(spark):
    rng = Random(1)
    fragments = [
        *"=: '\"\n😀éx",
        "Token=",
        "toKen=",
        "API_key",
        "secret:",
        "AKIA",
        "0123",
        "ab" * 8,
    ]
    texts = ["".join(rng.choices(fragments + ["9" * 12], k=30)) for _ in range(1500)]
    results = collect_by_id(scan_secrets(make_documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        strong_spans = [
            (s.kind, s.start, s.end) for s in results[doc_id].spans if s.strong
        ]
        assert strong_spans == reference_strong_spans(text), text


def test_weak_matches_require_complementary_part_in_scope(spark):
    results = collect_by_id(scan_secrets(make_documents(spark, list(LINKS))))
    for doc_id, (text, expected) in enumerate(LINKS.items()):
        assert [
            (s.kind, text[s.start : s.end]) for s in results[doc_id].spans
        ] == expected, text


def test_handles_edge_cases(spark):
    docs = make_documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *[(9, f"{LONG_TEXT} {FAKE_ACCESS_KEY}")] * 2,
            (None, FAKE_ACCESS_KEY),
        ],
    )
    assert collect_tuples(scan_secrets(docs), "doc_id", "size(spans)") == [
        (doc_id, int(doc_id == 9)) for doc_id in (1, 2, 3, 4, 5, 9)
    ]
    assert scan_secrets(make_documents(spark, [])).collect() == []


def test_links_all_parts_in_credential_only_text(spark):
    parts_df = find_credential_parts(
        make_documents(spark, ["user=bob pwd=abc\n" * 3000])
    )
    assert collect_tuples(parts_df.groupBy("kind", "linked").count()) == [
        ("account", True, 3000),
        ("passphrase", True, 3000),
    ]
