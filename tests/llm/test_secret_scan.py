"""Tests for secret scanning. All credentials in this module are fake."""

import base64
import hashlib
import math
import random
import re
from collections import Counter

import pytest

from kerbline.llm.queries import secret_findings
from kerbline.llm.secret_scan import ALPHABETS, Alphabet, find_secrets
from tests.llm.corpus import (
    make_docs_df,
    documents,
    read_table_rows,
    drop_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows

# Maps each secret kind to (regex, capture group, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def peak_entropy(value):
    windows = (Counter(value[start : start + 20]) for start in range(len(value) - 19))
    return max(
        -sum(n / 20 * math.log2(n / 20) for n in counts.values()) for counts in windows
    )


def scan_texts(spark, texts, **options):
    findings = collect_rows(
        find_secrets(make_docs_df(spark, documents(texts)), **options).orderBy("doc_id")
    )
    return [row["secrets"] for row in findings]


def test_findings_match_reference_regex_scan(spark, small):
    findings = {
        row["doc_id"]: row for row in collect_rows(secret_findings(spark, small))
    }
    for doc in read_table_rows(small, "documents"):
        row, spans = findings[doc["doc_id"]], pattern_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert +Counter(
            {kind: row[f"n_{kind}"] for kind in SECRET_PATTERNS}
        ) == Counter(kind for kind, *_ in spans)
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("entropy")
        ] == serialized_spans
    assert any("entropy" in row["spans"] for row in findings.values())


def test_pattern_spans_use_code_point_offsets_and_short_matches_consume_input(spark):
    texts = [
        '😀 é API_KEY\' : "abc.def=" 😀 PassWd=short token=' + "0f" * 12,
        "token:token:abcdefg and ſecret=abcdefg",
        "AKIA" + "Q" * 15 + " AKIAAKIA" + "7" * 30,
        "a" * 23 + " " + "a" * 24,
        "secret=abcdef " * 5000,
    ]
    for text, spans in zip(texts, scan_texts(spark, texts)):
        actual = [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["kind"] != "entropy"
        ]
        assert actual == pattern_spans(text)


def test_sliding_window_entropy_matches_brute_force(spark):
    rng = random.Random(0)
    values = [
        "A" * rng.choice([0, 40])
        + "".join(rng.choices(alphabet.characters[:n_symbols], k=rng.randint(20, 70)))
        for alphabet in ALPHABETS
        for n_symbols in (6, 10, 16, 36, 66) * 4
    ]
    n_flagged = 0
    for value, spans in zip(
        values,
        scan_texts(spark, [f"é {value}." for value in values], patterns=(), allowed=()),
    ):
        alphabet = next(
            alphabet for alphabet in ALPHABETS if set(value) <= set(alphabet.characters)
        )
        span = {
            "kind": "entropy",
            "start": 2,
            "end": 2 + len(value),
            "alphabet": alphabet.name,
        }
        span["entropy"] = pytest.approx(peak_entropy(value), abs=1e-6)
        assert spans == [span] * (peak_entropy(value) >= alphabet.min_entropy)
        n_flagged += len(spans)
    assert 15 < n_flagged < 45


def test_detects_single_high_entropy_window_at_any_offset(spark):
    # Only the full key reaches this entropy threshold, so the scan must not skip windows that span chunk boundaries.
    key = "q7Zk2mJ5dHs0v9Xw4Tn8"
    strict_alphabets = [Alphabet("base64", ALPHABETS[-1].characters, 4.3)]
    texts = [
        "q" * prefix_len + key + "8" * suffix_len
        for prefix_len in range(300)
        for suffix_len in (0, 150)
    ]
    findings = scan_texts(
        spark,
        [*texts, "q" * 130 + key[:-1] + "n" * 130],
        patterns=(),
        alphabets=strict_alphabets,
    )
    assert [[span["end"] for span in spans] for spans in findings] == [
        [len(text)] for text in texts
    ] + [[]]


def test_handles_million_character_runs(spark):
    high_entropy = base64.b64encode(random.Random(0).randbytes(750_000)).decode()
    low_entropy = "Zz9" * 333_333
    findings = scan_texts(
        spark,
        [f"data: {high_entropy}", low_entropy, low_entropy + high_entropy[:40]],
        patterns=(),
        allowed=(),
    )
    offsets = [[(span["start"], span["end"]) for span in spans] for spans in findings]
    assert offsets == [[(6, 1_000_006)], [], [(0, 1_000_039)]]


def test_allowlist_suppresses_only_entropy_spans(spark):
    allowlisted = [
        "3f2b9c1e-7a4d-4e86-b05f-d8c6a1e97b24",
        "src/main/QuickBrownFoxJumpsLazily",
        "q7Zk2EXAMPLEv9Xw4Tn8Rb",
    ]
    texts = [*allowlisted, "q7Zk2mJ5dHs0v9Xw4Tn8Rb", "token=q7Zk2EXAMPLEv9Xw4Tn8Rb"]
    kinds = [[span["kind"] for span in spans] for spans in scan_texts(spark, texts)]
    assert kinds == [[], [], [], ["entropy"], ["assign"]]
    assert all(scan_texts(spark, allowlisted, allowed=()))


def test_handles_edge_cases(spark, edge_rows):
    findings = collect_rows(find_secrets(make_docs_df(spark, edge_rows, clashing=True)))
    assert_same_rows(
        drop_clashing_columns(findings, "secrets"),
        [row | {"secrets": []} for row in edge_rows],
    )
