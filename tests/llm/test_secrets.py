"""Test secret scanning and redaction. All credentials in this file are fake."""

import math
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stayvalue.llm import queries
from stayvalue.llm.secrets import (
    SecretScanner,
    find_secrets,
    redact_secrets,
    window_entropies,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    create_documents_df,
    generate_words,
    sha256,
    build_rows_with_edge_cases,
)

HEX_SECRET = "9f3c07d1b2a84e65c0d7f1e93ab6"
ALPHANUMERIC_SECRET = "qT7vZp2LxK9mWc4RbN8sYd1HgF6j"
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADE0UP0" * 2
FRAGMENTS = [
    "token",
    "API_key",
    "paſsword",
    "Secret",
    *"= :\"'é🙂\n",
    "abc",
    "123",
    "AKIA",
    "ABCDEFG1",
    HEX_SECRET[:12],
    HEX_SECRET,
]


def find_pattern_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    return {
        "assign": [
            match.span()
            for match in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(match[2]) >= 6
        ],
        "access": [
            match.span()
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 20
        ],
        "hex": [
            match.span()
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 24
        ],
    }


@given(st.text("abcd0", max_size=60), st.integers(1, 12))
def test_sliding_window_entropies_match_brute_force(text, window_size):
    window_counts = [
        Counter(text[start : start + window_size]).values()
        for start in range(len(text) - window_size + 1)
    ]
    expected = [
        -sum(n / window_size * math.log2(n / window_size) for n in char_counts)
        for char_counts in window_counts
    ]
    assert list(window_entropies(text, window_size)) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        (f'🙂 token = "{HEX_SECRET}"', [("assign", 2, 39), ("hex", 11, 39)]),
        ("token=token = abcdefgh", []),
        (f"{FAKE_AWS_ACCESS_KEY} {FAKE_AWS_ACCESS_KEY[:-1]}", [("access", 0, 20)]),
        (f"Bearer {ALPHANUMERIC_SECRET}==.", [("entropy_base64", 7, 37)]),
        ("z" * 200 + "_" + ALPHANUMERIC_SECRET, [("entropy_base64", 0, 229)]),
        (HEX_SECRET.upper(), [("entropy_hex", 0, 28)]),
        ("A1" * 20, []),
        (
            f"sha384-{ALPHANUMERIC_SECRET} EXAMPLE{ALPHANUMERIC_SECRET} 3f2b8c1e-7d4a-4e9b-a6c5-0e1d2f3a4b5c",
            [],
        ),
        (
            "TheQuickBrownFoxJumpsOverLazyDogs docs/2021/quick-brown-fox_jumps/Vexing-Lazy42",
            [],
        ),
    ],
)
def test_detects_secrets_and_applies_allowlist(text, spans):
    assert SecretScanner().spans(text) == spans


def test_allowlist_does_not_suppress_pattern_matches():
    assert SecretScanner(allowed=(".",)).spans(
        f"{HEX_SECRET} {ALPHANUMERIC_SECRET}"
    ) == [("hex", 0, 28)]


def test_query_matches_reference_regexes(spark, rng, tmp_path):
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(1_500)
    ]
    rows = build_rows_with_edge_cases(
        [
            " ".join(generate_words(rng, 350_000)) + f" passwd:{HEX_SECRET}",
            "ab" * 200_000 + "1c",
            *texts,
        ]
    )
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text in rows:
        spans_by_kind = find_pattern_spans(text or "")
        sorted_spans = sorted(
            ((kind, *span) for kind in spans_by_kind for span in spans_by_kind[kind]),
            key=lambda span: span[1],
        )
        expected.append(
            (
                doc_id,
                *map(len, spans_by_kind.values()),
                sha256(",".join("{}:{}:{}".format(*span) for span in sorted_spans)),
            )
        )
    findings = queries.secret_findings(spark, tmp_path).collect()
    assert_same_rows([row[:-1] for row in findings], expected)
    for row in findings:
        assert row.base_sha256 == sha256(
            ",".join(span for span in row.spans.split(",") if "entropy" not in span)
        )


def test_redaction_replaces_only_secrets(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, f'é token="{HEX_SECRET}", {ALPHANUMERIC_SECRET} end'),
            (2, "token: no"),
            (None, None),
            (3, ""),
        ],
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [
        (1, 'é [REDACTED]", [REDACTED] end'),
        (2, "token: no"),
        (None, None),
        (3, ""),
    ]
    assert_same_rows(redacted_df.select("doc_id", "text"), expected)
    assert find_secrets(redact_secrets(create_documents_df(spark, []))).count() == 0
