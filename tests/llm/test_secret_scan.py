"""Tests for secret scanning. All keys, tokens and passwords in this file are fake and grant no access."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starload.llm.queries import secret_findings
from starload.llm.secret_scan import AllowList, scan_secrets, window_entropies
from starload.llm.spans import redact_spans
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    read_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secrets(spark, texts, **options):
    return [
        row.secrets
        for row in sorted(
            scan_secrets(
                create_documents_df(spark, enumerate(texts)), **options
            ).collect()
        )
    ]


@given(st.text("abcdef", min_size=5, max_size=60), st.integers(1, 5))
@settings(database=None, deadline=None)
def test_incremental_entropy_matches_full_recomputation(candidate, window):
    window_counts = [
        Counter(candidate[start : start + window]).values()
        for start in range(len(candidate) - window + 1)
    ]
    expected = [
        -sum(count / window * math.log2(count / window) for count in counts)
        for counts in window_counts
    ]
    assert list(window_entropies(candidate, window)) == pytest.approx(
        expected, abs=1e-9
    )


def test_rules_match_reference_on_edge_cases_and_random_fragments(spark):
    rng = random.Random(1)
    fragments = [
        "Token",
        "PASSWD",
        "api_key",
        "apikey",
        "ſecret",
        "toKen",
        "=",
        " : ",
        '"',
        "'",
        "AKIA",
        "Q7" * 4,
    ]
    fragments += ["c0ffee", "deadbeef" * 2, "é", "\N{GRINNING FACE}", " ", "\n", "x.y"]
    rows = make_edge_case_rows() + [
        (i, "".join(rng.choices(fragments, k=40))) for i in range(600)
    ]
    rows.append((-1, "padding " * 100_000 + "secret=hunter22"))
    actual = (
        scan_secrets(with_conflicting_columns(create_documents_df(spark, rows)))
        .select("text", "secrets")
        .collect()
    )
    assert len(actual) == len(rows)
    assert {span.kind for row in actual for span in row.secrets} >= {
        "assign",
        "access",
        "hex",
    }
    for text, secrets in actual:
        assert [span[:3] for span in secrets if span.by_rule] == reference_secret_spans(
            text
        )


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits + "+/",
    ],
)
def test_entropy_detects_random_keys_of_unknown_format(spark, alphabet):
    rng = random.Random(2)
    actual = collect_secrets(
        spark, [f"é use {''.join(rng.choices(alphabet, k=32))}." for _ in range(300)]
    )
    assert (
        sum([span[:3] for span in spans] == [("entropy", 6, 38)] for spans in actual)
        >= 291
    )


def test_detects_key_with_low_entropy_padding(spark):
    (spans,) = collect_secrets(
        spark, ["0" * 300 + "q7Zp2LmX9vB4nK1sT8wYc3Rd" + "A" * 300]
    )
    assert [
        (span.start, span.end, span.character_class)
        for span in spans
        if not span.by_rule
    ] == [(0, 624, "base64")]


def test_allow_list_suppresses_false_positives_but_not_rule_matches(spark):
    benign_texts = [
        "id 7c9e6f21-b4d0-48a3-95ce-1d2b0f3a8e67",
        "call getQuickBrownFoxJumpsOverLazyDog now",
        "see docs/v2/quick-brown-fox-jumps-2024/index",
        "abcdefghijklmnopqrstuvwxyz",
        "integrity=sha384-q7Zp2LmX9vB4nK1sT8wYc3Rd",
        "data:image/png;base64,q7Zp2LmX9vB4nK1sT8wYc3Rd",
        "q7Zp2LmX9vB4nK1sT8wYEXAMPLE",
    ]
    assert all(collect_secrets(spark, benign_texts, allowed=AllowList((), (), ())))
    *benign_spans, password_spans = collect_secrets(
        spark, [*benign_texts, "password=example"]
    )
    assert benign_spans == [[]] * len(benign_texts) and [
        span.kind for span in password_spans
    ] == ["assign"]


def test_redaction_merges_overlapping_spans(spark):
    docs = scan_secrets(
        create_documents_df(
            spark, [(1, f'é token = "{"c0ffee" * 5}" end'), (2, None), (3, "clean")]
        )
    )
    redacted_df = docs.select("doc_id", redact_spans(F.col("text"), F.col("secrets")))
    assert_same_rows(redacted_df, [(1, 'é [assign]" end'), (2, None), (3, "clean")])


def test_sample_report_matches_reference(spark, sample):
    expected = []
    for row in read_rows(sample, "documents"):
        spans = reference_secret_spans(row["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        )
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_same_rows(secret_findings(spark, sample), expected)


def test_empty_table(spark):
    assert collect_secrets(spark, []) == []
