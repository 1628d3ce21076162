"""Tests for PII detection. All names, numbers and addresses in this file are synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from starload.llm import pii, pii_features
from starload.llm.pii_examples import generate_synthetic_examples
from starload.llm.queries import personal_data_findings
from starload.llm.semi_crf import Batch, Segments, SemiCrf
from starload.scratch import create_local_df
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    read_rows,
    with_conflicting_columns,
)


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def reference_pii_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(
            pattern, text if re.search("[0-9@]", text or "") else ""
        )
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]


def enumerate_labellings(spans, n_types, position=0):
    """Yield every sequence of non-overlapping typed segments starting at or after ``position``."""
    yield ()
    for (start, end), kind in itertools.product(spans, range(n_types)):
        if start >= position:
            yield from (
                ((start, end, kind), *rest)
                for rest in enumerate_labellings(spans, n_types, end)
            )


@pytest.mark.parametrize("seed", range(12))
def test_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    spans = [
        (a, b)
        for a, b in itertools.combinations(range(7), 2)
        if b - a <= 3 and rng.random() < 0.8
    ]
    segments = Segments(*np.array(spans).T, np.arange(len(spans))[:, None])
    model = SemiCrf(rng.normal(-1, 2, (len(spans), 2)), rng.normal(0, 1, (2, 2)))

    def get_transitions(labelling):
        return [
            (left[2], right[2])
            for left, right in itertools.pairwise(labelling)
            if left[1] == right[0]
        ]

    def score(labelling):
        segment_score = sum(
            model.weights[spans.index((start, end)), kind]
            for start, end, kind in labelling
        )
        return segment_score + sum(
            model.touching[pair] for pair in get_transitions(labelling)
        )

    labellings = list(enumerate_labellings(spans, 2))
    assert tuple(model.decode([segments])) == max(labellings, key=score)

    weights = np.exp([score(labelling) for labelling in labellings])
    marginals = np.zeros_like(model.weights)
    transition_counts = np.zeros((2, 2))
    for labelling, probability in zip(labellings, weights / weights.sum()):
        for start, end, kind in labelling:
            marginals[spans.index((start, end)), kind] += probability
        for pair in get_transitions(labelling):
            transition_counts[pair] += probability
    actual = model.expectations(
        Batch(segments, np.zeros(len(spans), int), np.full(len(spans), -1))
    )
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_model_precision_and_recall_on_held_out_sentences():
    texts, gold_spans = zip(*generate_synthetic_examples(1500, seed=99))
    predicted = pii.predict_spans(pii.starter_model(), texts)
    true_positives = sum(
        len(set(spans) & set(gold)) for spans, gold in zip(predicted, gold_spans)
    )
    assert (
        true_positives / sum(map(len, predicted)) > 0.95
        and true_positives / sum(map(len, gold_spans)) > 0.95
    )


def test_model_predicts_span_boundaries_and_types_in_hand_written_text():
    annotated = [
        "Please ring <phone:(212) 555-0143> before noon, or write to <email:ada [at] example [dot] org>.",
        "Yesterday Dr. <person:Imogen Quill> moved to <address:14 Larch Road> with two cats.",
        "Her number is <ssn:078-05-1120> and she was born on <birthdate:1984-03-09>, in spring.",
        "Pay with <card:3782 822463 10005> or to <iban:DE89 3704 0044 0532 0130 00> today.",
        "The host <ip:2001:0db8:85a3:0000:0000:8a2e:0370:7334> answered.",
        "Released on 2021-06-30 as version 2.0, with 1,250 fixes for $19.99 each.",
        "Parcel 4111 1111 1111 1112 left at 10:45. Dear Customer, thank you.",
    ]
    texts = [re.sub(r"<\w+:(.*?)>", r"\1", line) for line in annotated]
    for line, text, spans in zip(
        annotated, texts, pii.predict_spans(pii.starter_model(), texts)
    ):
        assert [(kind, text[start:end]) for kind, start, end in spans] == re.findall(
            r"<(\w+):(.*?)>", line
        )


def test_predictions_are_independent_of_token_chunk_size(monkeypatch):
    texts = [" ".join(text for text, _ in generate_synthetic_examples(60, seed=5))]
    expected = pii.predict_spans(pii.starter_model(), texts)
    monkeypatch.setattr(pii_features, "_TOKENS_AT_ONCE", 37)
    assert pii.predict_spans(pii.starter_model(), texts) == expected


def test_model_can_be_fitted_to_annotated_rows(spark):
    examples = [
        (f"ref {number}-{number + 7} and {number}", [("ssn", 4, 11)])
        for number in range(100, 700)
    ]
    rows = [*examples, (None, None), ("no digits", [("other", 0, 2)])]
    annotated_df = create_local_df(
        spark,
        rows,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )
    assert pii.predict_spans(
        pii.fit_span_model(annotated_df), ["ref 812-345 and 999"]
    ) == [[("ssn", 4, 11)]]


def test_rules_match_reference_on_edge_cases_and_random_fragments(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b_",
        "@",
        "x.y",
        ".",
        "-",
        " ",
        "+",
        "(",
        "1",
        "007",
        "1.2.",
        "256",
    ]
    fragments += ["4111 1111 1111 1111", "é", "٣", "\n"]
    rows = make_edge_case_rows() + [
        (i, "".join(rng.choices(fragments, k=40))) for i in range(600)
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    actual = pii.scan_pii(docs).select("text", "personal_data").collect()
    assert len(actual) == len(rows)
    assert {span.kind for _, spans in actual for span in spans if span.by_rule} == set(
        pii.RULES
    )
    for text, spans in actual:
        assert [span[:3] for span in spans if span.by_rule] == reference_pii_spans(text)


def test_long_character_runs_scan_in_linear_time(spark):
    text = f"{'a' * 400_000} {'1' * 400_000}.2.3.4 {'12 ' * 20_000}x a@b.cd"
    (row,) = pii.scan_pii(create_documents_df(spark, [(1, text)])).collect()
    assert [span[:3] for span in row.personal_data if span.by_rule] == [
        ("email", len(text) - 6, len(text))
    ]


def test_sample_report_matches_reference_without_false_positives(spark, sample):
    reports_by_id = {
        row.doc_id: row for row in personal_data_findings(spark, sample).collect()
    }
    for row in read_rows(sample, "documents"):
        spans = reference_pii_spans(row["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in pii.RULES]
        report = reports_by_id[row["doc_id"]]
        assert list(report[1:-1]) == [
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
        ]
        reported = {
            (kind, int(start), int(end))
            for kind, start, end in re.findall(r"(\w+):(\d+):(\d+)", report.spans)
        }
        assert reported >= set(spans)
        # In this sample, the model should only add numbers that the regex misses because they adjoin another number.
        for kind, start, end in reported - set(spans):
            assert reference_pii_spans(row["text"][start:end]) == [
                (kind, 0, end - start)
            ]


def test_empty_table(spark):
    assert pii.scan_pii(create_documents_df(spark, [])).collect() == []
