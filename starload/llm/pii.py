"""Detect PII in text using regex rules and a semi-Markov conditional random field (CRF).

The rules detect email addresses, IPv4 addresses, card numbers and international phone numbers. The CRF
scores candidate segments using span-level features, such as shape, digit count, checksum and surrounding
words, and predicts boundaries and types jointly. It adds what the rules miss: national phone numbers,
obfuscated addresses, shorter card numbers, IPv6, social security and bank account numbers, dates of birth,
street addresses, and names that follow a title or an introduction. Names without such a cue are not detected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm import semi_crf
from starload.llm.frames import bounded_sample
from starload.llm.pii_examples import KINDS, generate_synthetic_examples
from starload.llm.pii_features import TRIGGER_HINT, Tokens, luhn_sum
from starload.llm.semi_crf import Batch, Segments, SemiCrf
from starload.llm.spans import span_list_types, texts_matching
from starload.llm.tokens import map_text_batches, valid_text

Example = tuple[str, Sequence[tuple[str, int, int]]]

_BATCH_SIZE = 64


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_octet(number: str) -> bool:
    return int(number.lstrip("0")[:4] or 0) <= 255


# Maps each PII kind to (pattern, validator). The first two patterns also match a bare prefix, which the validator
# then rejects. Failing the match and retrying from the next character instead would take quadratic time.
RULES = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: match[1],
    ),
    "ip": (
        re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?"),
        lambda match: match[1] and all(map(_is_octet, match[0].split("."))),
    ),
    "card": (
        re.compile(r"[0-9](?:[ -]?[0-9])+"),
        lambda match: 16 <= len(_extract_digits(match)) <= 19
        and luhn_sum(_extract_digits(match)) % 10 == 0,
    ),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 8 <= len(_extract_digits(match)) <= 15,
    ),
}


def scan_pii(docs: DataFrame, model: SemiCrf | None = None) -> DataFrame:
    """Add ``personal_data``: the :func:`pii_spans` of each ``text``. Rows are scanned independently, with no shuffle."""
    return docs.withColumn("personal_data", pii_spans(F.col("text"), model))


def pii_spans(text: Column, model: SemiCrf | None = None) -> Column:
    """Return the PII spans in a text of any length, ordered by ``KINDS`` and then by start offset.

    Each rule in ``RULES`` contributes its leftmost non-overlapping matches that pass validation. The model, by default
    :func:`starter_model`, adds predicted spans that do not overlap a rule match. Null and empty texts have no spans.
    """
    model = model or starter_model()
    arrow_type, ddl = span_list_types()

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans_by_text = [[]] * len(texts)
        candidates = dict(texts_matching(texts, TRIGGER_HINT))
        for (text_idx, text), predicted in zip(
            candidates.items(), predict_spans(model, list(candidates.values()))
        ):
            spans, rule_mask = [], bytearray(len(text))
            for kind, start, end in _find_rule_spans(text):
                spans.append((kind, start, end, True))
                rule_mask[start:end] = b"\1" * (end - start)
            spans += [
                (kind, start, end, False)
                for kind, start, end in predicted
                if not any(rule_mask[start:end])
            ]
            spans_by_text[text_idx] = sorted(
                spans, key=lambda span: (KINDS.index(span[0]), span[1])
            )
        return pa.array(spans_by_text, arrow_type)

    return map_text_batches(text, scan_batch, ddl)


def _find_rule_spans(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, is_valid) in RULES.items():
        if kind != "email" or "@" in text:
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match)
            )


def predict_spans(
    model: SemiCrf, texts: Sequence[str]
) -> list[list[tuple[str, int, int]]]:
    """Return the model's highest-scoring labelling of each text as (kind, start, end) spans."""
    tokens = Tokens(texts)
    predictions = [[] for _ in texts]
    for start_token, end_token, kind_idx in model.decode(tokens.candidates()):
        predictions[tokens.text[start_token]].append(
            (
                KINDS[kind_idx],
                int(tokens.start[start_token]),
                int(tokens.end[end_token - 1]),
            )
        )
    return predictions


@cache
def starter_model(n_examples: int = 5_000) -> SemiCrf:
    """Train a deterministic default model on synthetic sentences. Takes a few seconds and is cached per process."""
    return _fit(generate_synthetic_examples(n_examples))


def fit_span_model(
    annotated: DataFrame, max_rows: int = 20_000, epochs: int = 2, seed: int = 0
) -> SemiCrf:
    """Train on at most ``max_rows`` hash-sampled sentences or paragraphs, with ``text`` and ground-truth ``spans``.

    Spans whose kind is not in ``KINDS``, or that match no candidate segment, are treated as unlabelled text.
    Rows are deduplicated.
    """
    examples = annotated.select(valid_text(F.col("text")).alias("text"), "spans")
    sample = bounded_sample(examples, max_rows, seed).collect()
    return _fit(
        [
            (text, [(span.kind, span.start, span.end) for span in spans or ()])
            for text, spans in sample
        ],
        epochs,
    )


def _fit(examples: Sequence[Example], epochs: int = 2) -> SemiCrf:
    batch_starts = range(0, len(examples), _BATCH_SIZE)
    return semi_crf.fit(
        [_build_batch(examples[i : i + _BATCH_SIZE]) for i in batch_starts],
        len(KINDS),
        epochs,
    )


def _build_batch(examples: Sequence[Example]) -> Batch:
    tokens = Tokens([text for text, _ in examples])
    candidates = [
        (segments.start, segments.end, segments.features)
        for segments in tokens.candidates()
    ]
    start_tokens, end_tokens, features = map(np.concatenate, zip(*candidates))
    sequence_idx = tokens.text[start_tokens]
    starts = tokens.start[start_tokens]
    ends = tokens.end[end_tokens - 1]
    labels = np.full(len(start_tokens), -1)
    for example_idx, (_, spans) in enumerate(examples):
        for kind, start, end in spans:
            if kind in KINDS:
                labels[
                    (sequence_idx == example_idx) & (starts == start) & (ends == end)
                ] = KINDS.index(kind)
    offsets = np.searchsorted(tokens.text, sequence_idx)
    return Batch(
        Segments(start_tokens - offsets, end_tokens - offsets, features),
        sequence_idx,
        labels,
    )
