"""Helpers for the text spans returned by the secret and PII scanners.

A span is a struct whose first fields are ``kind``, ``start``, ``end`` and ``by_rule``. Offsets are in code points
and end-exclusive. ``by_rule`` distinguishes rule-based pattern matches from statistical detections.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type


def span_list_types(*extra_fields: tuple[str, pa.DataType]) -> tuple[pa.DataType, str]:
    """Return the Arrow type and DDL string for a list of spans with the given extra fields."""
    fields = [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("by_rule", pa.bool_()),
        *extra_fields,
    ]
    list_type = pa.list_(pa.struct(fields))
    return list_type, from_arrow_type(list_type).simpleString()


def texts_matching(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Return ``(index, text)`` for texts matching an RE2 pattern, so the many non-matches never reach Python."""
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(indices.to_pylist(), texts.take(indices).to_pylist())


def by_rule(spans: Column, kind: str | None = None) -> Column:
    """Filter spans to rule-based matches, optionally of a single ``kind``."""
    return F.filter(
        spans,
        lambda span: span["by_rule"] & (F.lit(kind is None) | (span["kind"] == kind)),
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[kind]``, merging overlapping spans. Null text stays null."""

    def redact_batch(texts, span_lists):
        return pa.array(
            map(_redact, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    return F.arrow_udf(redact_batch, "string")(F.make_valid_utf8(text), spans)


def _redact(text: str | None, spans: list[dict] | None) -> str | None:
    if not text or not spans:
        return text
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind']}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
