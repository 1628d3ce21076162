"""Secret detection in text, using regex rules for known formats and entropy for everything else.

A candidate is a long run of characters from one class, such as hexadecimal digits. If the Shannon entropy of
any sliding window reaches the class's threshold, the whole run is reported. The sliding window detects keys
embedded in padding or long paths, which would dilute the entropy of the run as a whole. An allow-list then
suppresses high-entropy false positives.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.spans import span_list_types, texts_matching
from starload.llm.tokens import map_text_batches

_KEY_NAMES = "password|passwd|secret|token|api_?key"

# Maps each kind of secret to (pattern, capture group to measure, minimum length of that group).
RULES = {
    "assign": (
        re.compile(
            rf"""({_KEY_NAMES})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
        ),
        2,
        6,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]{24,}"), 0, 24),
}
_RULE_PREFILTER = rf"""(?i:{_KEY_NAMES})["']? *[:=]|AKIA|[0-9a-f]{{24}}"""
_KINDS = [*RULES, "entropy"]


@dataclass(frozen=True)
class CharacterClass:
    """A regex character class (without brackets), with its sliding window size and entropy threshold in bits."""

    name: str
    characters: str
    window: int
    min_bits: float


# Smallest alphabet first. About 99% of random 32-character keys reach their class's threshold.
CHARACTER_CLASSES = (
    CharacterClass("hex", "0-9a-fA-F", 20, 3.1),
    CharacterClass("base32", "A-Z2-7", 20, 3.6),
    CharacterClass("base64", "A-Za-z0-9+/_-", 20, 3.85),
)


@dataclass(frozen=True)
class AllowList:
    """Patterns that suppress a candidate by full match (``whole``), substring (``part``) or preceding text (``before``)."""

    whole: tuple[str, ...] = (
        r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUIDs
        r"[0-9/_+-]+",  # numbers and dates
        r"[A-Z/_-]+",  # uppercase words
        # identifiers and paths made of words and short numbers
        r"([A-Z]?[a-z]{2,}(?![a-z])|[/_-]|(?<![A-Za-z0-9])([A-Za-z]?[0-9]{1,4}|[A-Za-z])(?![A-Za-z0-9]))+",
    )
    part: tuple[str, ...] = (
        r"(?i)example|sample|dummy|placeholder|changeme|abcdefgh|01234567|12345678",
    )
    before: tuple[str, ...] = (
        r"(?i)\b(commit|checksum|digest|etag|integrity|md5|sha-?[0-9]+)\W{1,4}",  # public hashes
        r";base64,",  # embedded files
    )

    def clears(self, text: str, start: int, end: int) -> bool:
        candidate = text[start:end]
        prefix = text[max(start - 40, 0) : start]
        return (
            any(re.fullmatch(pattern, candidate) for pattern in self.whole)
            or any(re.search(pattern, candidate) for pattern in self.part)
            or any(re.search(pattern + r"\Z", prefix) for pattern in self.before)
        )


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: AllowList = AllowList(),
) -> DataFrame:
    """Add a ``secrets`` column by applying :func:`secret_spans` to each ``text`` independently, with no shuffle."""
    return docs.withColumn("secrets", secret_spans(F.col("text"), classes, allowed))


def secret_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: AllowList = AllowList(),
) -> Column:
    """Return the secret spans in a text of any length, sorted by start and then kind. Null or empty text has none.

    Each rule in ``RULES`` reports the full span of its leftmost non-overlapping matches that meet the minimum
    length, regardless of the allow-list. Kind ``entropy`` reports high-entropy runs not already covered by other
    spans, with their ``character_class`` and maximum window entropy in ``bits``.
    """
    arrow_type, ddl = span_list_types(
        ("character_class", pa.string()), ("bits", pa.float64())
    )
    prefilter = "|".join(
        [
            _RULE_PREFILTER,
            *(
                f"[{char_class.characters}]{{{char_class.window}}}"
                for char_class in classes
            ),
        ]
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        findings = [[]] * len(texts)
        for text_idx, text in texts_matching(texts, prefilter):
            spans = list(_find_rule_spans(text))
            spans += list(_find_entropy_spans(text, spans, classes, allowed))
            findings[text_idx] = sorted(
                spans, key=lambda span: (span[1], _KINDS.index(span[0]), span[2])
            )
        return pa.array(findings, arrow_type)

    return map_text_batches(text, scan_batch, ddl)


def _find_rule_spans(text: str) -> Iterator[tuple]:
    for kind, (pattern, group, min_length) in RULES.items():
        for match in pattern.finditer(text):
            if len(match[group]) >= min_length:
                yield kind, *match.span(), True, None, None


def _find_entropy_spans(
    text: str, rule_spans: list, classes: Sequence[CharacterClass], allowed: AllowList
) -> Iterator[tuple]:
    covered = bytearray(len(text))
    for _, start, end, *_ in rule_spans:
        covered[start:end] = b"\1" * (end - start)
    for char_class in classes:
        for match in re.finditer(
            f"[{char_class.characters}]{{{char_class.window},}}", text
        ):
            start, end = match.span()
            if all(covered[start:end]):
                continue
            max_entropy = max(window_entropies(match[0], char_class.window))
            if max_entropy >= char_class.min_bits and not allowed.clears(
                text, start, end
            ):
                covered[start:end] = b"\1" * (end - start)
                yield "entropy", start, end, False, char_class.name, round(
                    max_entropy, 6
                )


def window_entropies(candidate: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window in bits per character, in constant time per step.

    For character counts ``c``, entropy is ``log2(window) - sum(c * log2(c)) / window``; a step updates only two counts.
    """
    terms = [count * math.log2(count or 1) for count in range(window + 1)]
    counts = Counter(candidate[:window])
    total = sum(terms[count] for count in counts.values())
    yield (terms[window] - total) / window
    for outgoing, incoming in zip(candidate, candidate[window:]):
        total += terms[counts[outgoing] - 1] - terms[counts[outgoing]]
        counts[outgoing] -= 1
        total += terms[counts[incoming] + 1] - terms[counts[incoming]]
        counts[incoming] += 1
        yield (terms[window] - total) / window
