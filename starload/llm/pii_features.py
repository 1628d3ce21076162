"""Candidate segment generation and segment-level feature extraction for PII detection.

A candidate has at most ``MAX_TOKENS`` tokens, lies on one line, and contains a trigger: a digit, an at sign, or
a capitalised word after a title or an introduction. Text far from any trigger is non-PII by definition, so
only the context windows around triggers are tokenised.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np

from starload.llm.semi_crf import FEATURE_BITS, Segments
from starload.llm.tokens import mix64, window_hashes

MAX_TOKENS = 16

# Context cues that may precede a name, in English, French, German and Spanish.
_NAME_CUES = (
    "Mr|Mrs|Ms|Miss|Dr|Prof|Dear|[Nn]ame is|[Nn]ame:|[Ss]igned|[Cc]ontact|[Pp]atient"
    "|Mme|Mlle|Madame|Monsieur|m'appelle|Herr|Frau|Name ist|Sr|Sra|Señor|Señora|[Mm]e llamo"
)
_MARKER_PATTERN = r"[0-9@]|[\[(]at[\])]"
_CUE = rf"(?:{_NAME_CUES})[.:,]? "
_CAPITAL = "[A-ZÀ-ÖØ-Þ]"

# TRIGGER_HINT is an RE2 prefilter for texts that may contain a trigger. A _TRIGGER match ends at the trigger's offset.
TRIGGER_HINT = rf"{_MARKER_PATTERN}|{_CUE}{_CAPITAL}"
_TRIGGER = re.compile(rf"(?={_MARKER_PATTERN})|\b{_CUE}(?={_CAPITAL})")

MONTHS = "January February March April May June July August September October November December"

# Words that are replaced by their class name in shape features.
_WORD_CLASSES = {
    "at": "at",
    "dot": "dot",
    "title": "Mr Mrs Ms Miss Dr Prof Mme Mlle Madame Monsieur Herr Frau Sr Sra Señor Señora",
    "street": "Street St Avenue Ave Road Rd Lane Drive Boulevard rue Rue Straße Strasse Calle Avenida",
    "month": MONTHS,
}
_CLASS_OF_WORD = {
    word: name for name, words in _WORD_CLASSES.items() for word in words.split()
}

_TOKEN = re.compile(r"[^\W_]+|\n|\S")
_CONTEXT_CHARS = 120
_TOKENS_AT_ONCE = 1 << 15
_LUHN_DOUBLED_DIGITS = str.maketrans("0123456789", "0246813579")


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum, which is a multiple of 10 for a valid card number."""
    return sum(map(int, digits[::-2] + digits[-2::-2].translate(_LUHN_DOUBLED_DIGITS)))


class Tokens:
    """Tokens around the triggers in a batch of texts, as one sequence with newline tokens between context windows.

    Token ``i`` belongs to text ``text[i]`` and spans code points ``start[i]`` to ``end[i]``.
    """

    def __init__(self, texts: Sequence[str]):
        vocab = {"\n": 0}
        rows = [(0, 0, 0, 0)] * 2
        triggers = []
        trigger_text_indices = []
        for text_idx, text in enumerate(texts):
            trigger_ends = [match.end() + 1 for match in _TRIGGER.finditer(text)]
            for start, end in _merge_context_windows(trigger_ends):
                matches = _TOKEN.finditer(text, start, end)
                rows += [
                    (text_idx, *match.span(), vocab.setdefault(match[0], len(vocab)))
                    for match in matches
                ]
                rows += [(text_idx, end, end, 0)] * 2
            triggers += trigger_ends
            trigger_text_indices += [text_idx] * len(trigger_ends)
        self.text, self.start, self.end, token_ids = np.array(rows).T
        self._traits = np.array(
            [_traits(token) for token in vocab], _TOKEN_ATTRIBUTES_DTYPE
        )[token_ids]
        self._glued = np.append(
            False,
            (self.start[1:] == self.end[:-1])
            & (token_ids[1:] > 0)
            & (token_ids[:-1] > 0),
        )
        self._is_trigger = np.zeros(len(rows), bool)
        trigger_keys = np.array(trigger_text_indices, np.int64) << 32 | np.array(
            triggers, np.int64
        )
        self._is_trigger[np.searchsorted(self.text << 32 | self.end, trigger_keys)] = (
            True
        )

    def candidates(self) -> Iterator[Segments]:
        """Yield all candidate segments in chunks of bounded size."""
        context = 8
        for offset in range(0, len(self.text), _TOKENS_AT_ONCE):
            chunk = slice(
                max(offset - context, 0),
                offset + _TOKENS_AT_ONCE + MAX_TOKENS + context,
            )
            for start, length, features in _candidate_segments(
                self._traits[chunk], self._glued[chunk], self._is_trigger[chunk]
            ):
                start = start + chunk.start
                in_range = (start >= offset) & (start < offset + _TOKENS_AT_ONCE)
                yield Segments(
                    start[in_range], start[in_range] + length, features[in_range]
                )


def _merge_context_windows(triggers: list[int]) -> list[list[int]]:
    merged = []
    for offset in triggers:
        if not merged or offset - _CONTEXT_CHARS > merged[-1][1]:
            merged.append([max(offset - _CONTEXT_CHARS, 0), 0])
        merged[-1][1] = offset + _CONTEXT_CHARS
    return merged


_TOKEN_ATTRIBUTES_DTYPE = np.dtype(
    [(name, np.uint32) for name in ("word", "shape", "outline", "digits")]
    + [
        (name, np.uint8)
        for name in (
            "luhn_last",
            "luhn_shifted",
            "large",
            "is_word",
            "opens",
            "closes",
            "is_break",
        )
    ]
)


def _traits(token: str) -> tuple:
    """Return the token attributes used for feature extraction, in ``_TOKEN_ATTRIBUTES_DTYPE`` field order."""
    digits = token if token.isascii() and token.isdigit() else ""
    if digits:
        coarse_shape, shape = "0", f"0{min(len(token), 20)}"
    elif token.isalpha():
        case = (
            ("AA" if len(token) > 1 else "A")
            if token.isupper()
            else "Aa" if token[0].isupper() else "a"
        )
        coarse_shape = shape = _CLASS_OF_WORD.get(token, case)
    elif token.isalnum():
        coarse_shape = "A0" if token.isupper() else "a0"
        shape = f"{coarse_shape}{min(len(token) // 5, 7)}{token[:2].isalpha() and token[2:4].isdigit()}"
    else:
        coarse_shape = shape = token
    if re.fullmatch("[0-9a-f]{1,4}", token) and token not in ("a", "de"):
        coarse_shape = "0"
    hashes = (
        zlib.crc32(value.encode())
        for value in (token.lower() if token.isalpha() else shape, shape, coarse_shape)
    )
    checksums = (
        (luhn_sum(digits[-20:]) % 10, luhn_sum(digits[-20:] + "0") % 10)
        if digits
        else (0, 0)
    )
    exceeds_octet = len(digits) > 3 or int(digits or 0) > 255
    can_start = token.isalnum() or token in "+("
    can_end = token.isalnum()
    return (
        *hashes,
        len(digits),
        *checksums,
        exceeds_octet,
        token.isalpha(),
        can_start,
        can_end,
        token == "\n",
    )


def _candidate_segments(
    attrs: np.ndarray, is_adjacent: np.ndarray, is_trigger: np.ndarray
) -> Iterator[tuple]:
    """Yield (starts, length, features) for each segment length. Prefix sums keep feature cost independent of length."""

    def prefix_sum(values: np.ndarray) -> np.ndarray:
        return np.append(0, np.cumsum(values, dtype=np.int64))

    word, shape, coarse_shape = (
        attrs[name].astype(np.uint64) for name in ("word", "shape", "outline")
    )
    spaced_shape = mix64(2 * shape + is_adjacent)
    spaced_coarse_shape = mix64(2 * coarse_shape + is_adjacent)
    cum_digits, cum_large, cum_words, cum_breaks = (
        prefix_sum(attrs[name]) for name in ("digits", "large", "is_word", "is_break")
    )
    cum_triggers = prefix_sum(is_trigger)
    cum_spaces = prefix_sum(~is_adjacent)
    # Whether Luhn doubles a token's last digit depends on how many digits follow it in the segment.
    cum_luhn = [
        prefix_sum(
            np.where(
                cum_digits[1:] % 2 == parity, attrs["luhn_last"], attrs["luhn_shifted"]
            )
        )
        for parity in (0, 1)
    ]
    context_words = np.concatenate(
        [[0, 0, 0], word[attrs["is_word"] | attrs["is_break"] > 0]]
    ).astype(np.uint64)
    cum_markers = {
        marker: prefix_sum(shape == zlib.crc32(marker.encode()))
        for marker in (".", ":", "@", *_WORD_CLASSES)
    }

    for length in range(1, MAX_TOKENS + 1):
        start = np.arange(2, len(attrs) - length - 1)
        end = start + length
        is_valid = (attrs["opens"][start] & attrs["closes"][end - 1] > 0) & (
            cum_breaks[end] == cum_breaks[start]
        )
        start = start[is_valid & (cum_triggers[end] > cum_triggers[start])]
        end, last = start + length, start + length - 1

        def segment_sum(sums: np.ndarray) -> np.ndarray:
            return sums[end] - sums[start]

        def hash_segment(shapes: np.ndarray, spaced_shapes: np.ndarray) -> np.ndarray:
            return shapes[start] + (
                window_hashes(spaced_shapes, range(1, length))[start]
                if length > 1
                else 0
            )

        n_digits = np.minimum(segment_sum(cum_digits), 24)
        n_words = segment_sum(cum_words)
        n_spaces = cum_spaces[end] - cum_spaces[start + 1]
        passes_luhn = (
            np.where(
                cum_digits[end] % 2, segment_sum(cum_luhn[1]), segment_sum(cum_luhn[0])
            )
            % 10
            == 0
        )
        shape_hash = hash_segment(shape, spaced_shape)
        coarse_hash = hash_segment(coarse_shape, spaced_coarse_shape)
        context_idx = cum_words[start] + cum_breaks[start]
        templates = [
            (0, np.zeros(len(start))),
            (1, shape_hash),
            (2, coarse_hash),
            (3, n_digits, n_words > 0, passes_luhn),
            (4, coarse_hash, segment_sum(cum_large) > 0),
            (5, np.full(len(start), length), n_spaces),
            (
                6,
                n_words > 0,
                np.minimum(n_spaces, 5),
                *(segment_sum(sums) > 0 for sums in cum_markers.values()),
            ),
            (
                7,
                shape[start],
                is_adjacent[start],
                coarse_shape[start - 1] * is_adjacent[start],
            ),
            (8, shape[last], is_adjacent[end], coarse_shape[end] * is_adjacent[end]),
            (
                9,
                is_adjacent[start],
                is_adjacent[start - 1],
                coarse_shape[start - 1],
                attrs["closes"][start - 2],
            ),
            (
                10,
                is_adjacent[end],
                is_adjacent[end + 1],
                coarse_shape[end],
                attrs["closes"][end + 1],
            ),
            (11, word[start]),
            (12, word[last]),
            (
                13,
                coarse_shape[start],
                is_trigger[start],
                coarse_shape[last],
                coarse_shape[end],
            ),
            (14, word[end]),
            (15, context_words[context_idx + 2], is_trigger[start]),
            # The three words before the segment share one template, so a cue counts at any of those distances.
            *((16, context_words[context_idx + offset]) for offset in range(3)),
        ]
        yield start, length, np.column_stack(
            [_hash_features(*template) for template in templates]
        )


def _hash_features(template_id: int, *values: np.ndarray) -> np.ndarray:
    key = np.full(len(values[0]), template_id + 1, np.uint64)
    for value in values:
        key = key * np.uint64(0x9E3779B97F4A7C15) + value.astype(np.uint64)
    return (mix64(key) >> (64 - FEATURE_BITS)).astype(np.int32)
