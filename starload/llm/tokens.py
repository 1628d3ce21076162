"""Vectorised word tokenisation and hashing over Arrow batches, without a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts are processed in batches of about this size, which bounds task memory and fits the CPU cache.
SLICE_BYTES = 1 << 19

_MULTIPLIER = 0x9E3779B97F4A7C15


def byte_set(members: Iterable[int]) -> np.ndarray:
    """Build a boolean membership lookup table indexed by byte value."""
    return np.isin(np.arange(256), list(members))


NOT_SPACE = ~byte_set(string.whitespace.encode())
# After `normalise_texts`, every non-ASCII byte is part of a letter or digit.
LETTERS = byte_set([*string.ascii_letters.encode(), *range(0x80, 0x100)])
LETTERS_AND_DIGITS = LETTERS | byte_set(string.digits.encode())


def map_text_batches(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to size-bounded batches of whole texts in an Arrow UDF. It must return one value per text.

    Null texts are passed as empty strings, and invalid UTF-8 bytes as replacement characters.
    """

    def apply_in_batches(texts):
        return pa.concat_arrays([func(batch) for batch in iter_text_batches(texts)])

    return F.arrow_udf(apply_in_batches, return_type)(valid_text(text))


def valid_text(text: Column) -> Column:
    """Coerce the text to valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive batches of about ``SLICE_BYTES``. Texts are never split, even if they are longer."""
    for batch_slice in batch_slices(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
        yield texts[batch_slice]


def batch_slices(costs: np.ndarray, budget: int) -> list[slice]:
    """Split items into consecutive slices, each costing at most ``budget`` plus the cost of its first item."""
    split_points = np.flatnonzero(np.diff(np.cumsum(costs) // budget)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(costs)])
    ]


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII punctuation and symbols with spaces, preserving code point offsets."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their offsets: the start of each text, then the end of the last."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Words:
    """A batch of texts tokenised into words (maximal runs of ``word_bytes``), indexed consecutively across texts.

    ``starts`` and ``ends`` are byte offsets into ``data``, and ``text`` is each word's text index. The words of
    text ``i`` range from ``first[i]`` to ``first[i + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE):
        self.data, self.offsets = utf8_bytes(texts)
        in_word = np.concatenate([[False], word_bytes.take(self.data), [False]])
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.offsets] = True
        self.starts = np.flatnonzero(is_boundary & next_in_word)
        self.ends = np.flatnonzero(is_boundary & prev_in_word)
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word: the sum of its mixed eight-byte chunks, each keyed by position."""
        chunk_counts = (self.ends - self.starts + 7) >> 3
        chunk_offsets = np.repeat(self.starts, chunk_counts) + 8 * concat_ranges(
            chunk_counts
        )
        remaining_bytes = (np.repeat(self.ends, chunk_counts) - chunk_offsets).astype(
            np.uint64
        )
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        values = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))[
            chunk_offsets
        ]
        values <<= (8 - np.minimum(remaining_bytes, 8)) * 8
        prefix_sums = np.cumsum(mix64(mix64(values) + remaining_bytes))[
            np.cumsum(chunk_counts) - 1
        ]
        return np.diff(prefix_sums, prepend=np.uint64(0))

    def code_points(self, byte_offsets: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
        """Convert byte offsets into ``data`` to code point offsets from the start of the given texts."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_starts = self.offsets[text_idx]
        n_continuations = np.searchsorted(
            continuations, byte_offsets
        ) - np.searchsorted(continuations, text_starts)
        return byte_offsets - text_starts - n_continuations


def window_hashes(
    hashes: np.ndarray, offsets: Iterable[int], family: int = 0
) -> np.ndarray:
    """Hash the words at the given offsets from each start position. Hash families are mutually independent."""
    offsets = list(offsets)
    n_windows = max(len(hashes) - offsets[-1], 0)
    multiplier = np.uint64(pow(_MULTIPLIER, 64 * family + 1, 1 << 64))
    result = np.zeros(n_windows, np.uint64)
    for offset in offsets:
        result += hashes[offset : offset + n_windows]
        result *= multiplier
    return result


def window_starts(text_idx: np.ndarray, width: int) -> np.ndarray:
    """Return the start of every ``width``-word window that fits within one text, given each word's text index."""
    end_text_idx = text_idx[width - 1 :]
    return np.flatnonzero(text_idx[: len(end_text_idx)] == end_text_idx)


def window_coverage_mask(starts: np.ndarray, width: int, n_words: int) -> np.ndarray:
    """Return a mask over ``n_words`` words marking those covered by a window beginning at one of ``starts``."""
    start_counts = np.bincount(np.clip(starts, 0, n_words), minlength=n_words + 1)
    end_counts = np.bincount(np.clip(starts + width, 0, n_words), minlength=n_words + 1)
    return np.cumsum(start_counts - end_counts)[:n_words] > 0


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0 .. n - 1`` for each count ``n``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for every row that differs from the previous one."""
    is_changed = np.ones(len(columns[0]), bool)
    is_changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_changed


def lists_by_text(text_idx: np.ndarray, n_texts: int, **fields) -> pa.Array:
    """Group rows into one list of structs per text. Rows must be sorted by ``text_idx``."""
    offsets = np.searchsorted(text_idx, np.arange(n_texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, struct_of(**fields))


def struct_of(**fields) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def rows_as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
