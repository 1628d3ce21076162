"""Detect benchmark contamination in training documents, including matches with substituted words.

A spaced seed is a mask such as ``1111011``: it hashes the words at the ones and ignores the others, so it
still matches when a substitution falls on a zero. The seed hashes at every benchmark position are joined
with those at every document position, and each hit is then verified by comparing the surrounding words.
The masks are validated to be lossless: every overlap that the rule accepts contains at least one seed hit.

The benchmark side of the join is broadcast in blocks of bounded size, so corpus seeds are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.frames import digest, pack_rows, unpack_rows
from starload.llm.tokens import (
    LETTERS_AND_DIGITS,
    Words,
    change_mask,
    concat_ranges,
    normalise_texts,
    lists_by_text,
    map_text_batches,
    batch_slices,
    iter_text_batches,
    valid_text,
    window_hashes,
    window_starts,
)
from starload.scratch import pin

_OVERLAPS_DDL = "array<struct<item_id: bigint, start: bigint, end: bigint, n_words: bigint, n_substituted: bigint>>"
_HITS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as at least ``min_matches`` matching words among ``window`` aligned words.

    The default accepts every shared 13-gram, with up to three substitutions between those 13 words.
    An item shorter than the window must match the same fraction of its words, and at least ``min_item_words``:
    shorter items are too likely to occur by chance. Words are case-insensitive runs of letters and digits.
    """

    window: int = 16
    min_matches: int = 13
    min_item_words: int = 8
    masks: tuple[str, ...] = ("1111011", "11001111", "1010101011", "11101000101")

    def __post_init__(self):
        if not 1 <= self.min_item_words <= self.min_matches <= self.window:
            raise ValueError("need 1 <= min_item_words <= min_matches <= window")
        if not all(
            mask.startswith("1") and set(mask) <= {"0", "1"} for mask in self.masks
        ):
            raise ValueError("a mask is ones and zeros, and begins with a one")
        seeds = self.seeds()
        for length in range(self.min_item_words, self.window + 1):
            for matches in map(
                set, combinations(range(length), self.matches_needed(length))
            ):
                if not any(
                    {start + offset for offset in seed} <= matches
                    for start in matches
                    for seed in seeds
                ):
                    raise ValueError(
                        f"no mask finds an overlap whose equal words are at {sorted(matches)}"
                    )

    def seeds(self) -> list[list[int]]:
        """Return the word offsets that each mask hashes."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    def matches_needed(self, item_words):
        """Return the number of matching words a window requires, given the item's word count."""
        return np.clip(
            -(-item_words * self.min_matches // self.window),
            self.min_item_words,
            self.min_matches,
        )


class _SeedHits(NamedTuple):
    """Join result for one mask.

    The seed at document position ``here[i]`` matches ``counts[i]`` benchmark positions, stored in ``places``
    starting at index ``first[i]``.
    """

    places: np.ndarray
    here: np.ndarray
    first: np.ndarray
    counts: np.ndarray

    def leading(self) -> _SeedHits:
        """Return only the first benchmark hit of each seed."""
        return self._replace(counts=np.minimum(self.counts, 1))

    def further(self, selected: np.ndarray) -> _SeedHits:
        """Return all hits after the first for the selected seeds."""
        selected = selected & (self.counts > 1)
        return _SeedHits(
            self.places,
            self.here[selected],
            self.first[selected] + 1,
            self.counts[selected] - 1,
        )

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (document positions, benchmark positions) in batches of bounded size."""
        for batch in batch_slices(self.counts, _HITS_PER_BATCH):
            if (counts := self.counts[batch]).any():
                indices = np.repeat(self.first[batch], counts) + concat_ranges(counts)
                yield np.repeat(self.here[batch], counts), self.places[indices]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule | None = None,
    block_bytes: int = 16 << 20,
    every_item: bool = True,
) -> DataFrame:
    """Add an ``overlaps`` column listing each document's overlaps with benchmark items (``item_id``, ``text``).

    An overlap has the ``item_id``, its ``start`` and ``end`` in the document (code points, end exclusive),
    ``n_words`` and ``n_substituted``. Null and empty texts, on either side, never match. Duplicate documents
    each get their overlaps, duplicate items count once, and null ids are passed through.

    A benchmark of up to ``block_bytes`` is matched in one scan of the documents, with no shuffle. A larger
    one takes a scan per block of about that size, followed by one join; the overlaps are the same.

    With ``every_item=False``, the same documents are flagged, but their overlaps may be incomplete: a seed shared by
    several items is checked against the rest only if the document has no overlap with the first item of any seed.
    """
    rule = rule or OverlapRule()
    items = benchmark.select(
        F.col("item_id").cast("bigint"), valid_text(F.col("text")).alias("text")
    ).distinct()
    n_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0) / block_bytes
    )
    if n_blocks <= 1:
        return docs.withColumn(
            "overlaps",
            F.sort_array(_overlaps_column(F.col("text"), items, rule, every_item)),
        )

    join_key = digest(F.col("doc_id"), F.col("text"))
    block_matches = []
    for block_id in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        matched = docs.select(
            join_key.alias("key"),
            _overlaps_column(F.col("text"), block, rule, every_item).alias("overlaps"),
        )
        block_matches.append(pin(matched).filter(F.size("overlaps") > 0))
    merged = (
        reduce(DataFrame.union, block_matches)
        .groupBy("key")
        .agg(F.flatten(F.collect_set("overlaps")).alias("overlaps"))
    )
    overlaps = F.coalesce(F.sort_array("overlaps"), F.array().cast(_OVERLAPS_DDL))
    return unpack_rows(
        pack_rows(docs, key=join_key).join(merged, "key", "left"), overlaps=overlaps
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Return the documents, unchanged, for which :func:`find_contamination` finds no overlap."""
    packed = pack_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    return unpack_rows(
        find_contamination(packed, benchmark, rule, every_item=False).filter(
            F.size("overlaps") == 0
        )
    )


def _overlaps_column(
    text: Column, block: DataFrame, rule: OverlapRule, every_item: bool
) -> Column:
    index = block.sparkSession.sparkContext.broadcast(
        _build_seed_index(block.toArrow(), rule)
    )
    return map_text_batches(
        text,
        lambda texts: _find_overlaps(texts, index.value, rule, every_item),
        _OVERLAPS_DDL,
    )


def _build_seed_index(items: pa.Table, rule: OverlapRule) -> dict:
    """Build the lookup index for one benchmark block.

    It holds the word hashes and, per mask, the sorted seed hashes, their positions and a prefilter on their top bits.
    """
    word_batches = (
        Words(normalise_texts(batch), LETTERS_AND_DIGITS)
        for batch in iter_text_batches(items["text"].combine_chunks())
    )
    hashes, counts = map(
        np.concatenate, zip(*((words.hashes(), words.counts) for words in word_batches))
    )
    item_idx = np.repeat(np.arange(len(items), dtype=np.int32), counts)
    prefilter_bits = min((64 * len(hashes) + 1).bit_length(), 24)
    tables = []
    for seed in rule.seeds():
        starts = window_starts(item_idx, seed[-1] + 1).astype(np.int32)
        seed_hashes = window_hashes(hashes, seed)[starts]
        prefilter = np.zeros(1 << prefilter_bits, bool)
        prefilter[seed_hashes >> (64 - prefilter_bits)] = True
        order = np.argsort(seed_hashes)
        tables.append((seed_hashes[order], starts[order], prefilter))
    ids = items["item_id"].combine_chunks()
    min_matches = rule.matches_needed(counts)
    return {
        "hashes": hashes,
        "item": item_idx,
        "ids": ids,
        "needed": min_matches,
        "tables": tables,
        "sieve_bits": prefilter_bits,
    }


def _find_overlaps(
    texts: pa.Array, index: dict, rule: OverlapRule, every_item: bool
) -> pa.Array:
    words = Words(normalise_texts(texts), LETTERS_AND_DIGITS)
    hashes = words.hashes()
    stride = len(hashes) + 1

    def add_verified_hits(matched: np.ndarray, hits: _SeedHits) -> np.ndarray:
        for doc_pos, benchmark_pos in hits.pairs():
            item_idx, word_idx = _verify_hits(
                doc_pos, benchmark_pos, hashes, words.text, index, rule
            )
            matched = np.union1d(matched, item_idx * stride + word_idx)
        return matched

    hits_by_mask = list(_find_seed_hits(hashes, index, rule))
    matched = reduce(
        add_verified_hits, map(_SeedHits.leading, hits_by_mask), np.empty(0, np.int64)
    )
    needs_full_check = np.ones(len(texts), bool)
    needs_full_check[words.text[matched % stride]] = every_item
    matched = reduce(
        add_verified_hits,
        (
            hits.further(needs_full_check[words.text[hits.here]])
            for hits in hits_by_mask
        ),
        matched,
    )

    # Merge matching words into one overlap while the gap between them is within a window's substitution limit.
    item_idx, word_idx = np.divmod(matched, stride)
    exceeds_max_gap = np.diff(word_idx, prepend=0) > rule.window - rule.min_matches + 1
    run_starts = np.flatnonzero(
        change_mask(item_idx, words.text[word_idx]) | exceeds_max_gap
    )
    n_matches = np.diff(run_starts, append=len(word_idx))
    order = np.argsort(word_idx[run_starts], kind="stable")
    run_starts = run_starts[order]
    n_matches = n_matches[order]
    first_word = word_idx[run_starts]
    last_word = word_idx[run_starts + n_matches - 1]
    text_idx = words.text[first_word]
    return lists_by_text(
        text_idx,
        len(texts),
        item_id=index["ids"].take(item_idx[run_starts]),
        start=words.code_points(words.starts[first_word], text_idx),
        end=words.code_points(words.ends[last_word], text_idx),
        n_words=last_word - first_word + 1,
        n_substituted=last_word - first_word + 1 - n_matches,
    )


def _find_seed_hits(
    hashes: np.ndarray, index: dict, rule: OverlapRule
) -> Iterator[_SeedHits]:
    """Join document seeds with benchmark seeds, yielding the hits for each mask."""
    for seed, (benchmark_seeds, benchmark_pos, prefilter) in zip(
        rule.seeds(), index["tables"]
    ):
        doc_seeds = window_hashes(hashes, seed)
        doc_pos = np.flatnonzero(
            prefilter.take((doc_seeds >> (64 - index["sieve_bits"])).view(np.int64))
        )
        first = np.searchsorted(benchmark_seeds, doc_seeds[doc_pos])
        yield _SeedHits(
            benchmark_pos,
            doc_pos,
            first,
            np.searchsorted(benchmark_seeds, doc_seeds[doc_pos], side="right") - first,
        )


def _verify_hits(
    doc_pos: np.ndarray,
    benchmark_pos: np.ndarray,
    hashes: np.ndarray,
    text_idx: np.ndarray,
    index: dict,
    rule: OverlapRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Check the windows around each hit; return the item and document word index of each match in accepted windows."""
    radius = rule.window - 1
    item_idx = index["item"][benchmark_pos].astype(np.int64)
    doc_context, in_document = _context_windows(doc_pos, radius, hashes, text_idx)
    item_context, in_item = _context_windows(
        benchmark_pos, radius, index["hashes"], index["item"]
    )
    is_match = (doc_context == item_context) & in_document & in_item
    accepted = (
        sliding_window_view(is_match, rule.window, axis=1).sum(axis=2)
        >= index["needed"][item_idx, None]
    )
    in_overlap = sliding_window_view(
        np.pad(accepted, ((0, 0), (radius, radius))), rule.window, axis=1
    ).any(axis=2)
    hit_idx, offset = np.nonzero(is_match & in_overlap)
    return item_idx[hit_idx], doc_pos[hit_idx] + offset - radius


def _context_windows(
    centres: np.ndarray, radius: int, hashes: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of surrounding word hashes for each centre, and a mask of those in the same text as the centre."""
    positions = centres[:, None] + np.arange(-radius, radius + 1)
    clipped = np.clip(positions, 0, len(hashes) - 1)
    return hashes[clipped], (clipped == positions) & (
        text_idx[clipped] == text_idx[centres, None]
    )
