"""Exact substring deduplication: remove passages seen earlier in the corpus, using fixed-block anchors.

1. *Index.* Split each document into non-overlapping blocks of half the minimum length, so any repeat
   of that length contains a whole block of its first occurrence.
2. *Probe.* Look up every block-sized sliding window in the block index. A block that matches another
   window is an anchor. Most text has no anchors and is pruned at this stage.
3. *Extend.* Extend each hit to the minimum-length windows around it. Identical extensions are grouped
   to find the earliest, instead of comparing hits pairwise, so a block with a million hits costs no
   more per hit than one with two. Overlapping duplicate windows are then merged into maximal repeats.

The texts are shuffled once, into size-bounded groups that all three steps read. A group sends each
distinct hash once, batched into one packet per index bucket, and the bucket responds with the matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starload.llm.frames import (
    pack_salted_rows,
    hashable_columns,
    replicate_rows,
    pack_rows,
)
from starload.llm.tokens import (
    Words,
    change_mask,
    window_coverage_mask,
    lists_by_text,
    iter_text_batches,
    utf8_bytes,
    valid_text,
    window_hashes,
    window_starts,
)

_PACKET_SCHEMA = "recipient bigint, sender bigint, payload binary"
_ADDED_COLUMNS_DDL = "n_words bigint, n_removed bigint, repeats array<struct<start: bigint, end: bigint, first_doc_id: bigint>>"

# A probe packs 30 hash bits and two flags. A false positive only costs an extension that finds no match.
_PROBE_DTYPE = np.dtype("<u4")
_IS_BLOCK = np.uint32(1)
_SEEN_TWICE = np.uint32(2)
_HASH_BITS = ~(_IS_BLOCK | _SEEN_TWICE)
_EXTENSION_DTYPE = np.dtype([("hash", "<u8"), ("doc_id", "<i8"), ("seen_twice", "?")])
_REPEAT_DTYPE = np.dtype(
    [("hash", "<u8"), ("first_doc_id", "<i8"), ("first_is_here", "?")]
)

_MISSING_DOC_ID = np.iinfo(np.int64).max


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 20, group_bytes: int = 6 << 20
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Words are split on ASCII
    whitespace and compared exactly; windows are matched against the input, not the deduplicated text.

    Returns one row per input row: ``doc_id``, the remaining ``text`` with its formatting preserved, the row's
    other columns, ``n_words``, ``n_removed`` and ``repeats``. ``repeats`` lists the maximal removed spans as
    end-exclusive word offsets, each with the document in which its first window first occurs.

    A null text stays null and has no words. Null ids sort last. Rows with the same id are ordered by the
    upper 32 bits of ``xxhash64(doc_id, text, other columns)`` and then by text, and the second of two identical
    rows counts as a repeat. Empty input produces empty output.

    Each task holds about ``group_bytes`` of rows and roughly twenty times that in arrays, regardless of skew in
    id, text or both. Extensions are compared by a 64-bit hash within a bucket chosen by an independent hash;
    since the bucket count grows with the corpus, expect about one false positive per few hundred terabytes.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_DDL)
    reserved_names = ("doc_id", "text", *added_schema.names)
    extra_cols = {
        f"other_{index}": name
        for index, name in enumerate(docs.columns)
        if name.lower() not in reserved_names
    }
    normalised = _normalise_columns(docs, extra_cols)
    n_groups = max(
        math.ceil(_total_bytes(normalised) / group_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    search = _DuplicateSearch(min_words, n_groups)
    ranked = _rank_documents(normalised)
    schema = StructType([*ranked.drop("rank").schema, *added_schema]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def deduplicate_group(group: pa.Table, responses: pa.Table) -> pa.Table:
        return (
            search.cut(group, responses).select(arrow_schema.names).cast(arrow_schema)
        )

    def group_docs():
        # All three calls produce the same plan, so Spark reuses a single shuffle.
        group = F.shiftright(F.col("rank") * n_groups, 32).alias("group")
        return ranked.select(
            group, *(F.col(name).alias(name) for name in ranked.columns)
        ).groupBy("group")

    probes = group_docs().applyInArrow(
        lambda group: search.probe(group), _PACKET_SCHEMA
    )
    anchors = (
        probes.groupBy("recipient")
        .applyInArrow(_find_anchors, _PACKET_SCHEMA)
        .groupBy("recipient")
    )
    extensions = (
        group_docs()
        .cogroup(anchors)
        .applyInArrow(
            lambda group, responses: search.extend(group, responses), _PACKET_SCHEMA
        )
    )
    repeats = (
        extensions.groupBy("recipient")
        .applyInArrow(_find_first_occurrences, _PACKET_SCHEMA)
        .groupBy("recipient")
    )
    deduped = replicate_rows(
        group_docs().cogroup(repeats).applyInArrow(deduplicate_group, schema),
        "times",
        "copy",
    )
    return deduped.select(
        "doc_id",
        "text",
        *(F.col(alias).alias(name) for alias, name in extra_cols.items()),
        *added_schema.names,
    )


def _normalise_columns(docs: DataFrame, extra_cols: dict[str, str]) -> DataFrame:
    """Cast ``doc_id`` to long, make ``text`` valid UTF-8 and alias the other columns to avoid name collisions."""
    text = F.when(F.col("text").isNotNull(), valid_text(F.col("text")))
    packed = pack_rows(docs, doc_id=F.col("doc_id").cast("bigint"), text=text)
    return packed.select(
        "doc_id",
        "text",
        *(F.col("row")[name].alias(alias) for alias, name in extra_cols.items()),
    )


def _total_bytes(df: DataFrame) -> int:
    sizes = (
        F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0)) + 8
        for name in df.columns
    )
    return df.agg(sum(map(F.sum, sizes))).first()[0] or 0


def _rank_documents(docs: DataFrame) -> DataFrame:
    """Add each row's multiplicity (``times``) and a uniformly distributed ``rank`` that orders rows with the same id.

    Groups are rank ranges, so of two rows with the same id, the one in the lower group is earlier.
    Duplicate copies of a row rank after all first copies.
    """
    salted = pack_salted_rows(docs)
    first_rank = F.shiftrightunsigned(F.xxhash64(*hashable_columns(docs.schema)), 32)
    duplicate_rank = F.shiftrightunsigned(F.xxhash64("key", "bundle"), 32) + (1 << 32)
    return salted.select(
        "row.*",
        "times",
        F.when(F.col("bundle") == 0, first_rank)
        .otherwise(duplicate_rank)
        .alias("rank"),
    )


class _Group:
    """A group's documents sorted earliest first, with the hash and document index of every word."""

    def __init__(self, docs: pa.Table):
        self.docs = docs.sort_by(
            [(name, "ascending") for name in ("doc_id", "rank", "text")]
        )
        self.ids = self.docs["doc_id"].fill_null(_MISSING_DOC_ID).to_numpy()
        self.parts = [
            Words(batch)
            for batch in iter_text_batches(
                self.docs["text"].combine_chunks().fill_null("")
            )
        ]
        self.hashes = np.concatenate([words.hashes() for words in self.parts])
        self.counts = np.concatenate([words.counts for words in self.parts])
        self.first = np.cumsum(self.counts) - self.counts
        self.doc = np.repeat(np.arange(len(self.ids), dtype=np.int32), self.counts)

    def texts_without(self, is_removed: np.ndarray) -> pa.Array:
        """Return the texts with the flagged words and their trailing whitespace removed."""
        texts, word_offset = [], 0
        for words in self.parts:
            removed_idx = np.flatnonzero(
                is_removed[word_offset : word_offset + len(words.starts)]
            )
            word_offset += len(words.starts)
            ends = np.minimum(
                np.append(words.starts, len(words.data))[removed_idx + 1],
                words.offsets[words.text[removed_idx] + 1],
            )
            deltas = np.zeros(len(words.data) + 1, np.int8)
            deltas[words.starts[removed_idx]] += 1
            deltas[ends] -= 1
            output_data = words.data[np.cumsum(deltas[:-1], dtype=np.int8) == 0]
            removed_bytes = np.append(0, np.cumsum(ends - words.starts[removed_idx]))[
                np.searchsorted(removed_idx, words.first)
            ]
            offsets = (words.offsets - removed_bytes).astype(np.int32)
            texts.append(
                pa.StringArray.from_buffers(
                    len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(output_data)
                )
            )
        return pa.concat_arrays(texts)


@dataclass(frozen=True)
class _DuplicateSearch:
    """The deduplication steps that run on each group of documents."""

    window: int
    buckets: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def probe(self, docs: pa.Table) -> pa.Table:
        """Send each distinct sliding window to its bucket, flagging blocks and duplicates within the group."""
        group = _Group(docs)
        starts, keys = self._probes(group)
        is_block = (starts - group.first[group.doc[starts]]) % self.block == 0
        unique_keys, counts = np.unique(keys, return_counts=True)
        probes = unique_keys.astype(_PROBE_DTYPE)
        probes[counts > 1] |= _SEEN_TWICE
        probes[np.searchsorted(unique_keys, np.sort(keys[is_block]))] |= _IS_BLOCK
        return _serialise_packets(probes, unique_keys >> 32, docs["group"][0].as_py())

    def extend(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        """Send each distinct full-length window around a hit to its bucket, with its first document in the group."""
        group = _Group(docs)
        anchors, bucket_ids = _deserialise_packets(responses, _PROBE_DTYPE)
        starts, keys = self._probes(group)
        hits = starts[
            _match_indices(keys, bucket_ids.astype(np.uint64) << 32 | anchors)[0]
        ]
        # A window's first whole block starts less than one block length after the window does.
        is_candidate = window_coverage_mask(
            hits - (self.block - 1), self.block, len(group.doc)
        )
        starts = window_starts(group.doc, self.window)
        starts = starts[is_candidate[starts]]

        hashes, first_idx, counts = np.unique(
            self._windows(group)[starts], return_index=True, return_counts=True
        )
        records = np.rec.fromarrays(
            [hashes, group.ids[group.doc[starts[first_idx]]], counts > 1],
            dtype=_EXTENSION_DTYPE,
        )
        recipients = (
            self._windows(group, family=1)[starts[first_idx]] >> 32
        ) % self.buckets
        return _serialise_packets(records, recipients, docs["group"][0].as_py())

    def cut(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        """Remove duplicate windows, keeping only the first occurrence of each in the corpus."""
        group = _Group(docs)
        repeats, _ = _deserialise_packets(responses, _REPEAT_DTYPE)
        starts = window_starts(group.doc, self.window)
        window_idx, repeat_idx = _match_indices(
            self._windows(group)[starts], repeats["hash"]
        )
        starts = starts[window_idx]
        first_doc_ids = repeats["first_doc_id"][repeat_idx]
        unique_repeat_idx, first_idx = np.unique(repeat_idx, return_index=True)
        original_idx = first_idx[repeats["first_is_here"][unique_repeat_idx]]
        starts = np.delete(starts, original_idx)
        first_doc_ids = np.delete(first_doc_ids, original_idx)

        is_removed = window_coverage_mask(starts, self.window, len(group.doc))
        bounds = np.append(
            np.flatnonzero(change_mask(is_removed, group.doc)), len(is_removed)
        )
        span_starts, span_ends = (
            offsets[is_removed[bounds[:-1]]] for offsets in (bounds[:-1], bounds[1:])
        )
        doc_idx = group.doc[span_starts]
        span_first_doc_ids = first_doc_ids[np.searchsorted(starts, span_starts)]
        has_text = group.docs["text"].is_valid().to_numpy()
        return pa.table(
            {
                **dict(zip(group.docs.column_names, group.docs.columns)),
                "text": group.texts_without(is_removed).take(
                    pa.array(np.arange(len(docs)), mask=~has_text)
                ),
                "n_words": group.counts,
                "n_removed": np.bincount(group.doc[is_removed], minlength=len(docs)),
                "repeats": lists_by_text(
                    doc_idx,
                    len(docs),
                    start=span_starts - group.first[doc_idx],
                    end=span_ends - group.first[doc_idx],
                    first_doc_id=pa.array(
                        span_first_doc_ids, mask=span_first_doc_ids == _MISSING_DOC_ID
                    ),
                ),
            }
        )

    def _probes(self, group: _Group) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and key of each block-sized sliding window. Keys pack the bucket above 30 hash bits."""
        starts = window_starts(group.doc, self.block)
        hashes = window_hashes(group.hashes, range(self.block))[starts]
        return starts, (hashes >> 32) % self.buckets << 32 | hashes & _HASH_BITS

    def _windows(self, group: _Group, family: int = 0) -> np.ndarray:
        return window_hashes(group.hashes, range(self.window), family)


def _find_anchors(packets: pa.Table) -> pa.Table:
    """Respond to each group with its probes that match a block and occur more than once in the corpus."""
    probes, senders = _deserialise_packets(packets, _PROBE_DTYPE)
    keys = probes & _HASH_BITS
    hit_idx, block_idx = _match_indices(keys, np.unique(keys[probes & _IS_BLOCK > 0]))
    occurrences = np.bincount(
        block_idx, weights=1 + (probes[hit_idx] & _SEEN_TWICE > 0)
    )
    hit_idx = hit_idx[occurrences[block_idx] > 1]
    return _serialise_packets(
        keys[hit_idx], senders[hit_idx], packets["recipient"][0].as_py()
    )


def _find_first_occurrences(packets: pa.Table) -> pa.Table:
    """Respond to each group with its duplicate extensions and the first document containing each."""
    records, senders = _deserialise_packets(packets, _EXTENSION_DTYPE)
    order = np.lexsort((senders, records["doc_id"], records["hash"]))
    records, senders = records[order], senders[order]
    is_first = change_mask(records["hash"])
    first_doc_ids = records["doc_id"][is_first][np.cumsum(is_first) - 1]
    responses = np.rec.fromarrays(
        [records["hash"], first_doc_ids, is_first], dtype=_REPEAT_DTYPE
    )
    is_repeat = ~is_first | records["seen_twice"]
    return _serialise_packets(
        responses[is_repeat], senders[is_repeat], packets["recipient"][0].as_py()
    )


def _match_indices(
    values: np.ndarray, value_set: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the values found in ``value_set``, and their matching indices in ``value_set``."""
    set_idx = (
        pc.index_in(pa.array(values), pa.array(np.ascontiguousarray(value_set)))
        .fill_null(-1)
        .to_numpy()
    )
    matched_idx = np.flatnonzero(set_idx >= 0)
    return matched_idx, set_idx[matched_idx]


def _serialise_packets(
    records: np.ndarray, recipients: np.ndarray, sender: int
) -> pa.Table:
    """Serialise records into one row per recipient, split into byte planes for better shuffle compression."""
    order = np.argsort(recipients, kind="stable")
    recipients = recipients[order].astype(np.int64)
    planes = np.asarray(records[order]).view(np.uint8).reshape(-1, records.itemsize).T
    starts = np.flatnonzero(change_mask(recipients))
    bounds = np.append(starts, len(records))
    data = np.empty(planes.size, np.uint8)
    for plane, plane_offsets in zip(
        planes, _byte_plane_offsets(bounds, records.itemsize)
    ):
        data[plane_offsets] = plane
    offsets = (bounds * records.itemsize).astype(np.int32)
    payloads = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return pa.table(
        {
            "recipient": recipients[starts],
            "sender": np.full(len(starts), sender),
            "payload": payloads,
        }
    )


def _deserialise_packets(
    packets: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise packets into their records and the sender of each record."""
    data, offsets = utf8_bytes(packets["payload"].combine_chunks())
    bounds = offsets // dtype.itemsize
    records = np.empty(len(data), np.uint8)
    for plane, plane_offsets in enumerate(_byte_plane_offsets(bounds, dtype.itemsize)):
        records[plane :: dtype.itemsize] = data.take(plane_offsets)
    return records.view(dtype), np.repeat(packets["sender"].to_numpy(), np.diff(bounds))


def _byte_plane_offsets(bounds: np.ndarray, n_planes: int) -> Iterator[np.ndarray]:
    """Yield each byte plane's offsets into the concatenated packets, given packet boundaries as record indices.

    Vectorised across packets, because a large corpus has so many buckets that most packets hold a single record.
    """
    sizes = np.diff(bounds)
    offsets = np.arange(bounds[-1]) + np.repeat(bounds[:-1] * (n_planes - 1), sizes)
    strides = np.repeat(sizes, sizes)
    for _ in range(n_planes):
        yield offsets
        offsets = offsets + strides
