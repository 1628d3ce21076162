"""Near-duplicate detection with SimHash, using an inverted index of fingerprint bytes.

Fingerprints within Hamming distance ``d`` have the same byte in at least ``8 - d`` of their eight
positions. The index keeps a posting list per (position, byte), counts the lists each pair shares,
keeps the candidate pairs that reach that threshold and verifies their distance.

A single index over the corpus would have only 2,048 posting lists, each with 1/256 of all fingerprints. It is
therefore partitioned into cells: fingerprints that agree on a set of anchor positions. The sets are chosen so
that every candidate pair shares at least one cell. Oversized cells are split further, also without losing pairs.
Fingerprints are deduplicated before indexing, and each cell emits a spanning forest rather than all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.components import component_roots
from starload.llm.frames import digest, pack_rows, unpack_rows
from starload.llm.tokens import concat_ranges, map_text_batches, batch_slices
from starload.operators.skew import lookup
from starload.scratch import pin

_POSITIONS = 8
_TALLIES_AT_ONCE = 1 << 20
_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """Compute the 64-bit SimHash of a text as a signed long.

    Words are split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the XXH64 of more than
    half the shingles. A text shorter than a shingle counts as one shingle; null or text with no words returns 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint(text, shingle_words, seed)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return map_text_batches(text, fingerprint_batch, "bigint")


def _fingerprint(text: bytes, shingle_words: int, seed: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each document.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest id in the connected component. Null and empty texts have fingerprint 0 and so form
    one group. Duplicate rows are preserved. A null id is linked like any other, but becomes the
    ``component_id`` only if the component has no non-null id. All other columns are dropped.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    return lookup(
        fingerprints,
        _find_components(fingerprints, max_distance),
        ["fingerprint"],
        ["key"],
    ).select(
        "doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        F.col("size").alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one full row, with the smallest id, from each group of :func:`near_duplicate_groups`."""
    components = _find_components(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    canonical_keys = components.filter(F.col("fingerprint") == F.col("root")).select(
        "first.key"
    )
    # Deduplicate first: map-side aggregation prevents hot keys, and the join reuses that shuffle.
    return unpack_rows(
        pack_rows(docs, key=_row_key())
        .dropDuplicates(["key"])
        .join(canonical_keys, "key", "left_semi")
    )


def _row_key() -> Column:
    return digest(F.col("doc_id"), F.col("text"))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Fingerprint each document. This is the only tokenisation pass; later steps read this narrow table."""
    fingerprint_col = fingerprint(F.col("text"), shingle_words)
    return pin(
        docs.select(
            "doc_id", _row_key().alias("key"), fingerprint_col.alias("fingerprint")
        )
    )


def _find_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct fingerprint to its component's ``root`` fingerprint, ``first`` document and ``size``."""
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    distinct = pin(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("size")
        )
    )
    roots = component_roots(
        fingerprint_links(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = pin(
        distinct.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    component_stats = members.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("size").alias("size")
    )
    return lookup(
        members.select("fingerprint", "root"),
        component_stats,
        ["root"],
        ["fingerprint"],
    )


def fingerprint_links(
    fingerprints: DataFrame, max_distance: int, split_threshold: int = 128
) -> DataFrame:
    """Return ``(node, root)`` edges with the same connectivity as all fingerprint pairs within the distance.

    Cells with more than ``split_threshold`` fingerprints are split on additional positions. That leaves
    ``max_distance`` bytes free, so no cell exceeds ``256 ** max_distance`` fingerprints, regardless of corpus size.
    """
    if not 0 <= max_distance <= _POSITIONS - 2:
        raise ValueError(f"max_distance must be between 0 and {_POSITIONS - 2}")
    # Pigeonhole principle: with d + 2 bands and d differing bytes, at least two bands match exactly.
    bands = [
        band.tolist()
        for band in np.array_split(np.arange(_POSITIONS), max_distance + 2)
    ]
    coarse_masks = _masks(left + right for left, right in combinations(bands, 2))
    fine_masks = _masks(combinations(range(_POSITIONS), _POSITIONS - max_distance))

    def assign_cells(df: DataFrame, masks: Column) -> DataFrame:
        exploded = df.select("fingerprint", F.explode(masks).alias("mask"))
        return exploded.withColumn(
            "anchor", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )

    cell_keys = ["mask", "anchor"]
    entries = assign_cells(fingerprints, coarse_masks)
    oversized_cells = (
        entries.groupBy(*cell_keys).count().filter(F.col("count") > split_threshold)
    )
    split_masks = F.filter(
        fine_masks, lambda mask: mask.bitwiseAND(F.col("mask")) == F.col("mask")
    )
    entries = assign_cells(
        lookup(entries, oversized_cells, cell_keys, ["fingerprint"], "left"),
        F.when(F.col("count").isNull(), F.array("mask")).otherwise(split_masks),
    )
    # Nearly all cells have one member, so map-side aggregation before the shuffle would only add overhead.
    cells = (
        entries.repartition(*cell_keys)
        .groupBy(*cell_keys)
        .agg(F.collect_set("fingerprint").alias("members"))
    )
    candidate_cells = cells.filter(F.size("members") > 1).select("members")
    return candidate_cells.mapInArrow(
        partial(_link_cells, max_distance=max_distance), "node bigint, root bigint"
    )


def _masks(position_sets: Iterable[Iterable[int]]) -> Column:
    unsigned = np.array(
        [
            sum(0xFF << 8 * position for position in positions)
            for positions in position_sets
        ],
        np.uint64,
    )
    return F.array(
        *(F.lit(mask).cast("bigint") for mask in unsigned.view(np.int64).tolist())
    )


def _link_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for chunk in batch_slices(sizes, _TALLIES_AT_ONCE // _POSITIONS):
            members = batch["members"][chunk].flatten().to_numpy()
            cell_ids = np.repeat(np.arange(len(sizes[chunk])), sizes[chunk])
            nodes, node_indices = np.unique(members, return_inverse=True)
            root = np.arange(len(nodes))
            for left, right in _count_filter(
                members, cell_ids, _POSITIONS - max_distance
            ):
                is_match = (
                    np.bitwise_count((members[left] ^ members[right]).view(np.uint64))
                    <= max_distance
                )
                root = _union_components(
                    root, node_indices[left[is_match]], node_indices[right[is_match]]
                )
            is_non_root = nodes != nodes[root]
            yield pa.record_batch(
                {"node": nodes[is_non_root], "root": nodes[root][is_non_root]}
            )


def _count_filter(
    members: np.ndarray, cell_ids: np.ndarray, min_shared: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs that share a cell and match in at least ``min_shared`` byte positions."""
    posting_keys = (
        (cell_ids[:, None] * _POSITIONS + np.arange(_POSITIONS)) * 256
    ).ravel() + members.view(np.uint8)
    order = np.argsort(posting_keys, kind="stable")
    postings = order // _POSITIONS
    # Pair each member with the members after it in each of its eight posting lists.
    tail_starts = np.argsort(order).reshape(-1, _POSITIONS) + 1
    tail_lengths = (
        np.searchsorted(posting_keys[order], posting_keys, side="right").reshape(
            -1, _POSITIONS
        )
        - tail_starts
    )
    for chunk in batch_slices(tail_lengths.sum(axis=1), _TALLIES_AT_ONCE):
        counts = tail_lengths[chunk].ravel()
        left = np.repeat(
            np.arange(chunk.start, chunk.stop), tail_lengths[chunk].sum(axis=1)
        )
        right = postings[
            np.repeat(tail_starts[chunk].ravel(), counts) + concat_ranges(counts)
        ]
        pairs, shared_counts = np.unique(
            left * len(members) + right, return_counts=True
        )
        yield np.divmod(pairs[shared_counts >= min_shared], max(len(members), 1))


def _union_components(
    root: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along the given edges and return the smallest node in each node's component."""
    while (root[left] != root[right]).any():
        edge_roots = root[left], root[right]
        np.minimum.at(root, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (root[root] != root).any():
            root = root[root]
    return root
