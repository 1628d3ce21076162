"""Test SimHash grouping against a reference that computes fingerprints bit by bit and compares all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from starload.llm import simhash
from starload.llm.queries import near_duplicate_components
from starload.scratch import create_local_df
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_same_rows


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text, *_ in rows]
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(set(fingerprints), 2)
    )
    members = {}
    for row, fingerprint in zip(rows, fingerprints):
        members.setdefault(components[fingerprint], []).append(row[0])
    return [
        (
            row[0],
            fingerprint,
            min(set(members[components[fingerprint]]) - {None}, default=None),
            len(members[components[fingerprint]]),
        )
        for row, fingerprint in zip(rows, fingerprints)
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    base_text = generate_text(rng, 900)
    near_duplicates = [
        (i, f"{base_text} {generate_text(rng, i % 7)}") for i in range(40)
    ]
    return [
        *make_edge_case_rows(),
        *near_duplicates,
        (-1, base_text.upper().replace(" ", "\t\n")),
    ]


def test_sample_matches_brute_force(spark, sample):
    expected = expected_groups(
        [(row["doc_id"], row["text"]) for row in read_rows(sample, "documents")]
    )
    result_df = near_duplicate_components(spark, sample)
    assert result_df.dtypes[:3] == [
        ("doc_id", "bigint"),
        ("fingerprint", "string"),
        ("component_id", "bigint"),
    ]
    assert_same_rows(
        result_df, [(doc_id, f"{bits:016x}", *rest) for doc_id, bits, *rest in expected]
    )


def test_edge_cases_match_brute_force_without_broadcast(spark, rows, large_tables):
    actual = simhash.near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert_same_rows(
        [(doc_id, bits % 2**64, *rest) for doc_id, bits, *rest in actual],
        expected_groups(rows),
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark, rows):
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    expected = expected_groups(rows)
    components = find_connected_components(
        fingerprints := {bits for _, bits, *_ in expected},
        find_pairs_within_distance(fingerprints, 2),
    )
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        {components[bits]: (min_id,) for _, bits, min_id, _ in expected}.values(),
    )


@pytest.mark.parametrize("distance, crowd", [(1, 4), (2, 4), (2, 10_000), (3, 4)])
def test_index_preserves_connected_components_with_skewed_buckets(
    spark, monkeypatch, distance, crowd
):
    monkeypatch.setattr(simhash, "_TALLIES_AT_ONCE", 2000)
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flipped = (
        rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), 5))
        for _ in range(900)
    )
    fingerprints = {bits - 2**63 for bits in flipped}
    edges = simhash.fingerprint_links(
        create_local_df(spark, zip(fingerprints), "fingerprint bigint"), distance, crowd
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_count_filter_keeps_exactly_the_pairs_with_enough_shared_bytes():
    fingerprints = np.array([0, 0xFFFF, 0x010101, 0x01, 0x01], np.int64)
    pairs = [
        pair
        for block in simhash._count_filter(fingerprints, np.array([0, 0, 0, 0, 1]), 6)
        for pair in zip(*block)
    ]
    assert pairs == [(0, 1), (0, 3), (1, 3), (2, 3)]


def test_empty_table_and_invalid_max_distance(spark):
    assert simhash.near_duplicate_groups(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="max_distance"):
        simhash.fingerprint_links(create_documents_df(spark, []), 7)
