"""Test that shards have balanced row counts, contiguous slots and the same source distribution as the corpus."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from starload.llm.queries import shard_assignments
from starload.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    read_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

SOURCE_SIZES = {"hot": 2000, "mid": 700, None: 290, "rare": 13}
ROWS = [
    (i, "text", None, source)
    for i, source in enumerate(Counter(SOURCE_SIZES).elements())
]


def group_and_check_shards(rows, n_shards):
    """Return each shard's rows in slot order, asserting that slots are contiguous and sizes differ by at most one."""
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    counts = [len(shards[shard]) for shard in range(n_shards)]
    assert max(counts) - min(counts) <= 1 and sum(counts) == len(rows)
    return shards.values()


def test_shards_and_shard_slices_match_source_distribution(spark):
    assignments = assign_shards(create_documents_df(spark, ROWS, 1), 7).collect()
    assert_same_rows([row[:4] for row in assignments], ROWS)
    for shard in group_and_check_shards(assignments, 7):
        for shard_slice in (shard, shard[100:164]):
            counts = Counter(row.source for row in shard_slice)
            assert all(
                abs(counts[source] - size * len(shard_slice) / len(ROWS)) < 3
                for source, size in SOURCE_SIZES.items()
            )
        hot_source_ids = [row.doc_id for row in shard if row.source == "hot"]
        assert hot_source_ids != sorted(hot_source_ids)
    assert_same_rows(
        assign_shards(create_documents_df(spark, ROWS[::-1], 5), 7), assignments
    )
    assert set(
        assign_shards(create_documents_df(spark, ROWS), 7, seed=1).collect()
    ) != set(assignments)


def test_duplicate_rows_and_small_sources_are_distributed_across_shards(spark):
    rows = [(0, "same", None, "hot")] * 900 + [
        (i, "own", None, str(i)) for i in range(1, 901)
    ]
    assignments = assign_shards(create_documents_df(spark, rows), 6).collect()
    assert_same_rows([row[:4] for row in assignments], rows)
    assert all(
        120 < sum(row.doc_id == 0 for row in shard) < 180
        for shard in group_and_check_shards(assignments, 6)
    )


def test_assigns_all_edge_case_rows_with_more_shards_than_rows(spark):
    docs = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    assignments = assign_shards(docs, 24).collect()
    group_and_check_shards(assignments, 24)
    assert_same_rows([row[:-2] for row in assignments], docs.drop("shard", "slot"))


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(create_documents_df(spark, ROWS), 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        part_files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for path in part_files
            for slot in pq.read_table(path)["slot"].to_pylist()
        ] == list(range(1001))


def test_sample_manifest(spark, sample):
    assignments = shard_assignments(spark, sample).collect()
    group_and_check_shards(assignments, 24)
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_rows(sample, "documents")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in assignments], expected)


def test_empty_table_and_invalid_shard_count(spark):
    assert assign_shards(create_documents_df(spark, []), 4).collect() == []
    with pytest.raises(ValueError, match="positive"):
        assign_shards(create_documents_df(spark, []), 0)
