"""Test benchmark overlap detection against a brute-force search of all document-item alignments."""

import random
import re

import pytest

from starload.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_contamination,
)
from starload.llm.queries import benchmark_contamination
from starload.scratch import create_local_df
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

RULE = OverlapRule()


def create_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def overlaps_by_brute_force(doc_text, item_text):
    doc_words, item_words = (
        re.findall(r"[^\W_]+", text.lower()) for text in (doc_text, item_text)
    )
    min_matches = int(RULE.matches_needed(len(item_words)))
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= offset + i < len(doc_words) and doc_words[offset + i] == word
            for i, word in enumerate(item_words)
        ]
        if any(
            sum(matches[start : start + RULE.window]) >= min_matches
            for start in range(len(matches))
        ):
            return True
    return False


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_edited_item_detection_matches_brute_force(spark, block_bytes):
    rng = random.Random(2)
    items = [
        (i, generate_text(rng, length, 40))
        for i, length in enumerate([5, 8, 9, 11, 13, 15, 16, 17, 30, 45])
    ]
    rows = []
    for i in range(150):
        edit_rate, item_words = (
            rng.choice([0, 0.1, 0.2, 0.3]),
            rng.choice(items)[1].split()[rng.choice([0, 0, 2]) :],
        )
        edited_text = " ".join(
            "other" if rng.random() < edit_rate else word for word in item_words
        )
        rows.append(
            (
                i,
                f"{generate_text(rng, rng.randrange(4), 40)} {edited_text} {generate_text(rng, rng.randrange(4), 40)}",
            )
        )
    expected = {
        (row[0], item[0])
        for row in rows
        for item in items
        if overlaps_by_brute_force(row[1], item[1])
    }

    docs_df = create_documents_df(spark, rows)
    benchmark_df = create_benchmark_df(spark, items)
    actual = find_contamination(
        docs_df, benchmark_df, block_bytes=block_bytes
    ).collect()

    assert len(actual) == len(rows) and 40 < len(expected) < 110
    assert {
        (row.doc_id, overlap.item_id) for row in actual for overlap in row.overlaps
    } == expected
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df),
        [row[:4] for row in actual if not row.overlaps],
    )


def test_limits_shared_passage_matches_without_missing_contamination(spark):
    rng = random.Random(6)
    instruction = generate_text(rng, 20)
    prefix = generate_text(rng, 12)
    items = [(i, f"{instruction} {generate_text(rng, 10)}") for i in range(300)]
    items += [(i, f"{prefix} x y z end{i}") for i in range(300, 600)]
    # For documents 300-599, every seed is in the shared prefix, but only one item provides a 13th matching word.
    rows = [
        (0, instruction),
        (1, prefix),
        *((i, f"{prefix} p q r end{i}") for i in range(300, 600)),
    ]
    actual = find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items),
        every_item=False,
    ).collect()
    item_ids_by_doc = {
        row.doc_id: {overlap.item_id for overlap in row.overlaps} for row in actual
    }
    assert 0 < len(item_ids_by_doc.pop(0)) < 60
    assert item_ids_by_doc == {1: set()} | {i: {i} for i in range(300, 600)}


def test_overlap_uses_code_point_offsets_and_ignores_case_and_punctuation(spark):
    item_text = "Which élan river runs past the old mill and under the seven stone bridges of town?"
    quoted_text = "WHICH ÉLAN river — runs past the «new» mill, and under the seven stone bridges of town"
    docs_df = create_documents_df(
        spark, [(1, f"\N{GRINNING FACE} né: {quoted_text}! More.")]
    )
    (row,) = find_contamination(
        docs_df, create_benchmark_df(spark, [(7, item_text), (7, item_text)])
    ).collect()
    assert list(map(tuple, row.overlaps)) == [(7, 6, 6 + len(quoted_text), 16, 1)]


def test_keeps_edge_case_rows_and_drops_long_text_with_trailing_contamination(spark):
    rng = random.Random(4)
    leaked_text = generate_text(rng, 20)
    benchmark_df = create_benchmark_df(
        spark, [(None, leaked_text), (1, None), (2, ""), (3, "one"), (4, "la " * 40)]
    )
    clean_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    )
    contaminated_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                (None, f"{generate_text(rng, 150_000)} {leaked_text}"),
                (5, "La! " * 3000),
            ],
        )
    )
    assert_same_rows(
        drop_contaminated(clean_df.union(contaminated_df), benchmark_df), clean_df
    )


def test_detects_sample_contamination_with_few_false_positives(spark, sample):
    items = [row["text"] for row in read_rows(sample, "benchmark")]
    exact_match_ids = {
        row["doc_id"]
        for row in read_rows(sample, "documents")
        if any(item in row["text"] for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_contamination(spark, sample).collect()
        if row.contaminated
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.3 * len(exact_match_ids)
    )


def test_empty_tables(spark):
    docs_df = create_documents_df(spark, [(1, "some words " * 20)])
    assert (
        find_contamination(docs_df, create_benchmark_df(spark, [])).first().overlaps
        == []
    )
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a b c")])
        ).collect()
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask finds"):
        OverlapRule(masks=("111111",))
