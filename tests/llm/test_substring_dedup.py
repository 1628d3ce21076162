"""Test substring deduplication against a reference that indexes every word n-gram in a dictionary."""

import hashlib
import random
import re
from itertools import groupby

import pytest
import xxhash
from pyspark.sql import functions as F

from starload.llm import frames, substring_dedup
from starload.llm.queries import repeated_passages
from starload.llm.substring_dedup import remove_duplicate_substrings
from starload.scratch import pin
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_same_rows


def place_in_corpus(row):
    doc_id, content = row[0], (row[1] or "").encode()
    seed = (
        42
        if doc_id is None
        else xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)
    )
    return (
        doc_id is None,
        doc_id or 0,
        xxhash.xxh64_intdigest(content, seed) >> 32,
        content,
    )


def reference_substring_dedup(rows, window):
    """Return (doc_id, kept_words, n_words, n_removed, repeats) for each row."""
    first_seen, results = {}, []
    for doc_id, text, *_ in sorted(rows, key=place_in_corpus):
        words, origin_ids = split_words(text), {}
        removed_mask = [False] * len(words)
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in first_seen:
                removed_mask[start : start + window] = [True] * window
                origin_ids[start] = first_seen[ngram]
            first_seen.setdefault(ngram, doc_id)
        removed_runs = [
            list(indices)
            for is_removed, indices in groupby(
                range(len(words)), removed_mask.__getitem__
            )
            if is_removed
        ]
        repeats = [
            (indices[0], indices[-1] + 1, origin_ids[indices[0]])
            for indices in removed_runs
        ]
        kept_words = [
            word for word, is_removed in zip(words, removed_mask) if not is_removed
        ]
        results.append((doc_id, kept_words, len(words), sum(removed_mask), repeats))
    return results


def run_substring_dedup(docs, window, **options):
    rows = remove_duplicate_substrings(docs, window, **options).collect()
    return [
        (
            row.doc_id,
            split_words(row.text),
            row.n_words,
            row.n_removed,
            list(map(tuple, row.repeats)),
        )
        for row in rows
    ]


def test_sample_matches_brute_force(spark, sample):
    expected = [
        (
            doc_id,
            n_words,
            n_removed,
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
            len(repeats),
        )
        for doc_id, kept_words, n_words, n_removed, repeats in reference_substring_dedup(
            [(row["doc_id"], row["text"]) for row in read_rows(sample, "documents")], 20
        )
    ]
    assert any(0 < row[2] < row[1] for row in expected)
    assert_same_rows(repeated_passages(spark, sample), expected)


def test_detects_duplicates_of_at_least_min_length_at_any_offset(spark):
    rng = random.Random(5)
    rows = make_edge_case_rows()
    for offset in range(12):
        for length in (19, 20, 21, 55):
            passage = generate_text(rng, length)
            rows.append(
                (
                    len(rows),
                    f"{generate_text(rng, offset)} {passage} {generate_text(rng, offset % 3)}",
                )
            )
            rows.append(
                (
                    len(rows),
                    f"{generate_text(rng, rng.randrange(12))}\n{passage.replace(' ', '  ')}",
                )
            )
    assert_same_rows(
        run_substring_dedup(
            with_conflicting_columns(create_documents_df(spark, rows)), 20
        ),
        reference_substring_dedup(rows, 20),
    )


@pytest.mark.parametrize("window, vocabulary", [(1, 2000), (7, 3), (12, 2)])
def test_frequent_blocks_and_overlapping_duplicates_match_reference(
    spark, window, vocabulary
):
    rng = random.Random(window)
    rows = [
        (rng.randrange(-99, 99), generate_text(rng, rng.randrange(60), vocabulary))
        for _ in range(120)
    ]
    rows.append((-100, "la " * 50))
    assert_same_rows(
        run_substring_dedup(create_documents_df(spark, rows), window, group_bytes=500),
        reference_substring_dedup(rows, window),
    )


def test_group_size_is_bounded_with_skewed_ids_and_duplicate_rows(spark, monkeypatch):
    rng = random.Random(3)
    passages = [generate_text(rng, 25) for _ in range(40)]
    rows = [
        (doc_id, f"{generate_text(rng, 9)} {rng.choice(passages)}")
        for doc_id in (None, 7)
        for _ in range(150)
    ]
    rows += [(7, f"{generate_text(rng, 30)} {passages[0]}")] * 200 + [
        (None, "too short to repeat")
    ] * 100
    rows += [(8, passages[1], None, f"site {i}") for i in range(100)]

    class SizeCheckedGroup(substring_dedup._Group):
        def __init__(self, docs):
            assert len(docs) <= 30
            super().__init__(docs)

    monkeypatch.setattr(frames, "BUNDLE_ROWS", 4)
    monkeypatch.setattr(substring_dedup, "_Group", SizeCheckedGroup)
    assert_same_rows(
        run_substring_dedup(create_documents_df(spark, rows), 20, group_bytes=3000),
        reference_substring_dedup(rows, 20),
    )


def test_preserves_whitespace_and_null_text(spark):
    rows = [(1, "a b c"), (2, " x\t\ta b c\n\ny  z\n"), (3, None), (4, "a b c")]
    result_df = remove_duplicate_substrings(create_documents_df(spark, rows), 3).select(
        "doc_id", "text"
    )
    assert_same_rows(result_df, [(1, "a b c"), (2, " x\t\ty  z\n"), (3, None), (4, "")])


def test_preserves_passthrough_columns_of_any_type(spark):
    rows = [
        (1, "a b c", "en", "s0"),
        (2, "x a b c", "fr", None),
        (2, "x a b c", "de", "s1"),
        (None, None, None, "s2"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows + rows[:1])
    ).withColumns(
        {
            "seen": F.timestamp_micros("doc_id"),
            "times": F.array(
                F.struct(
                    F.timestamp_micros("doc_id").alias("at"), F.lit(1).alias("count")
                )
            ),
            "other_2": F.col("doc_id").cast("decimal(20, 2)"),
        }
    )
    deduplicated_df = pin(remove_duplicate_substrings(pin(docs), 3))
    before_df, after_df = (
        df.drop("text", "n_words", "n_removed", "repeats")
        for df in (docs, deduplicated_df)
    )
    assert after_df.dtypes == before_df.dtypes
    assert sorted(map(repr, after_df.collect())) == sorted(
        map(repr, before_df.collect())
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "n_removed"),
        [(1, 0), (1, 3), (2, 3), (2, 4), (None, 0)],
    )


def test_texts_are_shuffled_once(spark, sample, capsys):
    result_df = remove_duplicate_substrings(
        spark.read.parquet(f"{sample}/documents.parquet")
    )
    result_df.collect()
    result_df.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert len(re.findall("FileScan", final_plan)) == 1


def test_empty_table(spark):
    assert remove_duplicate_substrings(create_documents_df(spark, [])).collect() == []
