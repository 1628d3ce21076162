"""Test Poisson resampling: the copy count distribution, target source proportions and shuffling."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starload.llm import frames
from starload.llm.mixing import mix_sources, poisson_quantile
from starload.llm.queries import source_mixture
from starload.scratch import create_local_df
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    read_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

SOURCE_SIZES = {"web": 6000, "books": 500, None: 1000, "spam": 300}
ROWS = [
    (f"{source}{i}", source)
    for source, size in SOURCE_SIZES.items()
    for i in range(size)
]
ROWS = [(doc_id, text, None, source) for doc_id, (text, source) in enumerate(ROWS)]


def reference_quantile(prob, mean):
    count, cdf = -1, 0.0
    while cdf <= prob:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return count


def test_poisson_quantile_matches_reference(spark):
    cases = [
        (prob, mean)
        for prob in (1e-9, 0.1, 0.37, 0.5, 0.9, 0.999999)
        for mean in (1e-4, 0.5, 1.0, 7.3, 2000.0)
    ]
    input_df = create_local_df(spark, [*cases, (0.9, 0.0)], "draw double, mean double")
    actual_df = input_df.withColumn(
        "count", poisson_quantile(F.col("draw"), F.col("mean"))
    )
    assert_same_rows(
        actual_df,
        [*((*case, reference_quantile(*case)) for case in cases), (0.9, 0.0, 0)],
    )


def test_proportions_match_weights_and_copy_counts_are_poisson(spark):
    weights = {"web": 2, "books": 1, None: 1, "absent": 5}
    mixed_rows = mix_sources(
        create_documents_df(spark, ROWS), weights, budget=8000, size=F.lit(1)
    ).collect()
    source_counts = Counter(row.source for row in mixed_rows)
    assert source_counts == pytest.approx(
        {"web": 4000, "books": 2000, None: 2000}, rel=0.07
    )

    copies_by_doc = Counter(row.doc_id for row in mixed_rows)
    assert all(
        row.copy < row.n_copies == copies_by_doc[row.doc_id] for row in mixed_rows
    )
    assert len({(row.doc_id, row.copy) for row in mixed_rows}) == len(mixed_rows)
    book_copy_counts = [
        copies_by_doc[doc_id] for doc_id, _, _, source in ROWS if source == "books"
    ]
    assert sum((count - 4) ** 2 for count in book_copy_counts) / len(
        book_copy_counts
    ) == pytest.approx(4, rel=0.2)

    assert Counter(row.source for row in mixed_rows[:800])["web"] == pytest.approx(
        400, rel=0.15
    )
    assert (
        sum(
            row.doc_id == next_row.doc_id
            for row, next_row in zip(mixed_rows, mixed_rows[1:])
        )
        < 20
    )


def test_result_depends_on_seed_but_not_partitioning_or_join_strategy(spark, request):
    def collect_mixture(partitions, seed):
        return sorted(
            mix_sources(create_documents_df(spark, ROWS, partitions), seed=seed)
            .select("doc_id", "copy")
            .collect()
        )

    baseline = collect_mixture(1, seed=0)
    assert collect_mixture(1, seed=1) != baseline
    request.getfixturevalue("large_tables")
    assert collect_mixture(5, seed=0) == baseline


def test_duplicate_rows_match_source_weight_and_get_unique_shuffle_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "BUNDLE_ROWS", 100)
    docs_df = create_documents_df(
        spark, ROWS[:6000] + [(None, "the same again", None, "echo")] * 3000
    )
    mixed_rows = mix_sources(
        docs_df, {"web": 1, "echo": 1}, budget=9000, size=F.lit(1)
    ).collect()
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"web": 4500, "echo": 4500}, rel=0.05
    )
    assert len({row.shuffle_key for row in mixed_rows}) == len(mixed_rows)


def test_edge_case_rows_are_replicated_unchanged(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    )
    mixed_df = mix_sources(
        docs_df,
        exponent=1,
        budget=12 * len(make_edge_case_rows()),
        size=F.lit(1),
        annotate=False,
    )
    assert mixed_df.dtypes == docs_df.dtypes
    assert set(map(repr, mixed_df.collect())) == set(map(repr, docs_df.collect()))


def test_sample_rates_use_square_root_weighting_and_preserve_total_size(spark, sample):
    bytes_by_source = Counter()
    for row in read_rows(sample, "documents"):
        bytes_by_source[row["source"]] += len(row["text"].encode())
    scale = bytes_by_source.total() / sum(map(math.sqrt, bytes_by_source.values()))
    rates_df = source_mixture(spark, sample).select("source", "rate").distinct()
    assert_same_rows(
        rates_df,
        [(source, scale / math.sqrt(size)) for source, size in bytes_by_source.items()],
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(create_documents_df(spark, [])).collect() == []
    assert mix_sources(create_documents_df(spark, [(1, None), (2, "")])).collect() == []
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(create_documents_df(spark, []), {"web": -1})
