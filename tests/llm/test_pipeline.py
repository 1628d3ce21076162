"""Tests for the corpus pipeline, using a synthetic corpus with one targeted case per stage."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from starload.scratch import create_local_df, pin
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.deliveries import SimulatedCrash, inject_crash


def write_tables(spark, folder, docs, benchmark_rows):
    docs.write.parquet(f"{folder}/documents.parquet")
    create_local_df(spark, benchmark_rows, "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    rng = random.Random(8)
    clean_rows = [
        (i, generate_text(rng, 300), "en", "large" if i % 10 else "small")
        for i in range(300)
    ]
    benchmark_text = generate_text(rng, 30)
    bad_rows = {
        "foreign": (400, "это совсем другой язык " * 20, "en", "large"),
        "copy": (401, clean_rows[5][1], "en", "small"),
        "near copy": (402, clean_rows[6][1].upper().replace(" ", "\n"), "en", "large"),
        "leak": (403, f"{generate_text(rng, 200)} {benchmark_text}", "en", "large"),
    }
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*clean_rows, *bad_rows.values(), *make_edge_case_rows()]
        )
    )
    stage_dfs = []
    monkeypatch.setattr(
        corpus_pipeline, "pin", lambda df: stage_dfs.append(pin(df)) or stage_dfs[-1]
    )

    sharded_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, docs, [(1, benchmark_text)])
    )

    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    lang_filtered, deduplicated, decontaminated, mixed = (
        [row.doc_id for row in df.collect()] for df in stage_dfs
    )
    assert {1000, 1001, 1002, 400}.isdisjoint(lang_filtered) and {401, 402, 403} <= set(
        lang_filtered
    )
    assert (
        set(lang_filtered) - set(deduplicated) == {401, 402}
        and deduplicated.count(2000) == 1
    )
    assert set(deduplicated) - set(decontaminated) == {403}
    assert set(range(300)) <= set(decontaminated)
    assert set(mixed) < set(decontaminated) and len(mixed) > len(set(mixed))
    assignments = sharded_df.select("doc_id", "shard", "slot").collect()
    assert sorted(map(repr, mixed)) == sorted(repr(row.doc_id) for row in assignments)
    assert len({row[1:] for row in assignments}) == len(assignments) and {
        row.shard for row in assignments
    } == set(range(24))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, create_documents_df(spark, []), [])
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "stage, dropped",
    [
        (corpus_pipeline.keep_originals, [1001, 1002, 2000, None]),
        (corpus_pipeline.keep_uncontaminated, []),
        (corpus_pipeline.shard, []),
    ],
)
def test_downstream_stages_handle_unfiltered_edge_case_rows(
    spark, tmp_path, stage, dropped
):
    docs = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    result_df = pin(
        stage(spark, docs, write_tables(spark, tmp_path, docs, [(None, None), (1, "")]))
    )
    assert result_df.drop("shard", "slot").dtypes == docs.drop("shard", "slot").dtypes
    ids = [row.doc_id for row in result_df.select("doc_id").collect()]
    assert Counter(ids + dropped) == Counter(row[0] for row in make_edge_case_rows())


def test_mixing_resamples_edge_case_rows_without_modifying_them(spark, tmp_path):
    docs = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    mixed_df = pin(corpus_pipeline.mix(spark, docs, str(tmp_path)))
    assert mixed_df.dtypes == docs.dtypes
    assert (
        set()
        < {tuple(row) for row in mixed_df.select(docs.columns[:4]).collect()}
        <= set(make_edge_case_rows())
    )


def test_interrupted_job_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(9)
    rows = [(i, generate_text(rng, 40), "en", f"s{i % 3}") for i in range(49)]
    input_dir = write_tables(
        spark, tmp_path, create_documents_df(spark, rows), [(1, rows[0][1])]
    )
    output_dir = str(tmp_path / "out")
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[2::2])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, corpus_pipeline, "write_shards", after=True)
        corpus_pipeline.materialize_stages(spark, input_dir, output_dir)
    assert not (tmp_path / "out" / "sharding").exists()

    inject_crash(monkeypatch, corpus_pipeline, "drop_contaminated", after=False)
    assert corpus_pipeline.materialize_stages(spark, input_dir, output_dir) == {
        "decontamination": 48,
        "sharding": 48,
    }
    assignments = spark.read.parquet(f"{output_dir}/sharding").collect()
    assert sorted(row.doc_id for row in assignments) == list(range(1, 49))
    assert {(row.shard, row.slot) for row in assignments} == {
        (shard, slot) for shard in range(24) for slot in (0, 1)
    }
