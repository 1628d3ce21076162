"""Test each query on empty tables and on a document whose columns are all null except its ID."""

import hashlib
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starload.llm import queries

EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()

COLUMNS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    },
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
}

EXPECTED_FOR_NULL_ROW = {
    queries.benchmark_contamination: [(7, False, 0, 0, "[]")],
    queries.secret_findings: [(7, 0, 0, 0, EMPTY_SHA256, "")],
    queries.texts_without_boilerplate: [(7, 0, 0, None)],
    queries.quality_verdicts: [(7, 0, 0, 0, 0, 0, True, False, 0.5)],
    queries.personal_data_findings: [(7, 0, 0, 0, 0, EMPTY_SHA256, "")],
    queries.language_verdicts: [
        (7, None, "und", 0.0, "und", False),
        (None, 7, "und", 0.0, "und", False),
    ],
    queries.shard_assignments: [(7, 8, 0, "rows", 0, 0, None, None)],
    queries.repeated_passages: [(7, 0, 0, EMPTY_SHA256, 0)],
    queries.source_mixture: [],
    queries.near_duplicate_components: [(7, "0" * 16, 7, 1)],
}


@pytest.fixture(scope="module")
def started_runs(spark, tmp_path_factory):
    """Submit every query on both datasets concurrently, since a single query leaves most cores idle."""
    pool, futures = ThreadPoolExecutor(4), {}
    for n_rows in (0, 1):
        folder = tmp_path_factory.mktemp("corpus")
        for table_name, columns in COLUMNS.items():
            rows = [{next(iter(columns)): 7}] * n_rows
            pq.write_table(
                pa.Table.from_pylist(rows, pa.schema(columns)),
                folder / f"{table_name}.parquet",
            )
        for query in EXPECTED_FOR_NULL_ROW:
            futures[query, n_rows] = pool.submit(
                lambda query, folder: query(spark, folder).collect(), query, str(folder)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXPECTED_FOR_NULL_ROW)
def test_null_rows_and_empty_tables(started_runs, query):
    assert started_runs[query, 0].result() == []
    assert set(map(tuple, started_runs[query, 1].result())) == set(
        EXPECTED_FOR_NULL_ROW[query]
    )
