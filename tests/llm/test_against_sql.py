"""Compare corpus queries that have a plain SQL equivalent against DuckDB's results."""

import pytest

from starload.crosscheck import load_query_sql
from starload.llm import queries
from tests.support.compare import assert_matches_sql, collect


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.texts_without_boilerplate]
)
def test_query_matches_reference_sql(spark, sample, query):
    result = collect(query(spark, sample))
    assert any(row.n_removed for row in result.rows)
    assert_matches_sql(result, load_query_sql(query), sample)
