"""Check each query that has a reference SQL file against the result of running that SQL in DuckDB."""

from importlib.resources import files

import pytest

from starload.crosscheck import load_query_sql
from starload.plans import queries as plans
from starload.quality import queries as quality
from starload.reports import queries as reports
from starload.streaming import queries as streams
from tests.support.compare import assert_matches_sql

QUERIES = [
    getattr(module, name.removesuffix(".sql"))
    for module in (plans, quality, reports, streams)
    for name in sorted(entry.name for entry in files(module.__package__).iterdir())
    if name.endswith(".sql")
]


@pytest.mark.parametrize("snapshot", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(query, result, folder):
    assert_matches_sql(result, load_query_sql(query), folder)
