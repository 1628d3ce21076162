"""Shared Spark session and snapshot fixtures."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from starload.session import build_session
from starload.sources.snapshot import Snapshot
from tests.support.compare import collect
from tests.support.snapshots import generate_edge_case_tables, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(work_dir / "catalog"),
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, for which the optimizing JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=400m",
        # Results must not depend on the session time zone, so the tests do not run in UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def snapshots(tmp_path_factory) -> dict[str, str]:
    """Return snapshot folders by name: the sample tables, small edge-case tables, and empty tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1",
            4,
        )
    return {
        "sample": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"),
        "awkward": write_snapshot(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "empty": write_snapshot(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def started_queries(request, spark, snapshots):
    """Run the queries for a module's selected tests concurrently, since a single query leaves most cores idle."""
    cases = dict.fromkeys(
        (item.callspec.params["query"], item.callspec.params["snapshot"])
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    )
    pool = ThreadPoolExecutor(4)
    yield {
        (query, name): pool.submit(
            lambda query, name: collect(query(spark, snapshots[name])), query, name
        )
        for query, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_queries, query, snapshot):
    """Return the result of ``query`` on ``snapshot``, for tests parametrized by both."""
    return started_queries[query, snapshot].result()


@pytest.fixture
def folder(snapshots, snapshot) -> str:
    return snapshots[snapshot]


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Return a factory that builds a snapshot from rows keyed by table name."""
    return lambda **rows_by_table: Snapshot(
        spark, write_snapshot(tmp_path_factory.mktemp("tables"), rows_by_table)
    )
