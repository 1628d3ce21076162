"""Check that streaming results match batch results regardless of restarts or arrival order."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starload.operators.observations import extract_facts
from starload.sources.snapshot import Snapshot
from starload.sources.tables import MonthlyTable
from starload.streaming import figures
from tests.support.compare import assert_same_rows
from tests.support.deliveries import inject_crash


@pytest.fixture
def awkward(spark, snapshots):
    return Snapshot(spark, snapshots["awkward"])


def simulate_out_of_order_arrivals(landing_df, input_dir):
    """Write each file's later lines before its earlier ones, yielding a streaming DataFrame after each write."""
    for condition in ("line_no > 30", "line_no <= 30"):
        landing_df.filter(condition).write.mode("append").parquet(str(input_dir))
        yield landing_df.sparkSession.readStream.schema(landing_df.schema).parquet(
            str(input_dir)
        )


def test_totals_count_each_fact_once_across_batches_and_replays(
    spark, awkward, tmp_path, monkeypatch
):
    path = str(tmp_path / "totals")
    checkpoint = str(tmp_path / "checkpoint")
    streams = simulate_out_of_order_arrivals(awkward.landed, tmp_path / "inbox")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_crash(patch, MonthlyTable, "upsert", after=True)
        figures.stream_totals(next(streams), path, checkpoint).awaitTermination()
    figures.stream_totals(next(streams), path, checkpoint).awaitTermination()
    grouped = extract_facts(awkward.landed).groupBy(
        "sales_month", "id_province", "variant"
    )
    assert_same_rows(
        figures.get_totals_table(spark, path).read(),
        grouped.agg(F.count("*"), F.sum("amount")),
    )


def test_latest_values_follow_file_order_not_arrival_order(spark, awkward, tmp_path):
    path = str(tmp_path / "latest")
    for stream_df in simulate_out_of_order_arrivals(awkward.landed, tmp_path / "inbox"):
        figures.stream_latest_values(
            stream_df, awkward.listing, path, str(tmp_path / "checkpoint")
        ).awaitTermination()
    expected = figures.get_latest_values(awkward.landed, awkward.listing)
    assert_same_rows(figures.get_latest_values_table(spark, path).read(), expected)


def test_alerts_are_written_exactly_once_across_restarts(spark, awkward, tmp_path):
    path = str(tmp_path / "alerts")
    for stream_df in simulate_out_of_order_arrivals(awkward.landed, tmp_path / "inbox"):
        figures.stream_late_rows(
            stream_df, awkward.log, path, str(tmp_path / "checkpoint")
        ).awaitTermination()
    assert_same_rows(
        spark.read.parquet(path), figures.find_late_rows(awkward.landed, awkward.log)
    )
