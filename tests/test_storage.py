"""Tests for month-partitioned tables and the shared scratch directory."""

import csv
import random
import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starload.scratch import ScratchDirectory, create_local_df, get_scratch_root
from starload.session import overridden
from starload.sources.tables import MonthlyTable
from tests.support.deliveries import SimulatedCrash, list_parquet_files, inject_crash

JANUARY = date(2020, 1, 1)
FEBRUARY = date(2020, 2, 9)


@pytest.fixture
def table(spark, tmp_path):
    table = MonthlyTable(
        spark, str(tmp_path / "table"), "day date, key int, value int", "day"
    )
    table.append(
        create_local_df(
            spark,
            [(JANUARY, 1, 1), (JANUARY, 2, 2), (FEBRUARY, 1, 3), (None, 1, 4)],
            table.ddl,
        )
    )
    return table


def test_upsert_rewrites_only_affected_partitions(spark, table):
    files_before = list_parquet_files(table.path)
    table.upsert(
        create_local_df(spark, [(JANUARY, 2, 20), (JANUARY, 3, 30)], table.ddl),
        ["day", "key"],
    )
    files_after = list_parquet_files(table.path)
    assert [
        month for month in files_after if files_after[month] != files_before[month]
    ] == ["month=2020-01-01"]
    assert sorted(row.value for row in table.read().collect()) == [1, 3, 4, 20, 30]


def test_interrupted_rewrite_recovers_lost_partition_exactly_once(
    spark, table, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, table, "overwrite_months", after=False)
        table.rewrite_months(
            table.read_months(["2020-01-01"]).withColumn("value", F.col("value") * 10)
        )
    table.clear_month("2020-01-01")

    table.prepare()
    table.append(create_local_df(spark, [(JANUARY, 5, 5)], table.ddl))
    table.prepare()
    assert sorted(row.value for row in table.read().collect()) == [3, 4, 5, 10, 20]


def test_partial_append_is_completed_on_recovery(spark, table, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, table, "append", after=True)
        table.append_whole(
            create_local_df(
                spark, [(JANUARY, 5, 5), (date(2021, 1, 1), 6, 6)], table.ddl
            )
        )
    table.clear_month("2021-01-01")

    table.prepare()
    assert sorted(row.value for row in table.read().collect()) == [1, 2, 3, 4, 5, 6]


def test_append_does_not_commit_stale_output_from_killed_job(spark, table):
    stale_task_dir = Path(
        table.path, "_temporary/0/task_202001010000000000_0001_m_000000"
    )
    shutil.copytree(
        Path(table.path, "month=2020-02-01"), stale_task_dir / "month=2020-03-01"
    )
    table.append(create_local_df(spark, [(JANUARY, 5, 5)], table.ddl))
    assert sorted(row.value for row in table.read().collect()) == [1, 2, 3, 4, 5]


def test_skewed_partition_is_written_by_multiple_tasks(spark, table):
    day = F.expr("if(id % 3 = 0, DATE '2021-01-01', make_date(2022, id % 12 + 1, 1))")
    df = (
        spark.range(0, 90_000, numPartitions=6)
        .select(day, F.hash("id"), F.lit(0))
        .toDF(*table.schema.names)
    )
    with overridden(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        table.append(df)
    assert len(list_parquet_files(table.path)["month=2021-01-01"]) > 2


def test_scratch_directory_uses_shared_root_and_is_removed_on_exit(spark):
    with ScratchDirectory(spark) as scratch:
        file_path = (
            scratch.pin(spark.range(3).coalesce(1))
            .inputFiles()[0]
            .removeprefix("file://")
        )
        assert get_scratch_root(spark).removeprefix("file:") in file_path
        assert Path(file_path).exists()
    assert not Path(file_path).parent.parent.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=sc))
