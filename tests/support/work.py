"""Helpers for measuring the stages and table scans of a Spark job."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_JOB_GROUP_KEY = "spark.jobGroup.id"


def count_stages(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return its stage count. Each shuffle adds a stage."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty(_JOB_GROUP_KEY, group_id)
    try:
        action()
    finally:
        sc.setLocalProperty(_JOB_GROUP_KEY, None)
    tracker = sc.statusTracker()
    return len(
        {
            stage
            for job in tracker.getJobIdsForGroup(group_id)
            for stage in tracker.getJobInfo(job).stageIds
        }
    )


def capture_planned_scans(
    spark: SparkSession, job: Callable[[], object]
) -> dict[str, list[set[str]]]:
    """Run a job and return the columns of each Parquet relation in its plans, keyed by ``collected`` or ``wrote``."""
    scans = {"collected": [], "wrote": []}
    df_class = type(spark.range(0))
    collect = df_class.collect
    write = DataFrameWriter.parquet

    def record(action: str, df: DataFrame) -> None:
        relations = re.findall(
            r"Relation \[(.*)\] parquet",
            df._jdf.queryExecution().optimizedPlan().toString(),
        )
        scans[action].extend(
            [set(re.findall(r"(\w+)#", columns)) for columns in relations]
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "collect", lambda df: record("collected", df) or collect(df)
        )
        patch.setattr(
            DataFrameWriter,
            "parquet",
            lambda writer, path: record("wrote", writer._df) or write(writer, path),
        )
        job()
    return scans
