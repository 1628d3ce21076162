"""Streaming jobs run to the end over a snapshot folder, writing under ``spark.checkpoint.dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.scratch import new_scratch_path
from starload.sources.snapshot import Snapshot
from starload.streaming import figures


def stream_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landing rows and return the alerts written for observations outside their file's month."""
    snapshot = Snapshot(spark, folder)
    work_dir = new_scratch_path(spark, "late-rows")
    landing_df = snapshot.stream("landing_rows")
    figures.stream_late_rows(
        landing_df, snapshot.log, f"{work_dir}/alerts", f"{work_dir}/checkpoint"
    ).awaitTermination()
    return spark.read.schema(
        figures.find_late_rows(landing_df, snapshot.log).schema
    ).parquet(f"{work_dir}/alerts")
