"""Pending landing file detection, load order and load log entries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.months import file_period

FILE_ORDER = ["modified_at", "file_name"]

# Every log row has this status because only successful loads are logged.
PROCESSED = "Processed"


def csv_files(listing: DataFrame) -> DataFrame:
    """Filter a file listing to CSV files."""
    return listing.filter(F.col("file_name").endswith(".csv"))


def pending_files(listing: DataFrame, load_log: DataFrame) -> DataFrame:
    """Return the CSV files whose names are not in the load log."""
    return csv_files(listing).join(
        load_log.select("file_name"), "file_name", "left_anti"
    )


def pending_rows(
    raw_df: DataFrame, listing: DataFrame, load_log: DataFrame
) -> DataFrame:
    """Return the rows from pending files, each with its file's ``modified_at``."""
    return raw_df.join(pending_files(listing, load_log), "file_name")


def logged_periods(load_log: DataFrame, output_col: str) -> DataFrame:
    """Return the distinct periods in the load log as a single column named ``output_col``."""
    return load_log.select(F.col("date_sales").alias(output_col)).distinct()


def log_entries(files: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Build load log rows from each file's ``id`` and ``file_name``. ``loaded_at`` defaults to the current time."""
    load_timestamp = (
        F.localtimestamp()
        if loaded_at is None
        else F.lit(loaded_at.isoformat()).cast("timestamp_ntz")
    )
    return files.select(
        "id",
        file_period(F.col("file_name")).alias("date_sales"),
        "file_name",
        load_timestamp.alias("file_date"),
        F.lit(PROCESSED).alias("status"),
    )
