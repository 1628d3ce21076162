"""Tables maintained from a stream of feed rows: running totals, latest values and alerts.

Results are independent of arrival order, so none of these queries uses a watermark or drops late rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starload.functions.months import file_period, is_month, month_number, month_to_date
from starload.operators.files import FILE_ORDER, csv_files, logged_periods
from starload.operators.keys import with_match
from starload.operators.observations import extract_observations
from starload.schema import CELL_KEY
from starload.sources.tables import MonthlyTable
from starload.streaming.running import start_append_stream, start_upsert_stream

_TOTALS_KEY = ["sales_month", "id_province", "variant"]
_TOTALS_SCHEMA = "sales_month date, id_province bigint, variant string, n_facts bigint, total_value double"
_LATEST_VALUES_SCHEMA = (
    "sales_month date, id_province bigint, variant string, id_naics string, first_amount double, "
    "latest_amount double, latest_file string, n_observations bigint, revised boolean"
)


def get_totals_table(spark: SparkSession, path: str) -> MonthlyTable:
    """Return the output table of :func:`stream_totals`."""
    return MonthlyTable(spark, path, _TOTALS_SCHEMA, "sales_month")


def get_latest_values_table(spark: SparkSession, path: str) -> MonthlyTable:
    """Return the output table of :func:`stream_latest_values`."""
    return MonthlyTable(spark, path, _LATEST_VALUES_SCHEMA, "sales_month")


def stream_totals(
    feed_df: DataFrame, path: str, checkpoint: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain totals per month, province and variant, deduplicating on (cell, amount) across all batches."""
    totals_df = (
        extract_observations(feed_df)
        .select(*CELL_KEY, "amount")
        .dropDuplicates()
        .groupBy(_TOTALS_KEY)
        .agg(F.count("*").alias("n_facts"), F.sum("amount").alias("total_value"))
    )
    return start_upsert_stream(
        totals_df,
        get_totals_table(feed_df.sparkSession, path),
        _TOTALS_KEY,
        checkpoint,
        trigger_interval,
    )


def get_latest_values(landing_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Return each cell's first and latest amount, by file order and line number. ``landing_df`` may be a stream."""
    observation = F.struct(*FILE_ORDER, "line_no", "amount")
    first = F.min(observation)
    last = F.max(observation)
    return (
        extract_observations(landing_df.join(csv_files(listing_df), "file_name"))
        .groupBy(CELL_KEY)
        .agg(
            first["amount"].alias("first_amount"),
            last["amount"].alias("latest_amount"),
            last["file_name"].alias("latest_file"),
            F.count("*").alias("n_observations"),
            (first["amount"] != last["amount"]).alias("revised"),
        )
    )


def stream_latest_values(
    landing_df: DataFrame,
    listing_df: DataFrame,
    path: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts the results of :func:`get_latest_values` into a table."""
    table = get_latest_values_table(landing_df.sparkSession, path)
    return start_upsert_stream(
        get_latest_values(landing_df, listing_df),
        table,
        CELL_KEY,
        checkpoint,
        trigger_interval,
    )


def find_late_rows(landing_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return observations whose month differs from the period in their file name. ``landing_df`` may be a stream.

    The log records only the file name, so it does not show that such a load changed other months.
    """
    period = file_period(F.col("file_name"))
    out_of_period_df = extract_observations(
        landing_df.filter((F.col("ref_date") != period) & is_month(period))
    )
    return with_match(
        out_of_period_df, logged_periods(log_df, "ref_date"), "month_logged"
    ).select(
        "file_name",
        "line_no",
        *CELL_KEY,
        F.col("amount").alias("value"),
        (
            month_number(month_to_date(period)) - month_number(F.col("sales_month"))
        ).alias("months_late"),
        "month_logged",
    )


def stream_late_rows(
    landing_df: DataFrame,
    log_df: DataFrame,
    path: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each row from :func:`find_late_rows` to an alerts table, exactly once."""
    return start_append_stream(
        find_late_rows(landing_df, log_df), path, checkpoint, trigger_interval
    )
