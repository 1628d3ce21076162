"""Track name changes in the feed. The dimensions store only the first name seen for each key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.months import month_to_date
from starload.functions.text import industry_code, industry_label
from starload.operators.cleaning import complete_rows
from starload.operators.columns import with_computed
from starload.operators.members import (
    INDUSTRY,
    MEMBER_KEY,
    PROVINCE,
    member_key_struct,
    parse_member_name,
    aggregate_mentions,
)


def _get_dated_rows(source: DataFrame) -> DataFrame:
    dated_rows = with_computed(
        complete_rows(source), sales_month=month_to_date(F.col("ref_date"))
    )
    return dated_rows.filter(F.col("sales_month").isNotNull())


def detect_name_drift(
    source: DataFrame, provinces: DataFrame, industries: DataFrame
) -> DataFrame:
    """Find source names that differ from their key's stored name, with the first and last month of use."""
    dimensions = {PROVINCE: provinces, INDUSTRY: industries}
    stored_names = (
        table.select(
            member_key_struct(dimension, F.col("id")).alias("key"), "name"
        ).select("key.*", "name")
        for dimension, table in dimensions.items()
    )
    month_bounds = [
        F.min("sales_month").alias("first_month"),
        F.max("sales_month").alias("last_month"),
    ]
    return (
        aggregate_mentions(_get_dated_rows(source), dimensions, [], *month_bounds)
        .transform(with_computed, feed_name=parse_member_name())
        .join(
            reduce(DataFrame.union, stored_names).withColumnRenamed(
                "name", "stored_name"
            ),
            MEMBER_KEY,
        )
        .filter(~F.col("feed_name").eqNullSafe(F.col("stored_name")))
        .groupBy(*MEMBER_KEY, "feed_name", "stored_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first_month").alias("first_month"),
            F.max("last_month").alias("last_month"),
        )
    )


def build_label_history(source: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of industry labels, with each version valid until the next one starts.

    Each month uses its most frequent label, so an occasional misspelling does not create a version.
    """
    naics = F.col("naics")
    monthly_labels = (
        _get_dated_rows(source)
        .groupBy("naics", "sales_month")
        .count()
        .transform(
            with_computed, id_naics=industry_code(naics), industry=industry_label(naics)
        )
        .filter(F.col("id_naics").isNotNull())
        .groupBy("id_naics", "sales_month", "industry")
        .agg((-F.sum("count")).alias("rarity"))
        .groupBy("id_naics", "sales_month")
        .agg(F.min(F.struct("rarity", "industry"))["industry"].alias("industry"))
    )
    industry_window = Window.partitionBy("id_naics")
    ordered_window = industry_window.orderBy("sales_month")
    version_starts = monthly_labels.withColumns(
        {
            "changed": ~F.lag("industry")
            .over(ordered_window)
            .eqNullSafe(F.col("industry")),
            "month_no": F.row_number().over(ordered_window),
            "end_no": F.count("*").over(industry_window) + 1,
        }
    ).filter("changed")
    return version_starts.select(
        "id_naics",
        F.row_number().over(ordered_window).alias("version_no"),
        "industry",
        F.col("sales_month").alias("valid_from"),
        F.lead("sales_month").over(ordered_window).alias("valid_to"),
        (
            F.coalesce(F.lead("month_no").over(ordered_window), "end_no")
            - F.col("month_no")
        ).alias("n_months"),
    )
