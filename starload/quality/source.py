"""Detect quality issues in the publisher's source data before they affect a load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.measures import any_of, total
from starload.functions.text import (
    amount,
    ascii_lower,
    null_if_missing,
    industry_sector,
)
from starload.operators.cleaning import complete_rows
from starload.operators.fuzzy import nearest_names
from starload.operators.members import geocoded_places, validate_place_coordinates
from starload.operators.observations import (
    extract_observations,
    overlong_texts,
    parse_rows,
    reported_cells,
)
from starload.schema import CELL_KEY
from starload.scratch import create_local_df, pin


def find_type_violations(source: DataFrame) -> DataFrame:
    """Find type and length violations per month, among complete rows that have an industry code."""
    invalid_values = {
        "month": F.when(F.col("sales_month").isNull(), F.col("ref_date")),
        "province_key": F.when(F.col("id_province").isNull(), F.col("dguid")),
        "amount": F.when(F.col("amount").isNull(), F.col("value")),
        **{f"{name}_length": text for name, text in overlong_texts().items()},
    }
    return (
        parse_rows(source)
        .filter(
            F.col("id_naics").isNotNull()
            & any_of(text.isNotNull() for text in invalid_values.values())
        )
        .select(
            "ref_date", *(text.alias(rule) for rule, text in invalid_values.items())
        )
        .unpivot("ref_date", list(invalid_values), "rule", "bad_text")
        .filter(F.col("bad_text").isNotNull())
        .groupBy("ref_date", "rule", "bad_text")
        .agg(F.count("*").alias("n_rows"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each string column: missing and numeric counts, length range and most frequent value.

    Each column is scanned separately, which in a columnar table costs no more than one full scan.
    Everything else is computed once per distinct value.
    """
    column_values = (
        df.select(
            F.lit(name).alias("column_name"),
            df[name].alias("text"),
            F.lit(1).alias("n"),
        )
        for name in df.columns
    )
    # Zero-count placeholders ensure that every column gets a profile, even if the table is empty.
    placeholder_rows = [(name, None, 0) for name in df.columns]
    placeholders = create_local_df(
        df.sparkSession, placeholder_rows, "column_name string, text string, n int"
    )
    text = F.col("text")
    most_frequent = F.min(
        F.when(text.isNotNull(), F.struct((-F.col("n")).alias("rarity"), text))
    )
    return (
        reduce(DataFrame.unionByName, column_values, placeholders)
        .groupBy("column_name", "text")
        .agg(F.sum("n").alias("n"))
        .withColumn("text", null_if_missing(text))
        .groupBy("column_name")
        .agg(
            total("n", text.isNull()).alias("n_missing"),
            total("n", text.isNotNull()).alias("n_present"),
            F.count(text).alias("n_distinct"),
            total("n", amount(text).isNotNull()).alias("n_numeric"),
            F.min(F.length(text)).alias("min_length"),
            F.max(F.length(text)).alias("max_length"),
            most_frequent["text"].alias("top_text"),
            F.coalesce(-most_frequent["rarity"], F.lit(0)).alias("top_count"),
        )
    )


def conflicting_values(source: DataFrame) -> DataFrame:
    """Find cells with more than one distinct amount. Loads keep them all, so totals double-count these cells."""
    return (
        extract_observations(source)
        .groupBy(CELL_KEY)
        .agg(
            F.count_distinct("amount").alias("n_amounts"),
            F.count("*").alias("n_rows"),
            F.min("amount").alias("min_value"),
            F.max("amount").alias("max_value"),
        )
        .filter(F.col("n_amounts") > 1)
    )


def compute_missing_value_rates(source: DataFrame) -> DataFrame:
    """Compute the share of cells with no amount per year, province, variant and sector."""
    group_keys = ["sales_year", "id_province", "variant"]
    # A month bitmask reduces each code's year to one row before the shuffle and ignores duplicates.
    month_bit = F.expr("shiftleft(1, month(sales_month))")
    n_cells = F.sum("n_cells")
    n_withheld = F.sum(F.col("n_cells") - F.col("n_known"))
    return (
        reported_cells(source)
        .withColumn("sales_year", F.year("sales_month"))
        .groupBy(*group_keys, "id_naics")
        .agg(
            F.bit_count(F.bit_or(month_bit)).alias("n_cells"),
            F.bit_count(
                F.bit_or(F.when(F.col("amount").isNull(), 0).otherwise(month_bit))
            ).alias("n_known"),
        )
        .groupBy(*group_keys, industry_sector(F.col("id_naics")).alias("sector"))
        .agg(
            n_cells.alias("n_cells"),
            n_withheld.alias("n_withheld"),
            (n_withheld / n_cells).alias("withheld_rate"),
            F.count_if(F.col("n_known") == 0).alias("n_dark_industries"),
        )
    )


def find_unmatched_places(
    source: DataFrame, places: DataFrame, max_distance: int = 3
) -> DataFrame:
    """Find place names that the lookup cannot geocode, with the reason and the most similar geocoded name."""
    geocoded_names = geocoded_places(places).select("name")
    # This is read twice, so materialize it to avoid rescanning the source.
    unmatched = pin(
        complete_rows(source)
        .groupBy(F.col("geo").alias("name"))
        .agg(F.count("*").alias("n_rows"))
        .join(geocoded_names, "name", "left_anti")
        .join(validate_place_coordinates(places), "name", "left")
        .select(
            F.col("name").alias("text"),
            "n_rows",
            F.coalesce("problem", F.lit("absent")).alias("reason"),
        )
    )
    suggestions = nearest_names(
        unmatched.select("text", ascii_lower(F.col("text")).alias("folded")),
        geocoded_names.withColumn("folded", ascii_lower(F.col("name"))),
        max_distance,
    )
    return unmatched.join(suggestions, "text", "left").toDF(
        "geo", "n_rows", "reason", "suggestion", "edit_distance"
    )
