"""Base views of the fact table for reports and checks.

A *usable fact* has no null columns and a finite value. A *point* is the mean of the usable facts for
one series and month, so loading a month twice does not change its points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.measures import all_matches, all_not_null
from starload.functions.text import is_finite, industry_sector
from starload.operators.keys import (
    select_dimension_ids,
    select_dimension_names,
    with_match,
)
from starload.operators.members import variant_ids
from starload.schema import ADJUSTED, FACTS, SERIES_KEY, UNADJUSTED, Star


def usable_facts(facts: DataFrame) -> DataFrame:
    """Return the usable facts, including duplicates, with ``sales_month``, ``sales_year`` and ``sector``."""
    return facts.filter(
        all_not_null(FACTS.columns) & is_finite(F.col("value"))
    ).withColumns(
        {
            "sales_month": F.trunc("date_sales", "month"),
            "sales_year": F.year("date_sales"),
            "sector": industry_sector(F.col("id_naics")),
        }
    )


def facts_with_variant_names(facts: DataFrame, variants: DataFrame) -> DataFrame:
    """Return the usable facts that have a non-null variant name, added as ``variant``."""
    variant_names = select_dimension_names(variants, "id_seasonal", "variant").filter(
        F.col("variant").isNotNull()
    )
    return usable_facts(facts).join(variant_names, "id_seasonal")


def facts_for_variants(
    facts: DataFrame, variants: DataFrame, *variant_names: str
) -> DataFrame:
    """Filter facts to the stored ids of the given variants and add ``variant``."""
    return facts.join(
        variant_ids(variants).filter(F.col("variant").isin(*variant_names)),
        "id_seasonal",
    )


def monthly_points(facts: DataFrame) -> DataFrame:
    """Average the usable facts per series and ``sales_month``.

    A series has at most one point per calendar month regardless of its fact count, so windows and
    arrays over its points are bounded.
    """
    return (
        usable_facts(facts)
        .groupBy(*SERIES_KEY, "sales_month")
        .agg(F.avg("value").alias("value"))
    )


def paired_points(facts: DataFrame, variants: DataFrame) -> DataFrame:
    """Pivot points into ``unadjusted`` and ``adjusted`` for each month, province and code that has both."""
    variant_by_column = {"unadjusted": UNADJUSTED, "adjusted": ADJUSTED}
    return (
        usable_facts(facts_for_variants(facts, variants, *variant_by_column.values()))
        .groupBy("id_naics", "id_province", "sales_month")
        .agg(
            *(
                F.avg(
                    F.when(F.col("variant") == variant_by_column[name], F.col("value"))
                ).alias(name)
                for name in variant_by_column
            )
        )
        .filter(all_not_null(variant_by_column))
    )


def to_fact_schema(facts: DataFrame, variants: DataFrame) -> DataFrame:
    """Map parsed facts to the fact table's columns; ``id_seasonal`` is null for an unknown variant.

    Ids come from the stored dimension, so they do not depend on the order of variants in a file.
    """
    renamed = facts.withColumnsRenamed({"sales_month": "date_sales", "amount": "value"})
    return renamed.join(variant_ids(variants), "variant", "left")


def resolve_keys(facts: DataFrame, star: Star) -> DataFrame:
    """Map parsed facts to the fact table's columns and validate their three foreign keys.

    ``reason`` lists the dimensions with no matching key, and is null if the fact can be stored.
    """
    foreign_key_violations = {
        "unknown province": ~F.col("has_province"),
        "unknown industry": ~F.col("has_industry"),
        "unknown variant": F.col("id_seasonal").isNull(),
    }
    return (
        to_fact_schema(facts, star.variants)
        .transform(
            with_match,
            select_dimension_ids(star.provinces, "id_province"),
            "has_province",
        )
        .transform(
            with_match,
            select_dimension_ids(star.industries, "id_naics"),
            "has_industry",
        )
        .withColumn("reason", F.nullif(all_matches(foreign_key_violations), F.lit("")))
        .drop("has_province", "has_industry")
    )


def join_dimensions(star: Star) -> DataFrame:
    """Inner join the facts to all three dimensions, adding ``province``, coordinates, ``industry`` and ``variant``."""
    return (
        star.facts.join(
            select_dimension_names(star.industries, "id_naics", "industry"), "id_naics"
        )
        .join(
            select_dimension_names(
                star.provinces, "id_province", "province", "latitude", "longitude"
            ),
            "id_province",
        )
        .join(
            select_dimension_names(star.variants, "id_seasonal", "variant"),
            "id_seasonal",
        )
    )
