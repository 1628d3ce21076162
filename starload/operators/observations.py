"""Parse raw feed strings into typed values.

An *observation* is a complete row with a parsable month, province key, industry code and amount.
The *facts* of a set of rows are the distinct (cell, amount) pairs among its observations.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.measures import all_not_null, first_match
from starload.functions.months import month_to_date
from starload.functions.text import amount, industry_code, industry_label, province_key
from starload.operators.cleaning import complete_rows
from starload.operators.columns import with_computed
from starload.schema import CELL_KEY, INDUSTRIES, PROVINCES, VARIANTS


@cache
def _parsers() -> dict[str, Column]:
    return {
        "sales_month": month_to_date(F.col("ref_date")),
        "id_province": province_key(F.col("dguid")),
        "id_naics": industry_code(F.col("naics")),
        "amount": amount(F.col("value")),
    }


def parse_fields(rows: DataFrame) -> DataFrame:
    """Add the four cell key columns and ``amount``; values that cannot be parsed are null."""
    return with_computed(
        rows.withColumn("variant", F.col("seasonal_adjustment")), **_parsers()
    )


def parse_rows(rows: DataFrame) -> DataFrame:
    """Return the complete rows with their parsed columns, including rows that fail to parse."""
    return parse_fields(complete_rows(rows))


@cache
def is_observation() -> Column:
    """Return a predicate that is true when a parsed row has no nulls in its cell key or ``amount``."""
    return all_not_null([*CELL_KEY, "amount"])


@cache
def typing_fault() -> Column:
    """Return a parsed row's first type error, or null if it is an observation or has no industry code."""
    fault_conditions = {
        "bad month": F.col("sales_month").isNull(),
        "bad province key": F.col("id_province").isNull(),
        "bad amount": F.col("amount").isNull(),
    }
    return F.when(F.col("id_naics").isNotNull(), first_match(fault_conditions))


def overlong_texts() -> dict[str, Column]:
    """Return an expression per stored string field: the value if it exceeds the column's length limit, else null."""
    label_limit = INDUSTRIES.limits["name"]
    # A label is never longer than its source string, so most rows can skip the regex.
    label = F.when(F.length("naics") > label_limit, industry_label(F.col("naics")))
    length_checks = {
        "geo": (F.col("geo"), PROVINCES.limits["name"]),
        "variant": (F.col("variant"), VARIANTS.limits["name"]),
        "code": (F.col("id_naics"), INDUSTRIES.limits["id"]),
        "label": (label, label_limit),
    }
    return {
        name: F.when(F.length(text) > limit, text)
        for name, (text, limit) in length_checks.items()
    }


def extract_observations(rows: DataFrame) -> DataFrame:
    """Extract observations from feed rows, keeping duplicates and all columns."""
    return parse_rows(rows).filter(is_observation())


def extract_facts(rows: DataFrame, *group_keys: str) -> DataFrame:
    """Extract facts from feed rows, deduplicating within each ``group_keys`` group."""
    return (
        extract_observations(rows).select(*group_keys, *CELL_KEY, "amount").distinct()
    )


def reported_cells(rows: DataFrame) -> DataFrame:
    """Return the rows with a complete cell key; ``amount`` is null where the value is suppressed."""
    parsed = parse_fields(complete_rows(rows, ["geo", "seasonal_adjustment"]))
    return parsed.filter(all_not_null(CELL_KEY)).select(*CELL_KEY, "amount")
