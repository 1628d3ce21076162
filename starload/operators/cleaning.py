"""Completeness filtering and deduplication of feed rows. Only the six feed fields are considered."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.measures import all_matches, any_of
from starload.functions.text import is_missing, null_if_missing
from starload.schema import FEED_FIELDS


def is_complete(fields: Sequence[str] = FEED_FIELDS) -> Column:
    """Return a non-null predicate that is true when no field is missing."""
    return _is_complete(tuple(fields))


@cache
def _is_complete(fields: tuple[str, ...]) -> Column:
    return ~any_of(is_missing(F.col(field)) for field in fields)


def missing_as_null(df: DataFrame, fields: Sequence[str] = FEED_FIELDS) -> DataFrame:
    """Replace empty strings and missing-value markers in ``fields`` with null."""
    return df.withColumns({field: null_if_missing(F.col(field)) for field in fields})


def complete_rows(df: DataFrame, fields: Sequence[str] = FEED_FIELDS) -> DataFrame:
    """Return the rows with no missing values in ``fields``."""
    return df.filter(is_complete(fields))


def incomplete_rows(df: DataFrame, fields: Sequence[str] = FEED_FIELDS) -> DataFrame:
    """Return the rows that :func:`complete_rows` drops, listing their missing fields in ``missing_fields``."""
    missing_fields = all_matches({field: F.col(field).isNull() for field in fields})
    return missing_as_null(df.filter(~is_complete(fields)), fields).withColumn(
        "missing_fields", missing_fields
    )


def clean_rows(raw_df: DataFrame) -> DataFrame:
    """Deduplicate each file's complete rows by their raw text, recording the first occurrence in ``first_line``."""
    return (
        complete_rows(raw_df)
        .groupBy("file_name", *FEED_FIELDS)
        .agg(F.min("line_no").alias("first_line"))
    )
