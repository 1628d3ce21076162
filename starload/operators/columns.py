"""Add expensive columns to a DataFrame without repeated evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of downstream use.

    Predicate pushdown inlines a projected expression into each filter on it, which would run every regex
    two or three times. A generator acts as an optimiser barrier, so a single-row one emits the columns.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))
