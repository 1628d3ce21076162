"""Key lookups and checks for constraints that file-based tables do not enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.measures import any_of
from starload.schema import TableSpec


def find_new_rows(
    incoming: DataFrame, stored: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``stored``, using a null-safe anti join."""
    stored_keys = stored.select(
        *(F.col(name).alias(f"stored_{name}") for name in key_cols)
    )
    return incoming.join(
        stored_keys,
        [F.col(name).eqNullSafe(F.col(f"stored_{name}")) for name in key_cols],
        "left_anti",
    )


def find_distinct_new_rows(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct incoming rows that are not in ``stored``. The comparison is null-safe.

    When both sides are large, a single aggregation avoids the sorts and wider keys of a join.
    """
    columns = incoming.columns
    is_stored = F.lit(True).alias("is_stored")
    combined = incoming.withColumn("is_stored", F.lit(False)).unionByName(
        stored.select(*columns, is_stored)
    )
    return (
        combined.groupBy(columns)
        .agg(F.max("is_stored").alias("is_stored"))
        .filter(~F.col("is_stored"))
        .select(columns)
    )


def select_dimension_ids(dimension: DataFrame, foreign_key: str) -> DataFrame:
    """Select a dimension's ids, aliased to the fact table's foreign key."""
    return dimension.select(F.col("id").alias(foreign_key))


def select_dimension_names(
    dimension: DataFrame, foreign_key: str, name_alias: str, *extra_cols: str
) -> DataFrame:
    """Select a dimension's id and name, aliased for joining to the facts, plus any ``extra_cols``."""
    return dimension.select(
        F.col("id").alias(foreign_key), F.col("name").alias(name_alias), *extra_cols
    )


def with_match(rows: DataFrame, keys: DataFrame, flag: str) -> DataFrame:
    """Add a non-null flag indicating whether each row has a match in ``keys``, which must be unique."""
    flagged_keys = keys.withColumn(flag, F.lit(True))
    return rows.join(flagged_keys, keys.columns, "left").withColumn(
        flag, F.col(flag).isNotNull()
    )


def filter_by_months(rows: DataFrame, months: DataFrame) -> DataFrame:
    """Return the rows with a match in ``months``, which must have at most one row per calendar month.

    That keeps ``months`` small enough to broadcast. Without the hint, Spark would estimate its size from
    the table it was aggregated from and shuffle all rows on a skewed, low-cardinality month key.
    """
    return rows.join(F.broadcast(months), months.columns, "left_semi")


def find_primary_key_violations(table: DataFrame, key: str = "id") -> DataFrame:
    """Return the duplicate or null primary key values with their row ``count``."""
    return table.groupBy(key).count().filter((F.col("count") > 1) | F.col(key).isNull())


def drop_orphans(facts: DataFrame, dimension: DataFrame, foreign_key: str) -> DataFrame:
    """Drop the facts that violate a foreign key. As in SQL, null keys are allowed."""
    flagged_facts = with_match(
        facts, select_dimension_ids(dimension, foreign_key), "has_parent"
    )
    return flagged_facts.filter(
        F.col("has_parent") | F.col(foreign_key).isNull()
    ).select(facts.columns)


def exceeds_limits(spec: TableSpec) -> Column:
    """Return a non-null predicate that is true when any string column exceeds its length limit."""
    too_long = any_of(F.length(name) > limit for name, limit in spec.limits.items())
    return F.coalesce(too_long, F.lit(False))


def next_id(table: DataFrame) -> int:
    """Return the maximum id plus one, or 1 for an empty table."""
    max_id_row = table.select("id").orderBy(F.desc("id")).first()
    return max_id_row.id + 1 if max_id_row else 1
