"""Extract candidate dimension members from feed files.

A *candidate* (or *offer*) is one file's proposed member for one dimension key. The three dimensions share
one candidate table, keyed by ``dimension`` and ``member_id`` (the key as a string; for a variant, its name),
so a single pass over the rows covers all of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.measures import all_not_null, any_of, first_match
from starload.functions.text import industry_code, industry_label, province_key
from starload.operators.columns import with_computed
from starload.operators.keys import exceeds_limits
from starload.schema import INDUSTRIES, PROVINCES, VARIANTS, Star

PROVINCE = "province"
INDUSTRY = "naics"
VARIANT = "variant"
DIMENSIONS = {PROVINCE: PROVINCES, INDUSTRY: INDUSTRIES, VARIANT: VARIANTS}
MEMBER_KEY = ["dimension", "member_id"]

_COORDINATES = ["latitude", "longitude"]
_NAME_FIELDS = {PROVINCE: "geo", INDUSTRY: "naics", VARIANT: "seasonal_adjustment"}


def validate_place_coordinates(places: DataFrame) -> DataFrame:
    """Return one row per place name, with a ``problem`` unless it has exactly one distinct, complete coordinate pair."""
    coords = F.when(all_not_null(_COORDINATES), F.struct(*_COORDINATES))
    min_coords = F.min(coords)
    max_coords = F.max(coords)
    return places.groupBy("name").agg(
        *(min_coords[name].alias(name) for name in _COORDINATES),
        first_match(
            {
                "no_coordinates": min_coords.isNull(),
                "ambiguous": min_coords != max_coords,
            }
        ).alias("problem"),
    )


def geocoded_places(places: DataFrame) -> DataFrame:
    """Return the names and coordinates of places with one unambiguous coordinate pair."""
    is_valid = F.col("name").isNotNull() & F.col("problem").isNull()
    return validate_place_coordinates(places).filter(is_valid).drop("problem")


def aggregate_mentions(
    complete_df: DataFrame,
    dimensions: Iterable[str],
    group_keys: Sequence[str],
    *measures: Column,
) -> DataFrame:
    """Return the distinct raw values per ``group_keys`` and dimension, with ``member_id``, ``n_rows`` and ``measures``.

    Aggregating first runs the regexes once per value, and partially aggregates hot keys before the shuffle.
    """
    dimension = F.col("dimension")
    text = F.col("text")
    mention_structs = (
        F.struct(
            F.lit(name).alias("dimension"),
            (F.col("dguid") if name == PROVINCE else F.lit("")).alias("key_text"),
            F.col(_NAME_FIELDS[name]).alias("text"),
        )
        for name in dimensions
    )
    member_id = (
        F.when(dimension == PROVINCE, province_key(F.col("key_text")).cast("string"))
        .when(dimension == INDUSTRY, industry_code(text))
        .otherwise(text)
    )
    return (
        complete_df.select("*", F.inline(F.array(*mention_structs)))
        .groupBy(*group_keys, "dimension", "key_text", "text")
        .agg(F.count("*").alias("n_rows"), *measures)
        .transform(with_computed, member_id=member_id)
        .filter(F.col("member_id").isNotNull())
    )


def parse_member_name() -> Column:
    """Parse the member name from the ``text`` column produced by :func:`aggregate_mentions`."""
    return F.when(
        F.col("dimension") == INDUSTRY, industry_label(F.col("text"))
    ).otherwise(F.col("text"))


def find_member_candidates(
    complete_df: DataFrame,
    stored: Mapping[str, DataFrame],
    places: DataFrame | None = None,
    file_cols: Sequence[str] = ("file_name",),
) -> DataFrame:
    """Extract candidates from complete rows for keys that are not in the ``stored`` dimensions.

    ``file_cols`` lists the file name column and any pass-through columns. Each candidate has the minimum
    ``name``, its coordinates, ``last_name``, ``n_names``, ``n_rows``, ``first_line``, and a ``fault``
    that is null if the member can be inserted as is. Values without a parsable key are skipped, as
    are provinces that cannot be geocoded from ``places``.
    """
    dimension = F.col("dimension")
    first_line = F.min(
        "line_no" if "line_no" in complete_df.columns else F.lit(0)
    ).alias("first_line")
    mentions = unseen(
        aggregate_mentions(complete_df, stored, file_cols, first_line), stored
    ).withColumn("name", parse_member_name())
    if PROVINCE in stored:
        geocoded = geocoded_places(places).withColumn("dimension", F.lit(PROVINCE))
        mentions = mentions.join(geocoded, ["dimension", "name"], "left")
        mentions = mentions.filter((dimension != PROVINCE) | all_not_null(_COORDINATES))
    else:
        mentions = mentions.withColumns(
            dict.fromkeys(_COORDINATES, F.lit(None).cast("string"))
        )
    fault_conditions = {
        "conflicting names": F.col("name") != F.col("last_name"),
        "over-long text": any_of(
            (dimension == name) & exceeds_limits(DIMENSIONS[name]) for name in stored
        ),
    }
    return (
        mentions.groupBy(*file_cols, "dimension", F.col("member_id").alias("id"))
        .agg(
            F.min("name").alias("name"),
            *(
                F.min_by(coordinate, "name").alias(coordinate)
                for coordinate in _COORDINATES
            ),
            F.max("name").alias("last_name"),
            F.count_distinct("name").alias("n_names"),
            F.sum("n_rows").alias("n_rows"),
            F.min("first_line").alias("first_line"),
        )
        .withColumn("fault", first_match(fault_conditions))
        .withColumnRenamed("id", "member_id")
    )


def member_key_struct(dimension: str, key: Column) -> Column:
    """Build a struct of ``dimension`` and ``member_id`` from a key column."""
    return F.struct(
        F.lit(dimension).alias("dimension"), key.cast("string").alias("member_id")
    )


def dimension_tables(star: Star) -> dict[str, DataFrame]:
    """Return the star schema's dimension tables, keyed by the ``dimension`` values used in candidates."""
    return {PROVINCE: star.provinces, INDUSTRY: star.industries, VARIANT: star.variants}


def unseen(offers: DataFrame, stored: Mapping[str, DataFrame]) -> DataFrame:
    """Return the candidates whose keys are not in the stored dimensions. Existing members are never updated."""
    stored_keys = (
        table.select(
            member_key_struct(name, F.col("name" if name == VARIANT else "id")).alias(
                "key"
            )
        ).select("key.*")
        for name, table in stored.items()
    )
    return offers.join(reduce(DataFrame.union, stored_keys), MEMBER_KEY, "left_anti")


def first_valid_candidates(offers: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the first valid candidate per key as a member row, with its source file in ``added_from``."""
    candidate = F.struct(
        *order_by, F.col("file_name").alias("added_from"), "name", *_COORDINATES
    )
    valid_candidates = offers.filter(F.col("fault").isNull())
    return (
        valid_candidates.groupBy(MEMBER_KEY)
        .agg(F.min(candidate).alias("offer"))
        .select(F.col("member_id").alias("id"), "offer.*")
    )


def variant_ids(variants: DataFrame) -> DataFrame:
    """Map each ``variant`` to its ``id_seasonal``, using the smallest id for duplicate names."""
    return variants.groupBy(F.col("name").alias("variant")).agg(
        F.min("id").alias("id_seasonal")
    )
