"""Batch validation that decides which files the warehouse accepts.

Loading files one by one costs a dozen Spark jobs per file. However, a file depends on earlier files
only through the dimension members they insert, so each file is reduced to its *claims* on keys that
are not yet in the warehouse:

* a valid claim (``fault`` is null) can supply the member;
* an invalid claim rejects its file, unless an accepted file has already supplied the member, since
  existing members are never reinserted.

Resolving the claims gives the same outcomes and members as loading the files sequentially.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping
from functools import reduce
from operator import xor
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.measures import checksum
from starload.operators.members import (
    MEMBER_KEY,
    PROVINCE,
    VARIANT,
    dimension_tables,
    find_member_candidates,
    unseen,
)
from starload.operators.observations import typing_fault
from starload.schema import Star

# In priority order: if several reasons apply to a file, the first is reported.
REJECTION_REASONS = UNREADABLE, BAD_TYPE, KEY_CONFLICT, TOO_LONG, UNKNOWN_PROVINCE = (
    "unreadable",
    "bad_type",
    "key_conflict",
    "too_long",
    "unknown_province",
)
_REASON_BY_FAULT = {
    "conflicting names": KEY_CONFLICT,
    "over-long text": TOO_LONG,
    "unknown key": UNKNOWN_PROVINCE,
}


class Rejection(NamedTuple):
    """A file rejection: one of the ``REJECTION_REASONS`` and a detail message."""

    outcome: str
    reason: str


class NewMemberSummary(NamedTuple):
    """Counts of a batch's new members per file and dimension, with an overall checksum."""

    counts: Counter
    checksum: int


def file_claims(
    parsed: DataFrame,
    places: DataFrame,
    star: Star,
    required_keys: DataFrame | None = None,
) -> DataFrame:
    """Build the claims for parsed rows: member candidates, plus missing keys required by rows with an industry code.

    An observation requires its province to exist. A row with a type error requires a key that can never
    be supplied. ``required_keys`` holds the distinct ``file_name``, ``id_province`` and type ``fault``
    of the rows with an industry code; pass it if already computed to avoid a second scan.
    """
    if required_keys is None:
        rows_with_code = parsed.filter(F.col("id_naics").isNotNull())
        required_keys = rows_with_code.select(
            "file_name", "id_province", typing_fault().alias("fault")
        ).distinct()
    has_type_error = F.col("fault").isNotNull()
    requirements = required_keys.select(
        "file_name",
        F.when(has_type_error, "row").otherwise(PROVINCE).alias("dimension"),
        F.when(~has_type_error, F.col("id_province").cast("string")).alias("member_id"),
        F.coalesce("fault", F.lit("unknown key")).alias("fault"),
    )
    candidates = find_member_candidates(parsed, dimension_tables(star), places)
    return candidates.select(
        *requirements.columns, "name", "latitude", "longitude"
    ).unionByName(
        unseen(requirements, {PROVINCE: star.provinces}), allowMissingColumns=True
    )


def resolve_rejections(
    claims: DataFrame, known_rejections: Mapping[str, Rejection]
) -> dict[str, Rejection]:
    """Return ``known_rejections`` plus those implied by ``claims``, which must include each file's ``position``.

    One pass reduces the invalid claims to each file's dependencies: sets of earlier files, any of which could
    supply the key. Keys with the same set are grouped together. Files are then resolved in load order.
    """
    is_valid = F.col("fault").isNull()
    claims_by_key = claims.groupBy(MEMBER_KEY).agg(
        F.sort_array(
            F.collect_set(F.when(is_valid, F.struct("position", "file_name")))
        ).alias("offers"),
        F.collect_set(
            F.when(~is_valid, F.struct("position", "file_name", "fault"))
        ).alias("demands"),
    )
    eligible_suppliers = F.filter(
        "offers", lambda candidate: candidate["position"] <= F.col("position")
    )["file_name"]
    dependencies = (
        claims_by_key.select(*MEMBER_KEY, "offers", F.inline("demands"))
        .withColumn("suppliers", eligible_suppliers)
        .filter(~F.array_contains("suppliers", F.col("file_name")))
        .groupBy("position", "file_name", "fault", "suppliers")
        .agg(F.min(F.concat_ws(" ", *MEMBER_KEY)))
    )
    rejected = dict(known_rejections)
    for _, file_name, fault, suppliers, member in sorted(dependencies.collect()):
        if all(supplier in rejected for supplier in suppliers):
            rejection = Rejection(
                _REASON_BY_FAULT.get(fault, BAD_TYPE), f"{member}: {fault}"
            )
            rejected[file_name] = min(
                rejected.get(file_name, rejection),
                rejection,
                key=lambda r: (REJECTION_REASONS.index(r.outcome), r),
            )
    return rejected


def summarise_new_members(accepted_claims: DataFrame) -> NewMemberSummary:
    """Count and checksum the new members, attributing each to the first file that supplies it."""
    valid_claims = accepted_claims.filter(F.col("fault").isNull())
    first_claims = valid_claims.groupBy(MEMBER_KEY).agg(
        F.min_by("file_name", "position").alias("file_name")
    )
    totals = (
        first_claims.groupBy("file_name", "dimension")
        .agg(F.count("*"), checksum(*MEMBER_KEY))
        .collect()
    )
    return NewMemberSummary(
        Counter({row[:2]: row[2] for row in totals}),
        reduce(xor, (row[3] for row in totals), 0),
    )


def added_members_checksum(star: Star, file_names: Collection[str]) -> int:
    """Compute the checksum of the stored members added from ``file_names``, as in :func:`summarise_new_members`."""
    added_keys = (
        table.filter(F.col("added_from").isin(*file_names)).select(
            F.lit(dimension),
            F.col("name" if dimension == VARIANT else "id").cast("string"),
        )
        for dimension, table in dimension_tables(star).items()
    )
    return (
        reduce(DataFrame.union, added_keys)
        .toDF(*MEMBER_KEY)
        .agg(checksum(*MEMBER_KEY))
        .first()[0]
    )


def exclude_files(df: DataFrame, file_names: Collection[str]) -> DataFrame:
    """Filter out rows from the given files."""
    return df.filter(~F.col("file_name").isin(*file_names)) if file_names else df
