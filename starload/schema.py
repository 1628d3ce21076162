"""Schemas for the sales feed and the warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

# Maps the six fields read by a load to their names in the publisher's CSV header.
FEED_HEADERS = {
    "ref_date": "REF_DATE",
    "geo": "GEO",
    "dguid": "DGUID",
    "seasonal_adjustment": "Seasonal adjustment",
    "naics": "North American Industry Classification System (NAICS)",
    "value": "VALUE",
}
FEED_FIELDS = list(FEED_HEADERS)

# The publisher's names for the two main seasonal variants.
UNADJUSTED = "Unadjusted"
ADJUSTED = "Seasonally adjusted"

# CELL_KEY is the grain of a feed observation; SERIES_KEY identifies a stored time series.
CELL_KEY = ["sales_month", "id_province", "variant", "id_naics"]
SERIES_KEY = ["id_province", "id_seasonal", "id_naics"]


@dataclass(frozen=True)
class Field:
    """A warehouse column. ``limit`` is its maximum character length; ``parent`` is its foreign key target."""

    name: str
    type: str
    limit: int | None = None
    parent: TableSpec | None = None


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table definition, with constraints that are validated on load and declared in the database."""

    name: str
    fields: tuple[Field, ...]
    key: str | None = "id"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def date_column(self) -> str | None:
        return next((field.name for field in self.fields if field.type == "date"), None)

    @property
    def limits(self) -> dict[str, int]:
        return {field.name: field.limit for field in self.fields if field.limit}


PROVINCES = TableSpec(
    "dim_province",
    (
        Field("id", "bigint"),
        Field("name", "string", 50),
        Field("latitude", "string", 20),
        Field("longitude", "string", 20),
    ),
)
INDUSTRIES = TableSpec(
    "dim_naics", (Field("id", "string", 10), Field("name", "string", 100))
)
VARIANTS = TableSpec(
    "dim_seasonal_adjustment", (Field("id", "bigint"), Field("name", "string", 50))
)
FACTS = TableSpec(
    "fact_sales",
    (
        Field("date_sales", "date"),
        Field("id_province", "bigint", parent=PROVINCES),
        Field("id_seasonal", "bigint", parent=VARIANTS),
        Field("id_naics", "string", 10, parent=INDUSTRIES),
        Field("value", "double"),
    ),
    key=None,
)
FILE_LOG = TableSpec(
    "dim_file_log",
    (
        Field("id", "bigint"),
        Field("date_sales", "string", 7),
        Field("file_name", "string", 100),
        Field("file_date", "timestamp_ntz"),
        Field("status", "string", 20),
    ),
)
TABLES = (PROVINCES, INDUSTRIES, VARIANTS, FACTS, FILE_LOG)

# File outcomes that do not count as rejections.
LOADED = "loaded"
NO_FACTS = "no_facts"
SKIPPED = "skipped"


class FileReport(NamedTuple):
    """The load result for one file. ``reason`` holds the rejection reason, or a warning for a loaded file."""

    file_name: str
    outcome: str
    reason: str | None
    rows_read: int = 0
    complete_rows: int = 0
    distinct_rows: int = 0
    facts_added: int = 0
    provinces_added: int = 0
    industries_added: int = 0
    variants_added: int = 0

    @property
    def is_accepted(self) -> bool:
        return self.outcome in (LOADED, NO_FACTS)

    @property
    def is_rejected(self) -> bool:
        return not self.is_accepted and self.outcome != SKIPPED


class Manifest(NamedTuple):
    """A summary of the planned writes for one file, which lets a rerun check whether they completed.

    ``members_checksum`` covers the whole batch's new dimension members, since a file may reference another's.
    """

    members_checksum: int
    facts_checksum: int
    months: Sequence[date]


# A stored report also records the delivery time (to distinguish files with the same name), the number of
# log rows for that name at the time, and the manifest.
_NON_NUMERIC_TYPES = {
    "file_name": "string",
    "outcome": "string",
    "reason": "string",
    "months": "array<date>",
}
FILE_LOADS_SCHEMA = ", ".join(
    f"{name} {_NON_NUMERIC_TYPES.get(name, 'bigint')}"
    for name in [
        *FileReport._fields,
        "delivered_ms",
        "log_rows_before",
        *Manifest._fields,
    ]
)


class Star(NamedTuple):
    """The star schema's fact table and three dimensions, independent of the storage backend."""

    facts: DataFrame
    provinces: DataFrame
    industries: DataFrame
    variants: DataFrame
