"""A read-only snapshot of the feed, the landing folder and the warehouse, stored as Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.filesystem import FileSystem, literal_path
from starload.operators.files import pending_rows
from starload.schema import (
    FACTS,
    FEED_FIELDS,
    FILE_LOG,
    INDUSTRIES,
    PROVINCES,
    TABLES,
    VARIANTS,
    Star,
    TableSpec,
)
from starload.sources.tables import MONTH_COLUMN


def _build_string_schema(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


SCHEMAS = {
    "source_observations": _build_string_schema(
        "ref_date",
        "geo",
        "dguid",
        "seasonal_adjustment",
        "naics",
        "uom",
        "series_ref",
        "value",
        "status",
        "note",
    ),
    "extract_cursors": _build_string_schema("dest_folder", "start_month", "last_month"),
    "landing_files": "file_name string, modified_at timestamp_ntz",
    "landing_rows": "file_name string, line_no bigint, "
    + _build_string_schema(*FEED_FIELDS, "status"),
    "csv_uploads": _build_string_schema("path", "content"),
    "place_coordinates": _build_string_schema("name", "latitude", "longitude"),
    **{spec.name: spec.ddl for spec in TABLES},
}


def _table(name: str, description: str) -> property:
    return property(lambda snapshot: snapshot.table(name), doc=description)


class Snapshot:
    """A directory containing the tables in ``SCHEMAS``, each as ``<table>.parquet`` or ``<table>``.

    Only the tables that are accessed need to exist, so reports can run directly on a warehouse directory.
    """

    source = _table(
        "source_observations", "The publisher's full history, field by field as text."
    )
    cursors = _table(
        "extract_cursors", "How far the extract has come, per destination."
    )
    listing = _table("landing_files", "The entries of the landing folder.")
    landed = _table(
        "landing_rows", "The rows of those entries, with their line numbers."
    )
    uploads = _table("csv_uploads", "Unparsed CSV deliveries, one per row.")
    places = _table(
        "place_coordinates", "The hand-kept lookup from place name to coordinates."
    )
    provinces = _table(PROVINCES.name, "The province dimension.")
    industries = _table(INDUSTRIES.name, "The industry dimension.")
    variants = _table(VARIANTS.name, "The seasonal variant dimension.")
    facts = _table(FACTS.name, "The fact table.")
    log = _table(FILE_LOG.name, "One row per past load.")

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = str(folder).rstrip("/")
        self._files = FileSystem(spark, self._folder)

    @property
    def star(self) -> Star:
        return Star(self.facts, self.provinces, self.industries, self.variants)

    @property
    def pending(self) -> DataFrame:
        """Rows from files that have not been loaded yet, each with its file's ``modified_at``."""
        return pending_rows(self.landed, self.listing, self.log)

    def warehouse_tables(self, *specs: TableSpec) -> dict[TableSpec, DataFrame]:
        """Return the requested warehouse tables, or all five by default."""
        return {spec: self.table(spec.name) for spec in specs or TABLES}

    def table(self, name: str) -> DataFrame:
        return (
            self.spark.read.schema(SCHEMAS[name])
            .parquet(self._path(name))
            .drop(MONTH_COLUMN)
        )

    def stream(self, name: str) -> DataFrame:
        """Read the table as a streaming file source."""
        # A file stream requires a directory or glob. Braces turn the name into a glob, so a single file also works.
        folder, _, basename = self._path(name).rpartition("/")
        return self.spark.readStream.schema(SCHEMAS[name]).parquet(
            f"{folder}/{{{basename}}}"
        )

    def _path(self, name: str) -> str:
        base_path = f"{self._folder}/{name}"
        return literal_path(
            base_path if self._files.exists(base_path) else f"{base_path}.parquet"
        )
