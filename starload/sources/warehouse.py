"""Star schema stored as Parquet tables under one directory.

In addition to the declared columns, dimension rows record their source file in ``added_from`` and fact rows in
``file_name``. These lineage columns let an interrupted load determine what it has already written.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.admission import REJECTION_REASONS
from starload.operators.facts import join_dimensions
from starload.operators.files import log_entries
from starload.operators.keys import find_distinct_new_rows, next_id
from starload.operators.ordering import number_rows
from starload.schema import (
    FACTS,
    FEED_FIELDS,
    FILE_LOADS_SCHEMA,
    FILE_LOG,
    INDUSTRIES,
    PROVINCES,
    VARIANTS,
    Star,
    TableSpec,
)
from starload.session import run_concurrently
from starload.sources.tables import MonthlyTable, Table

_DEFERRED_FACT_SCHEMA = "file_name string, date_sales date, id_province bigint, variant string, id_naics string, value double"
_REJECTED_MEMBER_SCHEMA = (
    "dimension string, file_name string, member_id string, name string, reason string"
)
_QUARANTINE_SCHEMA = (
    ", ".join(f"{name} string" for name in [*FEED_FIELDS, "reason"]) + ", n_rows bigint"
)


def with_member_ids(
    spec: TableSpec, members_df: DataFrame, order_by: list[str], existing_df: DataFrame
) -> DataFrame:
    """Cast new member IDs to the stored type. Variants get the next surrogate keys, sorted by ``order_by``."""
    if spec is VARIANTS:
        members_df = number_rows(
            members_df.drop("id"), order_by, "id", next_id(existing_df)
        )
    return members_df.withColumn(
        "id", F.col("id").cast(existing_df.schema["id"].dataType)
    )


def build_log_entries(
    files_df: DataFrame, log_df: DataFrame, loaded_at: datetime | None
) -> DataFrame:
    """Build log rows for files (``file_name``, 1-based ``position``), continuing the log's ID sequence."""
    return log_entries(
        files_df.withColumn(
            "id", F.col("position").cast("bigint") + (next_id(log_df) - 1)
        ),
        loaded_at,
    )


class Warehouse:
    """The five warehouse tables, plus audit tables for load outcomes, excluded rows and exclusion reasons."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.provinces = self._table(
            PROVINCES.name, f"{PROVINCES.ddl}, added_from string"
        )
        self.industries = self._table(
            INDUSTRIES.name, f"{INDUSTRIES.ddl}, added_from string"
        )
        self.variants = self._table(VARIANTS.name, f"{VARIANTS.ddl}, added_from string")
        self.facts = MonthlyTable(
            spark,
            f"{self.path}/{FACTS.name}",
            f"{FACTS.ddl}, file_name string",
            "date_sales",
        )
        self.log = self._table(FILE_LOG.name, FILE_LOG.ddl)

        self.file_loads = self._table("file_loads", FILE_LOADS_SCHEMA)
        self.held_back_facts = self._table(
            "held_back_facts", f"{_DEFERRED_FACT_SCHEMA}, reason string"
        )
        self.released_facts = self._table("released_facts", _DEFERRED_FACT_SCHEMA)
        self.refused_members = self._table("refused_members", _REJECTED_MEMBER_SCHEMA)
        self.quarantined_rows = self._table("quarantined_rows", _QUARANTINE_SCHEMA)

    @property
    def tables(self) -> dict[TableSpec, Table]:
        return {
            PROVINCES: self.provinces,
            INDUSTRIES: self.industries,
            VARIANTS: self.variants,
            FACTS: self.facts,
            FILE_LOG: self.log,
        }

    @property
    def star(self) -> Star:
        """The current fact and dimension tables."""
        return self.dimensions._replace(facts=self.facts.read())

    @property
    def dimensions(self) -> Star:
        """The star schema with an empty fact table, which avoids listing the fact files."""
        return Star(
            self.facts.read_months([]),
            self.provinces.read(),
            self.industries.read(),
            self.variants.read(),
        )

    def read_tables(self) -> dict[TableSpec, DataFrame]:
        """Read the five warehouse tables, selecting only their declared columns."""
        return {
            spec: table.read().select(spec.columns)
            for spec, table in self.tables.items()
        }

    def read_log(self) -> DataFrame:
        return self.log.read()

    def rejected_files(self) -> DataFrame:
        """Return the file name and rejection reason for each rejected delivery."""
        return (
            self.file_loads.read()
            .filter(F.col("outcome").isin(*REJECTION_REASONS))
            .select("file_name", "reason")
        )

    def existing(self) -> Warehouse:
        """Recover any interrupted write and return self. An invalid path raises instead of reading as empty."""
        if missing_tables := [
            spec.name for spec, table in self.tables.items() if not table.exists()
        ]:
            raise FileNotFoundError(
                f"{self.path} is no warehouse: it lacks {', '.join(missing_tables)}"
            )
        self.facts.prepare()
        return self

    def prepare(self) -> None:
        """Create any of the five warehouse tables that do not exist."""
        run_concurrently(self.spark, *(table.prepare for table in self.tables.values()))

    def import_tables(self, tables: Mapping[TableSpec, DataFrame]) -> Warehouse:
        """Import external rows unchanged. The target tables must not exist yet."""
        if existing_tables := [
            spec.name for spec in tables if self.tables[spec].exists()
        ]:
            raise FileExistsError(f"{self.path} already has {existing_tables}")
        self.append_tables(tables)
        return self

    def append_tables(self, tables: Mapping[TableSpec, DataFrame]) -> None:
        """Append rows that have no source file to multiple tables concurrently."""

        def append_table(spec: TableSpec, df: DataFrame) -> None:
            table = self.tables[spec]
            missing_lineage_cols = set(table.schema.names) - {
                *spec.columns,
                *df.columns,
            }
            table.append(
                df.withColumns(
                    dict.fromkeys(missing_lineage_cols, F.lit(None).cast("string"))
                )
            )

        run_concurrently(
            self.spark,
            *(partial(append_table, spec, df) for spec, df in tables.items()),
        )

    def append_members(
        self, spec: TableSpec, members_df: DataFrame, order_by: list[str]
    ) -> None:
        """Insert dimension members known to be new. Variants get the next surrogate keys, sorted by ``order_by``."""
        table = self.tables[spec]
        table.append(with_member_ids(spec, members_df, order_by, table.read()))

    def append_files(
        self,
        facts_df: DataFrame,
        files_df: DataFrame,
        loaded_at: datetime | None = None,
        assume_distinct: bool = False,
        dates_df: DataFrame | None = None,
        is_resumed: bool = False,
    ) -> None:
        """Append the files' facts with :meth:`append_facts`, then record the files in the log."""
        self.append_facts(facts_df, files_df, assume_distinct, dates_df, is_resumed)
        self.append_log(files_df, loaded_at)

    def append_facts(
        self,
        facts_df: DataFrame,
        files_df: DataFrame,
        assume_distinct: bool = False,
        dates_df: DataFrame | None = None,
        is_resumed: bool = False,
    ) -> None:
        """Append each file's distinct facts, skipping any already loaded from the same file.

        ``files_df`` lists the facts' file names and ``dates_df`` all their ``date_sales`` values. Without ``dates_df``
        the facts are read twice, so pass a materialized DataFrame. Set ``assume_distinct`` to avoid a shuffle when no
        file has duplicate facts. With ``is_resumed``, existing facts are expected and the emptiness check is skipped.
        """
        facts_df = facts_df.select(self.facts.schema.names)
        if not (
            months := self.facts.months_of(facts_df if dates_df is None else dates_df)
        ):
            return
        existing_df = self.facts_from(files_df, months)
        if not is_resumed and existing_df.isEmpty():
            self.facts.append(facts_df if assume_distinct else facts_df.distinct())
        else:
            self.facts.append(find_distinct_new_rows(facts_df, existing_df))

    def facts_from(
        self, files_df: DataFrame, months: Collection[str | None]
    ) -> DataFrame:
        """Return the facts loaded from the given files into the given month partitions."""
        return self.facts.read_months(months).join(files_df, "file_name", "left_semi")

    def append_log(
        self, files_df: DataFrame, loaded_at: datetime | None = None
    ) -> None:
        """Record files (``file_name``, 1-based ``position``) in the log, continuing its ID sequence."""
        self.log.append(build_log_entries(files_df, self.log.read(), loaded_at))

    def loaded_facts(self) -> DataFrame:
        """Return the facts appended by file loads, with their source file and dimension member names."""
        loaded_df = self.facts.read().filter(F.col("file_name").isNotNull())
        return join_dimensions(self.dimensions._replace(facts=loaded_df)).select(
            "file_name",
            "date_sales",
            "id_province",
            "province",
            "variant",
            "id_naics",
            "industry",
            "value",
        )

    def _table(self, name: str, ddl: str) -> Table:
        return Table(self.spark, f"{self.path}/{name}", ddl)
