"""Parquet tables with a declared schema, supporting append, overwrite and upsert.

Every write can be retried after an interruption. Each table supports a single writer at a time.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.filesystem import FileSystem, ScratchFolder, literal_path
from starload.operators.keys import find_new_rows
from starload.scratch import ScratchDirectory, create_local_df, pin

MONTH_COLUMN = "month"
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Hadoop stages a job's files in _temporary/<attempt id>, and the ID defaults to 0. Without a unique ID, an
# append would also commit files left there by a killed job, duplicating those rows.
_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"


class Table:
    """A table backed by a directory of Parquet files. A missing directory reads as an empty table."""

    def __init__(self, spark: SparkSession, path: str, ddl: str):
        self.spark = spark
        self.path = path
        self.ddl = ddl
        self.schema = StructType.fromDDL(ddl)
        self._files = FileSystem(spark, path)

    def exists(self) -> bool:
        return self._files.exists(self.path)

    def prepare(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self._empty().write.parquet(self.path)

    def read(self) -> DataFrame:
        return self._scan([self.path] if self.exists() else [])

    def append(self, df: DataFrame) -> None:
        """Append rows without deduplicating, matching columns by name."""
        self._writer(df).mode("append").option(
            _ATTEMPT_ID_KEY, secrets.randbits(31)
        ).parquet(self.path)

    def append_absent(
        self,
        df: DataFrame,
        key: Sequence[str] | None = None,
        among: DataFrame | None = None,
    ) -> None:
        """Append rows whose ``key`` (all columns by default) is not already in the table.

        Existing rows are never updated, and the write is skipped if the table exists and no rows are new.
        ``among`` filters the existing rows with a semi join before comparing, to avoid shuffling a large table.
        """
        if not self.exists():
            self.append(df)
            return
        existing_df = (
            self.read()
            if among is None
            else self.read().join(among, among.columns, "left_semi")
        )
        new_df = find_new_rows(self._conform(df), existing_df, key or self.schema.names)
        with ScratchDirectory(self.spark) as scratch:
            new_df = scratch.pin(new_df)
            if not new_df.isEmpty():
                self.append(new_df)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(self.schema.names).to(self.schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return self._conform(df).write

    def _empty(self) -> DataFrame:
        return create_local_df(self.spark, [], self.ddl)

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self._empty()
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(literal_path, paths))


class MonthlyTable(Table):
    """A table partitioned by the month of a date column, so that jobs access only the partitions they need.

    Months are passed as ``YYYY-MM-01`` strings; ``None`` selects rows with a null date.
    Writes rebalance by month to limit small files while splitting large partitions across tasks.
    """

    def __init__(self, spark: SparkSession, path: str, ddl: str, date_column: str):
        super().__init__(spark, path, ddl)
        self.date_column = date_column
        self._changes = f"{path}/_changes"

    def prepare(self) -> None:
        """Create the table if it does not exist, and replay staged changes left by an interrupted run."""
        if not self.exists():
            self._empty().write.parquet(self._folder(None))
        recovery_handlers = {
            "rewrite": self.overwrite_months,
            "append": self._append_rest,
        }
        for change_dir in self._files.entries(self._changes):
            markers = set(self._files.names(change_dir.path))
            if "finished" not in markers:
                for operation in markers & recovery_handlers.keys():
                    recovery_handlers[operation](
                        self._scan([f"{change_dir.path}/rows"])
                    )
                    self._files.touch(f"{change_dir.path}/finished")

    def months_of(self, df: DataFrame) -> set[str | None]:
        """Return the distinct months in ``df``. Their number is bounded by the calendar, so collecting is safe."""
        months = (
            df.select(self.date_column)
            .distinct()
            .select(self._month().alias(MONTH_COLUMN))
            .distinct()
        )
        return {
            row[0]
            for row in months.select(F.col(MONTH_COLUMN).cast("string")).collect()
        }

    def read_months(self, months: Collection[str | None]) -> DataFrame:
        """Read the given month partitions without listing the other partition directories."""
        return self._scan(self._stored_folders(months))

    def overwrite_months(self, df: DataFrame) -> None:
        """Overwrite the month partitions present in ``df``, which must not be derived from this table."""
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def clear_month(self, month: str | None) -> None:
        """Truncate a month partition, which the dynamic overwrite in :meth:`overwrite_months` cannot do."""
        self._empty().write.mode("overwrite").parquet(self._folder(month))

    def rewrite_months(self, df: DataFrame) -> None:
        """Overwrite the month partitions present in ``df`` when it is derived from this table.

        Spark deletes a partition before moving its replacement in, so a failure in between would lose the
        only copy. The new rows are therefore staged first, and :meth:`prepare` recovers from them.
        """
        self._apply_saved(df, "rewrite", self.overwrite_months)

    def append_whole(self, df: DataFrame) -> None:
        """Append distinct rows that a rerun could not recompute after a partial write.

        The rows are staged first, and after a failure :meth:`prepare` appends any that are missing.
        """
        self._apply_saved(df, "append", self.append)

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same ``key``, which must include the date column.

        ``df`` is evaluated more than once, so pass a materialized or cached DataFrame.
        """
        self.prepare()
        if partition_paths := self._stored_folders(self.months_of(df)):
            self.rewrite_months(
                find_new_rows(self._scan(partition_paths), df, key).unionByName(
                    self._conform(df)
                )
            )
        else:
            self.overwrite_months(df)

    def _apply_saved(
        self, df: DataFrame, operation: str, write_fn: Callable[[DataFrame], None]
    ) -> None:
        change_dir = ScratchFolder(self.spark, self._changes)
        staged_df = pin(self._conform(df), f"{change_dir.path}/rows")
        self._files.touch(f"{change_dir.path}/{operation}")
        write_fn(staged_df)
        change_dir.remove()

    def _append_rest(self, df: DataFrame) -> None:
        self.append(find_new_rows(df, self.read_months(self.months_of(df)), df.columns))

    def _stored_folders(self, months: Collection[str | None]) -> list[str]:
        return sorted(filter(self._files.exists, map(self._folder, months)))

    def _month(self) -> Column:
        return F.trunc(self.date_column, "month")

    def _folder(self, month: str | None) -> str:
        return f"{self.path}/{MONTH_COLUMN}={month or _NULL_PARTITION}"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        with_month_df = self._conform(df).withColumn(MONTH_COLUMN, self._month())
        return with_month_df.hint("rebalance", MONTH_COLUMN).write.partitionBy(
            MONTH_COLUMN
        )
