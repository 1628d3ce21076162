"""Incremental extract that splits the publisher's full history into one CSV export per month.

Each month is written to ``<folder>/file_name=YYYY-MM.csv/`` as part files with a header row and all
source columns. The loader treats that directory as the delivery ``YYYY-MM.csv``. Rows are not cleaned.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starload.filesystem import FileSystem, literal_path
from starload.functions.measures import total
from starload.functions.months import (
    MONTH_PATTERN,
    file_period,
    is_month,
    month_number,
    month_to_date,
    next_month,
)
from starload.functions.text import amount
from starload.operators.cleaning import is_complete, missing_as_null
from starload.operators.keys import next_id, with_match
from starload.schema import FEED_HEADERS
from starload.scratch import ScratchDirectory, checkpoint, create_local_df
from starload.session import overridden
from starload.sources.csv_files import (
    CSV_OPTIONS,
    feed_writer,
    text_schema,
    with_field_names,
    written_in_place,
)
from starload.sources.landing import CSV_SUFFIX
from starload.sources.releases import read_monthly_source
from starload.sources.tables import Table

# Sentinel cursor value for an extract that has not exported anything yet.
NOT_STARTED = "0000-00"

# A backlog with more rows than this is exported in batches. Each batch may need a full source scan, so
# the batch size scales with the backlog to keep the number of batches bounded.
BATCH_ROWS = 1_000_000
_BATCH_FRACTION = 0.2
_SPLITS_PER_CORE = 12

_CURSOR_SCHEMA = "dest_folder string, start_month string, last_month string"
_CHECKPOINT_SCHEMA = "dest_folder string, last_month string, id bigint"
_CURRENT_FOLDER = "."


def export_months(
    df: DataFrame, folder: str, partition_cols: Sequence[str] = ()
) -> list[str]:
    """Export each month in ``df`` using dynamic partition overwrite and return the months written.

    Rows with an invalid ``ref_date`` are skipped. Output is partitioned by ``partition_cols``, then by month.
    The input is read once and not shuffled, so every task that reads rows of a month writes part of it.
    """
    valid_rows = df.filter(is_month(F.col("ref_date")))
    with_file_name = valid_rows.withColumn(
        "file_name", F.concat("ref_date", F.lit(CSV_SUFFIX))
    )
    output = written_in_place(with_file_name)
    observation = Observation()
    writer = feed_writer(
        output.observe(observation, F.collect_set("ref_date").alias("months")),
        *partition_cols,
        "file_name",
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(folder)
    return sorted(observation.get["months"])


def read_exports(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Read the output of :func:`export_months`, adding the ``ref_month`` of each export."""
    header = (
        *(FEED_HEADERS.get(name, name) for name in columns),
        *partition_cols,
        "file_name",
    )
    reader = spark.read.schema(text_schema(header)).options(
        **CSV_OPTIONS, multiLine=True
    )
    # Spark writes empty strings and nulls to the same default partition.
    df = with_field_names(reader.csv(literal_path(folder))).fillna(
        "", list(partition_cols)
    )
    return missing_as_null(df, columns).withColumn(
        "ref_month", file_period(F.col("file_name"))
    )


def export_summary(source: DataFrame, exported: DataFrame) -> DataFrame:
    """Return row counts and totals per exported month, with source rows lacking a valid month under ``none``."""
    undated = source.filter(~F.coalesce(is_month(F.col("ref_date")), F.lit(False)))
    combined = exported.select("ref_month", *source.columns).unionByName(
        undated.withColumn("ref_month", F.lit("none"))
    )
    return combined.groupBy("ref_month").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_complete()).alias("complete_rows"),
        total(amount(F.col("value"))).alias("total_amount"),
    )


def target_month() -> Column:
    """Return the next month to export for a cursor, or null if it is not a valid month."""
    start = F.col("start_month")
    last = F.col("last_month")
    target = F.when(last == NOT_STARTED, start).otherwise(next_month(last))
    return F.when(is_month(target), target)


def due_months(
    source: DataFrame,
    cursors: DataFrame,
    max_months: int | None = None,
    skip_gaps: bool = False,
) -> DataFrame:
    """Return the months due for export per cursor, as ``dest_folder`` and ``ref_date``.

    Each cursor advances from its target month until the first gap in the source, or through all later
    months with ``skip_gaps``. The rows per cursor are bounded by the number of calendar months.
    """
    source_months = (
        source.select("ref_date").distinct().filter(is_month(F.col("ref_date")))
    )
    months = sorted(row.ref_date for row in source_months.collect())
    pending_months = F.filter(
        F.lit(months).cast("array<string>"), lambda month: month >= F.col("target")
    )
    due = cursors.withColumn("target", target_month()).select(
        "*", F.posexplode(pending_months).alias("step", "ref_date")
    )
    if not skip_gaps:
        month_offset = month_number(month_to_date(F.col("ref_date"))) - month_number(
            month_to_date(F.col("target"))
        )
        due = due.filter(month_offset == F.col("step"))
    if max_months is not None:
        due = due.filter(F.col("step") < max_months)
    return due.select("dest_folder", "ref_date")


def extract_backlog(source: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return each cursor's target month and the number of months and rows that are due or blocked by a gap."""
    row_counts = checkpoint(source.groupBy("ref_date").count())
    contiguous_months = due_months(row_counts, cursors)
    is_due = F.col("due")
    backlog = (
        with_match(
            due_months(row_counts, cursors, skip_gaps=True), contiguous_months, "due"
        )
        .join(row_counts, "ref_date")
        .groupBy("dest_folder")
        .agg(
            F.count_if(is_due).alias("months_due"),
            total("count", is_due).alias("rows_due"),
            F.count_if(~is_due).alias("months_stuck"),
            total("count", ~is_due).alias("rows_stuck"),
        )
    )
    targets = cursors.select("dest_folder", target_month().alias("target_month"))
    return targets.join(backlog, "dest_folder", "left").fillna(0)


def _count_pending_rows_by_month(
    source: DataFrame, cursors: DataFrame
) -> dict[str, int]:
    """Count rows per month from the earliest cursor target onwards. Only one row per month is collected."""
    earliest_target = cursors.agg(F.min(target_month())).first()[0]
    pending_rows = source.filter(
        (F.col("ref_date") >= F.lit(earliest_target)) & is_month(F.col("ref_date"))
    )
    return dict(pending_rows.groupBy("ref_date").count().collect())


def _batch_months(row_counts: Mapping[str, int]) -> list[list[str]]:
    """Group months into consecutive batches by row count. Only a single-month batch can exceed the size limit."""
    max_batch_rows = max(BATCH_ROWS, sum(row_counts.values()) * _BATCH_FRACTION)
    batches, rows_in_batch = [], 0
    for month, row_count in sorted(row_counts.items()):
        if not batches or rows_in_batch + row_count > max_batch_rows:
            batches.append([])
            rows_in_batch = 0
        batches[-1].append(month)
        rows_in_batch += row_count
    return batches


class IncrementalExtract:
    """An incremental extract that writes to ``folder`` and checkpoints its progress in ``folder/_cursors``.

    ``initial_cursors`` (``dest_folder``, ``start_month``, ``last_month``) gives each cursor's position until
    its first checkpoint. With ``fan_out``, each cursor exports to its own ``folder/dest_folder=<name>``, and
    all share a single read of each month. Otherwise a single cursor exports directly to ``folder``.
    """

    def __init__(self, folder: str, initial_cursors: DataFrame, fan_out: bool = False):
        self.spark = initial_cursors.sparkSession
        self.folder = str(folder).rstrip("/")
        self._starts = initial_cursors
        self._below = ["dest_folder"] if fan_out else []
        # Checkpoints are appended, so an interruption cannot leave a partial update. The highest id is current.
        self._saves = Table(
            self.spark, f"{self.folder}/_cursors/saved", _CHECKPOINT_SCHEMA
        )

    def cursors(self) -> DataFrame:
        """Return the current position of each cursor."""
        history = self._starts.unionByName(self._saves.read(), allowMissingColumns=True)
        latest = F.max(F.struct("id", "last_month"))["last_month"]
        return history.groupBy("dest_folder").agg(
            F.max("start_month").alias("start_month"), latest.alias("last_month")
        )

    def run(
        self,
        source: DataFrame,
        max_months: int | None = None,
        skip_gaps: bool = False,
        one_pass: bool = False,
    ) -> list[str]:
        """Export the due months, advance the cursors, and return the exported months.

        A large backlog is exported in batches, with a checkpoint after each. If a run is interrupted between
        export and checkpoint, the next run simply overwrites that batch. ``one_pass`` exports the backlog as
        a single batch, which needs fewer source scans but leaves more to reprocess after an interruption.
        """
        FileSystem(self.spark, self.folder).make_folder(self.folder)
        cursors, row_counts = self.cursors(), {}
        if max_months == 1 and not skip_gaps:
            # No pre-scan needed: the cursors determine the month, and the export reports whether it had rows.
            due = cursors.select(
                "dest_folder", target_month().alias("ref_date")
            ).dropna()
        else:
            row_counts = _count_pending_rows_by_month(source, cursors)
            source_months = create_local_df(
                self.spark, row_counts.items(), "ref_date string, n_rows bigint"
            )
            due = due_months(source_months, cursors, max_months, skip_gaps)
        with ScratchDirectory(self.spark) as scratch:
            due = scratch.pin(due)
            if not (destination_counts := due.groupBy("ref_date").count().collect()):
                return []
            backlog = {
                month: row_counts.get(month, 0) * count
                for month, count in destination_counts
            }
            batches = [sorted(backlog)] if one_pass else _batch_months(backlog)
            # The months may be clustered in a small part of the source; smaller splits keep all cores busy.
            min_splits = _SPLITS_PER_CORE * self.spark.sparkContext.defaultParallelism
            scan_conf = (
                {"spark.sql.files.minPartitionNum": str(min_splits)}
                if sum(backlog.values()) > BATCH_ROWS
                else {}
            )
            with overridden(self.spark, scan_conf):
                return [
                    month
                    for batch in batches
                    for month in self._export(source, due, batch)
                ]

    def _export(self, source: DataFrame, due: DataFrame, batch: list[str]) -> list[str]:
        """Export a batch of months to the destinations for which they are due, and advance those cursors."""
        # Filter on literal months so the predicate can be pushed down to the scan, before any join.
        df = source.filter(F.col("ref_date").isin(batch))
        if self._below:
            df = df.join(due, "ref_date").select(*source.columns, *self._below)
        if months := export_months(df, self.folder, self._below):
            exported = due.filter(F.col("ref_date").isin(months))
            self.save_cursors(
                exported.groupBy("dest_folder").agg(
                    F.max("ref_date").alias("last_month")
                )
            )
        return months

    def save_cursors(self, cursors: DataFrame) -> None:
        self._saves.append(
            cursors.withColumn("id", F.lit(next_id(self._saves.read().dropna())))
        )

    def exported(self, columns: Sequence[str]) -> DataFrame:
        """Read the exported rows using the given source columns."""
        return read_exports(self.spark, self.folder, columns, self._below)

    def progress(self, columns: Sequence[str]) -> DataFrame:
        """Return the row count of each export with its destination's current cursor position."""
        counts = (
            self.exported(columns)
            .groupBy(*self._below, "ref_month")
            .agg(F.count("*").alias("n_rows"))
        )
        if not self._below:
            counts = counts.withColumn("dest_folder", F.lit(_CURRENT_FOLDER))
        return counts.join(self.cursors(), "dest_folder").select(
            "dest_folder",
            "ref_month",
            "n_rows",
            F.col("last_month").alias("final_cursor"),
        )


def extract_months(
    spark: SparkSession,
    source: str | DataFrame,
    start_month: str,
    folder: str,
    max_months: int | None = 1,
    skip_gaps: bool = False,
    one_pass: bool = False,
) -> list[str]:
    """Export the source's next month to ``folder``, checkpoint the cursor, and return the exported months.

    ``source`` is a CSV file with a header row or a DataFrame. ``start_month`` applies only until the first
    export. ``max_months=None`` exports all due months. Unless ``skip_gaps`` is set, a month with no rows
    blocks the extract until it is published. For ``one_pass``, see :meth:`IncrementalExtract.run`.
    """
    _require_month(start_month)
    job = _single_cursor_extract(spark, folder, start_month)
    return job.run(read_monthly_source(spark, source), max_months, skip_gaps, one_pass)


def rewind_cursor(
    spark: SparkSession, folder: str, last_month: str = NOT_STARTED
) -> None:
    """Rewind the cursor of :func:`extract_months` so that ``last_month`` is the last exported month.

    The next run re-exports later months, for example to pick up the publisher's corrections.
    """
    if last_month != NOT_STARTED:
        _require_month(last_month)
    job = _single_cursor_extract(spark, folder, None)
    if last_month > (current := job.cursors().first().last_month):
        raise ValueError(
            f"the cursor of {folder} stands at {current}, and cannot be set back to {last_month}"
        )
    job.save_cursors(
        create_local_df(spark, [(_CURRENT_FOLDER, None, last_month)], _CURSOR_SCHEMA)
    )


def _single_cursor_extract(
    spark: SparkSession, folder: str, start_month: str | None
) -> IncrementalExtract:
    return IncrementalExtract(
        folder,
        create_local_df(
            spark, [(_CURRENT_FOLDER, start_month, NOT_STARTED)], _CURSOR_SCHEMA
        ),
    )


def _require_month(text: str) -> None:
    if not re.fullmatch(MONTH_PATTERN, text):
        raise ValueError(f"a month must be written YYYY-MM, not {text!r}")
