"""Trial runs of the batch jobs on a snapshot.

Each function runs one job in a new folder under ``spark.checkpoint.dir``, on a copy of the tables
that it changes, and returns the job's output. The snapshot itself is never modified.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.files import csv_files
from starload.plans import corrections, extract, table_loads
from starload.plans.chain import refresh_dashboard
from starload.plans.initial_load import load_history
from starload.plans.revisions import CurrentValues
from starload.plans.summary import SalesSummary
from starload.plans.uploads import UploadStage
from starload.schema import FACTS, FILE_LOG, INDUSTRIES, PROVINCES, VARIANTS, TableSpec
from starload.scratch import new_scratch_path
from starload.sources.snapshot import Snapshot
from starload.sources.warehouse import Warehouse

# Fixed load timestamp for the file log, so that trial runs are comparable.
TRIAL_TIME = datetime(2025, 3, 1)


def create_trial_warehouse(snapshot: Snapshot, *specs: TableSpec) -> Warehouse:
    """Create a scratch warehouse with copies of the given snapshot tables (all five by default)."""
    warehouse = Warehouse(snapshot.spark, new_scratch_path(snapshot.spark, "warehouse"))
    return warehouse.import_tables(snapshot.warehouse_tables(*specs))


def create_trial_extract(snapshot: Snapshot) -> extract.IncrementalExtract:
    """Create an incremental extract that starts from the snapshot's cursors."""
    return extract.IncrementalExtract(
        new_scratch_path(snapshot.spark, "extract"), snapshot.cursors, fan_out=True
    )


def month_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Export the next month for every cursor and return the exported rows with the saved cursor position."""
    snapshot = Snapshot(spark, folder)
    source = snapshot.source
    job = create_trial_extract(snapshot)
    job.run(source, max_months=1)
    exported = job.exported(source.columns).join(job.cursors(), "dest_folder")
    return exported.select("dest_folder", "last_month", *source.columns)


def extract_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cursor's export backlog, including how much is blocked by a missing month."""
    snapshot = Snapshot(spark, folder)
    return extract.extract_backlog(snapshot.source, snapshot.cursors)


def month_export_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Export all months at once and return row counts and totals per export."""
    source = Snapshot(spark, folder).source
    export_path = new_scratch_path(spark, "exports")
    extract.export_months(source, export_path)
    return extract.export_summary(
        source, extract.read_exports(spark, export_path, source.columns)
    )


def source_to_dashboard(
    spark: SparkSession, folder: str, start_month: str = "2022-01"
) -> DataFrame:
    """Extract and load from ``start_month`` onwards and return unadjusted sales per month and province."""
    snapshot = Snapshot(spark, folder)
    landing_path = new_scratch_path(spark, "landing")
    warehouse_path = create_trial_warehouse(snapshot).path
    return refresh_dashboard(
        spark,
        snapshot.source,
        start_month,
        landing_path,
        snapshot.places,
        warehouse_path,
    ).sales


def csv_upload_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the raw uploads and return the outcome and staged total of each."""
    stage = UploadStage(spark, new_scratch_path(spark, "uploads"))
    stage.load(Snapshot(spark, folder).uploads)
    return stage.report()


def dim_province_load(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new provinces from the pending files and return the updated dimension."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_trial_warehouse(snapshot, PROVINCES)
    table_loads.load_provinces(warehouse, snapshot.pending, snapshot.places)
    return warehouse.provinces.read()


def dim_naics_load(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new industries from the pending files and return the updated dimension."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_trial_warehouse(snapshot, INDUSTRIES)
    table_loads.load_industries(warehouse, snapshot.pending)
    return warehouse.industries.read()


def dim_seasonal_adjustment_load(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new seasonal variants from the pending files and return the updated dimension."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_trial_warehouse(snapshot, VARIANTS)
    table_loads.load_variants(warehouse, snapshot.pending)
    return warehouse.variants.read()


def fact_sales_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append facts from the pending files without loading dimensions and return the updated fact table."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_trial_warehouse(snapshot, FACTS, PROVINCES, INDUSTRIES, VARIANTS)
    table_loads.append_facts(warehouse, snapshot.pending)
    return warehouse.facts.read().select(FACTS.columns)


def held_back_fact_release(spark: SparkSession, folder: str) -> DataFrame:
    """Load pending facts before their dimensions, release the deferred facts, and return the status of each."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_trial_warehouse(snapshot, FACTS, PROVINCES, INDUSTRIES, VARIANTS)
    table_loads.append_facts(warehouse, snapshot.pending)
    table_loads.load_members(warehouse, snapshot.pending, snapshot.places)
    # Release twice to show that the operation is idempotent.
    for _ in range(2):
        table_loads.release_deferred_facts(warehouse)
    return table_loads.get_deferred_fact_status(warehouse)


def file_log_load(
    spark: SparkSession, folder: str, loaded_at: datetime | None = TRIAL_TIME
) -> DataFrame:
    """Log the pending files, oldest first, and return the updated file log."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_trial_warehouse(snapshot, FILE_LOG)
    table_loads.log_files(warehouse, csv_files(snapshot.listing), loaded_at=loaded_at)
    return warehouse.log.read()


def month_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Restate loaded months from their latest pending redelivery and return the updated fact table."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_trial_warehouse(snapshot)
    corrections.restate_months(warehouse, snapshot.pending)
    return warehouse.facts.read().select(FACTS.columns)


def late_row_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill late-arriving source rows into loaded months and return the inserted facts."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_trial_warehouse(snapshot)
    corrections.backfill_late_rows(warehouse, snapshot.source)
    return (
        warehouse.facts.read()
        .filter(F.col("file_name") == corrections.BACKFILL)
        .select(FACTS.columns)
    )


def duplicate_fact_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the fact table and return monthly row counts and totals, before and after."""
    return corrections.repair_duplicates(
        create_trial_warehouse(Snapshot(spark, folder), FACTS).facts
    )


def seasonal_id_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Correct mislabelled variant ids in the affected months and return the updated fact table."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_trial_warehouse(snapshot, FACTS, VARIANTS)
    corrections.repair_variant_ids(warehouse, snapshot.source)
    return warehouse.facts.read().select(FACTS.columns)


def fact_revision_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the pending files and return the current value for each cell key."""
    snapshot = Snapshot(spark, folder)
    current_values = CurrentValues(spark, new_scratch_path(spark, "current"))
    current_values.start_from(snapshot.facts, snapshot.variants)
    current_values.merge(snapshot.pending)
    return current_values.read()


def sales_summary_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the existing facts, apply the pending files incrementally, and return the updated summary."""
    snapshot = Snapshot(spark, folder)
    summary = SalesSummary(spark, new_scratch_path(spark, "summary"))
    summary.start_from(snapshot.facts, snapshot.variants)
    summary.fold_in(snapshot.pending)
    return summary.table.read()
