"""Entry points for running data quality checks on a snapshot folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from starload.operators import cleaning
from starload.quality import audits, landing, names, source
from starload.scratch import new_scratch_path, pin
from starload.sources import csv_uploads
from starload.sources.snapshot import Snapshot

logger = logging.getLogger(__name__)


def csv_upload_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the six feed fields of every readable upload. Record unreadable uploads in a table and log a warning."""
    uploads = Snapshot(spark, folder).uploads
    report_path = new_scratch_path(spark, "unreadable-uploads")
    if n_unreadable := pin(
        csv_uploads.find_unreadable_uploads(uploads), report_path
    ).count():
        logger.warning(
            "%d uploads are not readable; %s says why", n_unreadable, report_path
        )
    return csv_uploads.scan_uploads(uploads)


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each upload's header against the feed's six column names."""
    return csv_uploads.check_headers(Snapshot(spark, folder).uploads)


def clean_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated, complete rows of every landing file."""
    return cleaning.clean_rows(Snapshot(spark, folder).landed)


def incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the landed rows that cleaning drops as incomplete, with their missing fields."""
    return cleaning.incomplete_rows(Snapshot(spark, folder).landed.drop("status"))


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each landing file's rows at every cleaning stage."""
    snapshot = Snapshot(spark, folder)
    return landing.count_rows_by_stage(snapshot.listing, snapshot.landed)


def file_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five rows of every landing file, before and after cleaning."""
    return landing.preview_files(Snapshot(spark, folder).landed)


def pending_file_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the queue of pending files, oldest first."""
    snapshot = Snapshot(spark, folder)
    return landing.get_pending_files(snapshot.listing, snapshot.landed, snapshot.log)


def typed_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the month, keys, label and amount that the loader parses from each complete landed row."""
    return landing.parse_landed_rows(Snapshot(spark, folder).landed)


def new_member_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the new provinces, industries and variants in each pending file."""
    snapshot = Snapshot(spark, folder)
    return landing.find_new_members(snapshot.pending, snapshot.places, snapshot.star)


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find new dimension keys with conflicting names within a pending file."""
    snapshot = Snapshot(spark, folder)
    return landing.find_primary_key_violations(
        snapshot.pending, snapshot.places, snapshot.star
    )


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys of pending facts that are missing from the stored dimensions."""
    snapshot = Snapshot(spark, folder)
    return landing.find_foreign_key_violations(
        snapshot.pending, snapshot.places, snapshot.star
    )


def redelivered_file_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Count the facts in each landing file that repeat or revise those in older files."""
    snapshot = Snapshot(spark, folder)
    return landing.detect_redeliveries(snapshot.listing, snapshot.landed)


def type_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find source values that violate their warehouse column's type or length limit."""
    return source.find_type_violations(Snapshot(spark, folder).source)


def source_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each source column."""
    return source.profile_columns(Snapshot(spark, folder).source)


def conflicting_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find cells with conflicting amounts in the source."""
    return source.conflicting_values(Snapshot(spark, folder).source)


def missing_value_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often the publisher withholds values, which causes totals to be understated."""
    return source.compute_missing_value_rates(Snapshot(spark, folder).source)


def unmatched_places(spark: SparkSession, folder: str) -> DataFrame:
    """Find place names without valid coordinates and suggest likely corrections."""
    snapshot = Snapshot(spark, folder)
    return source.find_unmatched_places(snapshot.source, snapshot.places)


def dimension_name_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find source names that differ from the stored dimension names."""
    snapshot = Snapshot(spark, folder)
    return names.detect_name_drift(
        snapshot.source, snapshot.provinces, snapshot.industries
    )


def industry_name_history(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of industry labels and write it to a new table at ``target``."""
    history = names.build_label_history(Snapshot(spark, folder).source)
    return pin(history, target or new_scratch_path(spark, "industry-name-history"))


def warehouse_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the star schema's referential integrity, returning one row per dimension."""
    return audits.audit_integrity(Snapshot(spark, folder).star)


def month_load_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's load status, from the source through to the fact table."""
    snapshot = Snapshot(spark, folder)
    return audits.get_month_load_status(
        snapshot.source, snapshot.listing, snapshot.log, snapshot.facts
    )


def seasonal_id_mislabel_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each loaded month's facts have the correct variant id."""
    snapshot = Snapshot(spark, folder)
    return audits.find_mislabelled_variants(
        snapshot.source, snapshot.facts, snapshot.variants
    )


def source_warehouse_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the loaded facts with the current source, per month and province."""
    snapshot = Snapshot(spark, folder)
    return audits.reconcile_with_source(
        snapshot.source, snapshot.facts, snapshot.variants
    )
