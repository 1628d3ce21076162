"""Correction jobs for loaded months: restatement, late-row backfill, and repair of earlier load errors.

Each job reads and writes only the partitions of the months that it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.measures import total
from starload.functions.months import file_period, format_month
from starload.functions.text import is_finite
from starload.operators.facts import resolve_keys, usable_facts
from starload.operators.files import FILE_ORDER, logged_periods
from starload.operators.keys import filter_by_months
from starload.operators.members import variant_ids
from starload.operators.observations import extract_observations
from starload.operators.skew import lookup
from starload.plans.table_loads import quarantine_facts
from starload.quality.audits import find_mislabelled_variants
from starload.schema import CELL_KEY, FACTS, SERIES_KEY
from starload.scratch import ScratchDirectory, checkpoint, pin
from starload.session import run_concurrently
from starload.sources.tables import MonthlyTable
from starload.sources.warehouse import Warehouse

# Placeholder file name for facts backfilled directly from the source.
BACKFILL = "late row backfill"


def restate_months(warehouse: Warehouse, landed_rows: DataFrame) -> None:
    """Overwrite the facts of each logged month with those from its latest redelivered file.

    ``landed_rows`` must include the file name and modification time. A file applies only to the month
    in its name, and only if it has an observation for that month. The new facts do not depend on the
    existing ones, so an interrupted run is safe to retry.
    """
    table = warehouse.facts
    table.prepare()
    redelivered = landed_rows.filter(
        F.col("ref_date") == file_period(F.col("file_name"))
    ).join(logged_periods(warehouse.log.read(), "ref_date"), "ref_date", "left_semi")
    with ScratchDirectory(warehouse.spark) as scratch:
        facts = extract_observations(redelivered).select(
            *FILE_ORDER, *CELL_KEY, "amount"
        )
        resolved = scratch.pin(resolve_keys(facts, warehouse.dimensions))
        latest_files = resolved.groupBy("date_sales").agg(
            F.max(F.struct(*FILE_ORDER))["file_name"].alias("file_name")
        )
        restated = filter_by_months(resolved, latest_files)
        valid_facts = restated.filter(F.col("reason").isNull())
        affected_months, overwritten_months, *_ = run_concurrently(
            warehouse.spark,
            lambda: table.months_of(resolved),
            lambda: table.months_of(valid_facts),
            lambda: table.overwrite_months(valid_facts.distinct()),
            lambda: quarantine_facts(warehouse, restated),
        )
        for month in affected_months - overwritten_months:
            table.clear_month(month)


def backfill_late_rows(warehouse: Warehouse, source: DataFrame) -> None:
    """Append late-arriving source rows for logged months in which their series has no valid fact yet.

    The incremental extract never revisits a month, so it misses values published later. Revisions to
    existing values are handled by :mod:`starload.plans.revisions` instead.
    """
    table = warehouse.facts
    table.prepare()
    logged_month_rows = source.join(
        logged_periods(warehouse.log.read(), "ref_date"), "ref_date", "left_semi"
    )
    facts = extract_observations(logged_month_rows).select(
        F.lit(BACKFILL).alias("file_name"), *CELL_KEY, "amount"
    )
    with ScratchDirectory(warehouse.spark) as scratch:
        resolved = scratch.pin(resolve_keys(facts, warehouse.dimensions))
        existing_facts = usable_facts(table.read_months(table.months_of(resolved)))
        existing_keys = existing_facts.select(
            *SERIES_KEY, F.col("sales_month").alias("date_sales")
        ).distinct()
        late_facts = (
            resolved.filter(F.col("reason").isNull())
            .distinct()
            .join(existing_keys, existing_keys.columns, "left_anti")
        )
        run_concurrently(
            warehouse.spark,
            lambda: table.append_whole(late_facts),
            lambda: quarantine_facts(warehouse, resolved),
        )


def repair_variant_ids(warehouse: Warehouse, source: DataFrame) -> DataFrame:
    """Relabel each (month, variant id) group of facts with the variant whose source values it matches best.

    Returns the relabelled groups: ``sales_month``, ``old_id``, ``new_id`` and ``n_rows``. All groups are
    evaluated before any update, so two ids can be swapped. A retry after an interruption first completes
    the pending rewrite, so it does not reverse the swap.
    """
    table = warehouse.facts
    variants = warehouse.variants.read()
    table.prepare()
    group_keys = ["sales_month", "id_seasonal"]
    mislabelled = find_mislabelled_variants(source, table.read(), variants).filter(
        "mislabelled"
    )
    id_lookup = variant_ids(variants).toDF("best_variant", "new_id")
    changes = pin(
        mislabelled.join(id_lookup, "best_variant").select(*group_keys, "new_id")
    )
    months = table.months_of(changes.withColumnRenamed("sales_month", "date_sales"))
    facts = table.read_months(months).withColumn(
        "sales_month", F.trunc("date_sales", "month")
    )
    report = pin(
        facts.groupBy(group_keys)
        .count()
        .join(changes, group_keys)
        .select(*group_keys, "new_id", "count")
    )
    if months:
        relabelled = lookup(
            facts, changes, group_keys, ["id_province", "id_naics", "value"], "left"
        )
        table.rewrite_months(
            relabelled.withColumn("id_seasonal", F.coalesce("new_id", "id_seasonal"))
        )
    return report.toDF("sales_month", "old_id", "new_id", "n_rows")


def repair_duplicates(table: MonthlyTable) -> DataFrame:
    """Deduplicate the fact table and return monthly row counts and totals, before and after."""
    table.prepare()
    value, row_count = F.col("value"), F.col("count")
    stats_before = checkpoint(
        table.read()
        .groupBy(FACTS.columns)
        .count()
        .groupBy(F.trunc("date_sales", "month").alias("date_sales"))
        .agg(
            F.sum(row_count).alias("rows_before"),
            total(value * row_count, is_finite(value)).alias("value_before"),
            (F.max(row_count) > 1).alias("repaired"),
        )
    )
    if months := table.months_of(stats_before.filter("repaired")):
        deduplicated = (
            table.read_months(months)
            .groupBy(FACTS.columns)
            .agg(F.min("file_name").alias("file_name"))
        )
        table.rewrite_months(deduplicated)
    stats_after = (
        table.read()
        .groupBy(F.trunc("date_sales", "month").alias("month"))
        .agg(
            F.count("*").alias("rows_after"),
            total(value, is_finite(value)).alias("value_after"),
        )
    )
    return stats_before.join(
        stats_after, F.col("date_sales").eqNullSafe(F.col("month"))
    ).select(
        F.coalesce(format_month(F.col("month")), F.lit("none")).alias("ref_month"),
        "rows_before",
        "rows_after",
        "value_before",
        "value_after",
        "repaired",
    )
