"""Warehouse audits: referential integrity, load log consistency and source reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.measures import first_match, total
from starload.functions.months import file_period, format_month, month_to_date
from starload.operators.facts import facts_with_variant_names, usable_facts
from starload.operators.files import pending_files
from starload.operators.keys import (
    exceeds_limits,
    filter_by_months,
    select_dimension_names,
)
from starload.operators.observations import extract_observations
from starload.schema import CELL_KEY, INDUSTRIES, PROVINCES, VARIANTS, Star, TableSpec
from starload.scratch import checkpoint


def audit_integrity(star: Star) -> DataFrame:
    """Count null, orphan and matched fact keys, unused or over-long members, and duplicate names per dimension."""

    def audit_dimension(
        dimension: str, members: DataFrame, spec: TableSpec, foreign_key: str
    ) -> DataFrame:
        fact_counts = star.facts.groupBy(F.col(foreign_key).alias("id")).count()
        flagged_members = members.select(
            "id", "name", exceeds_limits(spec).alias("overlong")
        )
        is_member = F.col("overlong").isNotNull()
        has_id = F.col("id").isNotNull()
        metrics = {
            "null_keys": total("count", ~has_id),
            "orphan_facts": total("count", has_id & ~is_member),
            "matched_facts": total("count", is_member),
            "n_members": F.count_if(is_member),
            "unused_members": F.count_if(F.col("count").isNull()),
            "overlong_members": F.count_if("overlong"),
        }
        by_name = (
            fact_counts.join(flagged_members, "id", "full")
            .groupBy("name")
            .agg(*(metrics[name].alias(name) for name in metrics))
        )
        return by_name.agg(
            F.lit(dimension).alias("dimension"),
            *(total(name).alias(name) for name in metrics),
            F.count_if(F.col("name").isNotNull() & (F.col("n_members") > 1)).alias(
                "shared_names"
            ),
        )

    return (
        audit_dimension("province", star.provinces, PROVINCES, "id_province")
        .unionByName(audit_dimension("naics", star.industries, INDUSTRIES, "id_naics"))
        .unionByName(audit_dimension("variant", star.variants, VARIANTS, "id_seasonal"))
    )


def get_month_load_status(
    source: DataFrame, listing: DataFrame, log: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return each calendar month's load status across the source, landing folder, log and fact table."""
    month_text = F.col("key")
    stages: dict[str, tuple[DataFrame, Column, Column]] = {
        "source_rows": (source, F.col("ref_date"), month_to_date(month_text)),
        "pending_files": (
            pending_files(listing, log),
            file_period(F.col("file_name")),
            month_to_date(month_text),
        ),
        "log_rows": (log, F.col("date_sales"), month_to_date(month_text)),
        "n_facts": (facts, F.col("date_sales"), F.trunc("key", "month")),
    }
    stage_counts = (
        df.groupBy(key.alias("key"))
        .count()
        .select(month.alias("sales_month"), F.lit(name).alias("station"), "count")
        for name, (df, key, month) in stages.items()
    )
    # Checkpoint because this is read twice: for the calendar's date range and for its counts.
    monthly_counts = checkpoint(
        reduce(DataFrame.unionByName, stage_counts)
        .groupBy("sales_month")
        .agg(*(total("count", F.col("station") == name).alias(name) for name in stages))
    )
    month_range = F.sequence(
        F.min("sales_month"), F.max("sales_month"), F.expr("INTERVAL 1 MONTH")
    )
    calendar = monthly_counts.agg(month_range.alias("months")).select(
        F.explode("months").alias("sales_month")
    )
    is_logged = F.col("log_rows") > 0
    has_facts = F.col("n_facts") > 0
    state_conditions = {
        "logged_twice": F.col("log_rows") > 1,
        "loaded": is_logged & has_facts,
        "logged_empty": is_logged,
        "unlogged": has_facts,
        "waiting": F.col("pending_files") > 0,
        "not_extracted": F.col("source_rows") > 0,
        "gap": F.lit(True),
    }
    return (
        calendar.join(monthly_counts, "sales_month", "left")
        .fillna(0)
        .withColumn("load_state", first_match(state_conditions))
    )


def _filter_to_common_months(
    source: DataFrame, stored_facts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return source observations and usable facts, restricted to months present in both inputs.

    The month lists are cheap to compute, and filtering on them avoids parsing and shuffling other months.
    """
    stored_months = (
        stored_facts.select("sales_month")
        .distinct()
        .select(format_month(F.col("sales_month")).alias("ref_date"))
    )
    source_months = (
        source.select("ref_date")
        .distinct()
        .select(month_to_date(F.col("ref_date")).alias("sales_month"))
    )
    observations = extract_observations(filter_by_months(source, stored_months)).select(
        *CELL_KEY, F.col("amount").alias("value")
    )
    return observations, filter_by_months(stored_facts, source_months.distinct())


def find_mislabelled_variants(
    source: DataFrame, facts: DataFrame, variants: DataFrame
) -> DataFrame:
    """Find the source variant that best matches the stored values for each month and variant id.

    A loader that assigns variant ids per file swaps them whenever a file lists the variants in a
    different order. Matching stored values against the source detects these swaps.
    """
    observations, stored_facts = _filter_to_common_months(source, usable_facts(facts))
    join_keys = ["sales_month", "id_province", "id_naics", "value"]
    group_keys = ["sales_month", "id_seasonal"]
    stored_facts = stored_facts.select(*join_keys, "id_seasonal").distinct()
    best_match = F.min(F.struct((-F.col("count")).alias("misses"), "variant"))
    matches = (
        stored_facts.join(observations.distinct(), join_keys)
        .groupBy(*group_keys, "variant")
        .count()
        .join(
            select_dimension_names(variants, "id_seasonal", "stored_name"),
            "id_seasonal",
            "left",
        )
        .groupBy(*group_keys, "stored_name")
        .agg(
            total("count", F.col("variant") == F.col("stored_name")).alias(
                "stored_matches"
            ),
            best_match["variant"].alias("best_variant"),
            (-best_match["misses"]).alias("best_matches"),
        )
    )
    return (
        stored_facts.groupBy(group_keys)
        .agg(F.count("*").alias("n_facts"))
        .join(matches, group_keys)
        .withColumn("mislabelled", F.col("best_matches") > F.col("stored_matches"))
    )


def reconcile_with_source(
    source: DataFrame, facts: DataFrame, variants: DataFrame
) -> DataFrame:
    """Compare source and warehouse cell by cell, with totals per province for each month they share.

    The two sides are unioned and aggregated rather than joined, so a cell's values never have to be
    buffered together, however many it has.
    """
    observations, stored_facts = _filter_to_common_months(
        source, facts_with_variant_names(facts, variants)
    )
    in_source = F.col("in_source")
    in_store = F.col("in_store")
    values_match = F.col("agreed")
    month_window = Window.partitionBy("sales_month")
    return (
        observations.withColumn("published", F.lit(True))
        .unionByName(
            stored_facts.select(*CELL_KEY, "value", F.lit(False).alias("published"))
        )
        .groupBy(*CELL_KEY, "value")
        .agg(
            F.max("published").alias("in_source"),
            (~F.min("published")).alias("in_store"),
        )
        .groupBy(CELL_KEY)
        .agg(
            F.max(in_source).alias("in_source"),
            F.max(in_store).alias("in_store"),
            F.min(in_source & in_store).alias("agreed"),
            total("value", in_source).alias("source_value"),
            total("value", in_store).alias("stored_value"),
        )
        .groupBy("sales_month", "id_province")
        .agg(
            F.count_if(values_match).alias("equal_cells"),
            F.count_if(in_source & in_store & ~values_match).alias("differing_cells"),
            F.count_if(~in_store).alias("source_only_cells"),
            F.count_if(~in_source).alias("stored_only_cells"),
            F.sum("source_value").alias("source_value"),
            F.sum("stored_value").alias("stored_value"),
            F.max(in_source).alias("in_source"),
            F.max(in_store).alias("in_store"),
        )
        .withColumn(
            "shared_month",
            F.max(in_source).over(month_window) & F.max(in_store).over(month_window),
        )
        .filter("shared_month")
        .drop("in_source", "in_store", "shared_month")
    )
