"""Initial load that builds the star schema from the publisher's full history in one pass.

Years of history always contain a few invalid rows, so unlike the file loader this job does not reject
whole months: it writes individual invalid rows to ``quarantined_rows``. The load is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.measures import first_match
from starload.functions.months import format_month
from starload.functions.text import industry_label
from starload.operators.facts import to_fact_schema
from starload.operators.keys import exceeds_limits
from starload.operators.members import geocoded_places
from starload.operators.observations import overlong_texts, parse_rows, typing_fault
from starload.plans.table_loads import log_files
from starload.schema import (
    CELL_KEY,
    FEED_FIELDS,
    INDUSTRIES,
    PROVINCES,
    VARIANTS,
    TableSpec,
)
from starload.scratch import ScratchDirectory
from starload.session import run_concurrently
from starload.sources.landing import CSV_SUFFIX
from starload.sources.warehouse import Warehouse


def validate_rows(source: DataFrame, places: DataFrame) -> DataFrame:
    """Parse and validate the complete rows that have an industry code.

    For invalid rows, the ``refused`` struct holds the source fields and the rejection ``reason``.
    """
    geo_lookup = geocoded_places(places).select(
        F.col("name").alias("geo"), exceeds_limits(PROVINCES).alias("overlong")
    )
    rejection_rules = {
        **{
            f"over-long {name}": text.isNotNull()
            for name, text in overlong_texts().items()
        },
        "place not located": F.col("overlong").isNull(),
        "over-long coordinates": F.col("overlong"),
    }
    rejection = F.when(F.col("reason").isNotNull(), F.struct(*FEED_FIELDS, "reason"))
    return (
        parse_rows(source.select(FEED_FIELDS))
        .filter(F.col("id_naics").isNotNull())
        .join(geo_lookup, "geo", "left")
        .withColumn("reason", F.coalesce(typing_fault(), first_match(rejection_rules)))
        .select(*CELL_KEY, "amount", "geo", "naics", rejection.alias("refused"))
    )


def earliest_members(
    valid_rows: DataFrame, places: DataFrame
) -> dict[TableSpec, DataFrame]:
    """Return each dimension's members with the earliest name per key, breaking ties by the smallest name."""

    def get_earliest_names(
        key_col: str,
        text_col: str,
        parse_name: Callable[[Column], Column] = lambda text: text,
    ) -> DataFrame:
        return (
            valid_rows.groupBy(
                F.col(key_col).alias("id"), F.col(text_col).alias("text")
            )
            .agg(F.min("sales_month").alias("sales_month"))
            .groupBy("id")
            .agg(
                F.min(
                    F.struct("sales_month", parse_name(F.col("text")).alias("name"))
                ).alias("first")
            )
            .select("id", "first.*")
            .withColumn("added_from", _delivery_name())
        )

    return {
        PROVINCES: get_earliest_names("id_province", "geo").join(
            geocoded_places(places), "name"
        ),
        INDUSTRIES: get_earliest_names("id_naics", "naics", industry_label),
        VARIANTS: get_earliest_names("variant", "variant"),
    }


def _delivery_name() -> Column:
    return F.concat(format_month(F.col("sales_month")), F.lit(CSV_SUFFIX))


def load_history(
    source: DataFrame,
    places: DataFrame,
    warehouse: Warehouse,
    loaded_at: datetime | None = None,
) -> None:
    """Load the full source history, logging each month as the delivery ``YYYY-MM.csv``.

    Raises ``FileExistsError`` if existing facts have a different or null file name, as they would be duplicated.
    """
    spark = warehouse.spark
    warehouse.prepare()
    existing_facts = warehouse.facts.read().withColumnRenamed(
        "date_sales", "sales_month"
    )
    if not existing_facts.filter(
        F.col("file_name").isNull() | ~F.col("file_name").eqNullSafe(_delivery_name())
    ).isEmpty():
        raise FileExistsError(
            f"{warehouse.path} already holds facts that no initial load wrote"
        )
    with ScratchDirectory(spark) as scratch:
        validated = scratch.pin(validate_rows(source, places))
        valid_rows = validated.filter(F.col("refused.reason").isNull())
        rejected_rows = validated.select("refused.*").filter(
            F.col("reason").isNotNull()
        )
        quarantined = rejected_rows.groupBy(rejected_rows.columns).agg(
            F.count("*").alias("n_rows")
        )
        monthly_files = (
            valid_rows.select("sales_month")
            .distinct()
            .select(_delivery_name().alias("file_name"))
        )

        def insert_new_members(spec: TableSpec, members: DataFrame) -> None:
            join_key = "name" if spec is VARIANTS else "id"
            new_members = scratch.pin(
                members.join(warehouse.tables[spec].read(), join_key, "left_anti")
            )
            if not new_members.isEmpty():
                warehouse.append_members(spec, new_members, ["name"])

        monthly_files, *_ = run_concurrently(
            spark,
            partial(scratch.pin, monthly_files),
            partial(warehouse.quarantined_rows.append_absent, quarantined, FEED_FIELDS),
            *(
                partial(insert_new_members, spec, members)
                for spec, members in earliest_members(valid_rows, places).items()
            ),
        )
        facts = to_fact_schema(
            valid_rows.withColumn("file_name", _delivery_name()),
            warehouse.variants.read(),
        )
        warehouse.append_facts(facts, monthly_files)
        log_files(warehouse, monthly_files, ["file_name"], loaded_at)
