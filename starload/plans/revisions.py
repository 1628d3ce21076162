"""A table of the current value for each cell key, upserted as the publisher issues revisions.

The fact table keeps every value ever delivered; this table exposes the latest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.facts import facts_with_variant_names
from starload.operators.files import FILE_ORDER
from starload.operators.observations import extract_observations
from starload.schema import CELL_KEY
from starload.scratch import ScratchDirectory
from starload.sources.tables import MonthlyTable

_MERGE_KEYS = ["date_sales", "id_province", "variant", "id_naics"]
_LINEAGE_COLUMNS = [*FILE_ORDER, "line_no"]
_CURRENT_VALUES_SCHEMA = (
    "date_sales date, id_province bigint, variant string, id_naics string, value double, "
    "previous_value double, file_name string, modified_at timestamp_ntz, line_no bigint"
)


class CurrentValues:
    """Tracks each cell's current ``value``, its source file, and its initial value (``previous_value``)."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = MonthlyTable(spark, path, _CURRENT_VALUES_SCHEMA, "date_sales")

    def start_from(self, facts: DataFrame, variants: DataFrame) -> None:
        """Initialise the table from existing facts. Facts are unordered, so each cell uses its maximum value."""
        initial_values = (
            facts_with_variant_names(facts, variants)
            .groupBy(CELL_KEY)
            .agg(F.max("value").alias("value"))
        )
        self.table.overwrite_months(
            initial_values.withColumnRenamed("sales_month", "date_sales").withColumns(
                {
                    "previous_value": F.col("value"),
                    **dict.fromkeys(_LINEAGE_COLUMNS, F.lit(None)),
                }
            )
        )

    def merge(self, landed_rows: DataFrame) -> None:
        """Upsert landed rows, keeping each key's last line from its latest file regardless of merge order.

        Rows are never deleted.
        """
        self.table.prepare()
        version = F.struct(*_LINEAGE_COLUMNS, "value")
        observations = extract_observations(landed_rows).withColumns(
            {"date_sales": F.col("sales_month"), "value": F.col("amount")}
        )
        with ScratchDirectory(self.table.spark) as scratch:
            updates = scratch.pin(
                observations.groupBy(_MERGE_KEYS).agg(F.max(version).alias("offer"))
            )
            if months := self.table.months_of(updates):
                # Initial values have null lineage columns. Nulls sort first, so any update takes precedence.
                merged = self.table.read_months(months).join(
                    updates, _MERGE_KEYS, "full"
                )
                latest = merged.withColumn("winner", F.greatest(version, "offer"))
                self.table.rewrite_months(
                    latest.select(*_MERGE_KEYS, "previous_value", "winner.*")
                )

    def read(self) -> DataFrame:
        """Read the table, adding a ``merge_action`` column that compares each cell with its initial value."""
        action = (
            F.when(F.col("previous_value").isNull(), "inserted")
            .when(F.col("previous_value") != F.col("value"), "updated")
            .otherwise("unchanged")
        )
        return (
            self.table.read()
            .drop("modified_at", "line_no")
            .withColumn("merge_action", action)
        )
