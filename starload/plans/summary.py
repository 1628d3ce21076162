"""The dashboard's summary table by month, province, variant and sector, refreshed incrementally per file.

Incrementing the summary directly would double-count a file if the job failed before marking it as
processed. Instead, each file's subtotals are stored once in ``contributions``, and the affected
months are re-aggregated from that table. Facts are never rescanned, and every step is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.measures import total
from starload.functions.text import industry_sector
from starload.operators.facts import facts_with_variant_names
from starload.operators.keys import find_new_rows
from starload.operators.observations import extract_facts
from starload.scratch import ScratchDirectory
from starload.sources.tables import MonthlyTable, Table

_GROUP_KEYS = ["sales_month", "id_province", "variant", "sector"]
_TOTALS_SCHEMA = "sales_month date, id_province bigint, variant string, sector string, n_facts bigint, total_value double"


class SalesSummary:
    """The summary table under ``path``, with its per-file subtotals and the list of processed files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        summary_schema = f"{_TOTALS_SCHEMA}, n_new_facts bigint"
        self.table = MonthlyTable(
            spark, f"{path}/summary", summary_schema, "sales_month"
        )
        self.contributions = MonthlyTable(
            spark,
            f"{path}/contributions",
            f"{_TOTALS_SCHEMA}, file_name string",
            "sales_month",
        )
        self.folded_files = Table(spark, f"{path}/folded_files", "file_name string")

    def start_from(self, facts: DataFrame, variants: DataFrame) -> None:
        """Initialise the summary from existing facts, including duplicates. Their subtotals get a null file name."""
        self._contribute(
            facts_with_variant_names(facts, variants).withColumn(
                "file_name", F.lit(None).cast("string")
            )
        )

    def fold_in(self, landed_rows: DataFrame) -> None:
        """Add facts from unprocessed files to the summary and mark those files as processed."""
        new_rows = landed_rows.join(self.folded_files.read(), "file_name", "left_anti")
        facts = extract_facts(new_rows, "file_name").withColumnRenamed(
            "amount", "value"
        )
        self._contribute(facts.withColumn("sector", industry_sector(F.col("id_naics"))))
        self.folded_files.append_absent(new_rows.select("file_name").distinct())

    def _contribute(self, facts: DataFrame) -> None:
        subtotals = facts.groupBy("file_name", *_GROUP_KEYS).agg(
            F.count("*").alias("n_facts"), F.sum("value").alias("total_value")
        )
        with ScratchDirectory(self.spark) as scratch:
            subtotals = scratch.pin(subtotals)
            months = self.contributions.months_of(subtotals)
            existing_subtotals = self.contributions.read_months(months)
            self.contributions.append(
                find_new_rows(
                    subtotals, existing_subtotals, ["file_name", *_GROUP_KEYS]
                )
            )
            self.table.overwrite_months(
                self.contributions.read_months(months)
                .groupBy(_GROUP_KEYS)
                .agg(
                    F.sum("n_facts").alias("n_facts"),
                    F.sum("total_value").alias("total_value"),
                    total("n_facts", F.col("file_name").isNotNull()).alias(
                        "n_new_facts"
                    ),
                )
            )
