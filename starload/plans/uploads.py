"""Load raw CSV uploads with varying layouts into a staging table of typed facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.measures import first_match
from starload.functions.months import file_period
from starload.operators.cleaning import is_complete
from starload.operators.observations import (
    is_observation,
    overlong_texts,
    parse_fields,
    typing_fault,
)
from starload.schema import CELL_KEY
from starload.scratch import ScratchDirectory
from starload.sources.csv_uploads import parse_upload_records
from starload.sources.tables import Table

_FACTS_SCHEMA = "path string, sales_month date, id_province bigint, variant string, id_naics string, amount double"


def _parse_records(uploads: DataFrame) -> DataFrame:
    """Parse each record, with its file-level ``problem`` and any row-level ``fault`` that rejects the file."""
    row_error = F.coalesce(
        typing_fault(), F.when(overlong_texts()["code"].isNotNull(), "over-long code")
    )
    return (
        parse_upload_records(uploads)
        .withColumn("complete", is_complete())
        .transform(parse_fields)
        .select(
            "path",
            "problem",
            "complete",
            F.when(F.col("complete"), row_error).alias("fault"),
            *CELL_KEY,
            "amount",
        )
    )


def _get_upload_outcomes(records: DataFrame) -> DataFrame:
    file_error = F.min("problem")
    row_error = F.min("fault")
    outcome = first_match(
        {
            "unreadable": file_error.isNotNull(),
            "invalid": row_error.isNotNull(),
            "loaded": F.lit(True),
        }
    )
    validation_results = records.select("path", "problem", "fault").distinct()
    return validation_results.groupBy("path").agg(
        outcome.alias("outcome"), F.coalesce(file_error, row_error).alias("reason")
    )


class UploadStage:
    """Staging tables under ``path``: the loaded ``facts`` and the ``outcomes`` of all uploads, with failure reasons."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.facts = Table(spark, f"{path}/facts", _FACTS_SCHEMA)
        self.outcomes = Table(
            spark, f"{path}/outcomes", "path string, outcome string, reason string"
        )

    def load(self, uploads: DataFrame) -> None:
        """Stage the uploads that have no outcome yet. One invalid row rejects the whole file."""
        with ScratchDirectory(self.spark) as scratch:
            records = scratch.pin(
                _parse_records(uploads.join(self.outcomes.read(), "path", "left_anti"))
            )
            outcomes = scratch.pin(_get_upload_outcomes(records))
            loaded_paths = outcomes.filter(F.col("outcome") == "loaded").select("path")
            facts = (
                records.filter(F.col("complete") & is_observation())
                .select("path", *CELL_KEY, "amount")
                .distinct()
            )
            if not outcomes.isEmpty():
                self.facts.append_absent(
                    facts.join(loaded_paths, "path"), among=loaded_paths
                )
                self.outcomes.append(outcomes)

    def report(self) -> DataFrame:
        """Return one row per upload with its outcome and the count and sum of its staged facts."""
        by_upload = self.facts.read().groupBy("path")
        staged_totals = by_upload.agg(
            F.count("*").alias("n_facts"), F.sum("amount").alias("total_value")
        )
        return (
            self.outcomes.read()
            .join(staged_totals, "path", "left")
            .withColumn("file_name", F.substring_index("path", "/", -1))
            .withColumn("period", file_period(F.col("file_name")))
            .select("path", "file_name", "period", "outcome", "n_facts", "total_value")
            .fillna(0)
        )
