"""Entry points that fit each model to a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.models import forecast, imputation, sectors, shapes
from starload.sources.snapshot import Snapshot


def sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the forecast on the latest twelve months, returning forecasts alongside actuals."""
    return forecast.forecast(Snapshot(spark, folder).facts)


def withheld_value_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Impute withheld values, plus a holdout set of observed values for evaluation."""
    return imputation.impute(Snapshot(spark, folder).source)


def seasonal_shape_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group province-industry series into up to four clusters by seasonal profile."""
    snapshot = Snapshot(spark, folder)
    return shapes.cluster_profiles(
        shapes.seasonal_profiles(snapshot.facts, snapshot.variants)
    )


def label_sector_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a sector for every industry label with no match in the warehouse."""
    snapshot = Snapshot(spark, folder)
    return sectors.suggest_sectors(
        sectors.unknown_labels(snapshot.source, snapshot.industries),
        snapshot.industries,
    )
