"""Entry points for running reports on a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.reports import dashboard, industries, seasonal, series, sketches
from starload.scratch import new_scratch_path, pin
from starload.sources.snapshot import Snapshot


def dashboard_page_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the measures for the dashboard's main and sector pages."""
    return dashboard.compute_page_measures(Snapshot(spark, folder).star)


def sales_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth for every series."""
    return series.compute_growth(Snapshot(spark, folder).facts)


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive missing months in each series."""
    return series.find_gaps(Snapshot(spark, folder).facts)


def series_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Return every series with its missing months interpolated."""
    return series.fill_gaps(Snapshot(spark, folder).facts)


def sales_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Detect outliers in each series, such as unit errors."""
    return series.detect_outliers(Snapshot(spark, folder).facts)


def seasonal_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each industry's seasonal factors, as implied by the publisher's adjustment."""
    snapshot = Snapshot(spark, folder)
    return seasonal.compute_seasonal_factors(snapshot.facts, snapshot.variants)


def seasonal_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trend, seasonal index and adjusted value of every unadjusted point."""
    snapshot = Snapshot(spark, folder)
    return seasonal.decompose_series(snapshot.facts, snapshot.variants)


def adjusted_sales_raking(spark: SparkSession, folder: str) -> DataFrame:
    """Rake adjusted values to match each province's unadjusted annual total."""
    snapshot = Snapshot(spark, folder)
    return seasonal.rake_to_annual_totals(snapshot.facts, snapshot.variants)


def industry_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parent, root and depth of each industry code."""
    return industries.build_hierarchy(Snapshot(spark, folder).industries)


def non_overlapping_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly sales per province without double-counting nested codes or repeated loads."""
    return industries.compute_net_totals(Snapshot(spark, folder).facts)


def industry_additivity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each aggregate industry equals the sum of its direct children."""
    return industries.check_additivity(Snapshot(spark, folder).facts)


def approx_series_counts(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Estimate counts of reporting series from monthly sketches, which are written to a new table at ``target``."""
    monthly_sketches = sketches.build_monthly_series_sketches(
        Snapshot(spark, folder).source
    )
    return sketches.estimate_series_counts(
        pin(monthly_sketches, target or new_scratch_path(spark, "series-sketches"))
    )


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of sales per year, variant and sector."""
    return sketches.estimate_value_quantiles(Snapshot(spark, folder).facts)
