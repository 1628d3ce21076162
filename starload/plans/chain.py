"""End-to-end pipeline from the publisher's source file to the dashboard metrics."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starload.plans.extract import extract_months
from starload.plans.load import LoadReport, open_loader
from starload.reports.totals import monthly_province_sales
from starload.sources.database import Database


class RefreshResult(NamedTuple):
    """The extracted months, the load report and the resulting sales totals."""

    months: list[str]
    load: LoadReport
    sales: DataFrame


def refresh_dashboard(
    spark: SparkSession,
    source: str | DataFrame,
    start_month: str,
    landing_dir: str,
    lookup: str | DataFrame,
    warehouse: str | Database,
) -> RefreshResult:
    """Extract and load all new months, then sum unadjusted sales per month and province.

    The extract cursor determines which months are new, regardless of what other jobs have logged. After
    :func:`~starload.plans.extract.rewind_cursor`, rejected months are revalidated and months that were
    already loaded are skipped.
    """
    months = extract_months(
        spark, source, start_month, landing_dir, max_months=None, one_pass=True
    )
    loader = open_loader(
        spark, landing_dir, lookup, warehouse, by_name=True, ignore_log=True
    )
    report = loader.run()
    return RefreshResult(months, report, monthly_province_sales(loader.warehouse.star))
