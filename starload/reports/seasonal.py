"""Seasonal patterns, both implied by the publisher's adjustment and estimated from unadjusted data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.measures import safe_ratio, array_sum
from starload.functions.months import month_number
from starload.operators.facts import paired_points, monthly_points, facts_for_variants
from starload.schema import UNADJUSTED

_MONTHS = range(1, 13)


def compute_seasonal_factors(facts: DataFrame, variants: DataFrame) -> DataFrame:
    """Compute the ratio of unadjusted to adjusted sales per industry and calendar month, where both exist."""
    return (
        paired_points(facts, variants)
        .groupBy("id_naics", F.month("sales_month").alias("month_of_year"))
        .agg(
            F.count("*").alias("n_pairs"),
            F.sum("unadjusted").alias("unadjusted_value"),
            F.sum("adjusted").alias("adjusted_value"),
        )
        .withColumn(
            "seasonal_factor",
            safe_ratio(F.col("unadjusted_value"), F.col("adjusted_value")),
        )
    )


def decompose_series(facts: DataFrame, variants: DataFrame) -> DataFrame:
    """Apply classical multiplicative decomposition to each unadjusted series.

    The trend is the centred 2x12 moving average. A month's seasonal index is its mean ratio to the trend,
    normalized so that the twelve indices average one. Dividing by the index gives the adjusted value.
    """
    series_key = ["id_province", "id_naics"]
    series_window = Window.partitionBy(series_key).orderBy("month_no")
    # Months are unique within a series, so thirteen rows whose endpoints are twelve months apart have no gaps.
    is_contiguous = (
        F.lead("month_no", 6).over(series_window)
        - F.lag("month_no", 6).over(series_window)
        == 12
    )
    edge_sum = F.lag("value", 6).over(series_window) + F.lead("value", 6).over(
        series_window
    )
    trend = F.when(
        is_contiguous,
        (F.sum("value").over(series_window.rowsBetween(-5, 5)) + edge_sum / 2) / 12,
    )
    means = F.array(
        *(
            F.avg(F.when(F.col("month_of_year") == month, F.col("to_trend")))
            for month in _MONTHS
        )
    )
    return (
        monthly_points(facts_for_variants(facts, variants, UNADJUSTED))
        .withColumns(
            {
                "month_no": month_number(F.col("sales_month")),
                "month_of_year": F.month("sales_month"),
            }
        )
        .withColumn("trend", trend)
        .withColumn("to_trend", safe_ratio(F.col("value"), F.col("trend")))
        .groupBy(series_key)
        .agg(
            F.collect_list(F.struct("sales_month", "value", "trend")).alias("points"),
            means.alias("means"),
        )
        .withColumn("level", array_sum(F.col("means")) / 12)
        .select(*series_key, F.inline("points"), "means", "level")
        .withColumn(
            "seasonal_index",
            safe_ratio(F.element_at("means", F.month("sales_month")), F.col("level")),
        )
        .withColumn(
            "adjusted_value", safe_ratio(F.col("value"), F.col("seasonal_index"))
        )
        .drop("means", "level")
    )


def rake_to_annual_totals(
    facts: DataFrame, variants: DataFrame, iterations: int = 10
) -> DataFrame:
    """Scale adjusted values to each province's unadjusted annual total, preserving the monthly pattern.

    Runs iterative proportional fitting on one province-by-month matrix per NAICS code and year.
    With a row per province and a column per month, province scaling is row-level arithmetic and
    month scaling is a window aggregate, so all iterations share one shuffle and one sort.
    """
    matrix_key = ["id_naics", "sales_year"]
    window = Window.partitionBy(matrix_key)
    month_cols = [f"month_{month}" for month in _MONTHS]
    month_aggs = [
        F.max(F.when(F.col("month") == month, F.col("adjusted"))) for month in _MONTHS
    ]
    row_total = sum(F.coalesce(name, F.lit(0.0)) for name in month_cols)
    annual_ratio = F.sum("target").over(window) / F.sum(row_total).over(window)
    wide_df = (
        paired_points(facts, variants)
        .filter((F.col("unadjusted") > 0) & (F.col("adjusted") > 0))
        .withColumns(
            {"sales_year": F.year("sales_month"), "month": F.month("sales_month")}
        )
        .repartition(*matrix_key)
        .groupBy(*matrix_key, "id_province")
        .agg(
            F.sum("unadjusted").alias("target"),
            *(agg.alias(name) for name, agg in zip(month_cols, month_aggs)),
        )
        .withColumn("start", F.array(month_cols))
        .withColumns(
            {
                f"{name}_target": F.sum(name).over(window) * annual_ratio
                for name in month_cols
            }
        )
    )
    fit_months = {
        name: F.col(name) * F.try_divide(f"{name}_target", F.sum(name).over(window))
        for name in month_cols
    }
    fit_province = {name: F.col(name) * F.col("factor") for name in month_cols}
    province_factor = F.try_divide("target", row_total)
    for _ in range(iterations):
        wide_df = (
            wide_df.withColumns(fit_months)
            .withColumn("factor", province_factor)
            .withColumns(fit_province)
        )
    return (
        wide_df.select(
            *matrix_key,
            "id_province",
            "start",
            F.posexplode(F.array(month_cols)).alias("index", "raked_value"),
        )
        .select(
            "id_naics",
            "id_province",
            F.make_date("sales_year", F.col("index") + 1, F.lit(1)).alias(
                "sales_month"
            ),
            F.get("start", "index").alias("adjusted_value"),
            "raked_value",
        )
        .filter(F.col("adjusted_value").isNotNull())
    )
