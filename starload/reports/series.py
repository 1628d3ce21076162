"""Time series reports: growth, gaps and outliers.

All reports use one data point per series and month, so window size does not grow with fact volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.measures import array_median, safe_ratio
from starload.functions.months import month_number
from starload.operators.columns import with_computed
from starload.operators.facts import monthly_points
from starload.schema import SERIES_KEY

# Scale factor and conventional threshold for the modified z-score of Iglewicz and Hoaglin (1993).
MAD_TO_SIGMA = 0.6745
OUTLIER_THRESHOLD = 3.5


def _get_points_with_month_number(facts: DataFrame) -> DataFrame:
    return monthly_points(facts).withColumn(
        "month_no", month_number(F.col("sales_month"))
    )


def _get_points_with_next_value(facts: DataFrame) -> DataFrame:
    """Return monthly points with the series' ``next_value`` and the number of months until it (``step``)."""
    series_window = Window.partitionBy(SERIES_KEY).orderBy("month_no")
    return _get_points_with_month_number(facts).withColumns(
        {
            "next_value": F.lead("value").over(series_window),
            "step": F.lead("month_no").over(series_window) - F.col("month_no"),
        }
    )


def compute_growth(facts: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth against the points exactly 1 and 12 months earlier."""
    series_window = Window.partitionBy(SERIES_KEY).orderBy("month_no")

    def get_lagged_value(months: int) -> Column:
        return F.max("value").over(series_window.rangeBetween(-months, -months))

    def growth_from(base_col: str) -> Column:
        return safe_ratio(F.col("value") - F.col(base_col), F.col(base_col))

    return (
        _get_points_with_month_number(facts)
        .withColumns(
            {
                "previous_month_value": get_lagged_value(1),
                "previous_year_value": get_lagged_value(12),
            }
        )
        .withColumns(
            {
                "month_growth": growth_from("previous_month_value"),
                "year_growth": growth_from("previous_year_value"),
            }
        )
        .drop("month_no")
    )


def find_gaps(facts: DataFrame) -> DataFrame:
    """Return the ranges of missing months between consecutive points of each series."""
    n_months = F.col("step") - 1
    return (
        _get_points_with_next_value(facts)
        .filter(n_months > 0)
        .select(
            *SERIES_KEY,
            F.add_months("sales_month", 1).alias("gap_start"),
            F.add_months("sales_month", n_months).alias("gap_end"),
            n_months.alias("n_months"),
            F.col("value").alias("value_before"),
            F.col("next_value").alias("value_after"),
        )
    )


def fill_gaps(facts: DataFrame) -> DataFrame:
    """Fill the missing months in each series by linear interpolation."""
    value, offset = F.col("value"), F.col("offset")
    interpolated = value + (F.col("next_value") - value) * offset / F.col("step")
    return (
        _get_points_with_next_value(facts)
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.coalesce("step", F.lit(1)) - 1))
        )
        .select(
            *SERIES_KEY,
            F.add_months("sales_month", offset).alias("sales_month"),
            F.when(offset == 0, value).otherwise(interpolated).alias("value"),
            (offset > 0).alias("filled"),
        )
    )


def detect_outliers(
    facts: DataFrame, min_points: int = 12, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Return the points whose absolute modified z-score within their series exceeds ``threshold``.

    The score uses the median absolute deviation (MAD), which unlike the standard deviation is robust to outliers.
    """
    median = F.col("series_median")
    mad = F.col("series_mad")
    deviations = F.transform("points.value", lambda value: F.abs(value - median))
    return (
        monthly_points(facts)
        .groupBy(SERIES_KEY)
        .agg(F.collect_list(F.struct("sales_month", "value")).alias("points"))
        .filter(F.size("points") >= min_points)
        .transform(with_computed, series_median=array_median(F.col("points.value")))
        .transform(with_computed, series_mad=array_median(deviations))
        .select(*SERIES_KEY, F.inline("points"), median, mad)
        .withColumn("score", safe_ratio(MAD_TO_SIGMA * (F.col("value") - median), mad))
        .filter(F.abs("score") > threshold)
    )
