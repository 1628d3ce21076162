"""A robust trend and seasonality model for monthly series, fitted with window functions.

Values are modelled on the ``asinh`` scale, which behaves like a logarithm (trend and seasonality are
multiplicative) but also supports zero and negative values::

    asinh(value) = level + slope * month_no + season[month of the year]

Every term is a median, so the fit is robust to unit errors and outliers. The slope is fitted per series.
Seasonality is pooled across the provinces of each industry and variant, which provides several times
as many data points as a single series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Upper bound that keeps ``sinh`` from overflowing a double.
_MAX_LOG_LEVEL = 710.0


def fit_trend(
    df: DataFrame, group_keys: Sequence[str], training_value: Column
) -> DataFrame:
    """Add ``slope``, ``season`` (twelve monthly effects) and ``level`` (the detrended, deseasonalised value).

    ``df`` must have at most one row per ``group_keys``, ``id_province`` and ``month_no``, with that month in
    ``sales_month``. The model is fitted on ``training_value`` only; where it is null, the level is null.
    All windows share one shuffle on ``group_keys``, and group size is bounded by provinces times months.
    """
    series_window = Window.partitionBy(*group_keys, "id_province")
    scaled, detrended = F.col("scaled"), F.col("flat")
    prior_year_value = F.max(scaled).over(
        series_window.orderBy("month_no").rangeBetween(-12, -12)
    )
    seasonal_effects = (
        F.median(F.when(F.col("month_of_year") == month, F.col("swing"))).over(
            Window.partitionBy(*group_keys)
        )
        for month in range(1, 13)
    )
    return (
        df.repartition(*group_keys)
        .withColumns(
            {
                "scaled": F.signum(training_value) * F.asinh(F.abs(training_value)),
                "month_of_year": F.month("sales_month"),
            }
        )
        .withColumn("yearly_change", scaled - prior_year_value)
        .withColumn(
            "slope",
            F.coalesce(F.median("yearly_change").over(series_window) / 12, F.lit(0.0)),
        )
        .withColumn("flat", scaled - F.col("slope") * F.col("month_no"))
        .withColumn("swing", detrended - F.median(detrended).over(series_window))
        .withColumn(
            "season",
            F.array(*(F.coalesce(effect, F.lit(0.0)) for effect in seasonal_effects)),
        )
        .withColumn("level", detrended - F.element_at("season", F.col("month_of_year")))
        .select(*df.columns, "slope", "season", "level")
    )


def predict(level: Column) -> Column:
    """Predict the value at ``level`` for a row's ``month_no`` and ``sales_month``. The result is always finite."""
    scaled = (
        level
        + F.col("slope") * F.col("month_no")
        + F.element_at("season", F.month("sales_month"))
    )
    return F.sinh(
        F.greatest(F.least(scaled, F.lit(_MAX_LOG_LEVEL)), F.lit(-_MAX_LOG_LEVEL))
    )
