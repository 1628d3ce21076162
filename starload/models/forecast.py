"""Twelve-month forecasts for every series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.months import month_from_number, month_number
from starload.models.trend import fit_trend, predict
from starload.operators.facts import monthly_points, usable_facts
from starload.schema import SERIES_KEY


def forecast(
    facts: DataFrame, holdout: int = 12, horizon: int = 12, min_points: int = 24
) -> DataFrame:
    """Forecast ``horizon`` months for each series with at least ``min_points`` training points.

    The latest ``holdout`` months of the table are excluded from training and returned as
    ``actual_value`` for evaluation. Use ``holdout=0`` to forecast future months.
    Each series is extrapolated from its median level over its last year of training data.
    """
    latest_month = (
        usable_facts(facts).agg(month_number(F.max("sales_month"))).first()[0]
    )
    origin = (latest_month or 0) - holdout
    month_no = F.col("month_no")
    is_train = month_no <= 0
    last_train_month = F.max(F.when(is_train, month_no)).over(
        Window.partitionBy("id_seasonal", "id_naics", "id_province")
    )
    points = monthly_points(facts).withColumn(
        "month_no", month_number(F.col("sales_month")) - origin
    )
    return (
        fit_trend(points, ["id_seasonal", "id_naics"], F.when(is_train, F.col("value")))
        .withColumn(
            "recent_level", F.when(month_no > last_train_month - 12, F.col("level"))
        )
        .groupBy(SERIES_KEY)
        .agg(
            F.count_if(is_train).alias("n_train"),
            F.median("recent_level").alias("level"),
            F.first("slope").alias("slope"),
            F.first("season").alias("season"),
            F.map_from_entries(
                F.collect_list(F.when(~is_train, F.struct(month_no, "value")))
            ).alias("actuals"),
        )
        .filter(F.col("n_train") >= min_points)
        .withColumn("month_no", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumn("sales_month", month_from_number(month_no + origin))
        .select(
            *SERIES_KEY,
            "sales_month",
            "n_train",
            F.try_element_at("actuals", month_no).alias("actual_value"),
            predict(F.col("level")).alias("forecast_value"),
        )
    )
