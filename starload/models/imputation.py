"""Imputation of values withheld by the publisher, which a load would otherwise drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.months import month_number
from starload.models.trend import fit_trend, predict
from starload.operators.observations import reported_cells
from starload.schema import CELL_KEY

_PEER_KEYS = ["variant", "id_naics"]


def impute(source: DataFrame, test_every: int | None = 17) -> DataFrame:
    """Impute every withheld cell whose series has at least one observed value.

    One month in ``test_every``, staggered by province, is held out from training and imputed as
    well; these ``test`` cells keep their ``actual_value`` so that accuracy can be evaluated.

    A cell's level is the median of three values: the previous observed level, the next observed level
    and the series median. This tracks sustained level shifts but is robust to an adjacent outlier.
    """
    actual = F.col("actual_value")
    is_holdout = (
        (F.col("month_no") + 1 + F.col("id_province")) % test_every == 0
        if test_every
        else F.lit(False)
    )
    cells = (
        reported_cells(source)
        .groupBy(CELL_KEY)
        .agg(F.expr("avg(DISTINCT amount)").alias("actual_value"))
        .withColumn("month_no", month_number(F.col("sales_month")))
        .withColumn(
            "cell_role", F.when(actual.isNull(), "withheld").when(is_holdout, "test")
        )
    )
    series_window = Window.partitionBy(*_PEER_KEYS, "id_province")
    median_level = F.median("level").over(series_window)
    prev_level, next_level = (
        F.coalesce(
            F.last("level", ignorenulls=True).over(series_window.orderBy(order)),
            median_level,
        )
        for order in (F.asc("month_no"), F.desc("month_no"))
    )
    return (
        fit_trend(cells, _PEER_KEYS, F.when(F.col("cell_role").isNull(), actual))
        .withColumn(
            "nearby_level",
            F.sort_array(F.array(prev_level, median_level, next_level))[1],
        )
        .filter(F.col("cell_role").isNotNull() & F.col("nearby_level").isNotNull())
        .select(
            *CELL_KEY,
            "cell_role",
            actual,
            predict(F.col("nearby_level")).alias("estimated_value"),
        )
    )
