"""Model invariants: results must not depend on holdout values or input partitioning."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from starload.models import forecast, imputation, sectors, shapes
from starload.scratch import create_local_df
from starload.sources.snapshot import Snapshot
from tests.support.compare import assert_same_rows


def seasonal_curve(step):
    return 1000 * 1.01**step * (1 + math.sin(step * math.pi / 6) / 5)


def month(step):
    return date(2018 + step // 12, step % 12 + 1, 1)


def test_forecast_ignores_holdout_year(spark, snapshots):
    facts = Snapshot(spark, snapshots["awkward"]).facts
    perturbed = facts.withColumn(
        "value", F.col("value") * F.when(F.year("date_sales") == 2021, -7).otherwise(1)
    )
    assert_same_rows(
        forecast.forecast(perturbed).drop("actual_value"),
        forecast.forecast(facts).drop("actual_value"),
    )


def test_forecast_extrapolates_noiseless_series_and_stays_finite(tables):
    steady_rows = [
        (month(step), 1, 1, "311", seasonal_curve(step)) for step in range(36)
    ]
    divergent_rows = [
        (month(step), 1, 1, "321", 10.0 ** (8 * step)) for step in range(36)
    ]
    forecasts = forecast.forecast(
        tables(fact_sales=steady_rows + divergent_rows).facts, holdout=0
    ).collect()
    predicted = {
        row.sales_month: row.forecast_value
        for row in forecasts
        if row.id_naics == "311"
    }
    assert predicted == pytest.approx(
        {month(step): seasonal_curve(step) for step in range(36, 48)}, rel=1e-4
    )
    assert all(math.isfinite(row.forecast_value) for row in forecasts)


def test_imputation_ignores_holdout_cells(tables):
    def run_imputation(holdout_scale):
        rows = []
        for step in range(48):
            is_holdout = (2018 * 12 + step + 1 + 35) % 17 == 0
            value = (
                None
                if step == 20
                else str(seasonal_curve(step) * (holdout_scale if is_holdout else 1))
            )
            rows.append(
                (
                    f"{month(step):%Y-%m}",
                    "Avon",
                    "A35",
                    "U",
                    "Food [311]",
                    None,
                    None,
                    value,
                    None,
                    None,
                )
            )
        return (
            imputation.impute(tables(source_observations=rows).source)
            .drop("actual_value")
            .collect()
        )

    baseline = run_imputation(1)
    assert_same_rows(run_imputation(50), baseline)
    (withheld,) = [row for row in baseline if row.cell_role == "withheld"]
    assert withheld.estimated_value == pytest.approx(seasonal_curve(20), rel=1e-4)


def test_clusters_do_not_depend_on_partitioning(spark, snapshots):
    snapshot = Snapshot(spark, snapshots["awkward"])
    profiles = shapes.seasonal_profiles(snapshot.facts, snapshot.variants)
    assert_same_rows(
        shapes.cluster_profiles(profiles.repartition(5)),
        shapes.cluster_profiles(profiles),
    )


def test_distinctive_token_outweighs_common_tokens(spark, tables):
    naics = [
        ("3111", "Other bulk grain"),
        ("3112", "Other bulk flour"),
        ("3113", "Other sugar"),
        ("", "Unknown words"),
    ]
    naics += [("3211", "Bulk timber"), ("3212", "Other timber")]
    labels = create_local_df(
        spark, [("OTHER BULK TIMBER",), ("Unknown words",), ("",)], "industry string"
    )
    assert_same_rows(
        sectors.suggest_sectors(labels, tables(dim_naics=naics).industries),
        [("OTHER BULK TIMBER", "321"), ("Unknown words", "311"), ("", "311")],
    )
    assert {
        row.suggested_sector
        for row in sectors.suggest_sectors(labels, tables().industries).collect()
    } == {None}
