"""Approximate metrics from fixed-size sketches, where exact values would require a full shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.months import format_month
from starload.operators.facts import usable_facts
from starload.operators.observations import extract_observations

# 2^16 HyperLogLog registers: 32 KB per month and a standard error of 0.4%.
_SKETCH_BITS = 16
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_monthly_series_sketches(source: DataFrame) -> DataFrame:
    """Return the observation count and a mergeable HyperLogLog sketch of distinct series for each month."""
    series_hash = F.xxhash64("id_province", "variant", "id_naics")
    return (
        extract_observations(source)
        .withColumn("series", series_hash)
        .groupBy("sales_month")
        .agg(
            F.count("*").alias("n_observations"),
            F.hll_sketch_agg("series", _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_series_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct series counts per month, per year and overall (``all``) by merging the sketches."""
    periods = F.array(
        format_month(F.col("sales_month")),
        F.year("sales_month").cast("string"),
        F.lit("all"),
    )
    return (
        sketches.withColumn("span", F.explode(periods))
        .groupBy("span")
        .agg(
            F.sum("n_observations").alias("n_observations"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_series"),
        )
    )


def estimate_value_quantiles(facts: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate quantiles of fact values per year, variant and sector."""
    quantiles = F.percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        usable_facts(facts)
        .groupBy("sales_year", "id_seasonal", "sector")
        .agg(
            F.count("*").alias("n_facts"),
            F.min("value").alias("min_value"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max("value").alias("max_value"),
        )
    )
