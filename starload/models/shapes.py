"""Clustering of series by seasonal profile, to find those with similar peaks and troughs."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.measures import array_sum
from starload.operators.columns import with_computed
from starload.operators.facts import monthly_points, facts_for_variants
from starload.operators.skew import shuffle_partitions
from starload.schema import UNADJUSTED
from starload.scratch import checkpoint

_SERIES_KEYS = ["id_province", "id_naics"]
_SEED = 1


def seasonal_profiles(facts: DataFrame, variants: DataFrame) -> DataFrame:
    """Compute the ``shape`` and ``peak_month`` of each unadjusted series that covers all twelve months.

    ``shape`` is the seasonal profile: each calendar month's median value, divided by the mean of the twelve medians.
    """
    medians = F.array(
        *(
            F.median(F.when(F.col("month") == month, F.col("value")))
            for month in range(1, 13)
        )
    )
    return (
        monthly_points(facts_for_variants(facts, variants, UNADJUSTED))
        .withColumn("month", F.month("sales_month"))
        .repartition(*_SERIES_KEYS)
        .groupBy(_SERIES_KEYS)
        .agg(medians.alias("medians"))
        .transform(with_computed, mean=array_sum(F.col("medians")) / 12)
        .filter(F.col("mean") > 0)
        .select(
            *_SERIES_KEYS,
            F.array_position("medians", F.array_max("medians"))
            .cast("int")
            .alias("peak_month"),
            F.transform("medians", lambda median: median / F.col("mean")).alias(
                "shape"
            ),
        )
    )


def cluster_profiles(
    profiles: DataFrame, max_clusters: int = 4, partitions: int | None = None
) -> DataFrame:
    """Assign each profile a k-means ``cluster_id`` and its ``distance`` from the cluster centroid.

    ``partitions`` sets the partition count for fitting and defaults to the number of shuffle partitions.
    Results are deterministic for the same profiles and partition count.
    """
    profiles = checkpoint(profiles).withColumn("features", array_to_vector("shape"))
    if not profiles.isEmpty():
        # K-means initialisation samples per partition, so partitioning and row order must be deterministic.
        train_df = profiles.repartition(
            partitions or shuffle_partitions(profiles), *_SERIES_KEYS
        ).sortWithinPartitions(_SERIES_KEYS)
        model = KMeans(k=max_clusters, seed=_SEED, predictionCol="cluster_id").fit(
            train_df
        )
        assignments = model.transform(profiles)
    else:
        assignments = profiles.withColumn("cluster_id", F.lit(0))
    # Recompute the centroids: the model's are one iteration behind the assignments unless it has fully converged.
    # There is only one per cluster, so they are small enough to broadcast.
    centroid = F.array(*(F.avg(F.col("shape")[index]) for index in range(12)))
    centroids = assignments.groupBy("cluster_id").agg(centroid.alias("centre"))
    squared_diffs = F.zip_with(
        "shape", "centre", lambda value, mean: (value - mean) * (value - mean)
    )
    return assignments.join(F.broadcast(centroids), "cluster_id").select(
        *_SERIES_KEYS,
        "peak_month",
        "cluster_id",
        F.sqrt(array_sum(squared_diffs)).alias("distance"),
    )
