"""Industry code hierarchy: a non-empty code is an ancestor of every longer code that starts with it.

Ancestors are found by joining each code's prefixes to the codes, which avoids pairwise comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.measures import all_not_null
from starload.functions.text import industry_sector
from starload.scratch import pin

# Points can overlap only if they match on these columns.
PEER_KEYS = ["sales_month", "id_province", "id_seasonal"]


def prefixes(codes: DataFrame) -> DataFrame:
    """Explode each ``id_naics`` into its non-empty proper prefixes as ``ancestor``, whether or not they are codes."""
    code = F.col("id_naics")
    prefix_lengths = F.when(
        F.length(code) > 1, F.sequence(F.lit(1), F.length(code) - 1)
    )
    exploded = codes.select(code, F.explode(prefix_lengths).alias("cut"))
    return exploded.select(code, F.left(code, F.col("cut")).alias("ancestor"))


def with_ancestors(codes: DataFrame) -> DataFrame:
    """Add ``ancestors``, each code's ancestors within ``codes``, shortest first. ``id_naics`` must be unique."""
    ancestors_by_code = (
        prefixes(codes)
        .join(
            codes.select(F.col("id_naics").alias("ancestor")), "ancestor", "left_semi"
        )
        .groupBy("id_naics")
        .agg(F.sort_array(F.collect_list("ancestor")).alias("ancestors"))
    )
    return codes.join(ancestors_by_code, "id_naics", "left").withColumn(
        "ancestors", F.coalesce("ancestors", F.array())
    )


def leaf_codes(codes: DataFrame) -> DataFrame:
    """Return the rows whose ``id_naics`` has no descendants."""
    return codes.join(
        prefixes(codes).select(F.col("ancestor").alias("id_naics")),
        "id_naics",
        "left_anti",
    )


def sibling_totals(points: DataFrame, codes: DataFrame) -> DataFrame:
    """Sum points per sibling group and attach the parent point. ``codes`` must include every code in ``points``.

    Siblings share the same ``PEER_KEYS``, sector and ancestors. ``parent`` (``id_naics``, ``value``) is
    the nearest ancestor with a point for those keys, or null if there is none. Aggregating before
    the join means a code with many children matches one row rather than one per child.
    """
    # Materialise so that Spark knows the actual size and can broadcast it when small, avoiding a shuffle of the points.
    hierarchy = pin(
        with_ancestors(
            codes.filter(all_not_null(["id_naics"])).select("id_naics").distinct()
        )
    )
    # Spark would infer this filter for the parents only, which would stop the two sides from sharing a scan.
    points = points.filter(all_not_null(PEER_KEYS))
    parents = points.join(
        hierarchy.select(F.explode("ancestors").alias("id_naics")).distinct(),
        "id_naics",
    )
    siblings = (
        points.join(hierarchy, "id_naics")
        .groupBy(
            *PEER_KEYS, industry_sector(F.col("id_naics")).alias("sector"), "ancestors"
        )
        .agg(F.count("*").alias("n_points"), F.sum("value").alias("points_value"))
    )
    # The longer of two ancestors also sorts higher, so ``max`` selects the nearest one.
    parent_candidate = F.when(F.col("value").isNotNull(), F.struct("id_naics", "value"))
    return (
        siblings.withColumn("id_naics", F.explode_outer("ancestors"))
        .join(parents, [*PEER_KEYS, "id_naics"], "left")
        .groupBy(siblings.columns)
        .agg(F.max(parent_candidate).alias("parent"))
    )
