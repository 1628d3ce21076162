"""Reports based on the industry code hierarchy, which the flat dimension does not record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.measures import total
from starload.operators.facts import monthly_points
from starload.operators.hierarchy import PEER_KEYS, sibling_totals, with_ancestors
from starload.operators.keys import select_dimension_ids


def build_hierarchy(industries: DataFrame) -> DataFrame:
    """Return each industry's parent, root, depth, and counts of children and descendants."""
    hierarchy = with_ancestors(select_dimension_ids(industries, "id_naics")).withColumn(
        "parent_id", F.try_element_at("ancestors", F.lit(-1))
    )
    descendant_counts = (
        hierarchy.select(F.explode("ancestors").alias("id_naics"), "parent_id")
        .groupBy("id_naics")
        .agg(
            F.count_if(F.col("id_naics") == F.col("parent_id")).alias("n_children"),
            F.count("*").alias("n_descendants"),
        )
    )
    return (
        hierarchy.join(descendant_counts, "id_naics", "left")
        .select(
            "id_naics",
            "parent_id",
            F.coalesce(F.get("ancestors", 0), "id_naics").alias("root_id"),
            F.size("ancestors").alias("depth"),
            "n_children",
            "n_descendants",
        )
        .fillna(0)
    )


def compute_net_totals(facts: DataFrame) -> DataFrame:
    """Compute monthly sales per province and variant: gross, and net of points already included in an ancestor.

    If an aggregate code has no value, its descendants are used instead.
    """
    is_top_level = F.col("parent").isNull()
    return (
        sibling_totals(monthly_points(facts), facts)
        .groupBy(PEER_KEYS)
        .agg(
            total("n_points").alias("n_points"),
            total("points_value").alias("gross_value"),
            total("n_points", is_top_level).alias("n_top_points"),
            total("points_value", is_top_level).alias("net_value"),
        )
    )


def check_additivity(facts: DataFrame) -> DataFrame:
    """Compare each aggregate's value with the sum of its direct children.

    Values are published in whole thousands, so the rounding tolerance is one per child.
    """
    difference = F.col("children_value") - F.col("parent_value")
    verdict = (
        F.when(F.abs(difference) <= F.col("n_children"), "ok")
        .when(difference < 0, "short")
        .otherwise("over")
    )
    return (
        sibling_totals(monthly_points(facts), facts)
        .filter((F.size("ancestors") > 0) & F.col("parent").isNotNull())
        .groupBy(
            *PEER_KEYS, "parent.id_naics", F.col("parent.value").alias("parent_value")
        )
        .agg(
            F.sum("n_points").alias("n_children"),
            F.sum("points_value").alias("children_value"),
        )
        .withColumn("verdict", verdict)
    )
