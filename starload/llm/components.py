"""Connected components by alternating large-star and small-star rounds (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.skew import lookup
from starload.scratch import checkpoint

_LINKS_PER_TASK = 2_000_000


def component_roots(links: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges ``(node, root)`` with ``root < node``.

    Returns one ``(node, root)`` row per non-root node. The number of rounds is logarithmic in the component size.
    Each round is checkpointed to shared storage, and no node's adjacency list is ever collected in one place.
    """
    links = checkpoint(links)
    # Shuffle partitions are sized for document text. Edges are much smaller, and their count never grows.
    num_partitions = max(
        links.count() // _LINKS_PER_TASK,
        links.sparkSession.sparkContext.defaultParallelism,
    )
    links = checkpoint(
        links.coalesce(num_partitions).distinct().coalesce(num_partitions)
    )
    while _count_unconverged(links, num_partitions):
        for step in (_large_star, _small_star):
            min_neighbours_df = (
                links.groupBy("node")
                .agg(F.min("root").alias("lowest"))
                .coalesce(num_partitions)
            )
            links = checkpoint(step(links, min_neighbours_df).coalesce(num_partitions))
    return links


def _large_star(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's minimum neighbour, if it has a smaller one."""
    joined_df = lookup(
        links, lowest.withColumnRenamed("node", "root"), ["root"], ["node"], "left"
    )
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other smaller neighbours to that minimum."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = lookup(links, lowest, ["node"], ["root"])
    return joined_df.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _count_unconverged(links: DataFrame, num_partitions: int) -> int:
    """Count nodes that have multiple roots, or that have a root and are also the root of another node."""
    endpoints_df = links.select("node", F.lit(1).alias("up")).union(
        links.select("root", F.lit(0))
    )
    degrees_df = (
        endpoints_df.groupBy("node")
        .agg(F.max("up").alias("up"), F.count("*").alias("degree"))
        .coalesce(num_partitions)
    )
    return degrees_df.filter((F.col("up") == 1) & (F.col("degree") > 1)).count()
