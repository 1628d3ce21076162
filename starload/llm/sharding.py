"""Stratified sharding: split a corpus into shards that each preserve its source distribution.

Rows are ranked in random order within each source. Dividing the rank by the source's row count spreads each
source evenly between 0 and 1, so sorting by that value interleaves the sources proportionally. Any contiguous
range, such as a shard or a training batch, then matches the source distribution. Both rankings run on keys only
and are distributed across many tasks; the full rows are shuffled once, to join them to their assignments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.frames import (
    digest,
    replicate_rows,
    pack_rows,
    row_digest,
    uniform,
    unpack_rows,
)
from starload.operators.skew import shuffle_partitions
from starload.scratch import ScratchDirectory, pin

# Copies of the same row are distributed to tasks in chunks of this size.
_COPIES_PER_CHUNK = 256


def assign_shards(
    df: DataFrame, n_shards: int, source_col: str = "source", seed: int = 0
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its ``slot``, a consecutive zero-based index in the shard's read order.

    Shard sizes differ by at most one row, and some shards are empty if there are fewer rows than shards. Null is
    treated as a separate source, and any other column may be null. Duplicate rows are preserved and shuffled
    independently. The result depends on row contents and the seed, not on input order or partitioning.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    keyed = pack_rows(df, source=digest(F.col(source_col))).withColumn(
        "key", row_digest(df.schema)
    )
    with ScratchDirectory(df.sparkSession) as scratch:
        assignments = pin(
            _assign_slots(
                keyed.groupBy("key", "source").count(), n_shards, seed, scratch
            )
        )

    deduped = keyed.select("key", "row").dropDuplicates(["key"])
    first_chunks = assignments.filter(F.col("lot") == 0)
    overflow_chunks = assignments.filter(F.col("lot") > 0)
    # Salt heavily duplicated rows with the chunk index (`lot`) to spread the join across tasks and avoid skew.
    salted = deduped.join(
        overflow_chunks.select("key", "lot").distinct(), "key"
    ).repartition("key", "lot")
    assigned = deduped.join(first_chunks, "key").unionByName(
        salted.join(overflow_chunks, ["key", "lot"])
    )
    return unpack_rows(assigned, shard=F.col("shard"), slot=F.col("slot"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned as ``shard=N/``. Reading a shard's files by name gives slot order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _assign_slots(
    counts: DataFrame, n_shards: int, seed: int, scratch: ScratchDirectory
) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every copy of each ``key``."""
    copies = replicate_rows(counts, "count", "copy").drop("count")
    shuffled = scratch.pin(
        copies.withColumn("fraction", uniform(seed, "order", "key", "copy"))
    )
    # Give each source its own random offset; otherwise all small sources would cluster in the middle shard.
    fraction = (F.col("rank") + uniform(seed, "phase", "source")) / F.col("total")
    relative_ranks = _rank_within_groups(shuffled, ["source"]).select(
        "key", "copy", fraction.alias("fraction")
    )
    interleaved = _rank_within_groups(scratch.pin(relative_ranks), []).withColumn(
        "shard", F.expr(f"rank * {n_shards} div total")
    )
    return interleaved.select(
        "key",
        F.expr(f"copy div {_COPIES_PER_CHUNK}").alias("lot"),
        F.col("shard").cast("int"),
        F.expr(f"rank - (shard * total + {n_shards - 1}) div {n_shards}").alias("slot"),
    )


def _rank_within_groups(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add the zero-based ``rank`` by ``fraction`` within each group, and the group's row count as ``total``.

    Fractions are uniformly distributed, so equal-width buckets split a group of any size evenly. Rows are ranked
    within each bucket, then offset by the cumulative count of preceding buckets from a table with one row per bucket.
    """
    bucket_cols = [*group_cols, "range"]
    df = df.withColumn(
        "range", F.floor(F.col("fraction") * (8 * shuffle_partitions(df)))
    )
    group_window = Window.partitionBy(*group_cols)
    bucket_offset = F.sum("count").over(group_window.orderBy("range")) - F.col("count")
    offsets = df.groupBy(*bucket_cols).count()
    offsets = offsets.select(
        *bucket_cols,
        bucket_offset.alias("before"),
        F.sum("count").over(group_window).alias("total"),
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*bucket_cols).orderBy("fraction", "key", "copy")
    )
    return df.join(offsets, bucket_cols).withColumn(
        "rank", F.col("before") + rank_in_bucket - 1
    )
