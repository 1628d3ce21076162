"""Lookup joins that handle skewed keys by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.scratch import pin

# Broadcast threshold for a table of fixed-width rows; equivalent to a few megabytes.
BROADCAST_ROWS = 100_000

# Keys with less than 1 / _HOT_KEYS of the rows need no salting, which also caps the number of hot keys.
_HOT_KEYS = 50_000
_ROWS_PER_SALT = 200


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    width: int = 1,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    ``lookup_df`` is materialised, counted, and broadcast if small; ``width`` is its row size relative to
    a row of a few numeric columns. Otherwise hot keys are salted with a hash of ``salt_cols`` to spread
    them across tasks, and only their lookup rows are replicated. Salting scans the join keys of ``df``
    a second time, so ``df`` should be read from storage.
    """
    lookup_df = pin(lookup_df)
    if lookup_df.count() * width <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), list(join_keys), how)

    hot_keys_df = F.broadcast(hot_keys(df, join_keys))
    num_salts = F.least(
        F.coalesce("salts", F.lit(1)), F.lit(4 * shuffle_partitions(df))
    )
    salted_df = df.join(hot_keys_df, list(join_keys), "left").withColumn(
        "salt", F.pmod(F.xxhash64(*salt_cols), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, list(join_keys), "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("salts")
        .join(replicated_df.drop("salts"), [*join_keys, "salt"], how)
        .drop("salt")
    )


def hot_keys(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the keys that need salting (at most ``_HOT_KEYS``), with each key's salt bucket count in ``salts``.

    Keys are selected by their share of the rows, since ranking would move every frequent key to one partition.
    """
    salt_counts = df.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / _ROWS_PER_SALT).alias("salts")
    )
    frequent_keys = pin(salt_counts.filter(F.col("salts") > 1))
    total_salts = frequent_keys.agg(F.sum("salts")).first()[0] or 0
    return frequent_keys.filter(F.col("salts") * _HOT_KEYS >= total_salts)
