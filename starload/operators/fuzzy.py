"""Fuzzy matching by edit distance, using an equi-join on blocking keys to avoid a cross join.

Each name is split into ``k + 1`` segments. ``k`` edits leave at least one segment intact and shift it by at
most ``k`` characters, so a string within distance ``k`` contains that segment near the same offset. Only
pairs that share such a segment are compared, and no match is missed (Li et al., "Pass-Join", 2011).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCKING_KEYS = ["name_length", "piece_no", "piece"]


def _explode_range(low: Column | int, high: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(low), F.lit(high)))


def nearest_names(texts: DataFrame, names: DataFrame, max_distance: int) -> DataFrame:
    """Return the nearest ``name`` and its ``distance`` for each distinct ``text`` with a match within ``max_distance``.

    Uses the Levenshtein distance (code point insertions, deletions and substitutions) between the
    normalised ``folded`` columns of the two inputs. Ties go to the name that sorts first.
    """
    name_length = F.col("name_length")
    segment_index = F.col("piece_no")
    shift = F.col("shift")
    segment_start = F.floor(segment_index * name_length / (max_distance + 1)).cast(
        "int"
    )
    segment_length = (
        F.floor((segment_index + 1) * name_length / (max_distance + 1)).cast("int")
        - segment_start
    )

    segments = (
        names.select(
            "name",
            F.col("folded").alias("folded_name"),
            F.length("folded").alias("name_length"),
        )
        .withColumn("piece_no", _explode_range(0, max_distance))
        .withColumn(
            "piece", F.substring("folded_name", segment_start + 1, segment_length)
        )
    )
    # At least one intact segment has no more edits before it than segments before it, and likewise after it.
    within_edit_budget = (
        F.abs(F.length("folded") - name_length - shift) <= max_distance - segment_index
    )
    probes = (
        texts.withColumn(
            "name_length",
            _explode_range(
                F.length("folded") - max_distance, F.length("folded") + max_distance
            ),
        )
        .withColumn("piece_no", _explode_range(0, max_distance))
        .withColumn("shift", _explode_range(-segment_index, segment_index))
        .filter((name_length >= 0) & (segment_start + shift >= 0) & within_edit_budget)
        .withColumn(
            "piece", F.substring("folded", segment_start + shift + 1, segment_length)
        )
    )
    return (
        probes.join(segments, _BLOCKING_KEYS)
        .withColumn("distance", F.levenshtein("folded", "folded_name"))
        .filter(F.col("distance") <= max_distance)
        .groupBy("text")
        .agg(F.min(F.struct("distance", "name")).alias("nearest"))
        .select("text", "nearest.name", "nearest.distance")
    )
