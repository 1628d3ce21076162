"""Remove boilerplate: lines that appear on many distinct sites. Uses only built-in functions, with no Python UDFs.

The threshold applies to a line's distinct site count, not its frequency, so a line that one site repeats on every
page is kept. Each task builds a HyperLogLog sketch of the sites per line hash and the aggregation merges them,
so even the most frequent line costs one small row per task. An exact distinct count is computed only for lines
whose estimate is within the error margin of the threshold.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.frames import digest, pack_rows, unpack_rows
from starload.operators.columns import with_computed
from starload.operators.skew import lookup
from starload.scratch import ScratchDirectory, pin

# Estimates this many standard errors from the threshold skip the exact count. About one in a billion is misclassified.
_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame, site: str = "source", min_sites: int = 10, precision: int = 10
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites from every ``text``.

    Adds ``n_lines`` and ``n_removed``. Lines are split on line feeds and compared after trimming whitespace.
    Blank lines are always kept, and a text that loses all its lines becomes empty. A null text stays null
    and has no lines; an empty one has one. A null site does not count towards ``min_sites``, but its documents are
    still cleaned, as are duplicate rows and rows with null ids. Each sketch has ``2 ** precision`` registers.
    """
    join_key = digest(F.col("doc_id"), F.col("text"))
    with ScratchDirectory(docs.sparkSession) as scratch:
        lines = scratch.pin(_line_occurrences(docs, join_key, F.col(site)))
        boilerplate = _find_boilerplate_occurrences(
            lines, min_sites, precision, scratch
        )
        removals = pin(
            boilerplate.groupBy("key").agg(F.collect_set("place").alias("cuts"))
        )

    packed = pack_rows(docs, key=join_key).join(removals, "key", "left")
    packed = with_computed(packed, lines=F.split("row.text", "\n"))
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "cuts"
    )
    cleaned = F.array_join(
        F.transform(retained_positions, lambda pos: F.col("lines")[pos]), "\n"
    )
    packed = packed.withColumn(
        "row",
        F.col("row").withField(
            "text", F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(cleaned)
        ),
    )
    return unpack_rows(
        packed,
        n_lines=_array_size_or_zero("lines"),
        n_removed=_array_size_or_zero("cuts"),
    )


def _array_size_or_zero(array_col: str) -> Column:
    return F.coalesce(F.array_size(array_col), F.lit(0)).cast("bigint")


def _line_occurrences(docs: DataFrame, key: Column, site: Column) -> DataFrame:
    """Return one narrow row per non-blank line: document ``key``, line index (``place``), and site and line hashes."""
    site_hash = F.when(site.isNotNull(), F.xxhash64(site))
    keyed = docs.select(
        key.alias("key"), site_hash.alias("site"), F.split("text", "\n").alias("lines")
    )
    lines = keyed.select(
        "key", "site", F.posexplode_outer("lines").alias("place", "line")
    )
    trimmed = F.btrim("line", F.lit(string.whitespace))
    return lines.filter(trimmed != "").select(
        "key", "place", "site", digest(trimmed).alias("line")
    )


def _find_boilerplate_occurrences(
    lines: DataFrame, min_sites: int, precision: int, scratch: ScratchDirectory
) -> DataFrame:
    margin = math.ceil(min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**precision))
    approx_counts = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", precision)).alias("estimate")
    )
    candidates = approx_counts.filter(F.col("estimate") >= min_sites - margin)
    candidate_occurrences = scratch.pin(
        lookup(lines, candidates, ["line"], ["key", "place"])
    )

    is_above_margin = F.col("estimate") >= min_sites + margin
    borderline = candidate_occurrences.filter(~is_above_margin)
    exact_counts = borderline.groupBy("line").agg(
        F.count_distinct("site").alias("sites")
    )
    confirmed = lookup(
        borderline,
        exact_counts.filter(F.col("sites") >= min_sites).select("line"),
        ["line"],
        ["key", "place"],
    )
    return candidate_occurrences.filter(is_above_margin).unionByName(confirmed)
