"""Inspect files in the landing folder and preview the effects of loading them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.measures import total
from starload.functions.months import file_period
from starload.functions.text import industry_label, province_key
from starload.operators import members
from starload.operators.cleaning import clean_rows, complete_rows, is_complete
from starload.operators.files import FILE_ORDER, logged_periods, pending_files
from starload.operators.keys import with_match
from starload.operators.observations import (
    extract_facts,
    is_observation,
    parse_fields,
    parse_rows,
    typing_fault,
)
from starload.operators.ordering import OrderedRows, number_rows
from starload.schema import CELL_KEY, FEED_FIELDS, INDUSTRIES, VARIANTS, Star
from starload.scratch import ScratchDirectory, pin


def count_rows_by_stage(listing: DataFrame, landed: DataFrame) -> DataFrame:
    """Count each listed file's rows after each cleaning stage, and the dimension members it references."""
    complete = F.col("complete")
    raw_counts = (
        landed.withColumn("complete", is_complete())
        .groupBy(
            "file_name",
            "complete",
            *(F.when(complete, F.col(name)).alias(name) for name in FEED_FIELDS),
        )
        .count()
    )
    parsed_counts = (
        parse_fields(raw_counts)
        .groupBy("file_name", "complete", *CELL_KEY, "amount")
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_texts"))
    )
    file_counts = parsed_counts.groupBy("file_name").agg(
        total("n_rows").alias("rows_read"),
        total("n_rows", complete).alias("complete_rows"),
        total("n_texts", complete).alias("distinct_rows"),
        total("n_texts", F.col("id_naics").isNotNull()).alias("coded_rows"),
        F.count_if(is_observation()).alias("n_facts"),
        F.count_distinct("id_province").alias("n_provinces"),
        F.count_distinct("id_naics").alias("n_industries"),
        F.count_distinct("variant").alias("n_variants"),
    )
    return listing.select("file_name").join(file_counts, "file_name", "left").fillna(0)


def preview_files(landed: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return the first rows of every file, as delivered (``raw``) and after cleaning (``clean``).

    Spark also applies the rank filter before the shuffle, so a large file is not sent to a single task.
    """
    stages = {
        "raw": landed,
        "clean": clean_rows(landed).withColumnRenamed("first_line", "line_no"),
    }
    rank = F.row_number().over(Window.partitionBy("file_name").orderBy("line_no"))
    ranked_stages = (
        df.select(
            "file_name",
            F.lit(stage).alias("stage"),
            rank.alias("row_rank"),
            "line_no",
            *FEED_FIELDS,
        )
        for stage, df in stages.items()
    )
    return reduce(DataFrame.unionByName, ranked_stages).filter(
        F.col("row_rank") <= n_rows
    )


def get_pending_files(
    listing: DataFrame, landed: DataFrame, log: DataFrame
) -> DataFrame:
    """Return pending files with their load order, flagging late arrivals and already logged periods."""
    files = (
        pending_files(listing, log)
        .withColumn("period", file_period(F.col("file_name")))
        .transform(with_match, logged_periods(log, "period"), "period_logged")
    )
    queue = OrderedRows(files, FILE_ORDER)
    is_out_of_order = F.coalesce(
        queue.highest_before("period") > F.col("period"), F.lit(False)
    )
    return (
        queue.rows.withColumns(
            {"queue_position": queue.position(), "out_of_order": is_out_of_order}
        )
        .join(
            landed.groupBy("file_name").agg(F.count("*").alias("n_rows")),
            "file_name",
            "left",
        )
        .select(
            "file_name",
            "queue_position",
            "modified_at",
            "period",
            "n_rows",
            "out_of_order",
            "period_logged",
        )
        .fillna(0)
    )


def parse_landed_rows(landed: DataFrame) -> DataFrame:
    """Parse each complete row as the loader does, setting ``problem`` if it produces no fact."""
    problem = F.when(F.col("id_naics").isNull(), "no code").otherwise(typing_fault())
    return parse_rows(landed).select(
        "file_name",
        "line_no",
        *CELL_KEY,
        F.col("geo").alias("province"),
        industry_label(F.col("naics")).alias("industry"),
        "amount",
        problem.alias("problem"),
    )


def find_new_members(rows: DataFrame, places: DataFrame, star: Star) -> DataFrame:
    """Find each file's new dimension members, setting ``fault`` on those that cannot be inserted."""
    candidates = members.find_member_candidates(
        complete_rows(rows), members.dimension_tables(star), places
    )
    return candidates.select(
        "file_name",
        *members.MEMBER_KEY,
        "name",
        "latitude",
        "longitude",
        "n_rows",
        "fault",
    )


def find_primary_key_violations(
    rows: DataFrame, places: DataFrame, star: Star
) -> DataFrame:
    """Find new dimension keys that cannot be inserted because they have multiple names in one file."""
    dimensions = {members.PROVINCE: star.provinces, members.INDUSTRY: star.industries}
    candidates = members.find_member_candidates(complete_rows(rows), dimensions, places)
    return candidates.filter(F.col("n_names") > 1).select(
        "file_name",
        *members.MEMBER_KEY,
        "n_names",
        F.col("name").alias("first_name"),
        "last_name",
        "n_rows",
    )


def find_foreign_key_violations(
    rows: DataFrame, places: DataFrame, star: Star
) -> DataFrame:
    """Find each file's fact keys that are missing from a dimension, and whether the file can supply them."""
    foreign_keys = {
        members.PROVINCE: "id_province",
        members.INDUSTRY: "id_naics",
        members.VARIANT: "variant",
    }
    member_keys = F.array(
        *(
            members.member_key_struct(dimension, F.col(key))
            for dimension, key in foreign_keys.items()
        )
    )
    geocoded_keys = (
        complete_rows(rows)
        .select("file_name", "dguid", F.col("geo").alias("name"))
        .distinct()
        .join(members.geocoded_places(places), "name")
        .select(
            "file_name",
            members.member_key_struct(
                members.PROVINCE, province_key(F.col("dguid"))
            ).alias("key"),
        )
        .select("file_name", "key.*")
        .distinct()
    )
    dimension = F.col("dimension")
    key_length = F.length("member_id")
    can_supply_member = (
        F.when(dimension == members.INDUSTRY, key_length <= INDUSTRIES.limits["id"])
        .when(dimension == members.VARIANT, key_length <= VARIANTS.limits["name"])
        .otherwise(F.col("located"))
    )
    return (
        extract_facts(rows, "file_name")
        .select("file_name", "amount", F.inline(member_keys))
        .groupBy("file_name", *members.MEMBER_KEY)
        .agg(F.count("*").alias("n_facts"), F.sum("amount").alias("total_value"))
        .transform(members.unseen, members.dimension_tables(star))
        .transform(with_match, geocoded_keys, "located")
        .withColumn("suppliable", can_supply_member)
        .drop("located")
    )


def detect_redeliveries(listing: DataFrame, landed: DataFrame) -> DataFrame:
    """Count each listed file's facts that repeat or revise older files, and name the original if it is a copy.

    To avoid pairwise file comparisons, each fact and cell is attributed to the first file containing it;
    the other counts follow by subtraction. Copies are files with equal fact counts and 128-bit fingerprints.
    """
    files = number_rows(listing, FILE_ORDER, "position").select("file_name", "position")
    # The facts are read twice, so materialize them to parse only once. Only the small result is kept afterwards.
    with ScratchDirectory(listing.sparkSession) as scratch:
        return pin(
            _compare_file_contents(
                files,
                scratch.pin(extract_facts(landed.join(files, "file_name"), "position")),
            )
        )


def _compare_file_contents(files: DataFrame, facts: DataFrame) -> DataFrame:
    digests = {
        f"digest_{seed}": F.bit_xor(F.xxhash64(F.lit(seed), *CELL_KEY, "amount"))
        for seed in (1, 2)
    }
    fingerprints = facts.groupBy("position").agg(
        F.count("*").alias("n_facts"),
        *(digest.alias(name) for name, digest in digests.items()),
    )
    first_occurrences = facts.groupBy(*CELL_KEY, "amount").agg(
        F.min("position").alias("position")
    )
    # A cell has at most one row per file here, however many amounts it has.
    by_cell = first_occurrences.groupBy(*CELL_KEY, "position").count()
    is_new_cell = F.col("position") == F.min("position").over(
        Window.partitionBy(CELL_KEY)
    )
    first_seen_counts = (
        by_cell.withColumn("opens_cell", is_new_cell)
        .groupBy("position")
        .agg(
            total("count").alias("unseen_facts"),
            total("count", F.col("opens_cell")).alias("new_facts"),
        )
    )
    fingerprints = fingerprints.join(files, "position")
    originals = fingerprints.groupBy("n_facts", *digests).agg(
        F.min_by("file_name", "position").alias("original")
    )
    return (
        files.join(
            fingerprints.join(originals, ["n_facts", *digests]), files.columns, "left"
        )
        .join(first_seen_counts, "position", "left")
        .fillna(0)
        .select(
            "file_name",
            "n_facts",
            (F.col("n_facts") - F.col("unseen_facts")).alias("repeated_facts"),
            (F.col("unseen_facts") - F.col("new_facts")).alias("revised_facts"),
            "new_facts",
            F.nullif("original", "file_name").alias("copy_of"),
        )
    )
