"""Sector prediction from industry label text, for classifying rows that have no code.

Each word in a label votes for the sectors whose stored names contain it. Votes are weighted by how
discriminative the word is: the probability that two different names containing it share a sector.
"Sawmill" therefore outweighs any number of generic words like "other" or "products". The model is a
table of weighted votes, and inference is a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.text import industry_code, industry_label, industry_sector
from starload.operators.cleaning import complete_rows
from starload.operators.columns import with_computed
from starload.operators.skew import lookup


def _explode_words(text_col: str) -> Column:
    return F.explode_outer(
        F.array_distinct(
            F.regexp_extract_all(F.lower(text_col), F.lit(r"[\p{L}\p{M}]+"), 0)
        )
    )


def word_votes(examples: DataFrame) -> DataFrame:
    """Compute the weighted ``vote`` per ``word`` and ``sector`` from ``name`` and ``sector`` training examples."""
    word_window = Window.partitionBy("word")
    sector_count = F.col("count").cast("double")
    total_count = F.sum(sector_count).over(word_window)
    # Smoothed so that a word seen once gets a quarter of the weight of a frequent word exclusive to one sector.
    word_weight = (F.sum(sector_count * (sector_count - 1)).over(word_window) + 0.5) / (
        total_count * (total_count - 1) + 2
    )
    # Decimal sums are order-independent, which keeps tie-breaking deterministic across runs.
    vote = (word_weight * sector_count / total_count).cast("decimal(13, 12)")
    counts = (
        examples.select(_explode_words("name").alias("word"), "sector")
        .groupBy("word", "sector")
        .count()
    )
    return counts.select("word", "sector", vote.alias("vote"))


def unknown_labels(source: DataFrame, industries: DataFrame) -> DataFrame:
    """Return source labels that match no stored name, each with the smallest sector derived from its codes."""
    naics = F.col("naics")
    return (
        complete_rows(source)
        .groupBy(naics)
        .count()
        .transform(
            with_computed,
            industry=industry_label(naics),
            sector=industry_sector(industry_code(naics)),
        )
        .groupBy("industry")
        .agg(
            F.sum("count").alias("n_rows"),
            F.min(F.nullif("sector", F.lit(""))).alias("coded_sector"),
        )
        .join(
            industries.select(F.col("name").alias("industry")).distinct(),
            "industry",
            "left_anti",
        )
    )


def suggest_sectors(labels: DataFrame, industries: DataFrame) -> DataFrame:
    """Add ``suggested_sector`` to distinct labels (``industry``), based only on the label text.

    Labels with no known words fall back to the most frequent sector.
    """
    examples = industries.filter(
        (F.col("id") != "") & F.col("name").isNotNull()
    ).select("name", industry_sector(F.col("id")).alias("sector"))
    top_sector = F.min(
        F.when(
            F.col("sector").isNotNull(),
            F.struct((-F.col("score")).alias("lag"), "sector"),
        )
    )["sector"]
    fallback_sector = (
        examples.groupBy("sector")
        .agg(F.count("*").alias("score"))
        .agg(top_sector)
        .first()[0]
    )
    # The join key is skewed: words such as "manufacturing" appear in most labels.
    return (
        lookup(
            labels.withColumn("word", _explode_words("industry")),
            word_votes(examples),
            ["word"],
            ["industry"],
            "left",
        )
        .groupBy(*labels.columns, "sector")
        .agg(F.sum("vote").alias("score"))
        .groupBy(labels.columns)
        .agg(F.coalesce(top_sector, F.lit(fallback_sector)).alias("suggested_sector"))
    )
