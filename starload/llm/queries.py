"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html), ``benchmark``
(item_id, text) and ``labels`` (doc_id, quality).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.filesystem import literal_path
from starload.llm import markup, pii, quality, secret_scan, spans
from starload.llm.decontamination import find_contamination
from starload.llm.language import fit_text_model, identify_languages
from starload.llm.line_dedup import remove_boilerplate
from starload.llm.mixing import mix_sources
from starload.llm.sharding import assign_shards
from starload.llm.simhash import near_duplicate_groups
from starload.llm.substring_dedup import remove_duplicate_substrings

N_SHARDS = 24


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(literal_path(f"{str(folder).rstrip('/')}/{name}.parquet"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark text, and report the matching items and overlap positions."""
    docs = read_table(spark, folder, "documents")
    return find_contamination(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        (F.size("overlaps") > 0).alias("contaminated"),
        F.size(F.array_distinct("overlaps.item_id")).cast("bigint").alias("n_items"),
        F.coalesce(F.array_max("overlaps.n_words"), F.lit(0)).alias("longest_overlap"),
        F.to_json("overlaps").alias("overlaps"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report secrets per document: counts and a hash of the rule matches, plus all detected spans."""
    scanned = secret_scan.scan_secrets(read_table(spark, folder, "documents"))
    return scanned.select("doc_id", *_span_report(F.col("secrets"), secret_scan.RULES))


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: counts and a hash of the rule matches, plus all detected spans."""
    scanned = pii.scan_pii(read_table(spark, folder, "documents"))
    return scanned.select("doc_id", *_span_report(F.col("personal_data"), pii.RULES))


def _span_report(findings: Column, kinds: Iterable[str]) -> list[Column]:
    return [
        *(
            F.size(spans.by_rule(findings, kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(spans.format_spans(spans.by_rule(findings)), 256).alias("base_sha256"),
        spans.format_spans(findings).alias("spans"),
    ]


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate lines, meaning those that occur in ten or more sources, from each document."""
    cleaned = remove_boilerplate(
        read_table(spark, folder, "documents").select("doc_id", "text", "source")
    )
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's statistics and whether it passes the heuristic rules and the trained quality model."""
    docs = read_table(spark, folder, "documents")
    model = quality.fit_quality_model(docs, read_table(spark, folder, "labels"))
    return quality.score_quality(docs, model).select(
        "doc_id", *quality.COUNTS, "base_failed", "kept", "score"
    )


def language_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of every document and web page; each row has either a ``doc_id`` or a ``page_id``.

    For pages, the host and declared language come from the URL and HTML. Documents use ``source`` and ``lang``.
    """
    docs = read_table(spark, folder, "documents")
    text_docs = docs.select(
        "doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("declared")
    )
    pages = read_table(spark, folder, "pages").select(
        "page_id",
        markup.visible_text(F.col("html")).alias("text"),
        markup.url_host(F.col("url")).alias("host"),
        markup.declared_language(F.col("html")).alias("declared"),
    )
    corpus = text_docs.unionByName(pages, allowMissingColumns=True)
    return identify_languages(
        corpus,
        fit_text_model(docs),
        ["doc_id", "page_id"],
        F.col("host"),
        F.col("declared"),
    )


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 24 shards balanced by row count, with each document's size and checksum for a manifest."""
    assigned = assign_shards(
        read_table(spark, folder, "documents").select("doc_id", "text", "source"),
        N_SHARDS,
    )
    content = F.coalesce("text", F.lit("")).cast("binary")
    return assigned.select(
        "doc_id",
        (F.length(content).cast("bigint") + 8).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report per document how many words are removed as duplicates of earlier 20-grams, and a hash of the rest."""
    deduped = remove_duplicate_substrings(
        read_table(spark, folder, "documents").select("doc_id", "text"), min_words=20
    )
    single_spaced = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x09-\x0D]\s*| \s+", " ")
    )
    n_repeats = F.size("repeats").cast("bigint")
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
        n_repeats.alias("n_repeats"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Resample and shuffle the corpus at the same size, weighting each source by the square root of its byte count."""
    return mix_sources(read_table(spark, folder, "documents"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's SimHash over three-word shingles and group near-duplicates within Hamming distance 2."""
    groups = near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
