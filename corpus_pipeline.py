"""From raw documents to training shards: language, near duplicates, benchmark leaks, mixture, shards.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages but the last preserve their input columns. Every stage processes the full text,
accepts nulls in any column, and returns an empty DataFrame for empty input.

Usage: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.filesystem import FileSystem, ScratchFolder, literal_path
from starload.llm.decontamination import drop_contaminated
from starload.llm.language import fit_text_model, keep_languages
from starload.llm.mixing import mix_sources
from starload.llm.queries import N_SHARDS, read_table
from starload.llm.sharding import assign_shards, write_shards
from starload.llm.simhash import drop_near_duplicates
from starload.scratch import pin
from starload.session import build_session


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are confidently classified as one of the corpus's labelled languages.

    Texts that are null, empty or contain no letters are dropped. Identical rows are all kept or all dropped.
    """
    return keep_languages(
        docs, fit_text_model(docs), host=F.col("source"), declared=F.col("lang")
    )


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster.

    Null and empty texts form one cluster. Identical rows are deduplicated, and null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the ``benchmark`` table.

    Null and empty texts are kept. Identical rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources, upsample small ones, and shuffle. Upsampled copies keep the original id.

    Null and empty texts are sampled at their source's rate, and identical rows count as separate documents.
    """
    return mix_sources(docs, annotate=False)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row, including copies, preserving the source mixture in each shard.

    No rows are dropped. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("language_id", keep_identified),
    ("simhash_near_dedup", keep_originals),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = pin(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def materialize_stages(spark: SparkSession, sf_dir: str, output: str) -> dict[str, int]:
    """Like :func:`run`, but write each stage's result to ``output/<stage>`` and return the row count per stage.

    Each stage is committed by renaming a staging directory, and is skipped if its output already exists.
    An interrupted job therefore resumes where it stopped, and different input needs a different ``output``.
    The last stage's directory contains the shards.
    """
    fs = FileSystem(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    row_counts = {}
    for name, stage in STAGES:
        if not fs.exists(target := f"{output}/{name}"):
            staging_dir = ScratchFolder(spark, output, "_draft-")
            write = write_shards if stage is shard else pin
            write(stage(spark, docs, sf_dir), f"{staging_dir.path}/rows")
            fs.move(f"{staging_dir.path}/rows", target)
            staging_dir.remove()
        docs = spark.read.schema(docs.schema).parquet(literal_path(target))
        row_counts[name] = docs.count()
    return row_counts


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="the folder for the stages' results; give it again to resume"
    )
    args = parser.parse_args()
    for name, count in materialize_stages(
        build_session(), args.tables, args.output
    ).items():
        print(f"{name}: {count} rows")


if __name__ == "__main__":
    main()
