"""Cache the publisher's CSV as Parquet partitioned by month, so that a monthly job reads only its partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.filesystem import FileSystem, ScratchFolder, literal_path
from starload.functions.months import is_month
from starload.scratch import get_scratch_root
from starload.sources.csv_files import read_feed

_MONTH_COLUMN = "source_month"


def read_monthly_source(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Read all columns of the CSV rows that have a valid month. A DataFrame source is returned unchanged.

    Each release is fingerprinted by its file paths, sizes and modification times, parsed once and cached
    under the scratch root. Filters on ``ref_date`` then prune partitions, in this run and in later ones.
    """
    if isinstance(source, DataFrame):
        return source
    if not FileSystem(spark, source).exists(source):
        raise FileNotFoundError(f"there is no file {source}")
    listing = spark.read.load(
        literal_path(source), "binaryFile", recursiveFileLookup=True
    )
    fingerprint = listing.agg(
        F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    ).first()[0]
    cache_root = f"{get_scratch_root(spark)}/starload-release-{fingerprint}"
    fs = FileSystem(spark, cache_root)

    def get_marker_path(cache_dir: str) -> str:
        """Return the completion marker path. It encodes the file count, so expired files invalidate the cache."""
        cached_files = spark.read.load(
            literal_path(cache_dir), "binaryFile", recursiveFileLookup=True
        )
        return f"{cache_dir}/_holds_{cached_files.count()}"

    cache_dir = next(
        (
            entry.path
            for entry in fs.entries(cache_root)
            if fs.exists(get_marker_path(entry.path))
        ),
        None,
    )
    if cache_dir is None:
        cache_dir, feed_df = ScratchFolder(spark, cache_root).path, read_feed(
            spark, source
        )
        feed_df.limit(0).write.parquet(f"{cache_dir}/columns")
        dated_df = feed_df.filter(is_month(F.col("ref_date"))).withColumnRenamed(
            "ref_date", _MONTH_COLUMN
        )
        dated_df.hint("rebalance", _MONTH_COLUMN).write.partitionBy(
            _MONTH_COLUMN
        ).parquet(f"{cache_dir}/rows")
        fs.touch(get_marker_path(cache_dir))

    schema = (
        spark.read.parquet(literal_path(f"{cache_dir}/columns"))
        .withColumnRenamed("ref_date", _MONTH_COLUMN)
        .schema
    )
    cached_df = spark.read.schema(schema).parquet(literal_path(f"{cache_dir}/rows"))
    return cached_df.to(schema).withColumnRenamed(_MONTH_COLUMN, "ref_date")
