"""Streaming ingestion from the landing folder into the star schema or a raw table.

Both streams read a bounded number of files per micro-batch, using the declared ``header`` layout. Each file's
header is still validated, and files with a different layout are re-read by column name.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starload.filesystem import FileSystem, ScratchFolder
from starload.operators.cleaning import is_complete
from starload.plans.load import FILES_PER_BATCH, Loader
from starload.scratch import ScratchDirectory, create_local_df
from starload.session import run_concurrently
from starload.sources.csv_files import Header, survey
from starload.sources.landing import FEED_HEADER, REJECTED_FOLDER, LandingFolder
from starload.sources.tables import Table
from starload.streaming.running import start

logger = logging.getLogger(__name__)

_PARTS_SCHEMA = "uri string, fault string"


def stream_into_warehouse(
    loader: Loader,
    checkpoint: str,
    header: Header = FEED_HEADER,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Load deliveries as they arrive, with the same result as the batch loader.

    The loader still selects and orders the pending deliveries, so replaying a batch is idempotent. It also
    reads any of their part files that are missing from the batch, so each delivery is loaded in full.
    """

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with ScratchDirectory(loader.spark) as scratch:
            loader.run(streamed=loader.landing.take(batch_df, header, scratch))

    loader.warehouse.prepare()
    stream_df = loader.landing.stream(header, loader.files_per_batch)
    return start(
        stream_df.writeStream.foreachBatch(load_batch), checkpoint, trigger_interval
    )


def stream_into_raw_table(
    landing: LandingFolder,
    path: str,
    checkpoint: str,
    header: Header = FEED_HEADER,
    run_no: int = 1,
    archive_path: str | None = None,
    trigger_interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append every delivery's raw rows exactly once, with ``file_name`` and ``run_no``.

    Each batch is committed as a ``batch=N`` partition by a single rename, so a table is tied to one checkpoint.
    The checkpoint prevents files from being reprocessed. If ``archive_path`` (outside the landing folder) is set,
    files are moved there once their batch is committed. A file that is missing one of the six fields or ends
    inside a quoted field is moved to ``_rejected``, with the reason recorded in its batch's ``_parts`` table.
    """
    spark = landing.spark
    fs = FileSystem(landing.spark, path)

    def write_batch(batch_df: DataFrame, batch_path: str) -> dict[str, str | None]:
        staging_path = ScratchFolder(spark, path, "_draft-").path
        with ScratchDirectory(spark) as scratch:
            streamed = landing.take(batch_df, header, scratch)
            errors_by_part = {
                part: part.fault(FEED_HEADER) for part in survey(spark, streamed.paths)
            }
            raw_df = landing.read(
                [part for part, error in errors_by_part.items() if not error],
                header,
                streamed,
            )
            errors_by_uri = {part.uri: error for part, error in errors_by_part.items()}
            run_concurrently(
                spark,
                lambda: raw_df.withColumn("run_no", F.lit(run_no)).write.parquet(
                    staging_path, mode="append"
                ),
                lambda: create_local_df(
                    spark, errors_by_uri.items(), _PARTS_SCHEMA
                ).write.parquet(f"{staging_path}/_parts/all"),
            )
        fs.move(staging_path, batch_path)
        return errors_by_uri

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if fs.exists(batch_path := f"{path}/batch={batch_id}"):
            errors_by_uri = dict(
                Table(spark, f"{batch_path}/_parts/all", _PARTS_SCHEMA).read().collect()
            )
        else:
            errors_by_uri = write_batch(batch_df, batch_path)
        rejected_uris = [uri for uri, error in errors_by_uri.items() if error]
        for uri in rejected_uris:
            logger.warning("rejected %s: %s", uri, errors_by_uri[uri])
        landing.archive(rejected_uris, f"{landing.path}/{REJECTED_FOLDER}")
        if archive_path:
            landing.archive(errors_by_uri.keys() - rejected_uris, archive_path)

    return start(
        landing.stream(header, files_per_batch).writeStream.foreachBatch(process_batch),
        checkpoint,
        trigger_interval,
    )


def summarize_raw_table(landing: LandingFolder, path: str, header: Header) -> DataFrame:
    """Return the run number, row counts and ``line_no`` range for each ingested file."""
    schema = landing.read([], header).schema.add("run_no", "integer")
    line_no = F.col("line_no").try_cast("bigint")
    return (
        Table(landing.spark, path, schema.toDDL())
        .read()
        .groupBy("file_name", "run_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_complete()).alias("complete_rows"),
            F.min(line_no).alias("first_line"),
            F.max(line_no).alias("last_line"),
        )
    )
