"""Helpers for starting streaming queries that append or upsert to tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starload.scratch import ScratchDirectory
from starload.session import overridden
from starload.sources.tables import MonthlyTable

# Late data is never dropped, so state is unbounded. RocksDB keeps it on disk instead of on the heap,
# and changelog checkpointing uploads only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    writer: DataStreamWriter, checkpoint: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that runs every ``trigger_interval`` or, if unset, processes the available data and stops."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_append_stream(
    df: DataFrame, path: str, checkpoint: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet table. Spark's file sink commits each row exactly once."""
    return start(
        df.writeStream.format("parquet").option("path", path),
        checkpoint,
        trigger_interval,
    )


def start_upsert_stream(
    agg_df: DataFrame,
    table: MonthlyTable,
    key_cols: Sequence[str],
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each batch's updated aggregates into a table, rewriting only the affected month partitions.

    The rows are full totals rather than increments, so replaying a batch is idempotent.
    """

    def upsert_batch(updates_df: DataFrame, _batch_id: int) -> None:
        with ScratchDirectory(table.spark) as scratch:
            table.upsert(scratch.pin(updates_df), key_cols)

    with overridden(agg_df.sparkSession, _STATE_SETTINGS):
        return start(
            agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
            checkpoint,
            trigger_interval,
        )
