"""Helpers for reading tables as streams and running restartable, checkpointed queries.

None of these streams uses a watermark: rows can arrive days late and must never be dropped.
"""

import os
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ridedesk.runtime.session import overridden
from ridedesk.sources.keyed_table import KeyedTable
from ridedesk.sources.schemas import SCHEMAS
from ridedesk.sources.store import TableStore

# State is never evicted, so it must be stored on disk rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With this format, a stream-stream join opens one RocksDB instance per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# A query copies the session config on startup, so queries must start one at a time.
_START_LOCK = threading.Lock()

Folder = str | os.PathLike


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size limit for a streaming query.

    Without an ``interval`` such as ``"1 minute"``, the query processes the available files and stops;
    with one, it polls for new files until it is stopped. Each micro-batch reads up to
    ``max_batch_bytes``, but always at least one file.
    """

    interval: str | None = None
    max_batch_bytes: int = 64 * 1024**3


def read_feed_stream(
    spark: SparkSession, folder: Folder, table: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream ``<folder>/<table>.parquet``, a file or a growing directory, with its declared schema."""
    # The file source accepts a single file only through a glob pattern.
    glob_pattern = f"{folder}/{{{table}.parquet}}"
    # The default maxFileAge would skip files more than a week older than the newest one.
    options = {
        "maxBytesPerTrigger": trigger_config.max_batch_bytes,
        "maxFileAge": "36500d",
    }
    return (
        spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(glob_pattern)
    )


def run_stream(
    writer: DataStreamWriter, store: TableStore, trigger_config: TriggerConfig
) -> None:
    """Run a streaming query until it terminates, resuming from the store's checkpoint if present."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", f"{store.root}/checkpoint").trigger(
        **trigger
    )
    with _START_LOCK, overridden(store.spark, _STATE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, TableStore], None],
    store: TableStore,
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> None:
    """Call ``batch_handler`` on each micro-batch with the store pinned to the batch ID.

    Spark replays interrupted batches. Tables that were already committed are skipped on replay, so
    each batch is written to each table exactly once.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(batch_df, store.at(batch_id))

    run_stream(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(handle_batch),
        store,
        trigger_config,
    )


def run_upserts(
    aggregated_df: DataFrame, table: KeyedTable, trigger_config: TriggerConfig
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation into a table, and return that table."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, version=batch_id):
            # A replayed batch must still be evaluated so that Spark commits its state.
            batch_df.write.format("noop").mode("append").save()

    run_stream(
        aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        table.store,
        trigger_config,
    )
    return table.read()
