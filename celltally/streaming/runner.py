"""Shared logic for starting streaming queries and resuming them from checkpoints."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from celltally.session import with_settings

BatchHandler = Callable[[DataFrame, int], None]

# For state that grows over a query's lifetime: without a watermark, state is never evicted.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    stream_df: DataFrame,
    stream_dir: str,
    handle_batch: BatchHandler,
    every: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query checkpointed under `stream_dir`, resuming if a checkpoint exists.

    `every` is the trigger interval, such as "10 minutes". If omitted, the query processes all
    available data and stops. An interrupted batch is replayed with the same id, so `handle_batch`
    must be idempotent. `settings` are applied in a separate session to isolate other queries.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (with_settings(stream_df, settings) if settings else stream_df).writeStream
    writer = writer.outputMode("update").foreachBatch(handle_batch).trigger(**trigger)
    return writer.start(checkpointLocation=f"{stream_dir}/progress")
