"""Deduplicate a stream by event id, no matter how late the duplicates arrive."""

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from celltally.functions.frames import empty
from celltally.operators import validation
from celltally.schemas import EVENT_COLUMNS
from celltally.sources import files
from celltally.streaming.runner import ROCKSDB_STATE_SETTINGS, start

_SCHEMA = (
    "event_id string, subscriber_id string, cell_tower_id string, event_ts timestamp, "
    "event_type string, duration_sec int, sms_count int, bytes_up bigint, bytes_down bigint"
)


def _deduplicate_within_batches(events: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch by event id before the shuffle.

    `dropDuplicates` alone would send every duplicate of a hot key to one task. In a stream, Spark's
    built-in map-side combine requires an aggregation, which would keep whole events in state.
    """

    def deduplicate(batches):
        for batch in batches:
            yield batch.take(pc.index_in(batch["event_id"].unique(), batch["event_id"]))

    return events.mapInArrow(deduplicate, _SCHEMA)


class DeduplicatedEvents:
    """An append-only table of the first valid event seen for each case-insensitive event id."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.path = f"{folder}/table"

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the deduplication query on a stream of raw lines.

        The state store keeps only the event ids, on disk, and never evicts them.
        """
        events = validation.valid_events(validation.check_lines(lines)).select(
            *EVENT_COLUMNS
        )
        events = _deduplicate_within_batches(
            events.withColumn("event_id", F.lower("event_id"))
        )
        new_events = events.dropDuplicates(["event_id"])
        return start(
            new_events, self.folder, self._append, every, ROCKSDB_STATE_SETTINGS
        )

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return empty(self.spark, _SCHEMA)
        return self.spark.read.schema(_SCHEMA).parquet(self.path).drop("batch")

    def _append(self, events: DataFrame, batch_id: int) -> None:
        events.write.parquet(f"{self.path}/batch={batch_id}", mode="overwrite")
