"""Persisted daily subscriber sketches for estimating distinct counts without rescanning facts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from celltally.functions.frames import empty
from celltally.operators.sketches import daily_sketches
from celltally.selection import UNFILTERED, Selection
from celltally.sources import files
from celltally.sources.scratch import checkpointed
from celltally.sources.star import Star

_SCHEMA = "region string, event_count bigint, subscribers binary"
_FOLDER_PREFIX = "event_date="


class DailySummaries:
    """A table partitioned by `event_date`, with one bounded-size summary per day and region."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def refresh(self, star: Star, period: Selection = UNFILTERED) -> None:
        """Recompute the partitions in `period` from the facts, leaving all others unchanged."""
        existing_days = {day for day in self._stored_days() if period.covers(day)}
        sketches = checkpointed(daily_sketches(star, period))
        writer = sketches.repartition("event_date").write.partitionBy("event_date")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )
        if existing_days:
            written_partitions = sketches.select("event_date").distinct().collect()
            for day in existing_days - {row.event_date for row in written_partitions}:
                partition_path = f"{self.path}/{_FOLDER_PREFIX}{day}"
                empty(self.spark, _SCHEMA).write.parquet(
                    partition_path, mode="overwrite"
                )

    def read(self) -> DataFrame:
        schema = f"{_SCHEMA}, event_date date"
        if not self._stored_days():
            return empty(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def _stored_days(self) -> list[date]:
        return [
            date.fromisoformat(name.removeprefix(_FOLDER_PREFIX))
            for name in files.list_child_names(self.spark, self.path)
            if name.startswith(_FOLDER_PREFIX)
        ]
