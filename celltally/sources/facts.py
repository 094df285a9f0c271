"""Storage for the fact table."""

import json
import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally import schemas
from celltally.functions import clock
from celltally.sources import files
from celltally.sources.event_ids import EventIdIndex
from celltally.sources.interval_folders import (
    IntervalPartitionedStore,
    RunStarts,
    IntervalSizes,
)


class FactTable(IntervalPartitionedStore):
    """Fact table partitioned by interval, so that a load writes only its own partitions.

    An existing fact table can be attached as read-only `history` instead of being copied. Reads
    fall back to it for intervals that have no partition here; a partition, even an empty one,
    takes precedence. If the input has no `load_ts` column, it defaults to the write time.

    An event id index and a change log for streaming consumers are stored alongside the table.
    """

    file_format = "parquet"
    schema = schemas.SCHEMAS[schemas.FACTS]

    def __init__(self, spark: SparkSession, path: str, history: str | None = None):
        super().__init__(spark, path)
        self.history = history if history and files.exists(spark, history) else None
        self.ids = EventIdIndex(spark, f"{path}_ids")
        self._notices = f"{path}_changes"

    def read(self, run_starts: RunStarts | None = None) -> DataFrame:
        if run_starts is None:
            return self.read_days()
        loaded_df = self.read_loaded(run_starts)
        if self.history is None:
            return loaded_df
        missing_starts = set(run_starts).difference(
            self._with_folder(self._day_folders_of(run_starts))
        )
        history_df = self._history().filter(
            clock.within_intervals("event_ts", missing_starts)
        )
        return loaded_df.unionByName(history_df)

    def read_days(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Read the facts in an inclusive UTC date range, listing only those days' partitions."""
        day_folders = self._day_folders(start_date, end_date)
        loaded_df = self._read_folders(day_folders)
        if self.history is None:
            return loaded_df
        history_df = self._inherited(day_folders).filter(
            clock.within_days("event_ts", start_date, end_date)
        )
        return loaded_df.unionByName(history_df)

    def read_loaded(self, run_starts: RunStarts | None = None) -> DataFrame:
        """Read only this table's own partitions, excluding the history table."""
        return super().read(run_starts)

    def read_rivals(self, candidate_ids: DataFrame, run_starts: RunStarts) -> DataFrame:
        """Read the facts for `run_starts` and any interval that may contain one of `candidate_ids`.

        These are the only existing facts that a load of `run_starts` needs to check.
        """
        self.ensure_indexed()
        return self.read({*run_starts, *self.ids.other_intervals(candidate_ids)})

    def ensure_indexed(self) -> None:
        """Build the event id index if it is missing, which takes a one-time scan of all ids."""
        if not self.ids.exists():
            self.ids.rebuild(self.read())

    def changes(self) -> DataFrame:
        """Stream the `run_start` of each interval that has been overwritten or truncated.

        The stream starts with a null record, which represents the pre-existing facts.
        """
        initial_record_path = f"{self._notices}/opening.json"
        if not files.exists(self.spark, initial_record_path):
            files.create_text_file_atomically(self.spark, initial_record_path, "{}")
        reader = self.spark.readStream.schema("run_start timestamp")
        return reader.options(**files.STREAM_OPTIONS).json(self._notices)

    def replace_counted(self, df: DataFrame, row_counts: IntervalSizes) -> None:
        if not row_counts:
            return
        self.ids.add(df.filter(clock.within_intervals("run_start", row_counts)))
        super().replace_counted(df, row_counts)
        change_records = "\n".join(
            json.dumps({"run_start": start.isoformat()}) for start in row_counts
        )
        files.create_text_file_atomically(
            self.spark, f"{self._notices}/{uuid.uuid4().hex}.json", change_records
        )

    def absorb_history(self) -> None:
        """Backfill missing partitions from the history table, so that it is no longer needed."""
        if self.history is not None:
            self.replace(self._inherited(self._day_folders()))

    def _history(self) -> DataFrame:
        facts = self.spark.read.schema(self.schema).parquet(self.history)
        return facts.select(clock.interval_start("event_ts").alias("run_start"), "*")

    def _inherited(self, day_folders: list[str]) -> DataFrame:
        loaded_starts = self._with_folder(day_folders)
        return self._history().filter(
            ~clock.within_intervals("event_ts", loaded_starts)
        )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        load_ts = F.col("load_ts") if "load_ts" in df.columns else F.current_timestamp()
        return df.select("run_start", *schemas.FACT_COLUMNS, load_ts.alias("load_ts"))

    def _occupied(self, run_starts: list[datetime]) -> list[datetime]:
        return super()._occupied(run_starts) if self.history is None else run_starts
