"""A compact event ID index that lets loads check for duplicates without a full fact table scan."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions.frames import intervals_of
from celltally.functions.sizes import estimated_bytes
from celltally.sources import files
from celltally.sources.tables import VersionStore

_FACT_BYTES_PER_BUCKET = 4 * 1024**3


def _build_index_entries(facts_df: DataFrame) -> DataFrame:
    return facts_df.select(
        F.xxhash64(F.lower("event_id")).alias("id_hash"), "run_start"
    )


class EventIdIndex:
    """An index from 64-bit event ID hashes to intervals, bucketed and sorted by hash.

    The index is append-only, and entries are written before their facts. Lookups may therefore
    return false positives after a reload or crash, but never false negatives; matches are verified
    against the fact table. `rebuild` removes stale entries and compacts small files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._versions = VersionStore(spark, path)

    def exists(self) -> bool:
        return self._versions.current() is not None

    def rebuild(self, facts_df: DataFrame, buckets: int | None = None) -> None:
        """Rebuild the index from `facts_df`.

        Defaults to one bucket per core or per 4 GiB of facts, whichever gives more buckets.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        buckets = buckets or max(
            num_cores, estimated_bytes(facts_df) // _FACT_BYTES_PER_BUCKET
        )
        with self._versions.adding() as folder:
            files.create_text_file_atomically(
                self.spark, f"{folder}/_buckets", str(buckets)
            )
            self._append(folder, _build_index_entries(facts_df))

    def add(self, facts_df: DataFrame) -> None:
        """Index facts that are about to be written. No-op if the index has not been built yet."""
        if folder := self._versions.current():
            self._append(folder, _build_index_entries(facts_df))

    def other_intervals(self, incoming_df: DataFrame) -> list[datetime]:
        """Return intervals that may contain an incoming `event_id` under a different `run_start`.

        Only incoming rows are shuffled, to match the buckets; the index is read without a shuffle.
        """
        min_max_aggs = (
            F.min("run_start").alias("first"),
            F.max("run_start").alias("last"),
        )
        with self._as_table(self._versions.current()) as (table_name, buckets):
            ranges_df = (
                _build_index_entries(incoming_df).groupBy("id_hash").agg(*min_max_aggs)
            )
            lookup_df = ranges_df.repartition(buckets, "id_hash")
            matches_df = self.spark.table(table_name).join(
                lookup_df.hint("shuffle_hash"), "id_hash"
            )
            return intervals_of(
                matches_df.filter("run_start != first OR run_start != last")
            )

    def _append(self, folder: str, entries: DataFrame) -> None:
        with self._as_table(folder) as (table_name, buckets):
            entries.repartition(buckets, "id_hash").write.insertInto(table_name)

    @contextmanager
    def _as_table(self, folder: str) -> Iterator[tuple[str, int]]:
        """Temporarily register the index files as an external table.

        This is required because Spark reads bucketing metadata only from the catalog.
        """
        table_name = f"event_ids_{uuid.uuid4().hex}"
        buckets = int(files.read_text(self.spark, f"{folder}/_buckets"))
        location = files.qualify_path(self.spark, f"{folder}/entries")
        self.spark.sql(
            f"CREATE EXTERNAL TABLE {table_name} (id_hash bigint, run_start timestamp) USING parquet "
            f"CLUSTERED BY (id_hash) SORTED BY (id_hash) INTO {buckets} BUCKETS LOCATION {{path}}",
            path=location,
        )
        try:
            yield table_name, buckets
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
