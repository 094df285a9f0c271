"""A persistent log of micro-batches, used to recompute results when late rows arrive."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions import clock
from celltally.functions.frames import empty, intervals_of
from celltally.functions.sizes import SMALL_TASK_BYTES, read_in_small_partitions
from celltally.sources import files

# Data skipping needs Parquet statistics on `run_start`, which Spark's default INT96 type lacks.
JOURNAL_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Scans split files only at row group boundaries, so size row groups to fit several per small task.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    "parquet.block.size": SMALL_TASK_BYTES // 4,
}


class Journal:
    """Stores each batch's rows for each `run_start`, partitioned by day and batch.

    Results that need all rows of a period, including late arrivals, are recomputed from the
    journal for only the periods that a batch affects. Unlike streaming state without a watermark,
    the journal uses no executor resources for periods that no longer receive data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def add(
        self, batch_df: DataFrame, batch_id: int
    ) -> tuple[list[datetime], DataFrame]:
        """Write a batch, overwriting any earlier attempt with the same id.

        Returns the affected `run_start` values and their rows from all batches so far. The rows
        are read in small partitions, regardless of how the batches were partitioned.
        """
        partition_cols = {
            "day": clock.utc_date("run_start"),
            "batch": F.lit(batch_id).cast("long"),
        }
        output_df = batch_df.withColumns(partition_cols)
        writer = output_df.write.partitionBy(*partition_cols).options(**_WRITE_OPTIONS)
        writer.parquet(self.path, mode="overwrite")
        schema = output_df.schema.toDDL()
        batch_paths = files.glob_paths(self.spark, self.path, f"day=*/batch={batch_id}")
        run_starts = intervals_of(self._read(self.spark, batch_paths, schema))
        day_paths = {f"{self.path}/day={start.date()}" for start in run_starts}
        history_df = read_in_small_partitions(
            self.spark, lambda session: self._read(session, day_paths, schema)
        )
        return run_starts, history_df.filter(
            clock.within_intervals("run_start", run_starts)
        ).drop(*partition_cols)

    def _read(
        self, spark: SparkSession, paths: Collection[str], schema: str
    ) -> DataFrame:
        if not paths:
            return empty(spark, schema)
        return spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
