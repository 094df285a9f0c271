"""Tables partitioned as `date=YYYY-MM-DD/hour=HH/minute=MM` and overwritten per interval."""

import math
import posixpath
import re
from collections.abc import Collection, Mapping
from datetime import date, datetime
from functools import partial
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from celltally.functions import clock
from celltally.functions.frames import counts_per_interval, empty, create_literal_df
from celltally.functions.sizes import estimated_bytes
from celltally.intervals import validate_run_starts
from celltally.session import run_concurrently
from celltally.sources import files

RunStarts = Collection[datetime]
IntervalSizes = Mapping[datetime, int]

_FOLDER_SCHEMA = "date string, hour string, minute string"
_RUN_START_EXPR = (
    "timestamp_seconds(unix_date(date(date)) * 86400L + int(hour) * 3600 + int(minute) * 60)"
    " AS run_start"
)
_FOLDER_FORMAT = "date=%Y-%m-%d/hour=%H/minute=%M"
_FOLDER_PATH_PATTERN = re.compile(
    r"^.*/date=([0-9-]{10})/hour=([0-9]{2})/minute=([0-5]0)(?:/[^/]+)?$"
)
# Gzip and Parquet have built-in checksums. Without these options, Hadoop would also write a `.crc`
# file for each data file on a local or mounted disk, which takes a quarter of the write time there.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def parse_run_start_from_path(path: str) -> Column:
    """Parse `run_start` from the file path in the column named `path`."""
    iso_timestamp = F.regexp_replace(path, _FOLDER_PATH_PATTERN.pattern, "$1T$2:$3:00Z")
    return iso_timestamp.cast("timestamp").alias("run_start")


def _repartition_evenly(
    df: DataFrame, sizes: IntervalSizes, num_partitions: int
) -> DataFrame:
    """Range-partition the rows of the intervals in `sizes` into evenly sized partitions.

    Small intervals share a partition, while a skewed one is split in proportion to its size. A
    row's offset within its interval is a hash of its values and input partition id, so it is
    stable across retries and even identical rows are distributed.
    """
    ranges = zip(sizes, accumulate(sizes.values(), initial=0), sizes.values())
    # Small enough to broadcast: one row per interval, 144 a day.
    ranges_df = create_literal_df(
        df.sparkSession, "run_start timestamp, first long, size long", ranges
    )
    start_offset, size = F.col("first"), F.col("size")
    row_offset = start_offset + F.pmod(
        F.xxhash64(*df.columns, F.spark_partition_id()), size
    )
    partition_id = F.floor(row_offset / sum(sizes.values()) * num_partitions).cast(
        "int"
    )
    assigned_df = df.join(F.broadcast(ranges_df), "run_start").select(
        *df.columns, partition_id.alias("task")
    )
    return assigned_df.repartitionById(num_partitions, "task").drop("task")


class IntervalPartitionedStore:
    """Base table that partitions writes by `run_start` and derives it from the path on read."""

    file_format: str
    schema: str
    options: Mapping[str, str] = {}
    # Limits task size, since each task fetches and sorts all the rows that it writes.
    rows_per_file = 500_000

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def folder(self, run_start: datetime) -> str:
        return f"{self.path}/{run_start.strftime(_FOLDER_FORMAT)}"

    def intervals(self, among: RunStarts | None = None) -> list[datetime]:
        """Return the intervals that have a data file, using only the file listing."""
        day_folders = (
            self._day_folders() if among is None else self._day_folders_of(among)
        )
        stored_starts = self._listed(day_folders, "hour=*/minute=*/[^_.]*")
        return (
            stored_starts
            if among is None
            else sorted(set(among).intersection(stored_starts))
        )

    def read(self, run_starts: RunStarts | None = None) -> DataFrame:
        """Read the given intervals (all by default), pruning all other partitions."""
        return self.read_with_folders(run_starts).drop("date", "hour", "minute")

    def read_with_folders(self, run_starts: RunStarts | None = None) -> DataFrame:
        """Like `read`, but keep the string partition columns `date`, `hour` and `minute`."""
        df = self._scan(self._roots(run_starts))
        if run_starts is None:
            return df
        return df.filter(clock.within_intervals("run_start", run_starts))

    def replace(self, df: DataFrame, run_starts: RunStarts = ()) -> None:
        """Overwrite the intervals present in `df` and truncate the rest of `run_starts`.

        `df` is counted before it is written, so cache it if it is expensive to compute.
        """
        self.replace_counted(df, dict.fromkeys(run_starts, 0) | counts_per_interval(df))

    def replace_counted(self, df: DataFrame, row_counts: IntervalSizes) -> None:
        """Overwrite the intervals in `row_counts`, which maps each to its number of rows in `df`.

        Rows of other intervals are ignored, and other partitions are left unchanged.
        """
        self._replace_in_shares(df, row_counts, self.rows_per_file)

    def _replace_in_shares(
        self, df: DataFrame, sizes: IntervalSizes, size_per_task: int
    ) -> None:
        """Overwrite the intervals in tasks of up to about `size_per_task`, in units of `sizes`."""
        run_starts = validate_run_starts(sizes)
        nonzero_sizes = {start: sizes[start] for start in run_starts if sizes[start]}
        # Dynamic partition overwrite skips partitions with no new rows, so truncate each explicitly.
        empty_starts = [start for start in run_starts if start not in nonzero_sizes]
        starts_to_truncate = self._occupied(empty_starts) if empty_starts else []
        if nonzero_sizes:
            parallelism = self.spark.sparkContext.defaultParallelism
            num_partitions = max(
                parallelism, math.ceil(sum(nonzero_sizes.values()) / size_per_task)
            )
            # A new table has nothing to overwrite, so avoid moving files out of a staging folder.
            mode = (
                "overwrite" if files.exists(self.spark, self.path) else "errorifexists"
            )
            self._write(
                self._as_stored(_repartition_evenly(df, nonzero_sizes, num_partitions)),
                mode,
            )
        run_concurrently(
            self.spark,
            (partial(self._write_empty, start) for start in starts_to_truncate),
        )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        """Return `df` in the table's `schema`, plus `run_start`."""
        return df

    def _occupied(self, run_starts: list[datetime]) -> list[datetime]:
        """Return the intervals in `run_starts` that may contain rows."""
        return self.intervals(among=run_starts)

    def _day_folders(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> list[str]:
        """List the paths of the existing date partitions in an inclusive date range."""
        lower_bound = f"date={start_date or date.min}"
        upper_bound = f"date={end_date or date.max}"
        names = files.list_child_names(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if lower_bound <= name <= upper_bound
        ]

    def _day_folders_of(self, run_starts: RunStarts) -> list[str]:
        return sorted({f"{self.path}/date={start.date()}" for start in run_starts})

    def _with_folder(self, day_folders: list[str]) -> list[datetime]:
        """Return the intervals with a partition under `day_folders`, without listing their files."""
        return self._listed(day_folders, "hour=*/minute=*")

    def _listed(self, day_folders: list[str], pattern: str) -> list[datetime]:
        def list_run_starts(folder: str) -> set[str]:
            matches = map(
                _FOLDER_PATH_PATTERN.match,
                files.glob_paths(self.spark, folder, pattern),
            )
            return {
                "{}T{}:{}:00Z".format(*match.groups()) for match in matches if match
            }

        starts_per_day = run_concurrently(
            self.spark, (partial(list_run_starts, folder) for folder in day_folders)
        )
        return validate_run_starts(
            start for starts in starts_per_day for start in starts
        )

    def _read_folders(self, root_paths: list[str]) -> DataFrame:
        return self._scan(root_paths).drop("date", "hour", "minute")

    def _scan(self, root_paths: list[str]) -> DataFrame:
        schema = f"{self.schema}, {_FOLDER_SCHEMA}"
        if root_paths:
            reader = self.spark.read.format(self.file_format).schema(schema)
            df = reader.options(basePath=self.path, **self.options).load(root_paths)
            # If there are no files, Spark would treat the partition columns as data columns.
            if estimated_bytes(df) > 0:
                return df.selectExpr(_RUN_START_EXPR, "*")
        return empty(self.spark, f"run_start timestamp, {schema}")

    def _roots(self, run_starts: RunStarts | None) -> list[str]:
        """Return the paths to scan: the longest common path of each day's requested partitions."""
        root_paths = [self.path]
        if run_starts is not None:
            starts_by_day = groupby(sorted(run_starts), datetime.date)
            folders = (
                [start.strftime(_FOLDER_FORMAT) for start in starts]
                for _, starts in starts_by_day
            )
            root_paths = [
                f"{self.path}/{posixpath.commonpath(names)}" for names in folders
            ]
        return [root for root in root_paths if files.exists(self.spark, root)]

    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        writer = df.write.format(self.file_format).mode(mode)
        return writer.options(**self.options, **_NO_CHECKSUM_OPTIONS)

    def _write(self, df: DataFrame, mode: str, **options: object) -> None:
        partition_columns = clock.partition_values("run_start")
        writer = self._writer(df.withColumns(partition_columns).drop("run_start"), mode)
        writer.partitionBy(*partition_columns).save(
            self.path, partitionOverwriteMode="dynamic", **options
        )

    def _write_empty(self, run_start: datetime) -> None:
        self._writer(empty(self.spark, self.schema), "overwrite").save(
            self.folder(run_start)
        )
