"""Parquet tables with batch and streaming reads, and versioned full or per-day overwrites."""

import json
import re
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession

from celltally.functions import clock
from celltally.functions.frames import cached, empty
from celltally.schemas import SCHEMAS
from celltally.sources import files


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, a file or a folder of files, with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, **options: object
) -> DataFrame:
    """Read the existing and new files of `<folder>/<name>.parquet` as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **files.STREAM_OPTIONS | options
    )
    # A glob pattern can match a single file; a literal path would have to be a folder.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


class VersionStore:
    """Numbered version folders under `path`. The latest committed version is the current one."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def current(self) -> str | None:
        folders = map(self._folder, range(self._last_begun(), 0, -1))
        return next(
            (f for f in folders if files.exists(self.spark, f"{f}/_SUCCESS")), None
        )

    @contextmanager
    def adding(self) -> Iterator[str]:
        """Yield the path of a new version, and commit it if the block exits without an error."""
        version = self._last_begun() + 1
        yield self._folder(version)
        files.overwrite(self.spark, f"{self._folder(version)}/_SUCCESS", b"")
        files.overwrite(self.spark, f"{self.path}/_recent", str(version).encode())

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:09d}"

    def _last_begun(self) -> int:
        """Return the highest version number, whether committed or not.

        The `_recent` hint file avoids listing all versions, but may be stale or missing.
        """
        version_hint = files.read_text(self.spark, f"{self.path}/_recent")
        if not version_hint:
            names = files.list_child_names(self.spark, self.path)
            return max(
                (int(n[1:]) for n in names if re.fullmatch("v[0-9]{9}", n)), default=0
            )
        version = int(version_hint)
        while files.exists(self.spark, self._folder(version + 1)):
            version += 1
        return version


class VersionedTable:
    """A table where each write creates a new version and reads use the latest committed one.

    A merge can therefore read its own target, a failed write has no effect, and running queries
    keep their snapshot. Until the first write, reads fall back to the data at `initial`, if any.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, initial: str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.initial = initial
        self._versions = VersionStore(spark, path)

    def location(self) -> str | None:
        """Return the path of the current version, or None if the table doesn't exist."""
        if current_path := self._versions.current():
            return current_path
        return (
            self.initial
            if self.initial and files.exists(self.spark, self.initial)
            else None
        )

    def exists(self) -> bool:
        return self.location() is not None

    def read(self) -> DataFrame:
        """Read the current version with the table's schema. A missing table reads as empty."""
        return self._read(self._folders(), self.schema)

    def read_with_changes(self) -> DataFrame:
        """Read the current version, including the `change_kind` set by the last merge."""
        return self._read(self._folders(), f"{self.schema}, change_kind string")

    def read_as_stored(self) -> DataFrame:
        """Read the current version with the schema inferred from its files."""
        folders = self._folders()
        return self.spark.read.parquet(*folders) if folders else self.read()

    def write(self, df: DataFrame) -> None:
        with self._versions.adding() as folder:
            df.write.parquet(folder)

    def create_if_absent(self) -> None:
        if not self.exists():
            self.write(empty(self.spark, self.schema))

    def _folders(self) -> list[str]:
        location = self.location()
        return [location] if location else []

    def _read(self, folders: Sequence[str], schema: str) -> DataFrame:
        if not folders:
            return empty(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*folders)


class DailyTable(VersionedTable):
    """A versioned table partitioned by day, where an update rewrites only the affected days.

    An incremental version contains those partitions and a manifest, `_days.json`, that maps every
    day to its path. An unpartitioned version from a full write is partitioned by the next update.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        initial: str | None = None,
        time: str = "run_start",
    ):
        super().__init__(spark, path, schema, initial)
        self.time = time

    def days(self) -> list[date]:
        """Return the sorted UTC dates that have rows."""
        manifest = self._listed_days()
        return self._days_of(self.read()) if manifest is None else sorted(manifest)

    def read_days(self, days: Collection[date]) -> DataFrame:
        manifest = self._listed_days()
        if manifest is None:
            return self.read().filter(self._on_days(days))
        return self._read(
            [f"{self.path}/{manifest[d]}" for d in days if d in manifest], self.schema
        )

    def merge(self, updates_df: DataFrame, merge_keys: Sequence[str]) -> list[date]:
        """Upsert `updates_df` on `merge_keys` and return the affected days."""
        with cached(updates_df):
            days = self._days_of(updates_df)
            unchanged_df = self.read_days(days).join(
                updates_df, list(merge_keys), "left_anti"
            )
            self.write_days(updates_df.unionByName(unchanged_df), days)
        return days

    def replace(
        self, df: DataFrame, run_starts: Collection[datetime] | None = None
    ) -> list[date]:
        """Overwrite the given intervals, or the whole table, and return the affected days."""
        if run_starts is None:
            with cached(df):
                days = sorted({*self.days(), *self._days_of(df)})
                self.write_days(df, days)
            return days
        days = sorted({start.date() for start in run_starts})
        unchanged_df = self.read_days(days).filter(
            ~clock.within_intervals(self.time, run_starts)
        )
        self.write_days(df.unionByName(unchanged_df), days)
        return days

    def write_days(self, df: DataFrame, days: Collection[date]) -> None:
        """Overwrite the partitions for `days` with `df`. Rows of other days are ignored."""
        if not days:
            return
        manifest, df = self._listed_days(), df.filter(self._on_days(days))
        if manifest is None:
            manifest, df = {}, df.unionByName(self.read().filter(~self._on_days(days)))
        output_df = df.withColumn("day", clock.utc_date(self.time))
        num_partitions = min(len(days), self.spark.sparkContext.defaultParallelism)
        with self._versions.adding() as folder:
            output_df.repartition(num_partitions, "day").write.partitionBy(
                "day"
            ).parquet(f"{folder}/days")
            new_manifest = {str(day): manifest[day] for day in manifest.keys() - days}
            for path in files.glob_paths(self.spark, folder, "days/day=*"):
                new_manifest[path.rsplit("=", 1)[1]] = "/".join(path.split("/")[-3:])
            files.overwrite(
                self.spark, f"{folder}/_days.json", json.dumps(new_manifest).encode()
            )

    def _folders(self) -> list[str]:
        manifest = self._listed_days()
        if manifest is None:
            return super()._folders()
        return [f"{self.path}/{folder}" for folder in manifest.values()]

    def _listed_days(self) -> dict[date, str] | None:
        """Return each day's relative path from the manifest, or None for an unpartitioned version."""
        current_path = self._versions.current()
        if current_path is None:
            return None if self.exists() else {}
        manifest_json = files.read_text(self.spark, f"{current_path}/_days.json")
        if manifest_json is None:
            return None
        return {
            date.fromisoformat(day): folder
            for day, folder in json.loads(manifest_json).items()
        }

    def _days_of(self, df: DataFrame) -> list[date]:
        return sorted(
            day for (day,) in df.select(clock.utc_date(self.time)).distinct().collect()
        )

    def _on_days(self, days: Collection[date]) -> Column:
        return clock.utc_date(self.time).isin(*days)
