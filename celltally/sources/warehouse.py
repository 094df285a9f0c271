"""Storage layout of a usage warehouse."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from celltally import schemas
from celltally.functions import clock
from celltally.sources import files
from celltally.sources.facts import FactTable
from celltally.sources.logs import FlaggedEvents, Quarantine, RawLogs, ConflictingLines
from celltally.sources.scratch import new_scratch_path
from celltally.sources.star import Star
from celltally.sources.tables import DailyTable, VersionedTable, table_path

RAW_FOLDER = "raw/usage_logs"


class Warehouse:
    """A warehouse under `root`, on any file system Spark supports. Assumes a single writer.

    `base` is an optional folder of existing tables (`<name>.parquet`) that provide the initial
    data. They are read in place and never modified; all changes are stored under `root`. The
    base path is persisted, so it only needs to be passed once.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root
        self.base = self._adopt(base)
        self.raw = RawLogs(spark, f"{root}/{RAW_FOLDER}")
        self.quarantine = Quarantine(spark, f"{root}/quarantine/usage_logs")
        self.flagged = FlaggedEvents(spark, f"{root}/flagged/usage_logs")
        self.set_aside = ConflictingLines(spark, f"{root}/set_aside/usage_logs")
        self.facts = FactTable(
            spark, self._path(schemas.FACTS), self._in_base(schemas.FACTS)
        )
        self.summaries_path = f"{root}/summaries/daily_subscribers"

    @classmethod
    def scratch(cls, spark: SparkSession, base: str | None = None) -> Warehouse:
        """Create a warehouse in the session's shared scratch storage."""
        return cls(spark, new_scratch_path(spark, "warehouse"), base)

    def table(self, name: str) -> VersionedTable:
        """Return a dimension or metrics table by name."""
        table_cls = DailyTable if name == schemas.RUN_METRICS else VersionedTable
        return table_cls(
            self.spark, self._path(name), schemas.SCHEMAS[name], self._in_base(name)
        )

    def rejected_rows(self, feed: str) -> VersionedTable:
        """Return the table of rows rejected by the last merge of a dimension feed."""
        return VersionedTable(
            self.spark, f"{self.root}/rejected/{feed}", schemas.SCHEMAS[feed]
        )

    def read(self, name: str) -> DataFrame:
        return self.facts.read() if name == schemas.FACTS else self.table(name).read()

    def star(self) -> Star:
        """Return the star schema for analytics. Call this again to see data from later loads."""
        return Star(self.read, self.facts.read_days)

    def lines_of(
        self, run_starts: Collection[datetime], source_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the intervals' raw lines from `source_df` if given, otherwise from the raw logs."""
        if source_df is None:
            return self.raw.read_for_parsing(run_starts)
        return source_df.filter(clock.within_intervals("run_start", run_starts))

    def exists(self) -> bool:
        """Return whether the warehouse has a base or any table of its own."""
        return self.base is not None or files.exists(self.spark, f"{self.root}/tables")

    def release_base(self) -> None:
        """Detach the base. Call this only after all its data has been copied to the warehouse."""
        if self.base is not None:
            files.create_text_file_atomically(
                self.spark, f"{self.root}/_base_absorbed", ""
            )
            self.base = self.facts.history = None

    def _adopt(self, base: str | None) -> str | None:
        """Resolve the base path, validating it against the stored one and saving it on first use."""
        stored_base = files.read_text(self.spark, f"{self.root}/_base")
        base = files.qualify_path(self.spark, base) if base else stored_base
        if stored_base not in (None, base):
            raise ValueError(
                f"the warehouse at {self.root} is based on {stored_base}, not on {base}"
            )
        if base is None or files.exists(self.spark, f"{self.root}/_base_absorbed"):
            return None
        if not files.exists(self.spark, base):
            raise ValueError(f"there is no folder of tables at {base}")
        if stored_base is None:
            if FactTable(self.spark, self._path(schemas.FACTS)).ids.exists():
                raise ValueError(
                    f"the warehouse at {self.root} has been loaded without a base"
                )
            files.create_text_file_atomically(self.spark, f"{self.root}/_base", base)
        return base

    def _path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def _in_base(self, name: str) -> str | None:
        return table_path(self.base, name) if self.base else None
