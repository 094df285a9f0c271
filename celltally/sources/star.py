"""Read access to the star schema for analytics."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from celltally import schemas
from celltally.sources.tables import read_table

_DIMENSIONS = {
    "subscriber_key": "subscribers",
    "tower_key": "towers",
    "date_key": "calendar",
}


class Star:
    """The fact table, its three dimensions and the run metrics, each loaded lazily.

    `read` maps a table name to a DataFrame, so any source works: `Star(spark.table)` uses the
    catalog, and a wrapper around `spark.read.jdbc` uses a database. The optional `read_days`
    reads the facts for a date range more cheaply than loading the whole table.
    """

    def __init__(
        self,
        read: Callable[[str], DataFrame],
        read_days: Callable[[date | None, date | None], DataFrame] | None = None,
    ):
        self._read = read
        self._read_days = read_days and cache(read_days)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Star:
        """Create a `Star` from tables stored as `<folder>/<name>.parquet`."""
        return cls(partial(read_table, spark, folder))

    @cached_property
    def facts(self) -> DataFrame:
        return self._read(schemas.FACTS)

    def facts_covering(
        self, start_date: date | None, end_date: date | None
    ) -> DataFrame:
        """Return the facts for an inclusive UTC date range. May include rows outside the range."""
        return self._read_days(start_date, end_date) if self._read_days else self.facts

    @cached_property
    def subscribers(self) -> DataFrame:
        return self._read(schemas.SUBSCRIBERS)

    @cached_property
    def towers(self) -> DataFrame:
        return self._read(schemas.TOWERS)

    @cached_property
    def calendar(self) -> DataFrame:
        return self._read(schemas.CALENDAR)

    @cached_property
    def run_metrics(self) -> DataFrame:
        return self._read(schemas.RUN_METRICS)

    def dimension(self, foreign_key: str) -> DataFrame:
        """Return the dimension table referenced by the fact column `foreign_key`."""
        return getattr(self, _DIMENSIONS[foreign_key])
